"""Overwrite one quarter of a stored table with corrected data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    raise_error,
    when,
)

from quarterbook.functions import is_number
from quarterbook.quarters import format_delivery_quarter
from quarterbook.sources.table import Table
from quarterbook.sources.warehouse import Warehouse


def refresh_quarter(
    batch_df: DataFrame, table: Table, warehouse: Warehouse, year: int, quarter: int
) -> None:
    """Overwrite one quarter's partition with ``batch_df``, leaving other partitions untouched.

    An empty batch clears the partition. A row labelled with another quarter fails the reload
    before any data is overwritten.
    """
    label = format_delivery_quarter(year, quarter)
    quarter_col = lit(label)
    if "quarter" in batch_df.columns:
        error = raise_error(
            lit(f"The delivery for {label} holds a row of another quarter")
        )
        quarter_col = when(col("quarter") == label, quarter_col).otherwise(error)
    quarter_df = batch_df.withColumn("quarter", quarter_col)
    warehouse.replace_quarters(table, quarter_df, lambda: [label], clustered=True)


def describe_quarters(num: DataFrame) -> DataFrame:
    """Count a number table's rows, distinct filings and unparseable values per quarter."""
    return num.groupBy("quarter").agg(
        count("*").alias("row_count"),
        count_distinct("adsh").alias("filing_count"),
        count_if(~is_number("value").eqNullSafe(True)).alias("unreadable_count"),
    )
