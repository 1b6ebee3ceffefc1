"""Table summaries: distinct values, row counts, column profiles and scalar values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    inline,
    length,
    lit,
    struct,
    trim,
)

from quarterbook.expressions import Expression, as_column, as_list, named, quoted
from quarterbook.operators.columns import exclude_names
from quarterbook.operators.ordering import with_global_row_number
from quarterbook.operators.reshape import union_all


def get_column_values(
    df: DataFrame,
    column: str,
    where: Expression | None = None,
    rank_by: Expression = "count(*)",
    descending: bool = True,
    max_records: int | None = None,
    default: Sequence[Any] = (),
) -> DataFrame:
    """Return the distinct values of ``column``, null included, with ``row_count`` and ``position``.

    Values are ordered by the aggregate ``rank_by`` and then by value, nulls last. If no rows
    match, the values in ``default`` are returned with a count of 0.
    """
    filtered = df if where is None else df.where(where)
    value_counts = filtered.groupBy(quoted(column)).agg(
        count("*").alias("row_count"), as_column(rank_by).alias("_rank")
    )
    order = desc_nulls_last("_rank") if descending else asc_nulls_last("_rank")
    ranked = with_global_row_number(
        value_counts, [order, named(column).asc_nulls_last()]
    ).drop("_rank")
    if default and ranked.isEmpty():
        ranked = df.sparkSession.tvf.posexplode(lit(list(default))).select(
            col("col").cast(ranked.schema[0].dataType).alias(column),
            lit(0).cast("long").alias("row_count"),
            (col("pos") + 1).cast("long").alias("position"),
        )
    return (
        ranked if max_records is None else ranked.where(col("position") <= max_records)
    )


def count_rows_by_table(
    tables: Mapping[str, DataFrame], by: str | Iterable[str] = ()
) -> DataFrame:
    """Return the ``row_count`` per ``table_name`` for every group present in any of the tables."""
    keys = [quoted(name) for name in as_list(by)]
    unioned = union_all(
        table.select(*keys, lit(name).alias("_table")) for name, table in tables.items()
    )
    counts = [count_if(col("_table") == name).alias(name) for name in tables]
    wide_df = unioned.groupBy(*keys).agg(*counts)
    long_df = wide_df.unpivot(
        keys, [quoted(name) for name in tables], "table_name", "row_count"
    )
    return long_df.select("table_name", *keys, "row_count")


def profile_columns(df: DataFrame, by: str | Iterable[str] = ()) -> DataFrame:
    """Compute row, null and blank counts and the maximum length of each non-key column, per group.

    All columns are profiled in a single pass that shuffles one row per group and partition.
    """
    keys = [quoted(name) for name in as_list(by)]
    profiles = []
    for name in exclude_names(df.columns, by):
        text = named(name).cast("string")
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                count("*").alias("row_count"),
                count_if(text.isNull()).alias("null_count"),
                count_if(trim(text) == "").alias("blank_count"),
                F.max(length(text)).alias("max_length"),
            )
        )
    wide_df = df.groupBy(*keys).agg(array(*profiles).alias("_profiles"))
    return wide_df.select(*keys, inline("_profiles"))


def with_scalar_value(
    df: DataFrame, query: DataFrame, name: str, default: Any = None
) -> DataFrame:
    """Add a column holding the value in the first row and column of ``query``.

    ``default`` is used only if the query returns no rows; a null value stays null.
    """
    subquery = (
        query.limit(1).select(struct(named(query.columns[0]).alias("value"))).scalar()
    )
    fallback = struct(lit(default).cast(query.schema[0].dataType).alias("value"))
    return df.withColumn(name, coalesce(subquery, fallback).getField("value"))
