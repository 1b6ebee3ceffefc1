"""Row filters and deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from quarterbook.expressions import (
    Expression,
    all_of,
    as_column,
    as_list,
    named,
    evaluate_once,
    parse_sort_orders,
)
from quarterbook.functions import parse_number
from quarterbook.operators.columns import require_columns
from quarterbook.operators.skew import SkewProfile


def drop_null_rows(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column; raise if a required column is missing."""
    return require_columns(df, required).where(
        all_of(named(n).isNotNull() for n in required)
    )


def filter_numeric(df: DataFrame, column: str = "value") -> DataFrame:
    """Replace ``column`` with its parsed numeric value and drop rows that fail to parse."""
    number = parse_number(named(column).cast("string"))
    return df.withColumn(column, evaluate_once(number)).where(named(column).isNotNull())


def drop_negative(df: DataFrame, column: str = "value") -> DataFrame:
    """Drop rows where ``column`` is negative, null or NaN."""
    return df.where(named(column).between(0, float("inf")))


def deduplicate(
    df: DataFrame,
    partition_by: Expression | Iterable[Expression],
    order_by: Expression | Iterable[Expression],
    skew_profile: SkewProfile | None = None,
) -> DataFrame:
    """Keep the first row of each group, ordered by ``order_by``. Null keys form their own group.

    Spark also applies the one-row group limit before the shuffle, so a hot key contributes a
    single row per input partition, but this requires a full sort of every input partition. Given
    the ``skew_profile`` of the source table of ``df``, only hot-key rows go through that step. All
    other rows are sorted once, in partitions of bounded size.
    """
    keys = [as_column(key) for key in as_list(partition_by)]
    window = Window.partitionBy(*keys).orderBy(*parse_sort_orders(order_by))

    def keep_first(input_df: DataFrame) -> DataFrame:
        ranked = input_df.withColumn("_place", row_number().over(window))
        return ranked.where("_place = 1").drop("_place")

    if skew_profile is None:
        return keep_first(df)
    candidates = df.where(~skew_profile.is_hot).union(
        keep_first(df.where(skew_profile.is_hot))
    )
    return keep_first(candidates.repartition(skew_profile.partitions, *keys))
