"""Number series and date spines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, sequence

from quarterbook.expressions import Expression, as_column
from quarterbook.functions.dates import CALENDAR_PARTS, add_intervals, intervals_between
from quarterbook.session import get_shuffle_partitions

_NUMBERS_PER_CHUNK = 10_000


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Generate a ``generated_number`` column from 1 to ``upper_bound``, inclusive."""
    if upper_bound < 1:
        raise ValueError(f"upper_bound must be positive, not {upper_bound}")
    return spark.range(1, upper_bound + 1).toDF("generated_number")


def date_spine(
    spark: SparkSession, datepart: str, start: date | str, end: date | str
) -> DataFrame:
    """Generate one row per ``datepart`` from ``start`` (inclusive) to ``end`` (exclusive).

    The ``date_<datepart>`` column holds dates, or timestamps for intervals shorter than a day.
    """
    dtype = "date" if datepart.lower() in CALENDAR_PARTS else "timestamp"
    start_expr = lit(str(start)).cast(dtype)
    end_expr = lit(str(end)).cast(dtype)
    steps = (
        spark.sql("VALUES (0)")
        .select(intervals_between(start_expr, end_expr, datepart))
        .first()[0]
    )
    if not steps or steps < 1:
        raise ValueError(f"There is no {datepart} from {start} up to {end}")
    spine_date = add_intervals(start_expr, datepart, col("generated_number") - 1)
    return generate_series(spark, steps).select(
        spine_date.alias(f"date_{datepart.lower()}")
    )


def expand_ranges(
    df: DataFrame, start: Expression, end: Expression, name: str
) -> DataFrame:
    """Explode each row into one row per integer from ``start`` to ``end``, inclusive.

    Ranges are split into chunks and repartitioned before they are exploded, so a very large range
    neither exceeds the array size limit nor runs in a single task. Empty ranges produce no rows.
    """
    start = as_column(start).cast("long")
    end = as_column(end).cast("long")
    chunk_starts = sequence(start, end, lit(_NUMBERS_PER_CHUNK).cast("long"))
    chunks = df.where(start <= end).withColumn("_from", explode(chunk_starts))
    numbers = sequence("_from", least(col("_from") + (_NUMBERS_PER_CHUNK - 1), end))
    repartitioned = chunks.repartition(get_shuffle_partitions(df.sparkSession))
    return repartitioned.withColumn(name, explode(numbers)).drop("_from")
