"""Top-k and top-fraction selection under a given sort order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    row_number,
)

from quarterbook.expressions import Expression, as_column, quoted, parse_sort_orders
from quarterbook.operators.ordering import with_global_row_number
from quarterbook.session import checkpoint

# The percentile sketch has a relative rank error of at most 1 / accuracy.
_SKETCH_ACCURACY = 1000


def top(
    df: DataFrame, order_by: Expression | Iterable[Expression], k: int
) -> DataFrame:
    """Return the top ``k`` rows with their ``position``. Intended for small ``k``.

    Each partition emits only its local top ``k`` rows.
    """
    top_k = df.orderBy(*parse_sort_orders(order_by)).limit(k)
    ordered = top_k.coalesce(1).sortWithinPartitions(*parse_sort_orders(order_by))
    position = (monotonically_increasing_id() + 1).cast("int").alias("position")
    return ordered.select(position, *map(quoted, df.columns))


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Expression | Iterable[Expression],
    k: int,
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``position``. Intended for small ``k``.

    Spark also applies the limit before the shuffle, so no task receives all of a large group.
    """
    window = Window.partitionBy(*map(quoted, group_by)).orderBy(
        *parse_sort_orders(order_by)
    )
    return df.withColumn("position", row_number().over(window)).where(
        col("position") <= k
    )


def first_fraction(
    df: DataFrame, order_by: Expression | Iterable[Expression], divisor: int = 10
) -> DataFrame:
    """Return the first ``count // divisor`` rows by ``order_by``, with their ``position``."""
    _check_divisor(divisor)
    numbered = with_global_row_number(df, order_by)
    return numbered.where(col("position") <= numbered.count() // divisor)


def largest_fraction(
    df: DataFrame,
    score: Expression,
    tie_breakers: Iterable[Expression] = (),
    divisor: int = 10,
) -> DataFrame:
    """Return :func:`first_fraction` by ``score`` descending, nulls last, then ``tie_breakers``.

    An approximate percentile gives a conservative score cutoff, so only about the requested
    fraction of the table is sorted. This is purely an optimisation: if too few rows pass the
    cutoff, it falls back to a full sort.
    """
    _check_divisor(divisor)
    score = as_column(score)
    order_by = [score.desc(), *parse_sort_orders(tie_breakers)]
    filled_score = coalesce(score.cast("double"), lit(float("-inf")))
    quantile = max(0.0, 1 - 1 / divisor - 5 / _SKETCH_ACCURACY)
    cutoff_expr = percentile_approx(filled_score, quantile, _SKETCH_ACCURACY)
    row_count, cutoff = df.agg(count("*"), cutoff_expr).first()
    numbered = with_global_row_number(
        checkpoint(df.where(filled_score >= lit(cutoff))), order_by
    )
    if numbered.count() < row_count // divisor:
        numbered = with_global_row_number(df, order_by)
    return numbered.where(col("position") <= row_count // divisor)


def _check_divisor(divisor: int) -> None:
    if not isinstance(divisor, int) or divisor < 1:
        raise ValueError(f"divisor must be a positive whole number, not {divisor!r}")
