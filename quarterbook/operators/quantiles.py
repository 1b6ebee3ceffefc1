"""Exact quantiles for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, log1p, signum

from quarterbook.expressions import Expression, all_of, as_column, named
from quarterbook.operators.joins import lookup
from quarterbook.operators.ordering import SortedGroups, running_total
from quarterbook.session import checkpoint

# Histogram bins per natural-log unit. About 45,000 bins cover the full range of doubles.
_BINS_PER_LOG = 32


def exact_quantile(
    df: DataFrame, by: Sequence[str], value: Expression, share: Fraction
) -> DataFrame:
    """Compute each group's quantile: the value at rank ``ceil(share * n)`` of ``n``, ascending.

    Returns ``by``, ``quantile`` and ``group_size``; rows with a null key or value are excluded.

    No group is fully sorted or collected. A bounded-size histogram locates the bin containing the
    target rank, and only the distinct values in that bin are sorted.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    number = col("quantile")
    binned = (
        df.select(*by, as_column(value).alias("quantile"))
        .where(all_of(named(name).isNotNull() for name in [*by, "quantile"]))
        .withColumn(
            "_bin", floor(signum(number) * log1p(F.abs(number)) * _BINS_PER_LOG)
        )
    )
    target_bins = lookup(
        _find_quantile_bins(binned.groupBy(*by, "_bin").count(), by, share)
    )
    candidates = binned.join(target_bins, [*by, "_bin"]).groupBy(
        *by, "group_size", "_nth", "quantile"
    )
    cumulative = SortedGroups.of(
        checkpoint(candidates.count()), by, "quantile"
    ).with_columns(_through=running_total("count"))
    quantiles = cumulative.rows().where("_through >= _nth AND _through - count < _nth")
    return quantiles.select(*by, "quantile", "group_size")


def _find_quantile_bins(
    histogram: DataFrame, by: Sequence[str], share: Fraction
) -> DataFrame:
    """Find the bin containing each group's quantile, and its rank (``_nth``) within that bin."""
    bin_window = Window.partitionBy(*by).orderBy("_bin")
    group_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "group_size": F.sum("count").over(group_window),
            "_through": F.sum("count").over(bin_window),
        }
    )
    numerator, denominator = share.as_integer_ratio()
    target_rank = expr(
        f"(group_size * {numerator} + {denominator - 1}) div {denominator}"
    )
    bin_ranks = cumulative.withColumn("_nth", target_rank - expr("_through - count"))
    return bin_ranks.where("_nth BETWEEN 1 AND count").select(
        *by, "_bin", "group_size", "_nth"
    )
