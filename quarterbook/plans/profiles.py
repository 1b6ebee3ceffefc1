"""Value distribution profiles: histograms, quantiles, outliers and peer rankings."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from quarterbook.functions import width_bucket
from quarterbook.operators.joins import lookup
from quarterbook.operators.ordering import with_rank
from quarterbook.operators.quantiles import exact_quantile
from quarterbook.operators.rows import deduplicate, filter_numeric
from quarterbook.operators.skew import SkewProfile
from quarterbook.plans.figures import join_at_period_end, filter_dollar_figures
from quarterbook.plans.filings import get_company_filings
from quarterbook.plans.history import LATEST_FIRST
from quarterbook.quarters import date_to_period
from quarterbook.session import checkpoint

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_COUNT_SKETCH_BITS = 14
# At this accuracy, the quantile sketch's rank error is at most 0.1% of the group's row count.
_QUANTILE_ACCURACY = 1000


def compute_value_histogram(
    num: DataFrame, low: float, high: float, buckets: int
) -> DataFrame:
    """Compute an equal-width histogram of USD values for each tag."""
    values = filter_numeric(num.where("tag IS NOT NULL AND uom = 'USD'"))
    return values.groupBy(
        "tag", width_bucket("value", low, high, buckets).alias("bucket")
    ).agg(
        count("*").alias("row_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def estimate_value_quantiles(
    num: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 99)
) -> DataFrame:
    """Estimate value percentiles per tag and unit, in columns named ``p25``, ``p50`` and so on."""
    values = filter_numeric(num.dropna(subset=["tag", "uom"]))
    quantiles = percentile_approx(
        "value", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return values.groupBy("tag", "uom").agg(
        count("*").alias("row_count"),
        *(
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def estimate_companies_per_tag(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Estimate the distinct company count per tag, by quarter and overall (quarter ``all``)."""
    tag_usage = num.where("tag IS NOT NULL").join(
        lookup(get_company_filings(sub)), "adsh"
    )
    sketch = hll_sketch_agg("cik", _COUNT_SKETCH_BITS).alias("companies")
    quarterly = tag_usage.groupBy("tag", "quarter").agg(sketch)
    # Merge the quarterly sketches for the overall estimate to avoid rescanning num.
    with_rollup = quarterly.withColumn("quarter", explode(array("quarter", lit("all"))))
    estimate = hll_sketch_estimate(hll_union_agg("companies"))
    return with_rollup.groupBy("tag", "quarter").agg(estimate.alias("company_estimate"))


def find_value_outliers(num: DataFrame, factor: float = 100) -> DataFrame:
    """Find values whose magnitude exceeds ``factor`` times the exact 90th percentile.

    The percentile is computed over the non-zero absolute values of each tag and unit.
    """
    values = filter_numeric(num.select("adsh", "tag", "ddate", "uom", "value")).where(
        "value != 0"
    )
    quantiles = lookup(
        exact_quantile(values, ["tag", "uom"], "abs(value)", Fraction(9, 10))
    )
    is_outlier = F.abs("value") > col("quantile") * factor
    outliers = values.join(quantiles, ["tag", "uom"]).where(is_outlier)
    return outliers.selectExpr(*values.columns, "quantile AS p90", "group_size")


def compute_peer_ranks(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Rank companies within their industry division for each USD balance tag and period."""
    filings = get_company_filings(sub, "period_date", "filed_date", "division")
    balances = join_at_period_end(
        filter_dollar_figures(num.where("qtrs = '0'")),
        filings.where("division IS NOT NULL").withColumn(
            "period", date_to_period("period_date")
        ),
    )
    latest = deduplicate(
        balances, ["cik", "tag", "period"], LATEST_FIRST, SkewProfile.of(num, ["adsh"])
    )
    peers = checkpoint(latest.select("cik", "tag", "period", "division", "value"))
    ranked = with_rank(
        peers, ["tag", "period", "division"], "value", "peer_rank", "peer_count"
    )
    return ranked.select(*peers.columns, "peer_rank", "peer_count")
