"""Cluster companies into peer groups by size and leverage."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log10, stddev_pop

from quarterbook.functions import clamp
from quarterbook.operators.rows import deduplicate
from quarterbook.plans.figures import (
    join_at_period_end,
    max_by_for_tag,
    filter_dollar_figures,
)
from quarterbook.plans.filings import get_company_filings
from quarterbook.session import checkpoint, get_rows_per_task

_FEATURES = ("log_assets", "leverage")


def size_and_leverage(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Compute ``log_assets`` and ``leverage`` from each company's latest filing valid for both."""
    tags = ("Assets", "Liabilities")
    figures = join_at_period_end(
        filter_dollar_figures(num, tags),
        get_company_filings(sub, "period_date", "filed_date"),
    )
    agg_exprs = [max_by_for_tag(tag, "value").alias(tag.lower()) for tag in tags]
    balance_sheets = figures.groupBy("cik", "filed_date", "adsh").agg(*agg_exprs)
    valid_df = balance_sheets.where("assets > 0 AND liabilities IS NOT NULL")
    return deduplicate(valid_df, "cik", ["filed_date desc", "adsh desc"]).select(
        "cik",
        log10("assets").alias("log_assets"),
        clamp("liabilities / assets", 0.0, 2.0).alias("leverage"),
    )


def cluster_companies(
    num: DataFrame, sub: DataFrame, groups: int = 6, seed: int = 1
) -> DataFrame:
    """Assign each company a k-means ``cluster`` after scaling both features to unit variance."""
    companies = checkpoint(size_and_leverage(num, sub))
    count, *stddevs = companies.agg(F.count("*"), *map(stddev_pop, _FEATURES)).first()
    if not any(stddevs):
        return companies.withColumn("cluster", lit(0))
    scaled = [col(name) / (stddev or 1.0) for name, stddev in zip(_FEATURES, stddevs)]
    features_df = companies.withColumn("features", array_to_vector(array(*scaled)))
    # Repartition and sort so the seeded initialisation and the result do not depend on input order.
    num_partitions = math.ceil(count / get_rows_per_task(num.sparkSession))
    train_df = features_df.repartition(num_partitions, "cik").sortWithinPartitions(
        "cik"
    )
    kmeans = KMeans(k=groups, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster")
    return kmeans.fit(train_df).transform(features_df).drop("features")
