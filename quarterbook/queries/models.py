"""ML queries for classification, peer clustering and tag matching."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from quarterbook.learning.classifier import Predictions
from quarterbook.learning.industries import predict_industries
from quarterbook.learning.peer_groups import cluster_companies
from quarterbook.learning.statements import predict_statements
from quarterbook.learning.tag_matching import suggest_standard_tags
from quarterbook.sources.inputs import read_table, read_tables
from quarterbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _publish_accuracy(predictions: Predictions, table_name: str) -> DataFrame:
    warehouse = Warehouse.scratch(predictions.rows.sparkSession, "models")
    accuracy_df = warehouse.materialize(predictions.accuracy, table_name, "table")
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", table_name, accuracy_df.first().asDict())
    return predictions.rows


def predict_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each line's statement and publish the ``statement_model_accuracy`` table.

    The model uses the tag and label as features to classify lines with an invalid statement code.
    Filings whose accession number ends in 0 or 1 are held out for evaluation.
    """
    lines = read_table(spark, data_dir, "raw_pre").select(
        "adsh", "tag", "plabel", "stmt"
    )
    return _publish_accuracy(predict_statements(lines), "statement_model_accuracy")


def predict_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's industry and publish the ``industry_model_accuracy`` table.

    The model uses a company's set of reported tags as features to impute missing industry codes.
    Companies whose ID ends in 0 or 1 are held out for evaluation.
    """
    sub, num = read_tables(spark, data_dir, "raw_sub", "raw_num")
    return _publish_accuracy(predict_industries(sub, num), "industry_model_accuracy")


def cluster_peer_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into six peer groups by size and leverage.

    Both features come from the company's latest balance sheet. Cluster IDs are arbitrary.
    """
    return cluster_companies(
        *read_tables(spark, data_dir, "raw_num", "raw_sub"), groups=6
    )


def map_custom_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most semantically similar standard tag for each custom tag.

    Adding high-scoring suggestions to a mart's tags would cover companies that use custom names
    for standard line items. ``score`` ranges from 0 to 1.
    """
    inputs = read_tables(spark, data_dir, "custom_tags", "standard_tags", "raw_pre")
    return suggest_standard_tags(*inputs)
