"""Readers for input tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterbook.schemas import INPUT_TABLES, TICKERS
from quarterbook.sources.files import exists, stream_reader


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. A missing ticker table is read as empty."""
    table = INPUT_TABLES[name]
    path = f"{data_dir}/{name}.parquet"
    if table is TICKERS and not exists(spark, path):
        return table.empty(spark)
    return spark.read.schema(table.schema).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables with :func:`read_table`."""
    return [read_table(spark, data_dir, name) for name in names]


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an input table with an inferred schema, for jobs that inspect its actual columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # Use a glob so that the path can be either a single file or a directory.
    return stream_reader(spark, INPUT_TABLES[name].schema).parquet(
        f"{data_dir}/{{{name}}}.parquet"
    )
