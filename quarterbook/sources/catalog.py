"""Write and discover catalog tables that are sharded by name, such as ``num_2021q4``."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from quarterbook.expressions import quoted
from quarterbook.operators.reshape import union_tables
from quarterbook.sources import files
from quarterbook.sources.table import Table
from quarterbook.sources.warehouse import Warehouse


def write_quarter_shards(
    df: DataFrame, name: str, warehouse: Warehouse, database: str
) -> None:
    """Write each quarter of ``df`` as the catalog table ``<name>_<quarter>``, in a single pass."""
    table = Table.like(name, df, ("quarter",))
    warehouse.replace(table, df, clustered=True)
    for partition_dir in files.glob(warehouse.spark, warehouse.path(table.part("*"))):
        shard = table.part(partition_dir.rpartition("=")[2])
        warehouse.register(shard, database, f"{name}_{shard.name}")


def _matches_like_pattern(name: str, pattern: str) -> bool:
    wildcards = {"%": ".*", "_": "."}
    regex = "".join(wildcards.get(char) or re.escape(char) for char in pattern)
    return re.fullmatch(regex, name, re.IGNORECASE) is not None


def find_tables_by_pattern(
    spark: SparkSession, database_pattern: str, table_pattern: str, exclude: str = ""
) -> list[tuple[str, str]]:
    """List ``(database, name)`` for tables and views matching the patterns but not ``exclude``.

    Patterns use case-insensitive SQL ``LIKE`` syntax; use ``prefix%`` to match a prefix.
    """
    databases = [row[0].strip("`") for row in spark.sql("SHOW DATABASES").collect()]
    return sorted(
        (database, table.tableName)
        for database in databases
        if _matches_like_pattern(database, database_pattern)
        for table in spark.sql(f"SHOW TABLES IN {quoted(database)}").collect()
        if not table.isTemporary
        and _matches_like_pattern(table.tableName, table_pattern)
        and not _matches_like_pattern(table.tableName, exclude)
    )


def union_by_pattern(
    spark: SparkSession,
    database_pattern: str,
    table_pattern: str,
    exclude: str = "",
    **options,
) -> DataFrame:
    """Union all matching tables, passing ``options`` to :func:`union_tables`.

    Each row records its source table name, qualified only if the tables span multiple databases.
    """
    matching_tables = find_tables_by_pattern(
        spark, database_pattern, table_pattern, exclude
    )
    if not matching_tables:
        raise ValueError(f"No table in {database_pattern!r} matches {table_pattern!r}")
    qualify = len({database for database, _ in matching_tables}) > 1
    shards = {
        f"{database}.{name}" if qualify else name: spark.table(
            f"{quoted(database)}.{quoted(name)}"
        )
        for database, name in matching_tables
    }
    return union_tables(shards, **options)
