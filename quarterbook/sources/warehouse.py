"""Read, write and register the tables in a warehouse directory."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from quarterbook.expressions import quoted
from quarterbook.session import make_scratch_path
from quarterbook.sources import files
from quarterbook.sources.table import Table

log = logging.getLogger(__name__)

# Completed writes are detected by their _SUCCESS marker, which a cluster may have disabled.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under one root, which may be any location that Spark can write to.

    Writes to a partitioned table first rebalance the rows, which merges small partitions and
    splits large ones into well-sized files. Pass ``clustered=True`` to skip that shuffle when
    the rows are already clustered by partition, for example after reading whole files.
    """

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, make_scratch_path(spark, label))

    def path(self, table: Table) -> str:
        """Return the storage path of ``table``."""
        return f"{self.root}/{table.location}"

    def exists(self, table: Table) -> bool:
        """Return whether ``table`` exists in storage."""
        return files.exists(self.spark, self.path(table))

    def read(self, table: Table, parts: Iterable[str | int] | None = None) -> DataFrame:
        """Read ``table``, or only the partitions in ``parts``. A missing table is read as empty."""
        base_path = self.path(table)
        paths = (
            [base_path]
            if parts is None
            else [self.path(table.part(part)) for part in parts]
        )
        if not paths or not self.exists(table):
            return table.empty(self.spark)
        reader = self.spark.read.format(table.format).schema(table.schema)
        df = reader.options(basePath=base_path, **table.options).load(paths)
        return df.selectExpr(*map(quoted, table.columns))

    def parts(self, table: Table) -> list[str]:
        """List the top-level partition values of ``table`` as they appear in directory names."""
        partition_dirs = files.glob(self.spark, self.path(table.part("*")))
        return [partition_dir.rpartition("=")[2] for partition_dir in partition_dirs]

    def finished_parts(self, table: Table) -> list[int]:
        """List the numbered partitions fully written by :meth:`replace`, in ascending order."""
        markers = files.glob(self.spark, f"{self.path(table.part('*'))}/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].partition("=")[2]) for marker in markers
        )

    def replace(self, table: Table, df: DataFrame, clustered: bool = False) -> None:
        """Create or fully overwrite the table."""
        self._write(
            table, df, clustered, mode="overwrite", partitionOverwriteMode="static"
        )

    def append(self, table: Table, df: DataFrame, clustered: bool = False) -> None:
        """Append rows, creating the table if it does not exist."""
        self._write(table, df, clustered, mode="append")

    def replace_partitions(
        self, table: Table, df: DataFrame, clustered: bool = False
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        New files are staged and swapped in on commit, so retrying an interrupted write does not
        leave a mix of old and new rows.
        """
        self._write(
            table, df, clustered, mode="overwrite", partitionOverwriteMode="dynamic"
        )

    def replace_quarters(
        self,
        table: Table,
        df: DataFrame,
        covered: Callable[[], Iterable[str]],
        clustered: bool = False,
    ) -> None:
        """Overwrite the delivery quarters returned by ``covered()`` with ``df``.

        Unlike :meth:`replace_partitions`, this also truncates covered partitions that have no new
        rows. ``covered`` is not called on the initial load, when nothing can be stale.
        """
        old_files = (
            self._one_file_per_partition(table, covered()) if self.exists(table) else {}
        )
        self.replace_partitions(table, df, clustered)
        # If an old file still exists, its partition received no new rows and must be truncated.
        for partition_dir, old_file in old_files.items():
            if files.exists(self.spark, old_file):
                empty_df = table.empty(self.spark).drop(*table.partition_by)
                empty_df.write.save(
                    partition_dir, table.format, mode="overwrite", **table.options
                )

    def _one_file_per_partition(
        self, table: Table, quarters: Iterable[str]
    ) -> dict[str, str]:
        # Labels come from the data, so drop malformed ones that could act as glob wildcards.
        labels = [label for label in quarters if re.fullmatch("[0-9]{4}q[1-4]", label)]
        filters = {"quarter": "{" + ",".join(labels) + "}"}
        pattern = "/".join(
            f"{name}={filters.get(name, '*')}" for name in table.partition_by
        )
        return {
            partition_dir: path
            for partition_dir in files.glob(self.spark, f"{self.path(table)}/{pattern}")
            if (path := files.find_first_match(self.spark, f"{partition_dir}/part-*"))
        }

    def _write(
        self, table: Table, df: DataFrame, clustered: bool, **options: str
    ) -> None:
        df = table.conform(df)
        if table.partition_by and not clustered:
            df = df.hint("rebalance", *table.partition_by)
        writer = df.write.format(table.format).partitionBy(*table.partition_by)
        writer.options(**_SUCCESS_MARKER_OPTIONS, **table.options).save(
            self.path(table), **options
        )
        log.info("Wrote %s", self.path(table))

    def materialize(self, model: DataFrame, name: str, kind: str = "view") -> DataFrame:
        """Materialize a model, register it as the temporary view ``name`` and return it.

        A ``view`` is recomputed on every read, a ``table`` is written immediately and overwrites
        its previous version, and an ``ephemeral`` model is neither written nor registered.
        """
        if kind not in ("view", "table", "ephemeral"):
            raise ValueError(f"kind must be view, table or ephemeral, not {kind!r}")
        if kind == "table":
            table = Table.like(name, model)
            self.replace(table, model)
            model = self.read(table)
        if kind != "ephemeral":
            model.createOrReplaceTempView(name)
        return model

    def register(
        self,
        table: Table,
        database: str,
        name: str | None = None,
        parts: Iterable[int] | None = None,
    ) -> None:
        """Register a stored table in the session catalog, or refresh its existing entry.

        For a table partitioned by a numeric ID and then by quarter, ``parts`` lists the IDs whose
        partitions are added to the catalog.
        """
        catalog = self.spark.catalog
        name = f"{quoted(database)}.{quoted(name or table.name)}"
        if not catalog.databaseExists(quoted(database)):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
        # The catalog would resolve a relative path against the database location.
        options = {
            "path": files.to_absolute_path(self.spark, self.path(table)),
            **table.options,
        }
        options_sql = ", ".join(
            f"{quoted(key)} = :value{i}" for i, key in enumerate(options)
        )
        partition_sql = ", ".join(map(quoted, table.partition_by))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({table.schema}) USING {table.format}"
            f" OPTIONS ({options_sql}) {partition_sql and f'PARTITIONED BY ({partition_sql})'}",
            args={f"value{i}": value for i, value in enumerate(options.values())},
        )
        if parts is None and table.partition_by:
            self.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
        for part in parts or ():
            self._add_partitions(name, table, part)
        catalog.refreshTable(name)

    def _add_partitions(self, name: str, table: Table, part: int) -> None:
        outer, inner = map(quoted, table.partition_by)
        decoded = map(unquote, self.parts(table.part(part)))
        escaped = [value.replace("\\", "\\\\").replace("'", "\\'") for value in decoded]
        if escaped:
            specs = " ".join(
                f"PARTITION ({outer} = {part}, {inner} = '{value}')"
                for value in escaped
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")
