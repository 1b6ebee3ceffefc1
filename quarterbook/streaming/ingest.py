"""Exactly-once streaming ingestion of filings and numeric facts into typed tables."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, upper
from pyspark.sql.streaming import StreamingQuery

from quarterbook.functions import company_id, parse_date, parse_number
from quarterbook.jobs.raw_load import delivery_log
from quarterbook.operators.columns import empty_strings_to_null
from quarterbook.operators.reshape import union_tables
from quarterbook.schemas import MEMBER_COLUMNS
from quarterbook.session import run_concurrently
from quarterbook.sources.archives import Unpacked, unpack, unpack_files
from quarterbook.sources.files import stream_reader
from quarterbook.sources.member_files import watch_member_files
from quarterbook.sources.table import Table, string_columns
from quarterbook.sources.warehouse import Warehouse
from quarterbook.streaming.running import start

_TYPED_COLUMNS = {
    "sub": {
        **string_columns("adsh", "cik", "name", "form_type"),
        "period": "date",
        "filed_date": "date",
    },
    "num": {
        **string_columns("adsh", "tag", "version"),
        "data_date": "date",
        "value": "double",
        "unit_of_measure": "string",
    },
}
# Target tables for raw Parquet file ingestion.
FILE_TABLES = {
    member: Table(f"typed_{member}", columns, ("quarter",)).with_columns(
        source_file="string", quarter="string"
    )
    for member, columns in _TYPED_COLUMNS.items()
}


@dataclass(frozen=True)
class IngestTarget:
    """A stream's ``name``, its SUB and NUM ``tables`` keyed by member, and its member ``log``.

    All three tables are partitioned by batch ID, so a replayed batch overwrites its own output.
    """

    name: str
    tables: dict[str, Table]
    log: Table

    @classmethod
    def at(cls, name: str, base_dir: str, job: str) -> IngestTarget:
        """Create a target with tables under ``base_dir`` and the delivery log for ``job``."""
        lineage_columns = {"archive_id": "bigint", "batch_id": "bigint"}
        tables = {
            member: Table(
                member.upper(),
                {**table.columns, **lineage_columns},
                ("batch_id", "quarter"),
                folder=f"{base_dir}/{member}",
            )
            for member, table in FILE_TABLES.items()
        }
        log = replace(delivery_log(job), partition_by=("batch_id",))
        return cls(name, tables, log.with_columns(batch_id="bigint"))


ARCHIVE_TARGET = IngestTarget.at("archives", "landed", "ingest")
TEXT_FILE_TARGET = IngestTarget.at("text_files", "landed_files", "file_ingest")


def add_typed_columns(raw_df: DataFrame, member: str) -> DataFrame:
    """Add the typed ``sub`` or ``num`` columns to raw rows. Unparseable values become null."""
    if member == "sub":
        typed_columns = {
            "cik": company_id("cik"),
            "form_type": col("form"),
            "period": parse_date("period"),
            "filed_date": parse_date("filed"),
        }
    else:
        typed_columns = {
            "data_date": parse_date("ddate"),
            "value": parse_number("value"),
            "unit_of_measure": col("uom"),
        }
    return empty_strings_to_null(raw_df).withColumns(typed_columns)


def read_parquet_stream(
    spark: SparkSession, input_dir: str, member: str, pattern: str
) -> DataFrame:
    """Stream a member's raw Parquet files under ``input_dir`` whose names match ``pattern``."""
    schema = Table(member, string_columns(*MEMBER_COLUMNS[member], "quarter")).schema
    reader = stream_reader(spark, schema)
    df = reader.parquet(input_dir, recursiveFileLookup=True, pathGlobFilter=pattern)
    return df.withColumn("source_file", col("_metadata.file_path"))


def ingest_files(
    stream_df: DataFrame,
    member: str,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the rows of a file stream to the member's table in ``FILE_TABLES``."""
    table = FILE_TABLES[member]
    writer = table.conform(add_typed_columns(stream_df, member)).writeStream.format(
        table.format
    )
    sink = writer.partitionBy(*table.partition_by).option("path", warehouse.path(table))
    return start(sink, warehouse, table.name, trigger_interval)


def ingest_archives(
    stream_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append the readable ``sub.txt`` and ``num.txt`` of each incoming archive to SUB and NUM.

    Every member is recorded in ``ingest_log``, whether it was loaded or rejected.
    """
    return _start_ingest_stream(
        unpack(stream_df, ARCHIVE_TARGET.tables),
        ARCHIVE_TARGET,
        warehouse,
        trigger_interval,
    )


def ingest_text_folder(
    input_dir: str,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    prefix: str = "",
) -> StreamingQuery:
    """Ingest each readable ``sub.txt`` and ``num.txt`` that arrives in the quarter directories.

    Each file is parsed using its own header and is either fully loaded or rejected;
    ``file_ingest_log`` records the outcome and any error. Other file names are ignored unless they
    start with a match for the ``prefix`` glob.
    """
    stream_df = watch_member_files(
        warehouse.spark, input_dir, TEXT_FILE_TARGET.tables, prefix
    )
    unpacked = unpack_files(stream_df, TEXT_FILE_TARGET.tables)
    return _start_ingest_stream(unpacked, TEXT_FILE_TARGET, warehouse, trigger_interval)


def _start_ingest_stream(
    unpacked: Unpacked,
    landing: IngestTarget,
    warehouse: Warehouse,
    trigger_interval: str | None,
) -> StreamingQuery:
    writer = unpacked.rows.writeStream.foreachBatch(
        partial(_write_batch, landing, warehouse)
    )
    return start(writer, warehouse, landing.name, trigger_interval)


def _write_batch(
    landing: IngestTarget, warehouse: Warehouse, batch: DataFrame, batch_id: int
) -> None:
    source_file = coalesce("source_path", "file_name")
    with Unpacked(batch).staged() as unpacked:

        def write_member(member: str) -> None:
            df = unpacked.records(member).withColumn("source_file", source_file)
            partition = landing.tables[member].part(batch_id)
            warehouse.replace(partition, add_typed_columns(df, member), clustered=True)

        run_concurrently(
            batch.sparkSession,
            *(partial(write_member, member) for member in landing.tables),
        )
        # Write the log last: a batch is considered committed once its log partition is complete.
        warehouse.replace(landing.log.part(batch_id), unpacked.report())


def read_ingested_rows(
    warehouse: Warehouse, landing: IngestTarget = ARCHIVE_TARGET
) -> DataFrame:
    """Union the completed batches of SUB and NUM, tagging each row with its ``table_name``."""
    tables = {table.name: warehouse.read(table) for table in landing.tables.values()}
    return _filter_completed_batches(
        union_tables(tables, source_column="table_name"), warehouse, landing
    )


def read_ingest_log(
    warehouse: Warehouse, landing: IngestTarget = ARCHIVE_TARGET
) -> DataFrame:
    """Read the log of completed batches, with each member's ``row_count`` or ``error``."""
    return _filter_completed_batches(warehouse.read(landing.log), warehouse, landing)


def _filter_completed_batches(
    df: DataFrame, warehouse: Warehouse, landing: IngestTarget
) -> DataFrame:
    return df.where(
        col("batch_id") <= max(warehouse.finished_parts(landing.log), default=-1)
    )


def publish_load_status(
    warehouse: Warehouse, landing: IngestTarget = ARCHIVE_TARGET
) -> DataFrame:
    """Publish the ``load_status`` view, which summarizes SUB and NUM ingestion by quarter.

    File counts come from the log. Row counts come from the tables, so lost writes are detectable.
    """
    keys = ["table_name", "quarter"]
    loaded_df = read_ingest_log(warehouse, landing).where("error IS NULL")
    file_stats = loaded_df.groupBy(upper("member").alias("table_name"), "quarter").agg(
        count("*").alias("file_count"), F.max("landed_at").alias("last_landed_at")
    )
    status_df = file_stats.join(
        read_ingested_rows(warehouse, landing).groupBy(keys).count(), keys, "left"
    )
    columns = [*keys, "file_count", "coalesce(count, 0) AS row_count", "last_landed_at"]
    return warehouse.materialize(status_df.selectExpr(*columns), "load_status", "view")
