"""Track the latest filing for each company as filings arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import StreamingQuery

from quarterbook.plans.filings import parse_filings
from quarterbook.sources.keyed_table import KeyedTable
from quarterbook.sources.table import Table, string_columns
from quarterbook.sources.warehouse import Warehouse
from quarterbook.streaming.running import start

_TABLE = Table(
    "latest_filings", string_columns("cik", "adsh", "name", "form")
).with_columns(filed_date="date", filing_count="bigint")


def latest_filings(warehouse: Warehouse) -> KeyedTable:
    """Return the latest filings table, keyed by company ID."""
    return KeyedTable(warehouse, _TABLE, ["cik"])


def track_latest_filings(
    sub: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest filing and the filing count for each company in a micro-batch.

    Duplicates may arrive at any time, so the deduplication state holds one small entry per filing.
    For a large history, use Spark's RocksDB state store.
    """
    filings = parse_filings(sub, "cik", "name", "form", "filed_date").where(
        "cik IS NOT NULL"
    )
    by_company = filings.dropDuplicates(["adsh"]).groupBy("cik")
    latest_df = by_company.agg(
        F.max(struct("filed_date", "adsh", "name", "form")).alias("latest"),
        count("*").alias("filing_count"),
    )
    changes = latest_df.select(
        "cik", "latest.*", "filing_count"
    ).writeStream.outputMode("update")
    writer = changes.foreachBatch(partial(_upsert, latest_filings(warehouse)))
    return start(writer, warehouse, _TABLE.name, trigger_interval)


def _upsert(table: KeyedTable, changes: DataFrame, batch_id: int) -> None:
    if batch_id > table.last_commit():
        table.upsert(changes, batch_id)
    else:
        # A replayed batch is already written, but Spark must still evaluate it to commit its state.
        changes.write.format("noop").save(mode="append")
