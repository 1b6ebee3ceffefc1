"""Streaming queries that run until all available input in the data directory is processed.

Results are independent of arrival order, batch size and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterbook.sources.inputs import stream_table
from quarterbook.sources.warehouse import Warehouse
from quarterbook.streaming.ingest import ingest_archives, publish_load_status
from quarterbook.streaming.latest_filings import latest_filings, track_latest_filings
from quarterbook.streaming.load_state import get_load_state_table, track_load_states


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append filings and numbers as ZIP archives arrive, and report the load status.

    Returns the file count, row count and latest arrival per table and quarter. Each archive is
    loaded exactly once, and a rejected member is logged without blocking the other member.
    """
    warehouse = Warehouse.scratch(spark, "ingest")
    ingest_archives(
        stream_table(spark, data_dir, "archives"), warehouse
    ).awaitTermination()
    return publish_load_status(warehouse)


def stream_filing_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's load state after consuming separate filing and number streams.

    ``state`` is ``matched``, ``no_numbers`` or ``no_filing``. ``late_count`` counts the numbers
    that were delivered in a later quarter than their filing.
    """
    warehouse = Warehouse.scratch(spark, "load-state")
    sub, num = (stream_table(spark, data_dir, name) for name in ("raw_sub", "raw_num"))
    track_load_states(sub, num, warehouse).awaitTermination()
    return (
        get_load_state_table(warehouse)
        .read()
        .drop("filing_quarter", "numbers_by_quarter")
    )


def stream_latest_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each company's latest filing and filing count with a streaming query.

    A late-arriving older filing increments the count but does not replace the latest filing.
    """
    warehouse = Warehouse.scratch(spark, "latest-filings")
    track_latest_filings(
        stream_table(spark, data_dir, "raw_sub"), warehouse
    ).awaitTermination()
    return latest_filings(warehouse).read()
