"""Track whether each filing is matched with its numeric facts, which arrive on a separate stream.

A stream-stream join would have to keep every fact in state indefinitely, since either side can be
arbitrarily late. Instead, each filing's stored row holds its fact counts by delivery quarter, and
each micro-batch increments them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr
from pyspark.sql.streaming import StreamingQuery

from quarterbook.plans.filings import parse_filings
from quarterbook.session import checkpoint
from quarterbook.sources.keyed_table import KeyedTable
from quarterbook.sources.table import Table, string_columns
from quarterbook.sources.warehouse import Warehouse
from quarterbook.streaming.running import start

_FILING_COLUMNS = ("filing_quarter", "cik", "form")
_TABLE = Table(
    "filing_load_state", string_columns("adsh", *_FILING_COLUMNS)
).with_columns(
    numbers_by_quarter="map<string, bigint>",
    number_count="bigint",
    late_count="bigint",
    state="string",
)


def get_load_state_table(warehouse: Warehouse) -> KeyedTable:
    """Return the filing load state table, keyed by accession number."""
    return KeyedTable(warehouse, _TABLE, ["adsh"])


def track_load_states(
    sub: DataFrame,
    num: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each filing's ``state`` and fact counts from the ``sub`` and ``num`` streams."""
    filings = parse_filings(sub, "quarter", "cik", "form").toDF(
        "adsh", *_FILING_COLUMNS
    )
    facts = num.selectExpr("adsh", "quarter", "1L AS numbers")
    arrivals = filings.unionByName(facts, allowMissingColumns=True).where(
        "adsh IS NOT NULL"
    )
    writer = arrivals.writeStream.foreachBatch(
        partial(_merge_batch, get_load_state_table(warehouse))
    )
    return start(writer, warehouse, _TABLE.name, trigger_interval)


def _merge_batch(table: KeyedTable, arrivals: DataFrame, batch_id: int) -> None:
    counts = _aggregate_by_filing(arrivals)
    if table.last_commit() >= 0:
        counts = checkpoint(counts)
        counts = _aggregate_by_filing(
            counts.unionByName(_explode_stored_states(table.read(keys=counts)))
        )
    table.upsert(_compute_load_states(counts), batch_id)


def _aggregate_by_filing(arrivals: DataFrame) -> DataFrame:
    """Aggregate each accession number to one filing row and one count row per quarter with facts."""
    return arrivals.groupBy("adsh", *_FILING_COLUMNS, "quarter").agg(
        F.sum("numbers").alias("numbers")
    )


def _explode_stored_states(states: DataFrame) -> DataFrame:
    counts = states.select(
        "adsh", explode("numbers_by_quarter").alias("quarter", "numbers")
    )
    return states.select("adsh", *_FILING_COLUMNS).unionByName(
        counts, allowMissingColumns=True
    )


def _compute_load_states(counts: DataFrame) -> DataFrame:
    aggregated_df = counts.groupBy("adsh").agg(
        *(F.max(name).alias(name) for name in _FILING_COLUMNS),
        expr("collect_list(struct(quarter, numbers)) FILTER (WHERE numbers > 0)").alias(
            "counts"
        ),
    )
    return aggregated_df.selectExpr(
        "adsh",
        *_FILING_COLUMNS,
        "map_from_entries(counts) AS numbers_by_quarter",
        "aggregate(counts, 0L, (total, c) -> total + c.numbers) AS number_count",
        """aggregate(counts, 0L, (total, c) -> total + IF(c.quarter > filing_quarter, c.numbers, 0))
           AS late_count""",
        """CASE WHEN filing_quarter IS NULL THEN 'no_filing'
                WHEN size(counts) = 0 THEN 'no_numbers'
                ELSE 'matched' END AS state""",
    )
