"""Materialise the wide statement marts by full refresh or incremental merge."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from quarterbook.expressions import any_of
from quarterbook.operators.rows import deduplicate
from quarterbook.plans import marts
from quarterbook.quarters import filter_quarter, quarters_of
from quarterbook.session import checkpoint
from quarterbook.sources.keyed_table import KeyedTable
from quarterbook.sources.table import Table
from quarterbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MERGED_QUARTERS = Table("current_balance_sheet_quarters", {"quarter": "string"})


class PrimaryKeyViolationError(RuntimeError):
    """Raised when a stored mart has a null or duplicate primary key."""


@dataclass(frozen=True)
class Mart:
    """A wide statement mart: its key columns, the source tag of each amount column, and its plan.

    Override the tags for a variant: ``replace(CASH_FLOW, tags={"dividends": "DividendsPaid"})``.
    """

    name: str
    key: Mapping[str, str]
    tags: Mapping[str, str]
    plan: Callable[[DataFrame, DataFrame, DataFrame, Mapping[str, str]], DataFrame]
    verify_key: bool = False

    @property
    def table(self) -> Table:
        """The definition of the mart's target table."""
        return Table(
            self.name, {**self.key, **dict.fromkeys(self.tags, marts.MONEY_TYPE)}
        )


BALANCE_SHEET = Mart(
    "balance_sheet_mart",
    {"cik": "string", "filing_date": "date"},
    marts.BALANCE_SHEET_TAGS,
    marts.balance_sheet,
    verify_key=True,
)
INCOME_STATEMENT = Mart(
    "income_statement_mart",
    {"cik": "string", "fiscal_year": "int"},
    marts.INCOME_STATEMENT_TAGS,
    marts.income_statement,
)
CASH_FLOW = Mart(
    "cash_flow_mart",
    {"cik": "string", "period_end": "date"},
    marts.CASH_FLOW_TAGS,
    marts.cash_flow,
)
MARTS = (BALANCE_SHEET, INCOME_STATEMENT, CASH_FLOW)


def build_mart(
    mart: Mart, num: DataFrame, pre: DataFrame, sub: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Rebuild a mart from all quarters of the raw tables, since any quarter may amend another."""
    df = mart.plan(num, pre, sub, mart.tags)
    return store_mart(
        df, mart.name, warehouse, list(mart.key) if mart.verify_key else ()
    )


def store_mart(
    df: DataFrame, name: str, warehouse: Warehouse, primary_key: Sequence[str] = ()
) -> DataFrame:
    """Overwrite table ``name`` with ``df``, validate its primary key if given, and return it."""
    stored = warehouse.materialize(df, name, "table")
    if primary_key:
        is_invalid_key = any_of([col("count") > 1, *map(isnull, primary_key)])
        violations = stored.groupBy(*primary_key).count().where(is_invalid_key).take(1)
        if violations:
            raise PrimaryKeyViolationError(
                f"{name} has a null or repeated key: {violations[0].asDict()}"
            )
    return stored


def current_balance_sheet(
    warehouse: Warehouse, tags: Mapping[str, str] = marts.BALANCE_SHEET_TAGS
) -> KeyedTable:
    """Return the table maintained by :func:`merge_new_quarters`, keyed by company and date."""
    columns = {**BALANCE_SHEET.key, "filed_date": "date", "adsh": "string"}
    table = Table(
        "current_balance_sheet", columns | dict.fromkeys(tags, marts.MONEY_TYPE)
    )
    return KeyedTable(warehouse, table, list(BALANCE_SHEET.key))


def merge_new_quarters(
    num: DataFrame,
    sub: DataFrame,
    warehouse: Warehouse,
    through: str | None = None,
    again: str | None = None,
    tags: Mapping[str, str] = marts.BALANCE_SHEET_TAGS,
) -> DataFrame:
    """Upsert the quarters loaded since the last run into the keyed balance sheet and return it.

    A scheduled run normally merges one quarter. A backlog is merged oldest first, up to and
    including ``through`` if given. Each key keeps the full row from its latest filing. Each quarter
    is one commit and is marked as merged afterwards. Merges are idempotent, so an interrupted run
    resumes at the unfinished quarter. ``again`` names a quarter to reprocess for late-arriving data.
    """
    target = current_balance_sheet(warehouse, tags)
    completed = [
        quarter
        for quarter in quarters_of(warehouse.read(MERGED_QUARTERS))
        if quarter != again
    ]
    pending = quarters_of(sub.where(~col("quarter").isin(completed)))
    to_merge = [quarter for quarter in pending if through is None or quarter <= through]
    log.info(
        "Quarters to merge into the balance sheet: %s", ", ".join(to_merge) or "none"
    )
    for quarter in to_merge:
        quarter_inputs = filter_quarter(num, quarter), filter_quarter(sub, quarter)
        incoming = checkpoint(marts.build_filing_balance_sheets(*quarter_inputs, tags))
        target.upsert(_filter_upserts(incoming, target.read(keys=incoming)))
        merge_record = warehouse.spark.sql(
            "SELECT :label AS quarter", args={"label": quarter}
        )
        warehouse.append(MERGED_QUARTERS, merge_record)
    return target.read()


def _filter_upserts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming balance sheets that have a new key or are newer than the existing row."""
    combined = existing.withColumn("is_new", lit(False)).unionByName(
        incoming.withColumn("is_new", lit(True))
    )
    latest = deduplicate(
        combined, BALANCE_SHEET.key, ["filed_date desc", "adsh desc", "is_new"]
    )
    return latest.where("is_new")
