"""Build the ``balance_sheet``, ``income_statement`` and ``cash_flow`` fact tables and their views.

The three tables are partitions of one dataset, so a single pass over the facts writes them all.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from quarterbook.expressions import translate
from quarterbook.jobs.raw_load import delivery_log
from quarterbook.operators.reshape import union_tables
from quarterbook.operators.skew import SALT_COLUMN
from quarterbook.plans.facts import stage_statement, build_statement_facts
from quarterbook.quarters import resolve_quarter, filter_quarter, quarters_of
from quarterbook.schemas import FACT_CSV_LINES, STATEMENT_TABLES
from quarterbook.session import run_concurrently
from quarterbook.sources.archives import deliveries, unpack
from quarterbook.sources.delimited import CSV_OPTIONS
from quarterbook.sources.fact_csv import (
    FACT_COLUMNS,
    ORIGIN_COLUMNS,
    parse_fact_lines,
    read_fact_lines,
)
from quarterbook.sources.files import exists, ensure_parallelism, staged
from quarterbook.sources.table import Table
from quarterbook.sources.warehouse import Warehouse

# For lineage, archive_id identifies a fact's source archive and line_id its source CSV line.
FACTS = Table("facts", FACT_COLUMNS, ("table_name", "quarter")).with_columns(
    **ORIGIN_COLUMNS, line_id="bigint", table_name="string", quarter="string"
)
FACT_TABLES = {name: FACTS.part(name) for name in STATEMENT_TABLES.values()}
FACT_FILES = Table(
    "fact_files",
    FACT_COLUMNS,
    ("quarter", "table_name"),
    format="csv",
    options={**CSV_OPTIONS, "mode": "FAILFAST"},
).with_columns(**ORIGIN_COLUMNS, quarter="string", table_name="string")
# Only the eight fact columns, for consumers that load by position. Files are about 15 MB each.
FACT_EXPORTS = replace(
    FACT_FILES,
    name="fact_exports",
    columns={**FACT_COLUMNS, "quarter": "string", "table_name": "string"},
    options={**CSV_OPTIONS, "maxRecordsPerFile": "200000"},
)
REJECTED_LINES = Table(
    "rejected_fact_lines", {**FACT_CSV_LINES.columns, "source_path": "string"}
)
REJECTED_EXPORTS = replace(
    REJECTED_LINES, name="rejected_export_lines", partition_by=("quarter",)
)

# Required archive members, and the columns needed from each to build facts.
SOURCE_COLUMNS = {
    "sub": ("adsh", "cik", "period", "fy", "fp"),
    "tag": (),
    "num": ("adsh", "tag", "value", "uom"),
    "pre": ("adsh", "tag", "stmt"),
}


def _repartition_for_write(facts: DataFrame, one_quarter: bool) -> DataFrame:
    """Add ``table_name`` to the facts and rebalance them for writing if needed.

    A single quarter is written directly from the join output. Multiple quarters are rebalanced
    first, otherwise every task would write a small file per quarter.
    """
    if not one_quarter:
        facts = facts.hint("rebalance", "stmt", "quarter", SALT_COLUMN)
    return facts.withColumn("table_name", translate("stmt", STATEMENT_TABLES))


def read_facts(warehouse: Warehouse) -> DataFrame:
    """Read the three fact tables as one DataFrame, adding the statement code as ``stmt``."""
    stmt_by_table = {table_name: code for code, table_name in STATEMENT_TABLES.items()}
    return warehouse.read(FACTS).withColumn(
        "stmt", translate("table_name", stmt_by_table)
    )


def build_from_raw(
    num: DataFrame,
    pre: DataFrame,
    sub: DataFrame,
    tickers: DataFrame | None,
    warehouse: Warehouse,
    year: int | None = None,
    quarter: int | None = None,
) -> DataFrame:
    """Overwrite the fact partitions for one or all source quarters and return their rows."""
    quarter_label = resolve_quarter(year, quarter)
    num, pre, sub = (filter_quarter(df, quarter_label) for df in (num, pre, sub))
    facts = _repartition_for_write(
        build_statement_facts(num, pre, sub, tickers),
        one_quarter=quarter_label is not None,
    )
    warehouse.replace_quarters(FACTS, facts, partial(quarters_of, num), clustered=True)
    return filter_quarter(read_facts(warehouse), quarter_label)


def build_from_archives(
    archives: DataFrame,
    tickers: DataFrame | None,
    warehouse: Warehouse,
    year: int | None = None,
    quarter: int | None = None,
) -> DataFrame:
    """Convert ZIP archives to CSV files by quarter and statement, load them and return the facts.

    The files serve consumers outside Spark; loading the tables from them keeps the two in sync.
    Each archive is processed independently, and failures are recorded in ``fact_load_log``. The
    affected quarters are overwritten in both the files and the tables.
    """
    quarter_label = resolve_quarter(year, quarter)
    get_quarters = cache(lambda: quarters_of(deliveries(archives, quarter_label)))
    members = ("num", "pre", "sub")
    with unpack(
        archives, members, quarter_label, requires=SOURCE_COLUMNS
    ).staged() as unpacked:
        raw = [unpacked.records(member) for member in members]
        joined = build_statement_facts(*raw, tickers, ("quarter", "archive_id"))
        facts = _repartition_for_write(joined, one_quarter=quarter_label is not None)
        run_concurrently(
            warehouse.spark,
            partial(
                warehouse.replace_quarters,
                FACT_FILES,
                facts,
                get_quarters,
                clustered=True,
            ),
            partial(
                warehouse.replace_partitions,
                delivery_log("fact_load"),
                unpacked.report(),
            ),
        )
    exported = warehouse.read(FACT_FILES).where(col("quarter").isin(get_quarters()))
    warehouse.replace_quarters(FACTS, exported, get_quarters, clustered=True)
    return read_facts(warehouse).where(col("quarter").isin(get_quarters()))


def load_csv_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the fact tables from statement CSV lines, quarantining invalid lines.

    Each non-header line goes either to its target table or to ``rejected_fact_lines``, with its
    file, line number and raw text. Returns both sets of rows with a ``rejected`` flag.
    """
    with staged(
        _parse_lines(ensure_parallelism(lines, "table_name", "quarter", "line_id"))
    ) as parsed:
        run_concurrently(
            warehouse.spark,
            partial(
                warehouse.replace, FACTS, parsed.where(_is_loadable()), clustered=True
            ),
            partial(warehouse.replace, REJECTED_LINES, parsed.where(~_is_loadable())),
        )
    loaded = warehouse.read(FACTS).withColumn("rejected", lit(False))
    rejected = warehouse.read(REJECTED_LINES).withColumn("rejected", lit(True))
    result = loaded.unionByName(rejected, allowMissingColumns=True)
    return result.select("line_id", "table_name", "rejected", *FACT_COLUMNS)


def export_facts(
    num: DataFrame,
    pre: DataFrame,
    sub: DataFrame,
    tickers: DataFrame | None,
    warehouse: Warehouse,
    year: int | None = None,
    quarter: int | None = None,
) -> None:
    """Overwrite the eight-column CSV exports for one or all source quarters."""
    quarter_label = resolve_quarter(year, quarter)
    num, pre, sub = (filter_quarter(df, quarter_label) for df in (num, pre, sub))
    facts = _repartition_for_write(
        build_statement_facts(num, pre, sub, tickers),
        one_quarter=quarter_label is not None,
    )
    warehouse.replace_quarters(
        FACT_EXPORTS, facts, partial(quarters_of, num), clustered=True
    )


def load_exports(
    warehouse: Warehouse, year: int | None = None, quarter: int | None = None
) -> DataFrame:
    """Overwrite the facts for one or all exported quarters from their CSV files and return them.

    Fields are read by position. Invalid records go to ``rejected_export_lines``; the rest load.
    """
    spark = warehouse.spark
    quarter_label = resolve_quarter(year, quarter)
    export_dir = warehouse.path(
        FACT_EXPORTS.part(quarter_label) if quarter_label else FACT_EXPORTS
    )
    quarters = [quarter_label] if quarter_label else warehouse.parts(FACT_EXPORTS)
    if exists(spark, export_dir):
        with staged(
            _parse_lines(read_fact_lines(spark, export_dir, line_breaks=True))
        ) as parsed:
            write = partial(
                warehouse.replace_quarters, covered=lambda: quarters, clustered=True
            )
            run_concurrently(
                spark,
                partial(write, FACTS, parsed.where(_is_loadable())),
                partial(write, REJECTED_EXPORTS, parsed.where(~_is_loadable())),
            )
    return filter_quarter(read_facts(warehouse), quarter_label)


def _is_loadable() -> Column:
    return ~col("rejected") & col("table_name").isin(*FACT_TABLES).eqNullSafe(True)


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines, retaining the raw text only for lines that cannot be loaded."""
    return parse_fact_lines(lines).withColumn(
        "line", when(~_is_loadable(), col("line"))
    )


def publish_staging_views(warehouse: Warehouse) -> DataFrame:
    """Publish a ``stg_<table>`` view over each fact table and return the union of the views."""
    views = {
        name: warehouse.materialize(
            stage_statement(warehouse.read(table)), f"stg_{name}", "view"
        )
        for name, table in FACT_TABLES.items()
    }
    return union_tables(views, source_column="table_name")
