"""Long-format fact tables and wide-format statement marts.

Fact tables hold all reported values, including duplicates. A mart holds one canonical amount per
company, date and line item: the consolidated USD figure from the latest filing for its reporting
period, rounded to cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterbook.jobs import fact_load, marts
from quarterbook.sources.fact_csv import FACT_COLUMNS, ORIGIN_COLUMNS
from quarterbook.sources.inputs import read_table, read_tables
from quarterbook.sources.warehouse import Warehouse

_RAW_TABLE_NAMES = ("raw_num", "raw_pre", "raw_sub")


def build_fact_tables(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    quarter: int | None = None,
) -> DataFrame:
    """Build and write the three fact tables from the raw tables, for one or all quarters.

    Each parseable number produces one fact per company ticker and per line that presents its tag
    on the balance sheet, income statement or cash flow statement.
    """
    inputs = read_tables(spark, data_dir, *_RAW_TABLE_NAMES, "tickers")
    facts = fact_load.build_from_raw(
        *inputs, Warehouse.scratch(spark, "facts"), year, quarter
    )
    return facts.select("quarter", "stmt", *FACT_COLUMNS)


def archives_to_fact_tables(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    quarter: int | None = None,
) -> DataFrame:
    """Run the fact load end to end, from ZIP archives through CSV files to typed fact tables.

    Rows are joined only within the same archive, and all four of its members must be readable.
    """
    archives, tickers = read_tables(spark, data_dir, "archives", "tickers")
    warehouse = Warehouse.scratch(spark, "facts")
    facts = fact_load.build_from_archives(archives, tickers, warehouse, year, quarter)
    return facts.select("archive_id", "stmt", *FACT_COLUMNS)


def export_and_reload_facts(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    quarter: int | None = None,
) -> DataFrame:
    """Export facts to eight-column CSV files and load the typed tables from those files alone.

    Returns one loaded row per fact. Numeric and string values round-trip without loss.
    """
    inputs = read_tables(spark, data_dir, *_RAW_TABLE_NAMES, "tickers")
    warehouse = Warehouse.scratch(spark, "facts")
    fact_load.export_facts(*inputs, warehouse, year, quarter)
    loaded_df = fact_load.load_exports(warehouse, year, quarter)
    return loaded_df.select("quarter", "table_name", *FACT_COLUMNS)


def load_fact_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load statement CSV lines into the typed fact tables, quarantining malformed lines.

    Returns all non-header lines. Lines with invalid quoting, the wrong field count or an
    unparseable date, year or value are marked ``rejected`` and retain their raw text for repair.
    """
    lines = read_table(spark, data_dir, "fact_csv_lines")
    return fact_load.load_csv_lines(lines, Warehouse.scratch(spark, "facts"))


def stage_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create staging views over the loaded fact tables, flagging strings over the length limit.

    Publishes ``stg_balance_sheet``, ``stg_income_statement`` and ``stg_cash_flow``. Spark does
    not enforce column widths, so ``too_long`` flags rows that a stricter consumer would truncate.
    """
    warehouse = Warehouse.scratch(spark, "facts")
    fact_load.load_csv_lines(read_table(spark, data_dir, "fact_csv_lines"), warehouse)
    staged_df = fact_load.publish_staging_views(warehouse)
    return staged_df.select(
        "line_id", *staged_df.drop("line_id", "quarter", *ORIGIN_COLUMNS).columns
    )


def _build_mart_from_raw(
    mart: marts.Mart, spark: SparkSession, data_dir: str
) -> DataFrame:
    raw_tables = read_tables(spark, data_dir, *_RAW_TABLE_NAMES)
    return marts.build_mart(mart, *raw_tables, Warehouse.scratch(spark, "marts"))


def balance_sheet_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets, liabilities and equity per company and balance sheet date.

    The latest filing is resolved per column, so amending one line item preserves the others.
    """
    return _build_mart_from_raw(marts.BALANCE_SHEET, spark, data_dir)


def income_statement_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, operating expenses and net income per company and fiscal year.

    Only figures spanning four quarters are included. A company's filings with a null fiscal year
    are grouped into one row.
    """
    return _build_mart_from_raw(marts.INCOME_STATEMENT, spark, data_dir)


def cash_flow_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return operating, investing and financing cash flows per company and period end.

    If a filing reports both quarterly and year-to-date figures, the longer duration is used.
    """
    return _build_mart_from_raw(marts.CASH_FLOW, spark, data_dir)


def upsert_balance_sheet_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each delivered quarter into the balance sheet mart in turn and return the result.

    Each merge reads only its source quarter and the target table. A newer filing replaces the
    entire row for its company and date; a late-arriving older filing does not overwrite it.
    """
    num, sub = read_tables(spark, data_dir, "raw_num", "raw_sub")
    merged_df = marts.merge_new_quarters(num, sub, Warehouse.scratch(spark, "marts"))
    return merged_df.drop("filed_date")
