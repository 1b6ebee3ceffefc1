"""Analyst search queries and dashboard aggregations.

Searches filter by a period such as ``2021Q4`` and a literal, case-insensitive substring of the
company name; an empty string matches all companies. Results are also written as CSV to
``export_to``, which defaults to a new directory under the shared directory.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quarterbook.jobs.document_load import load_json_files
from quarterbook.jobs.fact_load import build_from_raw
from quarterbook.jobs.search import search_warehouse
from quarterbook.plans import explore, printed
from quarterbook.session import run_concurrently, checkpoint, make_scratch_path
from quarterbook.sources.delimited import export_csv
from quarterbook.sources.inputs import read_table, read_tables
from quarterbook.sources.warehouse import Warehouse

_FACT_INPUTS = ("raw_num", "raw_pre", "raw_sub", "tickers")


def _export_if_requested(df: DataFrame, output_dir: str | None) -> DataFrame:
    """Checkpoint ``df`` to avoid recomputation, export it as CSV and return it."""
    df = checkpoint(df)
    export_csv(df, output_dir or make_scratch_path(df.sparkSession, "export"))
    return df


def explore_raw_numbers(
    spark: SparkSession,
    data_dir: str,
    period: str = "2021Q4",
    company: str | None = "holding",
    export_to: str | None = None,
) -> DataFrame:
    """Search the raw numbers by period and company name.

    The period is based on the filing's balance sheet date. Unparseable values are kept as null.
    """
    sub, num = read_tables(spark, data_dir, "raw_sub", "raw_num")
    return _export_if_requested(
        explore.search_raw_numbers(sub, num, period, company), export_to
    )


def explore_documents(
    spark: SparkSession,
    data_dir: str,
    period: str = "2021Q4",
    company: str | None = "holding",
    export_to: str | None = None,
) -> DataFrame:
    """Search document elements by period and company name.

    The JSON files are loaded into the document table, which is then searched. The period is based
    on the filing date. ``financial_data`` is exported as a JSON string.
    """
    json_files = read_table(spark, data_dir, "company_json_files")
    documents = load_json_files(json_files, Warehouse.scratch(spark, "documents"))
    return _export_if_requested(
        explore.search_document_numbers(documents, period, company), export_to
    )


def search_stored_tables(
    spark: SparkSession,
    data_dir: str,
    period: str | None = None,
    company: str | None = "holding",
    source: str | None = None,
    export_to: str | None = None,
) -> DataFrame:
    """Load the document and fact tables, then search them by company name across all periods.

    ``source`` and ``period`` are optional filters. The period is based on the filing date for
    documents and on the balance sheet date for facts.
    """
    warehouse = Warehouse.scratch(spark, "search")
    run_concurrently(
        spark,
        partial(
            load_json_files,
            read_table(spark, data_dir, "company_json_files"),
            warehouse,
        ),
        partial(
            build_from_raw, *read_tables(spark, data_dir, *_FACT_INPUTS), warehouse
        ),
    )
    return _export_if_requested(
        search_warehouse(warehouse, company, period, source), export_to
    )


def explore_statement(
    spark: SparkSession,
    data_dir: str,
    statement: str = "Income Statement",
    period: str = "2021Q4",
    company: str | None = "holding",
    export_to: str | None = None,
) -> DataFrame:
    """Search one statement's lines by period and company name.

    ``statement`` is ``Balance Sheet``, ``Income Statement`` or ``Cash Flow``. The lines are fact
    rows, so they fan out per placement and ticker.
    """
    inputs = read_tables(spark, data_dir, *_FACT_INPUTS)
    return _export_if_requested(
        explore.search_statement_lines(*inputs, statement, period, company), export_to
    )


def printed_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the line items of each filing's three statements, with current and prior values.

    Sorting a filing's rows by ``report`` and ``line`` reproduces its printed statements.
    """
    num, pre, sub = read_tables(spark, data_dir, "raw_num", "raw_pre", "raw_sub")
    return printed.build_printed_statements(num, pre, sub)


def top_companies(
    spark: SparkSession,
    data_dir: str,
    statement: str = "Balance Sheet",
    period: str = "2021Q4",
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` company names by total value for one statement and period.

    This feeds the dashboard chart. Totals include all tags, units and duplicates, so they rank
    companies but are not accounting figures. Ties are broken by name in ascending order.
    """
    inputs = read_tables(spark, data_dir, *_FACT_INPUTS)
    totals = explore.compute_company_totals(
        *inputs, [explore.get_statement_code(statement)], period
    )
    return explore.get_top_companies(totals, k)


def top_companies_per_period(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the dashboard's top ``k`` companies for every statement and period."""
    return explore.get_top_companies_per_period(company_totals(spark, data_dir), k)


def company_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum values by company name, statement and period.

    These are the totals that :func:`top_companies` ranks, along with their fact counts.
    """
    return explore.compute_company_totals(*read_tables(spark, data_dir, *_FACT_INPUTS))


def companies_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of the companies and filings per statement and period.

    A filing counts towards a statement if it has at least one parseable number on it.
    """
    num, pre, sub = read_tables(spark, data_dir, "raw_num", "raw_pre", "raw_sub")
    return explore.count_companies_per_period(num, pre, sub)
