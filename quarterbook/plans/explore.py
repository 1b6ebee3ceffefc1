"""Analyst queries: period searches over the raw, document and fact tables, and dashboard totals."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, lit, lower, struct

from quarterbook.expressions import Expression, as_column
from quarterbook.functions import parse_date, parse_number
from quarterbook.operators.joins import Lookup, lookup
from quarterbook.operators.limits import top_k_per_group, top
from quarterbook.operators.skew import SALT_COLUMN, salted
from quarterbook.plans.facts import (
    FILING_KEY,
    LINE_KEY,
    described_filings,
    join_facts,
    prefilter_by_filings,
    placements,
    compute_statement_totals,
)
from quarterbook.plans.filings import get_company_filings, parse_filings, with_tickers
from quarterbook.quarters import get_period_bounds, date_to_period
from quarterbook.schemas import STATEMENT_TABLES

STATEMENT_TITLES = {"Balance Sheet": "BS", "Income Statement": "IS", "Cash Flow": "CF"}

_VALUE_DESC_ORDER = ("value desc", "company_name")


def get_statement_code(title: str) -> str:
    """Return the code for a statement title, such as ``BS`` for ``Balance Sheet``."""
    if title not in STATEMENT_TITLES:
        raise ValueError(
            f"statement must be one of {', '.join(STATEMENT_TITLES)}, not {title!r}"
        )
    return STATEMENT_TITLES[title]


def filter_period(df: DataFrame, date_column: Expression, period: str) -> DataFrame:
    """Filter to a period such as ``2021Q4``, using a date range to allow predicate pushdown."""
    start, end_exclusive = get_period_bounds(period)
    return df.where(
        (as_column(date_column) >= start) & (as_column(date_column) < end_exclusive)
    )


def search_company(
    df: DataFrame, column: str, text: str | None, wildcards: bool = False
) -> DataFrame:
    """Return rows where ``column`` contains ``text``, ignoring case; empty text matches all rows.

    The text is matched literally unless ``wildcards`` enables the SQL wildcards ``%`` and ``_``.
    """
    if not text:
        return df
    if wildcards:
        return df.where(col(column).ilike("%" + text.replace("\\", "\\\\") + "%"))
    return df.where(lower(column).contains(lower(lit(text))))


def _filter_filings(sub: DataFrame, period: str, company: str | None) -> DataFrame:
    return filter_period(
        search_company(sub, "name", company), parse_date("period"), period
    )


def search_raw_numbers(
    sub: DataFrame, num: DataFrame, period: str, company: str | None = None
) -> DataFrame:
    """Return all numbers from the filings for a period, regardless of delivery quarter."""
    filings = _filter_filings(sub, period, company).select(
        "adsh", "cik", "name", "form", parse_date("period").alias("period")
    )
    return (
        Lookup.of(filings)
        .inner_join(num, ["adsh"])
        .select(
            "cik",
            "name",
            "form",
            "period",
            "tag",
            parse_number("value").alias("value"),
            "uom",
        )
    )


def search_document_numbers(
    table: DataFrame, period: str, company: str | None = None
) -> DataFrame:
    """Return the document table rows filed in the given period."""
    filtered = search_company(table, "company_name", company)
    return filter_period(filtered, "filing_date", period).select(
        "company_name",
        "cik",
        "filing_date",
        struct("adsh", "tag", "value", "unit").alias("financial_data"),
        lit(period).alias("period"),
    )


def search_stored_numbers(
    table: DataFrame, period: str | None, company: str | None = None
) -> DataFrame:
    """Return document or fact table rows that have a filing date, optionally for one period."""
    filtered = search_company(table, "company_name", company).where(
        "filing_date IS NOT NULL"
    )
    return (
        filtered if period is None else filter_period(filtered, "filing_date", period)
    ).select(
        date_to_period("filing_date").alias("period"),
        "company_name",
        "cik",
        "filing_date",
        col("tag").alias("metric_name"),
        "value",
        "unit",
    )


def search_statement_lines(
    num: DataFrame,
    pre: DataFrame,
    sub: DataFrame,
    tickers: DataFrame | None,
    statement: str,
    period: str,
    company: str | None = None,
) -> DataFrame:
    """Return the facts for the given statement title and period."""
    lines = placements(pre, [get_statement_code(statement)])
    filings = described_filings(_filter_filings(sub, period, company), tickers)
    join_inputs = num.select(*LINE_KEY, "value", "uom"), lines.select(*LINE_KEY, "stmt")
    numbers, lines = salted(*prefilter_by_filings(filings, *join_inputs), LINE_KEY)
    return join_facts(
        numbers, lines, filings, [*LINE_KEY, SALT_COLUMN], keep_unfiled=False
    ).select(
        "company_name",
        "cik",
        "filing_date",
        col("tag").alias("metric_name"),
        "value",
        lit(period).alias("period"),
    )


def count_companies(results: DataFrame) -> DataFrame:
    """Return the ``row_count`` and exact distinct ``company_count`` of search results."""
    company_count = count_distinct("cik").alias("company_count")
    return results.agg(count("*").alias("row_count"), company_count)


def compute_company_totals(
    num: DataFrame,
    pre: DataFrame,
    sub: DataFrame,
    tickers: DataFrame,
    statements: Collection[str] = STATEMENT_TABLES,
    period: str | None = None,
) -> DataFrame:
    """Count and sum the facts by statement, period and company name.

    The fact rows are never materialized: each filing's totals are weighted by the number of times
    the filing occurs and the number of tickers its company has.
    """
    filings = Lookup.of(_compute_filing_weights(sub, tickers, period))
    if period is not None:
        num, pre = prefilter_by_filings(filings, num, pre)
    totals = compute_statement_totals(num, pre, filings.rows, statements)
    return totals.groupBy("stmt", "period", "company_name").agg(
        expr("sum(fact_count * weight) AS fact_count"),
        expr("sum(value * weight) AS value"),
    )


def _compute_filing_weights(
    sub: DataFrame, tickers: DataFrame, period: str | None
) -> DataFrame:
    filings = parse_filings(sub, "quarter", "cik", "name", "period_date")
    filings = filings.where("name != '' AND period_date IS NOT NULL")
    if period is not None:
        filings = filter_period(filings, "period_date", period)
    dimensions = [
        col("name").alias("company_name"),
        date_to_period("period_date").alias("period"),
    ]
    by_filing = with_tickers(filings, tickers).groupBy(*FILING_KEY, *dimensions)
    return by_filing.agg(count("*").alias("weight"))


def get_top_companies(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` totals for one statement and period, breaking ties by name ascending."""
    return top(totals.select("company_name", "value"), _VALUE_DESC_ORDER, k)


def get_top_companies_per_period(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` totals per statement and period, ranked as in :func:`get_top_companies`."""
    ranked = top_k_per_group(totals, ["stmt", "period"], _VALUE_DESC_ORDER, k)
    return ranked.select("stmt", "period", "position", "company_name", "value")


def count_companies_per_period(
    num: DataFrame, pre: DataFrame, sub: DataFrame
) -> DataFrame:
    """Count the companies and filings that report a number, by statement and period."""
    filings = get_company_filings(sub, "quarter", "period_date").where(
        "period_date IS NOT NULL"
    )
    totals = compute_statement_totals(num, pre, lookup(filings))
    return totals.groupBy("stmt", date_to_period("period_date").alias("period")).agg(
        count_distinct("cik").alias("company_count"), count("*").alias("filing_count")
    )
