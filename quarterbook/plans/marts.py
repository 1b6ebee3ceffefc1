"""Wide statement marts: one row per company and date, with amendments applied.

Each monetary column maps to one tag and takes its value from the latest filing that reports it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, upper

from quarterbook.functions import parse_amount, parse_integer
from quarterbook.plans.figures import (
    join_at_period_end,
    max_by_for_tag,
    filter_dollar_figures,
)
from quarterbook.plans.filings import get_company_filings

MONEY_TYPE = "decimal(18,2)"

BALANCE_SHEET_TAGS = {
    "total_assets": "Assets",
    "total_liabilities": "Liabilities",
    "equity": "StockholdersEquity",
}
INCOME_STATEMENT_TAGS = {
    "revenue": "Revenues",
    "operating_expenses": "OperatingExpenses",
    "net_income": "NetIncomeLoss",
}
CASH_FLOW_TAGS = {
    "operating_cash": "OperatingCash",
    "investing_cash": "InvestingCash",
    "financing_cash": "FinancingCash",
}

_FILING_ORDER = ("filed_date", "adsh")


def balance_sheet(
    num: DataFrame,
    pre: DataFrame,
    sub: DataFrame,
    tags: Mapping[str, str] = BALANCE_SHEET_TAGS,
) -> DataFrame:
    """Return balances for each company and balance sheet date."""
    figures = _get_statement_figures(num, pre, sub, "BS", tags)
    grouped = figures.groupBy("cik", col("period_date").alias("filing_date"))
    return grouped.agg(*_build_amount_aggregates(tags, *_FILING_ORDER))


def income_statement(
    num: DataFrame,
    pre: DataFrame,
    sub: DataFrame,
    tags: Mapping[str, str] = INCOME_STATEMENT_TAGS,
) -> DataFrame:
    """Return full-year results for each company and fiscal year."""
    figures = _get_statement_figures(
        num.where("qtrs = '4'"), pre, sub, "IS", tags, "fiscal_year"
    )
    return figures.groupBy("cik", "fiscal_year").agg(
        *_build_amount_aggregates(tags, *_FILING_ORDER)
    )


def cash_flow(
    num: DataFrame,
    pre: DataFrame,
    sub: DataFrame,
    tags: Mapping[str, str] = CASH_FLOW_TAGS,
) -> DataFrame:
    """Return cash flows for each company and period end, using the longest reported span."""
    figures = _get_statement_figures(num, pre, sub, "CF", tags).withColumn(
        "span", parse_integer("qtrs")
    )
    grouped = figures.groupBy("cik", col("period_date").alias("period_end"))
    return grouped.agg(*_build_amount_aggregates(tags, *_FILING_ORDER, "span"))


def build_filing_balance_sheets(
    num: DataFrame, sub: DataFrame, tags: Mapping[str, str] = BALANCE_SHEET_TAGS
) -> DataFrame:
    """Build one balance sheet per filing, using only values from the same delivery."""
    filings = get_company_filings(sub, "quarter", "period_date", "filed_date")
    figures = join_at_period_end(
        _parse_dollar_amounts(num, tags), filings, ["quarter", "adsh"]
    )
    grouped = figures.groupBy(
        "cik", col("period_date").alias("filing_date"), *_FILING_ORDER
    )
    return grouped.agg(*_build_amount_aggregates(tags))


def _parse_dollar_amounts(num: DataFrame, tags: Mapping[str, str]) -> DataFrame:
    return filter_dollar_figures(
        num.withColumn("amount", parse_amount("value")), tags.values()
    )


def _get_statement_figures(
    num: DataFrame,
    pre: DataFrame,
    sub: DataFrame,
    statement: str,
    tags: Mapping[str, str],
    *attributes: str,
) -> DataFrame:
    """Return each filing's current-period amounts for the tags it places on ``statement``."""
    lines = pre.where(col("tag").isin(*tags.values()) & (upper("stmt") == statement))
    # Collect tags per filing so the numbers need only one join. The mart's tags bound the set size.
    placed_tags = lines.groupBy("adsh").agg(collect_set("tag").alias("placed_tags"))
    filings = get_company_filings(sub, "period_date", "filed_date", *attributes).join(
        placed_tags, "adsh"
    )
    return join_at_period_end(_parse_dollar_amounts(num, tags), filings).where(
        "array_contains(placed_tags, tag)"
    )


def _build_amount_aggregates(tags: Mapping[str, str], *order_by: str) -> list[Column]:
    """Build one aggregate per tag that takes the amount from the maximum row by ``order_by``.

    Ties are broken by highest amount. Amounts that overflow ``MONEY_TYPE`` become null.
    """
    return [
        max_by_for_tag(tag, *order_by, "value", "amount")
        .try_cast(MONEY_TYPE)
        .alias(column)
        for column, tag in tags.items()
    ]
