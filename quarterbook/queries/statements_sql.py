"""DuckDB SQL equivalents of the queries in :mod:`quarterbook.queries.statements`."""

from __future__ import annotations

from quarterbook.queries.sql_fragments import (
    CURRENT_FIGURES,
    FACT_TABLE_NAME_EXPR,
    FACTS,
    integer,
    money,
)


def _amount_aggregates_sql(**tags: str) -> str:
    return ", ".join(
        f"max({money('written')}) FILTER (tag = '{tag}') AS {name}"
        for name, tag in tags.items()
    )


def _mart_sql(
    stmt: str, key: str, name: str, where: str, tiebreaker: str, **tags: str
) -> str:
    return f"""
    WITH chosen AS (
        SELECT * FROM {CURRENT_FIGURES} f
        WHERE cik IS NOT NULL AND tag IN {tuple(tags.values())} AND {where}
          AND EXISTS (SELECT 1 FROM raw_pre p
                      WHERE p.adsh = f.adsh AND p.tag = f.tag AND upper(p.stmt) = '{stmt}')
        QUALIFY row_number() OVER (
            PARTITION BY cik, {key}, tag
            ORDER BY filed_date DESC NULLS LAST, adsh DESC, {tiebreaker}) = 1)
    SELECT cik, {key} AS {name}, {_amount_aggregates_sql(**tags)} FROM chosen GROUP BY 1, 2
    """


_BALANCE_SHEET_TAGS = {
    "total_assets": "Assets",
    "total_liabilities": "Liabilities",
    "equity": "StockholdersEquity",
}

BUILD_FACT_TABLES = f"SELECT * EXCLUDE (company_name, adsh) FROM {FACTS}"

BALANCE_SHEET_MART = _mart_sql(
    "BS", "period_date", "filing_date", "true", "value DESC", **_BALANCE_SHEET_TAGS
)

INCOME_STATEMENT_MART = _mart_sql(
    "IS",
    "fiscal_year",
    "fiscal_year",
    "qtrs = '4'",
    "value DESC",
    revenue="Revenues",
    operating_expenses="OperatingExpenses",
    net_income="NetIncomeLoss",
)

CASH_FLOW_MART = _mart_sql(
    "CF",
    "period_date",
    "period_end",
    "true",
    f"{integer('qtrs')} DESC NULLS LAST, value DESC",
    operating_cash="OperatingCash",
    investing_cash="InvestingCash",
    financing_cash="FinancingCash",
)

UPSERT_BALANCE_SHEET_MART = f"""
WITH greatest_values AS (
    SELECT * FROM {CURRENT_FIGURES}
    WHERE cik IS NOT NULL AND number_quarter = quarter AND tag IN {tuple(_BALANCE_SHEET_TAGS.values())}
    QUALIFY row_number() OVER (PARTITION BY adsh, tag ORDER BY value DESC) = 1),
candidates AS (
    SELECT cik, period_date AS filing_date, filed_date, adsh, {_amount_aggregates_sql(**_BALANCE_SHEET_TAGS)}
    FROM greatest_values GROUP BY 1, 2, 3, 4)
SELECT * EXCLUDE (filed_date) FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY cik, filing_date ORDER BY filed_date DESC NULLS LAST, adsh DESC) = 1
"""

EXPORT_AND_RELOAD_FACTS = f"""
SELECT quarter, {FACT_TABLE_NAME_EXPR} AS table_name,
       ticker, cik, filing_date, fiscal_year, fiscal_period, tag, value, unit
FROM {FACTS}
"""
