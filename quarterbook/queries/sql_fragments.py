"""DuckDB SQL expressions and subqueries shared by the ``*_sql`` modules."""

from __future__ import annotations


def number(expr: str) -> str:
    """Return SQL that parses ``expr`` as a finite double, or null if invalid."""
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    value = f"TRY_CAST(trim({expr}, ' ') AS DOUBLE)"
    return (
        f"(CASE WHEN regexp_full_match(trim({expr}, ' '), '{pattern}') AND isfinite({value})"
        f" THEN {value} END)"
    )


def integer(expr: str) -> str:
    """Return SQL that parses ``expr`` as an INT, or null if invalid, fractional or out of range."""
    value = number(expr)
    return f"(CASE WHEN {value} = floor({value}) THEN TRY_CAST({value} AS INTEGER) END)"


def money(expr: str) -> str:
    """Return SQL that casts ``expr`` to a decimal rounded to cents, or null on overflow."""
    return f"TRY_CAST(trim({expr}, ' ') AS DECIMAL(18, 2))"


def day(expr: str) -> str:
    """Return SQL that parses ``expr`` as a date, or null if invalid."""
    trimmed = f"trim({expr}, ' ')"
    return f"""CAST(try_strptime(CASE
        WHEN starts_with({trimmed}, '0000') THEN NULL
        WHEN regexp_full_match({trimmed}, '[0-9]{{4}}') THEN {trimmed} || '0101'
        WHEN regexp_full_match({trimmed}, '[0-9]{{8}}|[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN replace({trimmed}, '-', '')
        END, '%Y%m%d') AS DATE)"""


def company(cik: str) -> str:
    """Return SQL that normalizes ``cik`` to a company ID without leading zeros."""
    return f"nullif(regexp_replace(trim({cik}, ' '), '^0+([0-9]+)$', '\\1'), '')"


def period(date: str) -> str:
    """Return SQL that formats a date as its calendar quarter, e.g. ``2021Q4``."""
    return f"(lpad(year({date})::VARCHAR, 4, '0') || 'Q' || quarter({date}))"


def blanks_as_null(*columns: str) -> str:
    """Return a select list that replaces empty strings with null."""
    return ", ".join(f"nullif({name}, '') AS {name}" for name in columns)


# One row per filing, with typed columns.
FILINGS = f"""(
    SELECT DISTINCT adsh, {company("cik")} AS cik, name, form, sic, quarter,
           {day("period")} AS period_date, {day("filed")} AS filed_date,
           {integer("fy")} AS fiscal_year
    FROM raw_sub)"""

# Rows of raw_num that have a parseable value, with typed columns.
NUMBERS = f"""(
    SELECT * REPLACE ({number("value")} AS value), value AS written, {day("ddate")} AS data_date
    FROM raw_num WHERE {number("value")} IS NOT NULL)"""

# Consolidated USD figures joined to their filing.
DOLLAR_FIGURES = f"""(
    SELECT n.tag, n.qtrs, n.value, n.written, n.data_date, n.quarter AS number_quarter, f.*
    FROM {NUMBERS} n JOIN {FILINGS} f USING (adsh)
    WHERE n.tag IS NOT NULL AND n.uom = 'USD' AND n.segments IS NULL AND n.coreg IS NULL)"""

# DOLLAR_FIGURES filtered to each filing's reporting period.
CURRENT_FIGURES = f"(SELECT * FROM {DOLLAR_FIGURES} WHERE data_date = period_date)"

# One row per matching combination of number, statement line, filing and ticker.
FACTS = f"""(
    SELECT n.quarter, upper(p.stmt) AS stmt, nullif(t.ticker, '') AS ticker,
           {company("s.cik")} AS cik, {day("s.period")} AS filing_date,
           {integer("s.fy")} AS fiscal_year, nullif(s.fp, '') AS fiscal_period,
           n.tag, n.value, nullif(n.uom, '') AS unit, nullif(s.name, '') AS company_name, n.adsh
    FROM {NUMBERS} n
    JOIN raw_pre p ON p.quarter = n.quarter AND p.adsh = n.adsh AND p.tag = n.tag
    LEFT JOIN raw_sub s ON s.quarter = n.quarter AND s.adsh = n.adsh
    LEFT JOIN tickers t ON {company("t.cik")} = {company("s.cik")}
    WHERE upper(p.stmt) IN ('BS', 'IS', 'CF')
      AND n.quarter <> '' AND n.adsh <> '' AND n.tag <> '')"""

# Maps the statement code ``stmt`` to its fact table name.
FACT_TABLE_NAME_EXPR = """(CASE stmt
    WHEN 'BS' THEN 'balance_sheet' WHEN 'IS' THEN 'income_statement' ELSE 'cash_flow' END)"""
