"""DuckDB reference SQL for :mod:`quarterbook.queries.dashboard`."""

from __future__ import annotations

from quarterbook.queries.sql_fragments import (
    FACTS,
    FILINGS,
    NUMBERS,
    day,
    integer,
    number,
    period,
)

EXPLORE_RAW_NUMBERS = f"""
SELECT s.cik, s.name, s.form, {day("s.period")} AS period,
       n.tag, {number("n.value")} AS value, n.uom
FROM raw_sub s JOIN raw_num n USING (adsh)
WHERE {period(day("s.period"))} = '2021Q4' AND contains(lower(s.name), 'holding')
"""

EXPLORE_STATEMENT = f"""
SELECT company_name, cik, filing_date, tag AS metric_name, value, '2021Q4' AS period
FROM {FACTS}
WHERE stmt = 'IS' AND {period("filing_date")} = '2021Q4'
  AND contains(lower(company_name), 'holding')
"""

# Sum integer and fractional parts separately to avoid precision loss when large values cancel.
COMPANY_TOTALS = f"""
SELECT stmt, {period("filing_date")} AS period, company_name,
       count(*) AS fact_count, fsum(trunc(value)) + fsum(value - trunc(value)) AS value
FROM {FACTS} WHERE company_name IS NOT NULL AND filing_date IS NOT NULL GROUP BY 1, 2, 3
"""

TOP_COMPANIES = f"""
SELECT (row_number() OVER (ORDER BY value DESC, company_name))::INT AS position, company_name, value
FROM ({COMPANY_TOTALS}) WHERE stmt = 'BS' AND period = '2021Q4' ORDER BY 1 LIMIT 10
"""

TOP_COMPANIES_PER_PERIOD = f"""
SELECT stmt, period,
       (row_number() OVER (PARTITION BY stmt, period ORDER BY value DESC, company_name))::INT
           AS position,
       company_name, value
FROM ({COMPANY_TOTALS}) QUALIFY position <= 10
"""

COMPANIES_PER_PERIOD = f"""
SELECT stmt, {period("filing_date")} AS period,
       count(DISTINCT cik) AS company_count, count(DISTINCT adsh) AS filing_count
FROM {FACTS} WHERE cik IS NOT NULL AND filing_date IS NOT NULL GROUP BY 1, 2
"""

PRINTED_STATEMENTS = f"""
WITH lines AS (
    SELECT DISTINCT adsh, report, {integer("line")} AS line, upper(stmt) AS stmt, plabel, tag
    FROM raw_pre WHERE upper(stmt) IN ('BS', 'IS', 'CF') AND adsh <> '' AND tag <> ''),
figures AS (
    SELECT adsh, tag, uom, {integer("qtrs")} AS qtrs, data_date, value,
           data_date = period_date AS own,
           bool_or(data_date < period_date) OVER (
               PARTITION BY adsh, tag, uom, {integer("n.qtrs")}) AS has_prior
    FROM {NUMBERS} n JOIN {FILINGS} f USING (adsh)
    WHERE segments IS NULL AND coreg IS NULL AND data_date <= period_date),
of_one_span AS (
    FROM figures QUALIFY qtrs IS NOT DISTINCT FROM first_value(qtrs) OVER (
        PARTITION BY adsh, tag, uom ORDER BY data_date DESC, has_prior DESC, qtrs DESC NULLS LAST)),
chosen AS (
    FROM of_one_span QUALIFY row_number() OVER (
        PARTITION BY adsh, tag, uom, own ORDER BY data_date DESC, value DESC) = 1)
SELECT adsh, report, line, stmt, plabel, tag, uom, qtrs, max(value) FILTER (own) AS value,
       max(data_date) FILTER (NOT own) AS prior_date, max(value) FILTER (NOT own) AS prior_value
FROM lines LEFT JOIN chosen USING (adsh, tag) GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
"""
