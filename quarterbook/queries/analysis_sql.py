"""DuckDB reference SQL for :mod:`quarterbook.queries.analysis`."""

from __future__ import annotations

import string

from quarterbook.queries.sql_fragments import (
    CURRENT_FIGURES,
    DOLLAR_FIGURES,
    FILINGS,
    NUMBERS,
    company,
    integer,
)


def _normalize_name(expr: str) -> str:
    translate_args = f"'{string.ascii_lowercase}', '{string.ascii_uppercase}'"
    return f"nullif(translate(trim({expr}, ' '), {translate_args}), '')"


_LATEST_FIRST = "filed_date DESC NULLS LAST, adsh DESC, value DESC"

FILING_RATIOS = f"""
WITH chosen AS (
    SELECT * FROM {CURRENT_FIGURES}
    QUALIFY row_number() OVER (
        PARTITION BY adsh, tag ORDER BY {integer("qtrs")} DESC NULLS LAST, value DESC) = 1),
wide AS (
    SELECT adsh, max(value) FILTER (tag = 'Assets') AS assets,
           max(value) FILTER (tag = 'Liabilities') AS liabilities,
           max(value) FILTER (tag = 'StockholdersEquity') AS equity,
           max(value) FILTER (tag = 'Revenues') AS revenues,
           max(value) FILTER (tag = 'OperatingExpenses') AS expenses,
           max(value) FILTER (tag = 'NetIncomeLoss') AS income
    FROM raw_sub LEFT JOIN chosen USING (adsh) GROUP BY adsh)
SELECT adsh, coalesce(liabilities, 0) + coalesce(equity, 0) AS funding,
       coalesce(revenues, 0) - coalesce(expenses, 0) AS operating_income,
       liabilities / nullif(assets, 0) AS debt_ratio, income / nullif(revenues, 0) AS net_margin
FROM wide
"""

LATEST_REPORTED_VALUES = f"""
SELECT cik, tag, data_date, qtrs, uom, segments, coreg, adsh, filed_date, value
FROM {NUMBERS} n JOIN {FILINGS} f USING (adsh)
WHERE cik IS NOT NULL AND tag IS NOT NULL AND data_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cik, tag, data_date, qtrs, uom, segments, coreg ORDER BY {_LATEST_FIRST}) = 1
"""

RESTATED_VALUES = f"""
SELECT cik, tag, data_date, qtrs, uom,
       first(adsh ORDER BY filed_date, adsh) AS first_adsh,
       first(value ORDER BY filed_date, adsh, value DESC) AS original_value,
       first(adsh ORDER BY {_LATEST_FIRST}) AS last_adsh,
       first(value ORDER BY {_LATEST_FIRST}) AS restated_value,
       count(DISTINCT adsh) AS filing_count
FROM {NUMBERS} n JOIN {FILINGS} f USING (adsh)
WHERE cik IS NOT NULL AND tag IS NOT NULL AND data_date IS NOT NULL AND filed_date IS NOT NULL
  AND segments IS NULL AND coreg IS NULL
GROUP BY 1, 2, 3, 4, 5 HAVING original_value <> restated_value
"""

ANNUAL_GROWTH = f"""
WITH yearly AS (
    SELECT cik, tag, year(data_date)::INT AS data_year, value FROM {DOLLAR_FIGURES}
    WHERE qtrs = '4' AND cik IS NOT NULL AND data_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cik, tag, year(data_date) ORDER BY data_date DESC, {_LATEST_FIRST}) = 1)
SELECT y.*, p.value AS prior_value, (y.value - p.value) / nullif(abs(p.value), 0) AS growth
FROM yearly y
LEFT JOIN yearly p ON p.cik = y.cik AND p.tag = y.tag AND p.data_year = y.data_year - 1
"""

QUARTERLY_FLOWS = f"""
WITH latest AS (
    SELECT cik, tag, last_day(data_date) AS quarter_end, TRY_CAST(qtrs AS INT) AS span, value
    FROM {DOLLAR_FIGURES}
    WHERE qtrs IN ('1', '2', '3', '4') AND cik IS NOT NULL AND data_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cik, tag, quarter_end, qtrs ORDER BY {_LATEST_FIRST}) = 1)
SELECT n.cik, n.tag, n.quarter_end, n.value - coalesce(e.value, 0) AS value, n.span > 1 AS derived
FROM latest n
LEFT JOIN latest e ON e.cik = n.cik AND e.tag = n.tag AND e.span = n.span - 1
                  AND e.quarter_end = last_day(n.quarter_end - INTERVAL 3 MONTH)
WHERE n.span = 1 OR e.value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY n.cik, n.tag, n.quarter_end ORDER BY n.span) = 1
"""

TRAILING_TWELVE_MONTHS = f"""
WITH flows AS ({QUARTERLY_FLOWS})
SELECT n.cik, n.tag, n.quarter_end, sum(e.value ORDER BY e.quarter_end) AS value,
       count(*) FILTER (e.derived) AS derived_quarters
FROM flows n JOIN flows e ON e.cik = n.cik AND e.tag = n.tag
WHERE date_diff('month', e.quarter_end, n.quarter_end) IN (0, 3, 6, 9)
GROUP BY 1, 2, 3 HAVING count(*) = 4
"""

AMENDMENT_CHANGES = f"""
WITH pairs AS (
    SELECT adsh, cik, lag(adsh) OVER versions AS amends,
           count(*) FILTER (NOT ends_with(form, '/A')) OVER versions AS candidate_count
    FROM {FILINGS}
    WHERE cik IS NOT NULL AND period_date IS NOT NULL AND filed_date IS NOT NULL
    WINDOW versions AS (
        PARTITION BY cik, regexp_replace(form, '/A$', ''), period_date
        ORDER BY filed_date, ends_with(form, '/A'), adsh)
    QUALIFY ends_with(form, '/A') AND amends IS NOT NULL),
figures AS (
    SELECT adsh, (tag, data_date, qtrs, uom)::VARCHAR AS figure, max(value) AS value
    FROM {NUMBERS}
    WHERE tag IS NOT NULL AND data_date IS NOT NULL AND segments IS NULL AND coreg IS NULL
    GROUP BY 1, 2),
compared AS (
    FROM (SELECT adsh, figure, value AS now FROM pairs JOIN figures USING (adsh))
    FULL JOIN (SELECT p.adsh, figure, value AS was FROM pairs p JOIN figures f ON f.adsh = p.amends)
    USING (adsh, figure))
SELECT adsh, cik, amends, candidate_count, candidate_count > 1 AS is_ambiguous,
       count(now) FILTER (was IS NULL) AS added,
       count(was) FILTER (now IS NULL) AS removed, count(*) FILTER (was <> now) AS changed,
       count(*) FILTER (was = now) AS unchanged
FROM pairs LEFT JOIN compared USING (adsh) GROUP BY 1, 2, 3, 4
"""

POINT_IN_TIME_ASSETS = f"""
SELECT cik, m.moment::DATE AS as_of, period_date, filed_date, adsh, value AS assets
FROM {CURRENT_FIGURES} f
JOIN range(DATE '2020-01-01', DATE '2023-01-01', INTERVAL 1 MONTH) m(moment)
  ON f.filed_date < m.moment
WHERE tag = 'Assets' AND cik IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cik, m.moment ORDER BY period_date DESC, {_LATEST_FIRST}) = 1
"""

PEER_RANKS = f"""
WITH entries AS (
    SELECT cik, tag, strftime(period_date, '%Y') || 'Q' || quarter(period_date) AS period,
           left(sic, 1) AS division, value
    FROM {CURRENT_FIGURES}
    WHERE qtrs = '0' AND cik IS NOT NULL AND regexp_matches(sic, '^[0-9]')
    QUALIFY row_number() OVER (PARTITION BY cik, tag, period ORDER BY {_LATEST_FIRST}) = 1)
SELECT *, rank() OVER (PARTITION BY tag, period, division ORDER BY value DESC) AS peer_rank,
       count(*) OVER (PARTITION BY tag, period, division) AS peer_count
FROM entries
"""

VALUE_HISTOGRAM = f"""
SELECT tag, (CASE WHEN value < 0 THEN 0 WHEN value >= 1e8 THEN 21
                  ELSE floor(value / 5e6) + 1 END)::INT AS bucket,
       count(*) AS row_count, min(value) AS min_value, max(value) AS max_value
FROM {NUMBERS} WHERE tag IS NOT NULL AND uom = 'USD' GROUP BY 1, 2
"""

VALUE_OUTLIERS = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY tag, uom ORDER BY abs(value)) AS place,
           count(*) OVER (PARTITION BY tag, uom) AS group_size
    FROM {NUMBERS} WHERE value <> 0)
SELECT v.adsh, v.tag, v.ddate, v.uom, v.value, abs(q.value) AS p90, v.group_size
FROM placed v JOIN placed q ON q.tag = v.tag AND q.uom = v.uom
WHERE q.place = (9 * q.group_size + 9) // 10 AND abs(v.value) > 100 * abs(q.value)
"""

COMPANY_NAME_HISTORY = f"""
WITH changes AS (
    SELECT *, company_name IS DISTINCT FROM
              lag(company_name) OVER (PARTITION BY cik ORDER BY filed_date, adsh) AS renamed
    FROM (SELECT cik, filed_date, adsh, {_normalize_name("name")} AS company_name FROM {FILINGS})
    WHERE cik IS NOT NULL AND filed_date IS NOT NULL AND company_name IS NOT NULL),
runs AS (
    SELECT *, (sum(renamed::INT) OVER (PARTITION BY cik ORDER BY filed_date, adsh))::INT AS run_no
    FROM changes)
SELECT cik, run_no, company_name, min(filed_date) AS valid_from,
       lead(min(filed_date)) OVER (PARTITION BY cik ORDER BY run_no) AS valid_to,
       count(*) AS filing_count
FROM runs GROUP BY 1, 2, 3
"""

COMPANY_IDENTITY_GROUPS = f"""
WITH RECURSIVE marks AS (
    SELECT DISTINCT {company("cik")} AS id,
           unnest(['n' || {_normalize_name("name")}, 'n' || {_normalize_name("former")},
                   CASE WHEN trim(trim(ein, ' '), '0') <> ''
                        THEN 'e' || trim(ein, ' ') END]) AS mark
    FROM raw_sub WHERE {company("cik")} IS NOT NULL),
links AS (SELECT DISTINCT a.id AS one, b.id AS other FROM marks a JOIN marks b USING (mark)),
reached(id, other) AS (
    SELECT id, id FROM marks
    UNION SELECT r.id, l.other FROM reached r JOIN links l ON l.one = r.other)
SELECT id AS cik, min(other) AS group_cik, count(*) AS group_size FROM reached GROUP BY id
"""
