"""DuckDB SQL equivalents of the queries in :mod:`quarterbook.queries.toolkit`."""

from __future__ import annotations

from quarterbook.functions.text import NULL_MARKER
from quarterbook.queries.sql_fragments import FILINGS, company, day, integer, number
from quarterbook.schemas import NUMBER_KEY

BLANK_TO_NULL_PROJECTION = r"""
SELECT nullif(COLUMNS('.*'), '') AS "sub_\0"
FROM (SELECT * EXCLUDE (ein, zipba, zipma) FROM raw_sub)
"""

FIRST_TENTH_OF_NUMBERS = f"""
SELECT row_number() OVER (ORDER BY value DESC NULLS LAST, adsh NULLS FIRST, tag NULLS FIRST,
                                   ddate NULLS FIRST, uom NULLS FIRST) AS position, *
FROM (SELECT adsh, tag, ddate, uom, {number("value")} AS value FROM raw_num)
QUALIFY position <= (SELECT count(*) // 10 FROM raw_num)
"""

TAG_VALUE_LIST = """
SELECT tag, count(*) AS row_count,
       row_number() OVER (ORDER BY count(*) DESC, tag NULLS LAST) AS position
FROM raw_num WHERE uom = 'USD' GROUP BY tag
"""

PIVOT_STATEMENT_LINES = """
SELECT adsh, count(*) FILTER (stmt = 'BS') AS bs_lines, count(*) FILTER (stmt = 'IS') AS is_lines,
       count(*) FILTER (stmt = 'CF') AS cf_lines, count(*) FILTER (stmt = 'EQ') AS eq_lines,
       count(*) FILTER (stmt = 'CI') AS ci_lines
FROM raw_pre GROUP BY adsh
"""

UNPIVOT_SUBMISSIONS = " UNION ALL ".join(
    f"SELECT adsh, cik, '{field}' AS field_name, {field} AS value FROM raw_sub"
    for field in "name sic countryba zipba zipma ein former fye form period fy fp filed".split()
)

UNION_TAG_DICTIONARY = f"""
SELECT source_relation, tag, version, {integer("custom")} AS custom, datatype, iord, tlabel, quarter
FROM (SELECT 'standard_tags' AS source_relation, * FROM standard_tags
      UNION ALL BY NAME SELECT 'custom_tags' AS source_relation, * FROM custom_tags)
"""

MISSING_STATEMENT_LINES = f"""
WITH reports AS (
    SELECT adsh, report, max(n) AS last_line, list(n) AS present
    FROM (SELECT adsh, report, {integer("line")} AS n FROM raw_pre)
    WHERE adsh IS NOT NULL AND report IS NOT NULL AND n >= 1 GROUP BY adsh, report)
SELECT adsh, report, n::INT AS missing_line, last_line
FROM (SELECT *, unnest(generate_series(1, last_line)) AS n FROM reports)
WHERE NOT list_contains(present, n)
"""

NUMBERS_WITH_DEFINITIONS = f"""
SELECT n.adsh, n.tag, n.version, n.ddate, {number("n.value")} AS value,
       CASE WHEN s.tag IS NOT NULL THEN 'standard' WHEN c.tag IS NOT NULL THEN 'custom'
            ELSE 'undefined' END AS tag_kind,
       CASE WHEN s.tag IS NOT NULL THEN s.tlabel ELSE c.tlabel END AS tlabel,
       CASE WHEN s.tag IS NOT NULL THEN s.datatype ELSE c.datatype END AS datatype
FROM raw_num n
LEFT JOIN standard_tags s ON s.tag = n.tag AND s.version = n.version
LEFT JOIN (SELECT DISTINCT * FROM custom_tags) c ON c.tag = n.tag AND c.version = n.version
"""

_KEY_CONCAT_EXPR = " || '-' || ".join(
    f"coalesce({field}, '{NULL_MARKER}')" for field in NUMBER_KEY
)
NUMBER_SURROGATE_KEYS = (
    f"SELECT md5({_KEY_CONCAT_EXPR}) AS number_key, adsh, tag, value FROM raw_num"
)

FILINGS_WITH_TICKERS = f"""
SELECT s.adsh, {company("s.cik")} AS cik, t.ticker,
       {day("s.period")} AS period_date, {day("s.filed")} AS filed_date
FROM raw_sub s LEFT JOIN tickers t ON {company("t.cik")} = {company("s.cik")}
"""

FILING_DELAYS = f"""
SELECT adsh, period_date, filed_date, (filed_date - period_date)::INT AS delay_days,
       (12 * years + month(filed_date) - month(period_date))::INT AS delay_months,
       (4 * years + quarter(filed_date) - quarter(period_date))::INT AS delay_quarters,
       years::INT AS delay_years
FROM (SELECT *, year(filed_date) - year(period_date) AS years FROM {FILINGS})
"""

DAILY_FILING_CALENDAR = f"""
SELECT d.moment::DATE AS date_day, count(DISTINCT f.adsh) AS filing_count,
       count(DISTINCT f.cik) AS company_count, count(n.adsh) AS number_count
FROM range(DATE '2020-01-01', DATE '2023-01-01', INTERVAL 1 DAY) d(moment)
LEFT JOIN {FILINGS} f ON f.filed_date = d.moment::DATE
LEFT JOIN raw_num n ON n.adsh = f.adsh
GROUP BY 1
"""

ADDRESS_DISTANCES = """
WITH places AS (
    SELECT zip, radians(lat) AS lat, radians(lon) AS lon FROM postal_codes
    WHERE isfinite(lat) AND isfinite(lon)),
measured AS (
    SELECT s.adsh, 2 * 3961 * asin(sqrt(
               sin((m.lat - b.lat) / 2) ** 2
               + cos(b.lat) * cos(m.lat) * sin((m.lon - b.lon) / 2) ** 2)) AS miles
    FROM (SELECT DISTINCT adsh, zipba, zipma FROM raw_sub) s
    LEFT JOIN places b ON b.zip = left(s.zipba, 5)
    LEFT JOIN places m ON m.zip = left(s.zipma, 5))
SELECT *, miles * 1.60934 AS km FROM measured
"""

LABEL_SLUGS = """
WITH labels AS (
    SELECT plabel, count(*) AS row_count,
           regexp_replace(regexp_replace(lower(coalesce(plabel, '')), '[ -]+', '_', 'g'),
                          '[^a-z0-9_]', '', 'g') AS bare
    FROM raw_pre GROUP BY plabel)
SELECT plabel, CASE WHEN regexp_matches(bare, '^[0-9]') THEN '_' || bare ELSE bare END AS slug,
       row_count
FROM labels
"""

URL_PARTS = """
WITH stripped AS (
    SELECT page_id, url, replace(replace(url, 'http://', ''), 'https://', '') AS web,
           replace(replace(replace(url, 'android-app://', ''), 'http://', ''),
                   'https://', '') AS app
    FROM pages)
SELECT page_id, string_split(string_split(app, '/')[1], '?')[1] AS host,
       CASE WHEN contains(web, '/') THEN string_split(web[strpos(web, '/') + 1:], '?')[1]
            WHEN contains(web, '?') THEN '' ELSE web END AS path,
       nullif(string_split(string_split(url, 'utm_source=')[2], '&')[1], '') AS utm_source
FROM stripped
"""
