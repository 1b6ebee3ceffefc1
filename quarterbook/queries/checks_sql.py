"""DuckDB reference SQL for :mod:`quarterbook.queries.checks`."""

from __future__ import annotations

from quarterbook.queries.sql_fragments import (
    FILINGS,
    NUMBERS,
    day,
    integer,
    number,
    period,
)

CHECK_UNIQUE = (
    "SELECT adsh, count(*) AS row_count FROM raw_sub GROUP BY adsh HAVING count(*) > 1"
)

CHECK_UNIQUE_COMBINATION = """
SELECT adsh, tag, version, ddate, qtrs, uom, segments, coreg, count(*) AS row_count
FROM raw_num GROUP BY ALL HAVING count(*) > 1
"""

CHECK_NOT_NULL = " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, quarter, adsh, tag, ddate, value"
    f" FROM raw_num WHERE {column} IS NULL"
    for column in ("adsh", "tag", "value")
)

CHECK_RELATIONSHIPS = """
SELECT quarter, adsh, tag, ddate, value FROM raw_num
WHERE adsh IS NOT NULL AND adsh NOT IN (SELECT adsh FROM raw_sub)
"""

CHECK_RELATIONSHIPS_WHERE = """
SELECT adsh, cik, form, quarter FROM raw_sub s
WHERE form IN ('10-K', '10-Q')
  AND NOT EXISTS (SELECT 1 FROM raw_pre p WHERE p.adsh = s.adsh AND upper(p.stmt) = 'BS')
"""

CHECK_ACCEPTED_VALUES = """
SELECT stmt, count(*) AS row_count FROM raw_pre
WHERE stmt NOT IN ('BS', 'IS', 'CF', 'EQ', 'CI', 'UN', 'CP', 'SI') GROUP BY stmt
"""

CHECK_NOT_ACCEPTED_VALUES = """
SELECT uom, count(*) AS row_count FROM raw_num
WHERE uom IN ('usd', 'NA', 'unknown', 'none') GROUP BY uom
"""

CHECK_ACCEPTED_RANGE = f"""
SELECT adsh, tag, ddate, qtrs, uom, value FROM {NUMBERS}
WHERE value > 1e12 OR (qtrs = '0' AND value < 0)
"""

CHECK_BALANCE_EQUATION = f"""
WITH sheets AS (
    SELECT adsh, ddate, uom, round(max(value) FILTER (tag = 'Assets')) AS assets,
           round(max(value) FILTER (tag = 'Liabilities')) AS liabilities,
           round(max(value) FILTER (tag = 'StockholdersEquity')) AS equity
    FROM {NUMBERS}
    WHERE adsh IS NOT NULL AND ddate IS NOT NULL AND uom IS NOT NULL
      AND segments IS NULL AND coreg IS NULL
    GROUP BY 1, 2, 3)
SELECT *, assets - (liabilities + equity) AS difference FROM sheets WHERE abs(difference) > 1
"""

CHECK_NOT_EMPTY_STRING = """
SELECT adsh, report, line, tag, plabel FROM raw_pre WHERE trim(plabel, ' ') = ''
"""

CHECK_AT_LEAST_ONE = """
SELECT adsh, count(*) AS row_count FROM raw_num GROUP BY adsh HAVING count(value) = 0
"""

CHECK_NOT_CONSTANT = f"""
SELECT adsh, min(value) AS constant_value, count(*) AS row_count
FROM {NUMBERS} GROUP BY adsh HAVING count(DISTINCT value) = 1
"""

CHECK_NOT_NULL_PROPORTION = """
SELECT adsh, count(*) AS row_count, count(value) / count(*) AS not_null_proportion
FROM raw_num GROUP BY adsh HAVING 20 * count(value) < 19 * count(*)
"""

CHECK_RECENCY = f"""
SELECT cik, max(filed_date) AS most_recent, DATE '2022-07-01' AS threshold
FROM {FILINGS} GROUP BY cik HAVING max(filed_date) < DATE '2022-07-01'
"""

CHECK_EQUAL_ROWCOUNT = """
SELECT adsh, count_a, count_b, coalesce(abs(count_a - count_b), 0) AS diff_count,
       abs(coalesce(count_a, 0) - coalesce(count_b, 0)) AS strict_diff_count
FROM (SELECT adsh, count(*) AS count_a FROM raw_pre WHERE version = adsh GROUP BY adsh)
FULL JOIN (SELECT version AS adsh, count(*) AS count_b FROM custom_tags GROUP BY 1) USING (adsh)
"""

CHECK_FEWER_ROWS_THAN = """
SELECT adsh, pre_count, num_count,
       CASE WHEN pre_count >= num_count THEN greatest(pre_count - num_count, 1) ELSE 0 END
           AS row_count_delta
FROM (SELECT adsh, count(*) AS pre_count FROM raw_pre GROUP BY adsh)
FULL JOIN (SELECT adsh, count(*) AS num_count FROM raw_num GROUP BY adsh) USING (adsh)
WHERE adsh IS NOT NULL
"""

CHECK_CARDINALITY_EQUALITY = """
WITH placed AS (SELECT tag, count(*) AS num_rows FROM raw_pre WHERE version = adsh GROUP BY tag),
defined AS (SELECT tag, count(*) AS num_rows FROM custom_tags GROUP BY tag)
SELECT 'raw_pre' AS side, * FROM (FROM placed EXCEPT FROM defined)
UNION ALL SELECT 'custom_tags', * FROM (FROM defined EXCEPT FROM placed)
"""

CHECK_TABLE_EQUALITY = """
WITH reported AS (SELECT adsh, tag, version FROM raw_num),
placed AS (SELECT adsh, tag, version FROM raw_pre)
SELECT 'a_minus_b' AS which_diff, * FROM (FROM reported EXCEPT FROM placed)
UNION ALL SELECT 'b_minus_a', * FROM (FROM placed EXCEPT FROM reported)
"""

CHECK_SEQUENTIAL_VALUES = f"""
SELECT adsh, report, n AS line, lag(n) OVER (PARTITION BY adsh, report ORDER BY n) AS previous_line
FROM (SELECT adsh, report, {integer("line")} AS n FROM raw_pre) WHERE n IS NOT NULL
QUALIFY n <> previous_line::BIGINT + 1
"""

CHECK_REPORTING_GAPS = f"""
SELECT *, lag(period_month) OVER (PARTITION BY cik ORDER BY period_month) AS previous_month
FROM (SELECT DISTINCT cik, date_trunc('month', period_date)::DATE AS period_month FROM {FILINGS}
      WHERE form IN ('10-K', '10-Q', '20-F') AND cik IS NOT NULL AND period_date IS NOT NULL)
QUALIFY period_month <> previous_month + INTERVAL 3 MONTH
"""

CHECK_EXCLUSIVE_RANGES = f"""
WITH ranges AS (
    SELECT adsh, cik, (last_day(period_date) + 1 - INTERVAL 3 MONTH)::DATE AS lower_bound,
           last_day(period_date) + 1 AS upper_bound
    FROM {FILINGS} WHERE form IN ('10-K', '10-Q') AND cik IS NOT NULL)
SELECT *, lead(lower_bound) OVER in_order AS next_lower_bound FROM ranges
WINDOW in_order AS (PARTITION BY cik ORDER BY lower_bound NULLS LAST, adsh)
QUALIFY lower_bound IS NULL
     OR (lead(adsh) OVER in_order IS NOT NULL AND (upper_bound <= next_lower_bound) IS NOT TRUE)
"""

CHECK_COLUMNS_EQUAL = f"""
SELECT adsh, quarter AS actual, lower({period(day("filed"))}) AS expected
FROM raw_sub WHERE actual <> expected
"""


def _column_mismatch_sql(table: str, expected_columns: str) -> str:
    actual_columns_sql = f"SELECT lower(column_name) AS name FROM (DESCRIBE {table})"
    all_columns_sql = (
        f"{actual_columns_sql} UNION ALL SELECT unnest({expected_columns.split()})"
    )
    return f"SELECT name FROM ({all_columns_sql}) GROUP BY name HAVING count(*) = 1"


_VIOLATION_QUERIES = {
    ("raw_sub", "primary_key"): CHECK_UNIQUE,
    ("raw_sub", "column_set"): _column_mismatch_sql(
        "raw_sub", "adsh cik name form period fy fp filed"
    ),
    ("raw_num", "foreign_key"): CHECK_RELATIONSHIPS,
    ("raw_num", "column_set"): _column_mismatch_sql(
        "raw_num", "adsh tag version ddate uom value"
    ),
    **{
        (table, f"not_null_{column}"): f"SELECT 1 FROM {table} WHERE {column} IS NULL"
        for table, columns in (
            ("raw_sub", "adsh cik fy filed"),
            ("raw_num", "adsh tag value"),
        )
        for column in columns.split()
    },
}
CHECK_CONSTRAINTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{constraint}' AS constraint_name, count(*) AS failures,"
    f" count(*) = 0 AS passed FROM ({violations_sql})"
    for (table, constraint), violations_sql in _VIOLATION_QUERIES.items()
)

QUALITY_REPORT = f"""
WITH counts(check_name, failures) AS (
    SELECT 'sub_adsh_unique', count(*) FROM ({CHECK_UNIQUE})
    UNION ALL SELECT 'sub_fy_not_null', count(*) FROM raw_sub WHERE form = '10-K' AND fy IS NULL
    UNION ALL SELECT 'num_tag_not_null', count(*) FROM raw_num WHERE tag IS NULL
    UNION ALL SELECT 'num_value_numeric', count(value) FROM raw_num WHERE {number("value")} IS NULL
    UNION ALL SELECT 'num_assets_not_negative', count(*) FROM {NUMBERS}
              WHERE tag = 'Assets' AND value < 0
    UNION ALL SELECT 'num_has_filing', count(*) FROM ({CHECK_RELATIONSHIPS})
    UNION ALL SELECT 'pre_stmt_accepted', count(*) FROM ({CHECK_ACCEPTED_VALUES}))
SELECT *, CASE WHEN failures = 0 THEN 'pass'
               WHEN check_name = 'pre_stmt_accepted' THEN 'warn'
               WHEN check_name = 'num_value_numeric' AND failures <= 1000 THEN 'warn'
               ELSE 'error' END AS status
FROM counts
"""

RECONCILE_SEGMENT_TOTALS = f"""
WITH amounts AS (
    SELECT adsh, tag, ddate, qtrs, uom, segments, round(max(value)) AS amount,
           max(round(max(value))) FILTER (segments IS NULL) OVER (
               PARTITION BY adsh, tag, ddate, qtrs, uom) AS total
    FROM {NUMBERS} WHERE adsh IS NOT NULL AND tag IS NOT NULL AND coreg IS NULL
    GROUP BY 1, 2, 3, 4, 5, 6)
SELECT adsh, tag, ddate, qtrs, uom, regexp_replace(segments, '=[^;]*', '', 'g') AS axes,
       count(*) AS part_count, sum(amount::HUGEINT)::DOUBLE AS parts_total,
       max(total) AS company_total, company_total - parts_total AS difference,
       CASE WHEN company_total IS NULL THEN 'no_total'
            WHEN difference BETWEEN -1 AND 1 THEN 'pass' ELSE 'fail' END AS status
FROM amounts WHERE segments <> '' GROUP BY 1, 2, 3, 4, 5, 6
"""
