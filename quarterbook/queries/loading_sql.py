"""DuckDB SQL equivalents of the queries in :mod:`quarterbook.queries.loading`."""

from __future__ import annotations

from quarterbook.queries.sql_fragments import (
    FILINGS,
    NUMBERS,
    blanks_as_null,
    day,
    integer,
    number,
)
from quarterbook.schemas import CUSTOM_TAGS, RAW_NUM, RAW_PRE, RAW_SUB

_TYPED_NUMBERS = f"""(
    SELECT * REPLACE ({number("value")} AS value)
    FROM (SELECT {blanks_as_null(*RAW_NUM.columns)} FROM raw_num))"""

REDELIVERED_ARCHIVES = """
SELECT archive_id, file_name,
       first(archive_id) OVER (
           PARTITION BY content ORDER BY landed_at, archive_id) AS first_archive_id,
       count(*) OVER (PARTITION BY content) AS copy_count
FROM archives QUALIFY archive_id <> first_archive_id
"""

CLEAN_NUMBERS = f"""
SELECT DISTINCT * FROM {_TYPED_NUMBERS} WHERE adsh IS NOT NULL AND tag IS NOT NULL AND value >= 0
"""

CLEAN_SUBMISSIONS = f"""
SELECT DISTINCT * FROM (SELECT {blanks_as_null(*RAW_SUB.columns)} FROM raw_sub)
WHERE adsh IS NOT NULL AND cik IS NOT NULL AND fy IS NOT NULL AND filed IS NOT NULL
"""

TABLE_ROW_COUNTS = """
WITH stacked AS (
    SELECT 'raw_sub' AS source, quarter FROM raw_sub
    UNION ALL SELECT 'raw_num', quarter FROM raw_num
    UNION ALL SELECT 'raw_pre', quarter FROM raw_pre
    UNION ALL SELECT 'custom_tags', quarter FROM custom_tags),
cells AS (
    SELECT unnest(['raw_sub', 'raw_num', 'raw_pre', 'custom_tags']) AS table_name, quarter
    FROM (SELECT DISTINCT quarter FROM stacked))
SELECT c.table_name, c.quarter, count(s.source) AS row_count
FROM cells c LEFT JOIN stacked s ON s.source = c.table_name AND s.quarter = c.quarter
GROUP BY ALL
"""

RAW_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, quarter, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count,
           count(*) FILTER (trim({name}, ' ') = '') AS blank_count,
           max(length({name}))::INT AS max_length
    FROM {table.name} GROUP BY quarter
    """
    for table in (RAW_SUB, RAW_NUM, RAW_PRE, CUSTOM_TAGS)
    for name in table.columns
    if name != "quarter"
)

FILINGS_PAST_HIGH_WATER_MARK = f"""
WITH dated AS (SELECT adsh, quarter, {day("filed")} AS filed_date FROM raw_sub),
marked AS (
    SELECT *, (SELECT CASE WHEN count(*) = 0 THEN DATE '2009-01-01' ELSE max(filed_date) END
               FROM dated WHERE quarter <= '2021q4') AS high_water_mark
    FROM dated WHERE quarter > '2021q4')
SELECT *, filed_date > high_water_mark AS is_past FROM marked
"""

RECONCILE_STORAGE_SHAPES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {", ".join(RAW_NUM.columns)}) AS nth
    FROM {_TYPED_NUMBERS}),
classed AS (
    SELECT n.quarter,
           CASE WHEN n.value IS NULL THEN 'no_number'
                WHEN n.adsh IS NULL OR n.tag IS NULL THEN 'no_key'
                WHEN n.value < 0 THEN 'negative'
                WHEN n.nth > 1 THEN 'repeated'
                WHEN s.adsh IS NULL THEN 'no_filing'
                ELSE 'document' END AS class,
           (SELECT count(*) FROM raw_pre p
            WHERE p.quarter = n.quarter AND p.adsh = n.adsh AND p.tag = n.tag
              AND upper(p.stmt) IN ('BS', 'IS', 'CF')) * (n.value IS NOT NULL)::INT AS lines
    FROM numbered n LEFT JOIN ({CLEAN_SUBMISSIONS}) s ON s.quarter = n.quarter AND s.adsh = n.adsh)
SELECT quarter, count(*) AS raw_rows,
       count(*) FILTER (class = 'no_number') AS no_number,
       count(*) FILTER (class = 'no_key') AS no_key,
       count(*) FILTER (class = 'negative') AS negative,
       count(*) FILTER (class = 'repeated') AS repeated,
       count(*) FILTER (class = 'no_filing') AS no_filing,
       count(*) FILTER (class = 'document') AS document_rows,
       count(*) FILTER (lines > 0) AS placed_rows,
       sum(lines)::BIGINT AS placements
FROM classed GROUP BY quarter
"""

BUILD_NORMALIZED_TABLES = f"""
WITH filings AS (
    SELECT adsh, cik, first_value(name) OVER (
               PARTITION BY cik ORDER BY filed_date DESC NULLS LAST, adsh DESC) AS company_name
    FROM {FILINGS} WHERE cik IS NOT NULL),
tags AS (
    SELECT tag, version, tlabel FROM standard_tags
    UNION
    SELECT tag, version, tlabel FROM custom_tags ANTI JOIN standard_tags USING (tag, version)),
typed AS (SELECT * REPLACE ({integer("qtrs")} AS qtrs) FROM {NUMBERS})
SELECT adsh, tag, version, data_date, qtrs, uom, segments, coreg,
       max(value) AS value, count(*) AS source_rows, cik, company_name, tlabel
FROM typed JOIN filings USING (adsh) JOIN tags USING (tag, version)
WHERE data_date IS NOT NULL AND qtrs IS NOT NULL GROUP BY ALL
"""
