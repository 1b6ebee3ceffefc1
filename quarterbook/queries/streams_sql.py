"""DuckDB SQL equivalents of the queries in :mod:`quarterbook.queries.streams`."""

from __future__ import annotations

from quarterbook.queries.sql_fragments import FILINGS

STREAM_FILING_NUMBERS = f"""
SELECT coalesce(f.adsh, n.adsh) AS adsh, f.cik, f.form, count(n.adsh) AS number_count,
       count(*) FILTER (n.quarter > f.quarter) AS late_count,
       CASE WHEN count(f.adsh) = 0 THEN 'no_filing' WHEN count(n.adsh) = 0 THEN 'no_numbers'
            ELSE 'matched' END AS state
FROM {FILINGS} f FULL JOIN raw_num n ON n.adsh = f.adsh
WHERE coalesce(f.adsh, n.adsh) IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_LATEST_FILINGS = f"""
SELECT cik, adsh, name, form, filed_date, count(*) OVER (PARTITION BY cik) AS filing_count
FROM {FILINGS} WHERE cik IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cik ORDER BY filed_date DESC NULLS LAST, adsh DESC) = 1
"""
