"""DuckDB reference SQL for :mod:`quarterbook.queries.documents`."""

from __future__ import annotations

from quarterbook.queries.loading_sql import CLEAN_NUMBERS, CLEAN_SUBMISSIONS

_SUBMISSION_NUMBER_JOIN = (
    f"({CLEAN_SUBMISSIONS}) s JOIN ({CLEAN_NUMBERS}) n USING (quarter, adsh)"
)

BUILD_COMPANY_DOCUMENTS = f"""
SELECT quarter, cik, first(name ORDER BY filed, adsh) AS company_name,
       list({{'adsh': adsh, 'filing_date': filed, 'fiscal_year': fy,
             'statement_data': {{'tag': tag, 'value': value, 'unit': uom}}}}
            ORDER BY adsh, tag, value, uom NULLS FIRST) AS filings
FROM {_SUBMISSION_NUMBER_JOIN} GROUP BY quarter, cik
"""

BUILD_AND_TEST_MODELS = f"""
WITH document_rows AS (SELECT adsh, tag FROM {_SUBMISSION_NUMBER_JOIN}),
repeated AS (SELECT adsh FROM document_rows GROUP BY adsh HAVING count(*) > 1),
counts(check_name, failures) AS (
    SELECT 'source_adsh_unique', count(*) FROM repeated
    UNION ALL SELECT 'mart_adsh_unique', count(*) FROM repeated
    UNION ALL SELECT 'source_adsh_not_null', count(*) FROM document_rows WHERE adsh IS NULL
    UNION ALL SELECT 'mart_adsh_not_null', count(*) FROM document_rows WHERE adsh IS NULL
    UNION ALL SELECT 'mart_tag_not_null', count(*) FROM document_rows WHERE tag IS NULL
    UNION ALL SELECT 'numbers_adsh_relationship', count(adsh) FROM raw_num
              WHERE adsh NOT IN (SELECT adsh FROM document_rows))
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM counts
"""
