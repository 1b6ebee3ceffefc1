"""Input table schemas. Output tables are declared alongside the jobs that produce them."""

from __future__ import annotations

from quarterbook.sources.table import Table, string_columns

# Columns of the four tab-separated files in each archive.
SUB_COLUMNS = tuple("""adsh cik name sic countryba zipba zipma ein former fye
    form period fy fp filed accepted""".split())
TAG_COLUMNS = tuple("tag version custom datatype iord tlabel doc".split())
NUM_COLUMNS = tuple(
    "adsh tag version ddate qtrs uom segments coreg value footnote".split()
)
PRE_COLUMNS = tuple("adsh report line stmt tag version plabel".split())
MEMBER_COLUMNS = {
    "sub": SUB_COLUMNS,
    "tag": TAG_COLUMNS,
    "num": NUM_COLUMNS,
    "pre": PRE_COLUMNS,
}

# Natural key of a reported number.
NUMBER_KEY = ("adsh", "tag", "version", "ddate", "qtrs", "uom", "segments", "coreg")

# All valid statement codes, and the three statements that have a fact table.
STATEMENT_CODES = ("BS", "IS", "CF", "EQ", "CI", "UN", "CP", "SI")
STATEMENT_TABLES = {"BS": "balance_sheet", "IS": "income_statement", "CF": "cash_flow"}

_QUARTER_PARTITION_COLUMNS = ("quarter",)

RAW_SUB = Table(
    "raw_sub", string_columns(*SUB_COLUMNS, "quarter"), _QUARTER_PARTITION_COLUMNS
)
RAW_NUM = Table(
    "raw_num", string_columns(*NUM_COLUMNS, "quarter"), _QUARTER_PARTITION_COLUMNS
)
RAW_PRE = Table(
    "raw_pre", string_columns(*PRE_COLUMNS, "quarter"), _QUARTER_PARTITION_COLUMNS
)
CUSTOM_TAGS = Table(
    "custom_tags", string_columns(*TAG_COLUMNS, "quarter"), _QUARTER_PARTITION_COLUMNS
)
STANDARD_TAGS = Table("standard_tags", string_columns(*TAG_COLUMNS))
TICKERS = Table("tickers", string_columns("ticker", "cik"))
POSTAL_CODES = Table(
    "postal_codes", {"zip": "string", "lat": "double", "lon": "double"}
)
PAGES = Table("pages", {"page_id": "bigint", "url": "string"})
ARCHIVES = Table(
    "archives",
    {
        "archive_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp",
        "content": "binary",
    },
)
FACT_CSV_LINES = Table(
    "fact_csv_lines",
    {
        "line_id": "bigint",
        "file_id": "bigint",
        "quarter": "string",
        "table_name": "string",
        "line_no": "bigint",
        "line": "string",
    },
)
COMPANY_JSON_FILES = Table(
    "company_json_files",
    {"file_id": "bigint", "quarter": "string", "content": "string"},
)

INPUT_TABLES = {
    table.name: table
    for table in (
        RAW_SUB,
        RAW_NUM,
        RAW_PRE,
        CUSTOM_TAGS,
        STANDARD_TAGS,
        TICKERS,
        POSTAL_CODES,
        PAGES,
        ARCHIVES,
        FACT_CSV_LINES,
        COMPANY_JSON_FILES,
    )
}
