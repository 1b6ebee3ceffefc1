"""Sample test data. All companies, filings and corrupt files are synthetic."""

from __future__ import annotations

import io
import random
import zipfile
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quarterbook.schemas import INPUT_TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def records(header: str, *lines: str, **constants: str) -> list[dict]:
    """Parse pipe-delimited lines into rows, treating empty fields as null."""
    return [
        {name: field or None for name, field in zip(header.split("|"), line.split("|"))}
        | constants
        for line in lines
    ]


# Minimal sample quarter in which each row covers a specific case.
SUB = records(
    "adsh|cik|name|form|period|fy|fp|filed",
    "a1|10|Alpha, Inc.|10-K|20211231|2021|FY|20220215",
    "a2|9|Beta Corp|10-Q|20210930|2021|Q3|20211105",
    "a3|30|Gamma LLC|10-K|2021||FY|20220301",
)
NUM = records(
    "adsh|tag|ddate|value",
    "a1|Assets|20211231|100",
    "a1|Assets|20211231|100.0",
    "a1|Assets|20201231|100",
    "a1|NetIncomeLoss|20211231|-5",
    "a2|Revenues|20210930|0",
    "a2|Assets|20210930|bad",
    "a2|Liabilities|20210930|",
    "a2|Unplaced|20210930|7",
    "a3|Assets|20211231|40",
    "zz|Assets|20211231|1",
    version="v1",
    uom="USD",
)
PRE = records(
    "adsh|tag|stmt",
    "a1|Assets|BS",
    "a1|NetIncomeLoss|IS",
    "a1|NetIncomeLoss|CF",
    "a2|Revenues|is",
    "a2|Assets|BS",
    "a3|Assets|BS",
    "a3|Assets|EQ",
    "zz|Assets|BS",
)
TAG = records("tag|version", "Assets|v1")
TICKERS = records("ticker|cik", "alp|10", "alp-b| 10 ", "NA|0000000009")


def to_raw_rows(rows: Iterable[dict], quarter: str = "2021q4") -> list[dict]:
    """Convert ``rows`` to raw table rows by adding the ``quarter`` column."""
    return [{**row, "quarter": quarter} for row in rows]


def to_tsv(rows: list[dict], columns: Iterable[str] = ()) -> bytes:
    """Serialise rows as TSV. Values are not escaped, so they must have no special characters."""
    columns = list(columns or rows[0])
    lines = [columns, *([row.get(name) or "" for name in columns] for row in rows)]
    return "".join("\t".join(fields) + "\n" for fields in lines).encode()


MEMBERS = {
    "sub.txt": to_tsv(SUB),
    "num.txt": to_tsv(NUM),
    "pre.txt": to_tsv(PRE),
    "tag.txt": to_tsv(TAG),
}


def build_zip(
    members: Mapping[str, bytes | None], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive in memory, skipping members whose content is None."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            if content is not None:
                archive.writestr(name, content)
    return buffer.getvalue()


def make_archive_row(
    archive_id: int, file_name: str = "2021q4.zip", content=None, **overrides
) -> dict:
    """Build an ``archives`` row from the sample quarter. Overrides replace or remove members."""
    members = {
        **MEMBERS,
        **{f"{member}.txt": text for member, text in overrides.items()},
    }
    return {
        "archive_id": archive_id,
        "file_name": file_name,
        "landed_at": datetime(2022, 1, 1 + archive_id % 28, tzinfo=UTC),
        "content": build_zip(members) if content is None else content,
    }


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write ``rows`` to a single Parquet file using the given input table's schema."""
    columns = INPUT_TABLES[table_name].columns
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_data_folder(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all input tables to ``data_dir``. Those missing from ``tables`` are written empty."""
    for name in INPUT_TABLES:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


_TAGS = (
    """Assets Liabilities StockholdersEquity Revenues OperatingExpenses NetIncomeLoss
    OperatingCash InvestingCash FinancingCash OwnFees OwnAssets""".split()
)
_QUARTERS = ["2021q3", "2021q4", "2022q1"]
_PERIODS = [
    "20191231",
    "20201231",
    "20210630",
    "20210930",
    "20211031",
    "20211231",
    "20211231",
]
_EDGE_CASE_DATES = [
    None,
    "",
    " 20211231 ",
    "2021-12-31",
    "2021",
    "202112",
    "20210231",
    "2021-1-1",
]
_EDGE_CASE_VALUES = (
    """NaN inf 1d 1,250 (35) +75 .5 5. 1.5E6 1e999 -0 0.0000 1.005 -2.675 0x10 -- 1e-9
    12345678901234567 9999999999999999.99 2000000000000""".split()
)


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate low-cardinality raw tables so that ties, duplicates, nulls and blanks co-occur.

    The data is skewed: one company has a third of the filings, and one filing has a third of the
    numeric facts.
    """
    rng = random.Random(seed)

    def sample_value(typical: list, edge_cases: list = (None, "")):
        return rng.choice(edge_cases if rng.random() < 0.12 else typical)

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    company_names = [f"Holding {letter}" for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"] + [
        "Größe AG"
    ]
    filings = [
        {
            "adsh": f"f{index}" if index else "",
            "cik": sample_value(
                ["7"] * 12 + [*map(str, range(8, 32))], [None, " ", "007", " 9 ", "0x"]
            ),
            "name": sample_value(company_names, [None, "", "  ", " holding a ", "NA"]),
            "sic": sample_value(["1000", "2100", "2200"], [None, "", "x1", " 1"]),
            "zipba": sample_value(
                ["00001", "00002", "00003", "00004"], [None, "", "99999"]
            ),
            "zipma": sample_value(["00001", "00002-1234", "00005"]),
            "ein": sample_value([f"{index:09}"], [None, "", "000000000", " 77 ", "77"]),
            "former": sample_value([None], company_names),
            "form": sample_value(
                ["10-K", "10-Q", "10-Q", "10-Q/A"], [None, "10-k", "20-F"]
            ),
            "period": sample_value(_PERIODS, _EDGE_CASE_DATES),
            "fy": sample_value(
                ["2020", "2021"], [None, "", "2021.0", "2021.5", "3e10", " "]
            ),
            "fp": sample_value(["FY", "Q3"]),
            "filed": sample_value(
                ["20191115", "20210801", "20220201", "20220701", "20221201"],
                _EDGE_CASE_DATES,
            ),
            "quarter": rng.choice(_QUARTERS),
        }
        for index in range(90)
    ]

    def sample_filing_and_keys() -> tuple[dict, dict]:
        filing = filings[1] if rng.random() < 1 / 3 else rng.choice(filings)
        return filing, {
            "adsh": sample_value([filing["adsh"]], [None, "lost", filing["adsh"]]),
            "tag": sample_value(_TAGS),
            "version": sample_value(
                ["std/2021", "std/2021", filing["adsh"]], [None, "std/1999"]
            ),
            "quarter": sample_value([filing["quarter"]], _QUARTERS),
        }

    def make_num_row() -> dict:
        filing, join_keys = sample_filing_and_keys()
        return join_keys | {
            "ddate": sample_value([filing["period"]] * 14 + _PERIODS, _EDGE_CASE_DATES),
            "qtrs": sample_value(
                ["0", "0", "4", "4", "1"], [None, "", "4.0", "12", "-1"]
            ),
            "uom": sample_value(["USD"], [None, "", "usd", "NA", "EUR"]),
            "segments": sample_value([None], ["", "Division=A;"]),
            "coreg": sample_value([None], [None, "", "Sub"]),
            "value": sample_value(
                [str(rng.randint(-3, 25) * 50)],
                [None, "", " 42 ", "7\n", *_EDGE_CASE_VALUES],
            ),
            "footnote": sample_value(
                [None], ["", ' a\t"b"\\ ', "two\nlines", "#", "\r\n"]
            ),
        }

    def make_pre_row() -> dict:
        return sample_filing_and_keys()[1] | {
            "report": sample_value(["2", "2", "4"]),
            "line": sample_value(
                [str(rng.randint(1, 9))], [None, "", "0", "-2", "3.0", "2.5", " 40"]
            ),
            "stmt": sample_value(
                ["BS", "IS", "CF", "EQ"], [None, "", "bs", "is", "BS ", "UN"]
            ),
            "plabel": sample_value(
                ["Total assets", "Net - loss"], [None, "", "  ", "\t", "3½ Ré—sumé_"]
            ),
        }

    def make_tag_row(tag: str, version: str, custom: str) -> dict:
        metadata = {
            "datatype": sample_value(["monetary"]),
            "iord": sample_value(["I", "D"]),
        }
        metadata["tlabel"] = sample_value([tag])
        return {
            "tag": tag,
            "version": version,
            "custom": sample_value([custom], ["1.0", "x"]),
            **metadata,
        }

    custom_tags = [
        make_tag_row(tag, version, "1")
        | {"quarter": rng.choice([*_QUARTERS, "2022q2"])}
        for version in ["std/2021", *(filing["adsh"] for filing in filings[::2])]
        for tag in rng.sample(_TAGS, 4)
    ]
    coords = [
        (0.0, 0.0),
        (51.5, -0.1),
        (None, 3.0),
        (float("nan"), 1.0),
        (-33.9, 151.2),
    ]
    urls = [None, "", "a.example", "a.example?x/y"]
    urls.append("android-app://b.example/http://c#d?utm_source=")
    urls.append("https://a.example:80/p/q?my_utm_source=autm_source=b&utm_source=c")
    return {
        "raw_sub": with_duplicates(filings),
        "raw_num": with_duplicates([make_num_row() for _ in range(5000)]),
        "raw_pre": with_duplicates([make_pre_row() for _ in range(3000)]),
        "standard_tags": [make_tag_row(tag, "std/2021", "0") for tag in _TAGS[:-2]],
        "custom_tags": with_duplicates(custom_tags),
        "tickers": with_duplicates(
            [
                {
                    "ticker": sample_value([f"t{n}", "NA"]),
                    "cik": sample_value([str(7 + n % 9)], [None, " ", "08"]),
                }
                for n in range(16)
            ]
        ),
        "postal_codes": [
            {"zip": f"{n:05}", "lat": lat, "lon": lon}
            for n, (lat, lon) in enumerate(coords, 1)
        ],
        "pages": [{"page_id": n, "url": url} for n, url in enumerate(urls)],
        "archives": MESSY_DELIVERIES,
        "fact_csv_lines": MESSY_FACT_LINES,
        "company_json_files": MESSY_JSON_FILES,
    }


def _corrupt_byte(content: bytes, marker: bytes) -> bytes:
    return content.replace(marker, marker[:-1] + b"?")


MESSY_DELIVERIES = [
    make_archive_row(1),
    make_archive_row(2),
    make_archive_row(3, "2022q1.zip", pre=None),
    make_archive_row(4, "2021q5.zip"),
    make_archive_row(5, "2008q4.zip"),
    make_archive_row(6, "2021q4.zip\n"),
    make_archive_row(7, content=b""),
    make_archive_row(8, content=b"<html>Too many requests</html>"),
    make_archive_row(9, content=build_zip(MEMBERS)[:300]),
    make_archive_row(10, content=build_zip({})),
    make_archive_row(
        11, content=_corrupt_byte(build_zip(MEMBERS, zipfile.ZIP_STORED), b"Unplaced")
    ),
    make_archive_row(12, num=b"adsh\ttag\tvalue\tuom"),
    make_archive_row(13, num=b""),
    make_archive_row(14, num=MEMBERS["num.txt"] + b"a1\tshort\n"),
    make_archive_row(15, sub=MEMBERS["sub.txt"].replace(b"Beta", b"B\xe9ta")),
    make_archive_row(16, sub=MEMBERS["sub.txt"].replace(b"\tfy\t", b"\tfiscal\t")),
    make_archive_row(
        17,
        content=build_zip(
            {**MEMBERS, "../out": b"x", "/root": b"", "d/": b"", "d/e..f": b"y"}
        ),
    ),
    make_archive_row(
        18,
        "2020q1.zip",
        num='\ufeff VALUE \t"Tag"\tADSH\tuom\tOrigin\r\n'
        '1\tAssets\ta1\t" a\t""b"" \\"\tx\r\n'
        '1\tAssets\ta1\t" a\t""b"" \\"\ty\r\n'
        '1.0\tAssets\ta1\t" a\t""b"" \\"\ty\r\n'
        '2\tAssets\ta1\t"two\nlines\r\nor\rmore, m²"\t\r\n'
        '3\tAssets\ta1\t""\t5" wide\r\n'
        "4\tAssets\ta1\tNA\tnull".encode(),
    ),
    make_archive_row(19, num=MEMBERS["num.txt"].replace(b"USD", b'"open', 1)),
    make_archive_row(20, pre=MEMBERS["pre.txt"].replace(b"IS\n", b"IS\n\n") + b"\r\n"),
]

MESSY_FACT_LINES = [
    dict(line_id=n, file_id=1, quarter="2021q4", table_name=name, line_no=n, line=line)
    for n, (name, line) in enumerate(
        [
            (
                "cash_flow",
                "\ufeffticker,cik,filing_date,fiscal_year,fiscal_period,tag,value,unit",
            ),
            (
                "cash_flow",
                "ticker,cik,filing_date,fiscal_year,fiscal_period,tag,value,unit",
            ),
            ("cash_flow", "abc,10,2021-12-31,2021.0,FY,Cash,1.5E3,USD"),
            (
                "cash_flow",
                ' a ,"10","2021-12-31","2021",FY,"Fees, ""other""", 4 ,"m², leased\\"',
            ),
            ("cash_flow", ",,,,,,,"),
            ("cash_flow", '"","","","","","","",""'),
            ("cash_flow", 'a,1,,,,5" disk,,""""'),
            ("balance_sheet", f"0123456789,1,,,FY,{'t' * 100},,{'𝄞' * 10}"),
            ("balance_sheet", f'a,1,,,FY,"{"t," * 20000}",,USD'),
            ("balance_sheet", "0123456789x,1,,,,,,"),
            ("balance_sheet", ""),
            ("balance_sheet", "a,1,2021-12-31,2021,FY,Cash,1"),
            ("balance_sheet", "a,1,2021-12-31,2021,FY,Cash,1,USD,"),
            ("balance_sheet", 'a,1,2021-12-31,2021,FY,Cash,1,"USD'),
            ("balance_sheet", 'a,1,2021-12-31,2021,FY,Cash,1,"USD""'),
            ("balance_sheet", "a,1,2021-02-31,2021,FY,Cash,1,USD"),
            ("balance_sheet", "a,1,20211231,2021,FY,Cash,1,USD"),
            ("balance_sheet", "a,1,2021-12-31,2021.5,FY,Cash,1,USD"),
            ("balance_sheet", "a,1,2021-12-31,2021,FY,Cash,NaN,USD"),
            ("balance_sheet", "a,1,2021-12-31,2021,FY,Cash, ,USD"),
        ],
        start=1,
    )
]

_ELEMENT = (
    '{"adsh": "a1", "filing_date": "20211105", "fiscal_year": "2021.0",'
    ' "statement_data": {"tag": "Cash", "value": 12345678901234567, "unit": NaN}}'
)
MESSY_JSON_FILES = [
    {"file_id": file_id, "quarter": "2021q4", "content": content}
    for file_id, content in enumerate(
        [
            f'{{\n "10": {{"company_name": "HOLDING \\u00c9",'
            f' "filings": [{_ELEMENT}, {_ELEMENT}]}}\n}}',
            f'{{"010": {{"filings": [{_ELEMENT}], "note": [NaN], "company_name": NaN}}}}',
            '{"1": {"company_name": "NaN", "filings": [{"statement_data": {"value": NaN}}, {}]}}',
            f'{{"2": {{"company_name": "\\"NaN\\"", "filings": [{_ELEMENT}]}}}}',
            f'{{"3": {{"company_name": "holding\\\\\\": NaN, \\\\",'
            f' "filings": [null, {_ELEMENT}]}}}}',
            f'{{"4": {{"filings": [{_ELEMENT}]}}, "5": {{}}, "4": {{"company_name": "Last"}}}}',
            '{"6": {"company_name": null, "filings": []}, "7": {"filings": NaN}, "8": null}',
            '{"9": {"filings": [{"filing_date": "20210231", "fiscal_year": "FY"}]}, "11": {}}',
            "{}",
            "",
            "null",
            "[]",
            f'{{"12": {{"filings": [{_ELEMENT}]}}, "13": {{"company_na',
            f'{{"12": {{"filings": [{_ELEMENT}]}}',
            f'{{"12": {{"filings": [{_ELEMENT}]}}}} trailing',
            f'{{"12": {{"filings": [{_ELEMENT}]}}}}}}',
            "{'12': {}}",
        ]
    )
]
