"""Tests for reading and writing TSV, CSV and JSON files, using synthetic edge-case strings."""

from __future__ import annotations

import csv
import itertools
import json
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from quarterbook.jobs import fact_load
from quarterbook.sources import delimited
from quarterbook.sources.fact_csv import parse_fact_lines, read_fact_lines
from tests.support import assert_rows_equal, create_df, create_input_df, settings

# Generate all short combinations of the characters that delimited formats treat specially.
_SPECIAL_CHARS = ["", " ", "\t", '"', "\\", "\n", "\r", ",", "#", "é"]
EDGE_CASE_TEXTS = sorted(
    {"".join(chars) for chars in itertools.product(_SPECIAL_CHARS, repeat=3)}
)
EDGE_CASE_TEXTS += ["NA", "null", "NaN", "\\N", "\0", "﻿a", " ", "x" * 50_000, None]


def test_quarter_partitions_round_trip_special_characters(spark, tmp_path):
    rows = [(text, text, "2021q4") for text in EDGE_CASE_TEXTS]
    df = create_df(
        spark, "a string, b string, quarter string", [*rows, ("x", "y", "2021q3")]
    )
    delimited.write_quarter_partitions(df, str(tmp_path), "num")
    quarter_df = delimited.scan_quarter(spark, str(tmp_path), "num", 2021, 4)
    assert_rows_equal(
        quarter_df, [(a or None, b or None, quarter) for a, b, quarter in rows]
    )
    assert all("2021q4" in path for path in quarter_df.inputFiles())


def test_scan_quarter_raises_on_missing_partition_or_invalid_year(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="2020q1"):
        delimited.scan_quarter(spark, str(tmp_path), "num", 2020, 1)
    with pytest.raises(ValueError, match="year"):
        delimited.scan_quarter(spark, str(tmp_path), "num", 2008, 1)


@pytest.mark.parametrize("line_breaks", [True, False])
def test_read_tsv_normalises_the_header(spark, tmp_path, line_breaks):
    path = tmp_path / "sub.txt"
    path.write_bytes(b'\xef\xbb\xbfADSH \t Name\r\n007\t"say ""NA"""\r\nNA\t\r\n')
    df = delimited.read_tsv(spark, str(path), line_breaks=line_breaks)
    assert df.columns == ["adsh", "name"]
    assert_rows_equal(df, [("007", 'say "NA"'), ("NA", None)])
    assert_rows_equal(
        delimited.read_tsv(spark, str(path), ["NA"]),
        [("007", 'say "NA"'), (None, None)],
    )


def test_read_tsv_raises_on_header_mismatch_or_missing_file(spark, tmp_path):
    (tmp_path / "one.txt").write_text("a\tb\n1\t2\n")
    (tmp_path / "two.txt").write_text("b\ta\n2\t1\n")
    with pytest.raises(Py4JJavaError, match="header"):
        delimited.read_tsv(spark, str(tmp_path)).collect()
    with pytest.raises(FileNotFoundError):
        delimited.read_tsv(spark, str(tmp_path / "three.txt"))


def test_read_tickers(spark, tmp_path):
    path = tmp_path / "ticker.txt"
    assert delimited.read_tickers(spark, str(path)).collect() == []
    path.write_text("NA\t009\nnull\t 10 \n")
    assert_rows_equal(
        delimited.read_tickers(spark, str(path)), [("NA", "009"), ("null", " 10 ")]
    )


def test_load_tickers_preserves_symbols_and_handles_missing_file(
    spark, tmp_path, caplog
):
    assert delimited.load_tickers(spark, str(tmp_path)).collect() == []
    assert "no ticker list" in caplog.text
    rows = [
        *((text, " 007 ") for text in EDGE_CASE_TEXTS),
        ("a", " "),
        (" ", ""),
        (None, None),
    ]
    delimited.write_tickers(create_input_df(spark, "tickers", rows), str(tmp_path))
    expected = [*((text or None, "7") for text in EDGE_CASE_TEXTS), ("a", None)]
    assert_rows_equal(delimited.load_tickers(spark, str(tmp_path)), expected)
    (tmp_path / "other.txt").write_bytes(b"NA\t009\r\nb\t10\r\n")
    override_df = delimited.load_tickers(
        spark, str(tmp_path), str(tmp_path / "other.txt")
    )
    assert_rows_equal(override_df, [("NA", "9"), ("b", "10")])


def test_export_csv_writes_standard_csv_and_does_not_overwrite(spark, tmp_path):
    rows = [(text, {"v": None}) for text in EDGE_CASE_TEXTS]
    df = create_df(spark, "name string, data struct<v: double>", rows)
    export_dir = tmp_path / "export"
    delimited.export_csv(df, str(export_dir))
    exported_rows = []
    for path in export_dir.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            exported_rows += [
                (row["name"], json.loads(row["data"])) for row in csv.DictReader(file)
            ]
    assert_rows_equal(exported_rows, [(text or "", data) for text, data in rows])
    with pytest.raises(AnalysisException, match="already exists"):
        delimited.export_csv(df, str(export_dir))


def test_fact_exports_round_trip_and_quarantine_malformed_records(spark, warehouse):
    texts = list(filter(None, EDGE_CASE_TEXTS))
    base_row = {"adsh": "a", "quarter": "2021q4"}
    values = [n / 7 * 10.0 ** (n % 40 - 20) for n in range(len(texts))]
    rows = [
        base_row | {"tag": t, "uom": t, "value": repr(v)} for t, v in zip(texts, values)
    ]
    num_df = create_input_df(spark, "raw_num", rows)
    sub_df = create_input_df(spark, "raw_sub", [])
    pre_df = create_input_df(
        spark, "raw_pre", [base_row | {"tag": text, "stmt": "CF"} for text in texts]
    )
    fact_load.export_facts(num_df, pre_df, sub_df, None, warehouse)
    export_dir = Path(
        warehouse.path(fact_load.FACT_EXPORTS.part("2021q4").part("cash_flow"))
    )
    malformed_lines = [",,,,,nine,1,USD,17", ',,,,,open,1,"USD']
    (export_dir / "added.csv").write_text(
        "\n".join(["header", *malformed_lines, ",,,,,last,1,USD"])
    )
    loaded_df = fact_load.load_exports(warehouse).select("tag", "unit", "value")
    assert_rows_equal(loaded_df, [*zip(texts, texts, values), ("last", "USD", 1.0)])
    assert_rows_equal(
        warehouse.read(fact_load.REJECTED_EXPORTS).select("line"), zip(malformed_lines)
    )

    fact_load.export_facts(
        num_df.where("tag = 'NA'"), pre_df, sub_df, None, warehouse, 2021, 4
    )
    assert_rows_equal(
        fact_load.load_exports(warehouse, 2021, 4).select("tag"), [("NA",)]
    )
    assert warehouse.read(fact_load.REJECTED_EXPORTS).isEmpty()


def test_fact_line_numbers_are_preserved_across_file_splits(
    spark, tmp_path, tiny_tasks
):
    fact_dir = tmp_path / "2021q4" / "fact_tables"
    fact_dir.mkdir(parents=True)
    for name in ("balance_sheet", "cash_flow"):
        lines = ["﻿ticker,cik", *(f",,,,,,{line_no}," for line_no in range(2, 300))]
        (fact_dir / f"{name}.csv").write_text("\r\n".join(lines), encoding="utf-8")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        parsed_df = parse_fact_lines(read_fact_lines(spark, str(tmp_path)))
        assert_rows_equal(
            parsed_df.select("quarter", "table_name", "line_no", "value"),
            [
                ("2021q4", name, line_no, float(line_no))
                for name in ("balance_sheet", "cash_flow")
                for line_no in range(2, 300)
            ],
        )
