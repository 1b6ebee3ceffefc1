"""End-to-end CLI tests: load synthetic, partly malformed files, then search and export results."""

from __future__ import annotations

import csv
import json
import uuid

import pytest

from quarterbook.cli import main
from quarterbook.jobs.fact_load import REJECTED_LINES
from quarterbook.schemas import NUM_COLUMNS, SUB_COLUMNS
from tests import samples


@pytest.fixture
def run(spark, tmp_path):
    """Run a command and return its exported rows, sorted and pipe-delimited, without headers."""

    def run_command(*args, status: int = 0) -> list[str]:
        output_dir = tmp_path / uuid.uuid4().hex
        assert main([*map(str, args), "--csv", str(output_dir)]) == status
        files = [path.read_text().splitlines()[1:] for path in output_dir.glob("*.csv")]
        return sorted(
            "|".join(fields) for lines in files for fields in csv.reader(lines)
        )

    return run_command


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    (inbox_dir / "2021q4").mkdir(parents=True)
    (inbox_dir / "2021q4.zip").write_bytes(samples.build_zip(samples.MEMBERS))
    (inbox_dir / "ticker.txt").write_text("alp\t10\nalp-b\t10\n")
    (inbox_dir / "2021q4" / "cash_flow.csv").write_text(
        "header\n,,,,,Cash,1,USD\nbroken\n"
    )
    (inbox_dir / "2021q4" / "companies.json").write_text(
        samples.MESSY_JSON_FILES[0]["content"]
    )
    return inbox_dir


def test_raw_tables_feed_marts_and_searches(run, inbox, warehouse):
    report = run("load-raw", inbox, warehouse.root, "--year", 2021, "--quarter", 4)
    assert [line.rpartition("|true|")[2] for line in report] == ["10", "8", "3", "1"]
    row_counts = ["balance_sheet_mart|1", "cash_flow_mart|0", "income_statement_mart|0"]
    assert run("build-marts", warehouse.root) == row_counts
    assert run("merge-quarters", warehouse.root) == [
        "10|2021-12-31|2022-02-15|a1|100.00||"
    ]
    assert len(run("search", warehouse.root, "2021Q4", "--company", "ALPHA")) == 4
    lines = run("search", warehouse.root, "2021Q3", "--view", "Income Statement")
    assert lines == ["Beta Corp|9|2021-09-30|Revenues|0.0|2021Q3"]
    assert run("search", warehouse.root, "2021Q4", "--count") == ["4|1"]


def test_failed_check_sets_exit_status(run, inbox, warehouse):
    run("load-raw", inbox, warehouse.root)
    assert "num_has_filing|1|error" in run("check", warehouse.root, status=1)
    assert len(run("check", warehouse.root, "--year", 2020, "--quarter", 1)) == 7


def test_stored_tables_are_counted_and_registered_with_their_views(
    spark, run, inbox, warehouse
):
    run("load-raw", inbox, warehouse.root)
    run("build-facts", warehouse.root, "--tickers", inbox / "ticker.txt")
    run("load-json", inbox, warehouse.root)
    assert {"NUM|2021q4|10", "balance_sheet|2021q4|8"} < set(
        run("status", warehouse.root)
    )
    database = f"db{uuid.uuid4().hex}"
    assert {"num", "cash_flow", "stg_cash_flow"} < set(
        run("register", warehouse.root, database)
    )
    assert spark.table(f"{database}.stg_filing_numbers").count() == 2

    (inbox / "2022q1.zip").write_bytes(samples.build_zip(samples.MEMBERS))
    run("load-facts", inbox, warehouse.root, "--year", 2022, "--quarter", 1)
    run("register", warehouse.root, database)
    staging_df = spark.table(f"{database}.stg_balance_sheet")
    assert staging_df.where("financial_tag = 'Assets' AND NOT too_long").count() == 16


def test_load_folder_and_watch_files_ingest_extracted_files(run, inbox, warehouse):
    (inbox / "2021q4" / "sub.txt").write_bytes(samples.to_tsv(samples.SUB, SUB_COLUMNS))
    (inbox / "2021q4" / "num.txt").write_bytes(samples.to_tsv(samples.NUM, NUM_COLUMNS))
    report = ["NUM|true|10", "PRE|false|0", "SUB|true|3", "TAG|false|0"]
    assert run("load-folder", inbox, warehouse.root, 2021, 4) == report
    assert (
        run("load-folder", inbox, warehouse.root, 2021, 4, "--no-line-breaks") == report
    )
    ingested = [
        line.rpartition("|")[0] for line in run("watch-files", inbox, warehouse.root)
    ]
    assert ingested == ["NUM|2021q4|1|10", "SUB|2021q4|1|3"]


def test_fact_commands(run, inbox, warehouse):
    row_counts = [
        "balance_sheet|2021q4|8",
        "cash_flow|2021q4|2",
        "income_statement|2021q4|3",
    ]
    assert run("load-facts", inbox, warehouse.root) == row_counts
    csv_report = [line.replace("2021q4", "false") for line in row_counts]
    assert run("load-csv", f"{warehouse.root}/fact_files", warehouse.root) == csv_report
    lines = run(
        "search", warehouse.root, "2021Q4", "--view", "Cash Flow", "--company", "A, Inc"
    )
    assert lines == ["Alpha, Inc.|10|2021-12-31|NetIncomeLoss|-5.0|2021Q4"] * 2
    assert run("load-csv", inbox, warehouse.root) == [
        "cash_flow|false|1",
        "cash_flow|true|1",
    ]


def test_document_commands(run, inbox, warehouse):
    assert run("load-documents", inbox, warehouse.root) == ["2021q4|4"]
    assert run("load-json", inbox, warehouse.root) == ["2021q4|6"]
    assert len(run("search", warehouse.root, "2022Q1", "--view", "Documents")) == 2


def test_search_works_with_only_json_loaded(run, inbox, warehouse):
    filing = {"filing_date": "20211105", "statement_data": {"tag": "Cash", "value": 3}}
    content = {"9": {"company_name": "Beta Corp", "filings": [filing]}}
    (inbox / "2021q4" / "companies.json").write_text(json.dumps(content))
    run("load-json", inbox, warehouse.root)
    assert run(
        "search", warehouse.root, "2021Q4", "--view", "Documents", "--count"
    ) == ["1|1"]
    results = run("search-stored", warehouse.root, "--company", "beta")
    assert results == ["documents|2021Q4|Beta Corp|9|2021-11-05|Cash|3.0|"]
    assert run("search-stored", warehouse.root, "--period", "2021Q3") == []
    assert run("search-stored", warehouse.root, "--table", "cash_flow") == []


def test_landing_commands(run, inbox, warehouse):
    assert len(run("expand", inbox, warehouse.root)) == 4
    report = ["NUM|true|10", "PRE|true|8", "SUB|true|3", "TAG|true|1"]
    assert (
        run("load-folder", f"{warehouse.root}/expanded", warehouse.root, 2021, 4)
        == report
    )
    ingested = [line.rpartition("|")[0] for line in run("watch", inbox, warehouse.root)]
    assert ingested == ["NUM|2021q4|1|10", "SUB|2021q4|1|3"]


@pytest.mark.parametrize(
    "arguments",
    [
        "load-raw in out --year 2030 --quarter 1",
        "check out --year 2021",
        "search out 2021-Q4",
    ],
)
def test_invalid_argument_exits_with_usage_error(arguments, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(arguments.split())
    assert "must be" in capsys.readouterr().err
