"""Compare file-based queries that have no SQL equivalent with a pure Python reference."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest
from quarterbook.queries import dashboard, statements, streams
from tests import brute_force
from tests.samples import read_rows
from tests.support import assert_rows_equal


@pytest.fixture(params=["data_dir", "messy_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_archives_to_fact_tables(spark, folder):
    tickers = read_rows(folder, "tickers")
    expected = [
        row
        for archive in read_rows(folder, "archives")
        for row in brute_force.facts(archive, tickers)
    ]
    assert_rows_equal(statements.archives_to_fact_tables(spark, folder), expected)


def test_stream_archive_ingest(spark, folder):
    file_stats = defaultdict(list)
    for archive in read_rows(folder, "archives"):
        for name in ("sub", "num"):
            if (records := brute_force.member(archive, name)) is not None:
                group_key = name.upper(), brute_force.parse_quarter(archive)
                file_stats[group_key].append((len(records), archive["landed_at"]))
    expected = [
        (
            *group_key,
            len(stats),
            sum(row_count for row_count, _ in stats),
            max(ts for _, ts in stats),
        )
        for group_key, stats in file_stats.items()
    ]
    assert_rows_equal(streams.stream_archive_ingest(spark, folder), expected)


def _parse_fact_lines(input_dir: str) -> list[tuple]:
    return [
        (row["line_id"], row["table_name"], brute_force.parse_fact_line(row["line"]))
        for row in read_rows(input_dir, "fact_csv_lines")
        if row["line_no"] != 1
    ]


def test_load_fact_csv(spark, folder):
    expected = [
        (line_id, table, fact is None, *(fact or [None] * 8))
        for line_id, table, fact in _parse_fact_lines(folder)
    ]
    assert_rows_equal(statements.load_fact_csv(spark, folder), expected)


def test_stage_statements(spark, folder):
    max_lengths = {0: 10, 1: 20, 4: 2, 5: 100, 7: 10}
    expected = [
        (
            line_id,
            table,
            *fact,
            any(len(fact[i] or "") > limit for i, limit in max_lengths.items()),
        )
        for line_id, table, fact in _parse_fact_lines(folder)
        if fact is not None
    ]
    assert_rows_equal(statements.stage_statements(spark, folder), expected)
    for table in ("balance_sheet", "income_statement", "cash_flow"):
        assert spark.table(f"stg_{table}").count() == sum(
            row[1] == table for row in expected
        )


def _read_documents(input_dir: str) -> list[tuple]:
    return list(brute_force.documents(read_rows(input_dir, "company_json_files")))


def _extract_fact_fields(fact: dict) -> tuple:
    return tuple(map(fact.get, ("adsh", "tag", "value", "unit")))


def test_explore_documents(spark, folder):
    expected = [
        (name, cik, filing_date, _extract_fact_fields(fact), "2021Q4")
        for _, cik, name, facts in _read_documents(folder)
        for fact in facts
        if "holding" in (name or "").lower()
        and (filing_date := brute_force.day(fact.get("filing_date")))
        and date(2021, 10, 1) <= filing_date <= date(2021, 12, 31)
    ]
    assert expected
    assert_rows_equal(dashboard.explore_documents(spark, folder), expected)
