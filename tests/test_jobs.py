"""Test the output and rerun behavior of the batch jobs on a small synthetic quarter."""

from __future__ import annotations

import csv
import json
import uuid
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from quarterbook.jobs import fact_load
from quarterbook.jobs.marts import (
    MERGED_QUARTERS,
    PrimaryKeyViolationError,
    merge_new_quarters,
    store_mart,
)
from quarterbook.jobs.publish import register_tables
from quarterbook.jobs.raw_checks import check_raw_tables
from quarterbook.plans import explore, marts
from quarterbook.plans.facts import build_statement_facts
from quarterbook.plans.filings import with_tickers
from quarterbook.queries import dashboard
from quarterbook.queries import sql_fragments as sql
from quarterbook.sources.warehouse import Warehouse
from tests import samples
from tests.samples import to_raw_rows
from tests.support import (
    assert_rows_equal,
    create_df,
    create_input_df,
    collect_sorted_rows,
)


def create_raw_tables(spark, *quarters: str):
    """Create ``num``, ``pre`` and ``sub`` with the sample rows repeated for each of ``quarters``."""
    rows_by_table = {
        "raw_num": samples.NUM,
        "raw_pre": samples.PRE,
        "raw_sub": samples.SUB,
    }
    return [
        create_input_df(
            spark,
            name,
            [row for quarter in quarters for row in to_raw_rows(rows, quarter)],
        )
        for name, rows in rows_by_table.items()
    ]


@pytest.fixture
def tickers(spark):
    return create_input_df(spark, "tickers", samples.TICKERS)


def counts(df, *columns: str) -> list[tuple]:
    return collect_sorted_rows(df.groupBy(*columns).count())


def inject_write_failure(monkeypatch, method_name: str, location_prefix: str) -> None:
    """Fail the next write under ``location_prefix`` to simulate an interrupted job."""
    original_write = getattr(Warehouse, method_name)

    def failing_write(warehouse, table, *args, **kwargs):
        if table.location.startswith(location_prefix):
            monkeypatch.undo()
            raise InterruptedError
        original_write(warehouse, table, *args, **kwargs)

    monkeypatch.setattr(Warehouse, method_name, failing_write)


def test_builds_statement_facts_from_sample_quarter(spark, tickers):
    facts_df = build_statement_facts(*create_raw_tables(spark, "2021q4"), tickers)
    assert counts(facts_df, "stmt") == [("BS", 8), ("CF", 2), ("IS", 3)]
    assert_rows_equal(
        facts_df.where("NOT cik <=> '10'").select(
            "cik", "ticker", "filing_date", "value"
        ),
        [
            ("30", None, date(2021, 1, 1), 40.0),
            (None, None, None, 1.0),
            ("9", "NA", date(2021, 9, 30), 0.0),
        ],
    )
    totals_df = explore.compute_company_totals(
        *create_raw_tables(spark, "2021q4"), tickers, ["BS"], "2021Q4"
    )
    assert_rows_equal(explore.get_top_companies(totals_df), [(1, "Alpha, Inc.", 600.0)])


def test_ticker_lookup_fills_nulls_and_is_optional(spark, tickers):
    df = create_df(
        spark, "cik string, ticker string", [("9", None), ("9", "own"), (None, None)]
    )
    assert_rows_equal(
        with_tickers(df, tickers), [("9", "NA"), ("9", "own"), (None, None)]
    )
    assert_rows_equal(
        with_tickers(df.select("cik"), None), [("9", None), ("9", None), (None, None)]
    )


def test_rebuilding_quarter_clears_partition_of_empty_statement(spark, warehouse):
    num, pre, sub = create_raw_tables(spark, "2021q3", "2021q4")
    fact_load.build_from_raw(num, pre, sub, None, warehouse)
    fact_load.build_from_raw(
        num, pre.where("stmt != 'CF'"), sub, None, warehouse, 2021, 4
    )
    counts_by_table = {
        name: counts(warehouse.read(table), "quarter")
        for name, table in fact_load.FACT_TABLES.items()
    }
    assert counts_by_table == {
        "balance_sheet": [("2021q3", 5), ("2021q4", 5)],
        "income_statement": [("2021q3", 2), ("2021q4", 2)],
        "cash_flow": [("2021q3", 1)],
    }


def test_every_csv_line_is_loaded_or_rejected(spark, warehouse):
    unknown_table_line = samples.MESSY_FACT_LINES[2] | {
        "line_id": 99,
        "table_name": "x",
    }
    lines = [*samples.MESSY_FACT_LINES, unknown_table_line]
    for _ in range(2):
        fact_load.load_csv_lines(
            create_input_df(spark, "fact_csv_lines", lines), warehouse
        )
    remaining_by_id = {line["line_id"]: line for line in lines[1:]}
    for name, table in fact_load.FACT_TABLES.items():
        loaded_rows = warehouse.read(table).collect()
        assert all(
            remaining_by_id.pop(row.line_id)["table_name"] == name
            for row in loaded_rows
        )
    expected_rejected = [
        line | {"source_path": None} for line in remaining_by_id.values()
    ]
    assert_rows_equal(warehouse.read(fact_load.REJECTED_LINES), expected_rejected)


def test_mart_accepts_custom_tags_and_validates_primary_key(spark, warehouse):
    tags = {"owned": "Assets", "lent": "Loans"}
    mart_df = marts.balance_sheet(*create_raw_tables(spark, "2021q4"), tags)
    for _ in range(2):
        stored_df = store_mart(mart_df, "small_mart", warehouse, ["cik", "filing_date"])
        assert_rows_equal(
            stored_df.select("cik", "owned", "lent"), [("10", Decimal(100), None)]
        )
    for invalid_df, key in ((mart_df.union(mart_df), "cik"), (mart_df, "lent")):
        with pytest.raises(PrimaryKeyViolationError):
            store_mart(invalid_df, "small_mart", warehouse, [key])


def _create_asset_filings(spark, *filings: tuple[str, str, str, str]):
    """Create ``num`` and ``sub`` for year-end filings given as (quarter, cik, filed, assets)."""
    sub_rows, num_rows = [], []
    for quarter, cik, filed, value in filings:
        filing = {"quarter": quarter, "adsh": f"{cik}-{filed}"}
        sub_rows.append(filing | {"cik": cik, "filed": filed, "period": "20201231"})
        num_rows.append(
            filing
            | {"tag": "Assets", "uom": "USD", "ddate": "20201231", "value": value}
        )
    return create_input_df(spark, "raw_num", num_rows), create_input_df(
        spark, "raw_sub", sub_rows
    )


def test_merging_quarters_upserts_and_resumes_after_failure(
    spark, warehouse, monkeypatch
):
    def merge_and_get_assets(*filings, **kwargs) -> dict:
        merged_df = merge_new_quarters(
            *_create_asset_filings(spark, *filings), warehouse, **kwargs
        )
        return dict(merged_df.select("cik", "total_assets").collect())

    original = ("2021q1", "1", "20210301", "10")
    amendment = ("2021q2", "1", "20210501", "20")
    assert merge_and_get_assets(original, amendment, through="2021q1") == {"1": 10}
    inject_write_failure(monkeypatch, "append", MERGED_QUARTERS.location)
    with pytest.raises(InterruptedError):
        merge_and_get_assets(original, amendment)
    assert merge_and_get_assets(original, amendment) == {"1": 20}
    stale_filing = ("2021q3", "1", "20210201", "30")
    new_filing = ("2021q3", "2", "20210801", "40")
    late_arriving_filing = ("2021q1", "3", "20210301", "50")
    assert merge_and_get_assets(stale_filing, new_filing, late_arriving_filing) == {
        "1": 20,
        "2": 40,
    }
    assert_rows_equal(
        warehouse.read(MERGED_QUARTERS), [("2021q1",), ("2021q2",), ("2021q3",)]
    )
    reprocessed_assets = merge_and_get_assets(
        original, late_arriving_filing, again="2021q1"
    )
    assert reprocessed_assets == {"1": 20, "2": 40, "3": 50}


def test_interrupted_backlog_merge_preserves_committed_quarters(
    spark, warehouse, monkeypatch
):
    backlog = _create_asset_filings(
        spark, *((f"2021q{n}", str(n), "20210301", "1") for n in (1, 2))
    )
    inject_write_failure(
        monkeypatch, "replace", "current_balance_sheet/changes/commit_no=1"
    )
    with pytest.raises(InterruptedError):
        merge_new_quarters(*backlog, warehouse)
    assert_rows_equal(warehouse.read(MERGED_QUARTERS), [("2021q1",)])
    assert_rows_equal(
        merge_new_quarters(*backlog, warehouse).select("cik"), [("1",), ("2",)]
    )


def test_single_quarter_check_matches_filings_across_quarters(spark, warehouse):
    num, pre, _ = create_raw_tables(spark, "2021q3", "2021q4")
    sub = create_input_df(spark, "raw_sub", to_raw_rows(samples.SUB * 2, "2021q3"))
    failed_checks_df = check_raw_tables(num, pre, sub, warehouse, 2021, 4).where(
        "failures > 0"
    )
    expected_warnings = [
        ("num_value_numeric", 1, "warn"),
        ("pre_stmt_accepted", 1, "warn"),
    ]
    assert_rows_equal(
        failed_checks_df, [*expected_warnings, ("num_has_filing", 1, "error")]
    )


def test_search_text_is_literal_and_optional(spark):
    names_df = create_df(spark, "name string", ["100% Öl", "1000 oil", "O'Neil", None])

    def get_matching_names(text, **kwargs) -> set:
        matches_df = explore.search_company(names_df, "name", text, **kwargs)
        return {row.name for row in matches_df.collect()}

    assert (
        get_matching_names("0% öL") == {"100% Öl"}
        and get_matching_names("' OR '1'='1") == set()
    )
    assert get_matching_names("0%l", wildcards=True) == {"100% Öl", "1000 oil"}
    assert len(get_matching_names("")) == len(get_matching_names(None)) == 4


def test_explore_queries_validate_arguments_and_export_csv(spark, messy_dir, tmp_path):
    with pytest.raises(ValueError, match="statement"):
        dashboard.explore_statement(spark, messy_dir, statement="Equity")
    with pytest.raises(ValueError, match="period"):
        dashboard.explore_raw_numbers(spark, messy_dir, period="Q4 2021")
    export_dir = tmp_path / "export"
    result_df = dashboard.explore_statement(
        spark, messy_dir, "Cash Flow", "2021Q3", "", str(export_dir)
    )
    exported_df = spark.read.csv(
        str(export_dir), result_df.schema, header=True, enforceSchema=False
    )
    assert not result_df.isEmpty()
    assert_rows_equal(exported_df, result_df)
