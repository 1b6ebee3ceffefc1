"""Test that normalization limits ``num`` shuffles when filings and tags are too big to broadcast."""

from __future__ import annotations

import re

import pytest

from quarterbook.jobs import normalize
from quarterbook.quality import Constraints, constraint_report
from quarterbook.session import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY
from tests.support import (
    assert_rows_equal,
    create_df,
    create_input_df,
    recorded_plans,
    settings,
    count_shuffled_rows,
)


@pytest.fixture
def raw_tables(spark):
    """Create 200 filings (50 standard facts and 1 custom each), 500 duplicates and 4 orphans."""
    filings = [f"a{n}" for n in range(200)]
    base_row = {"ddate": "20201231", "qtrs": "0"}
    keys = [(adsh, "T", "v", f"u{n}") for adsh in filings for n in range(50)]
    keys += [(adsh, "Own", adsh, None) for adsh in filings] + [keys[0]] * 500
    keys += [(adsh, "T", "v", None) for adsh in ("absent", None)]
    keys += [("a1", "T", version, None) for version in ("absent", None)]
    num_rows = [
        dict(zip(("adsh", "tag", "version", "uom"), key), value="1") for key in keys
    ]
    tables = {
        "raw_sub": [{"adsh": adsh, "cik": "1"} for adsh in filings],
        "raw_num": [base_row | row for row in num_rows],
        "standard_tags": [{"tag": "T", "version": "v", "tlabel": "Standard"}],
        "custom_tags": [
            {"tag": "Own", "version": adsh, "tlabel": "Custom"} for adsh in filings
        ],
    }
    return [create_input_df(spark, name, rows) for name, rows in tables.items()]


def test_validation_avoids_shuffle_and_enrichment_shuffles_once(
    spark, raw_tables, warehouse
):
    with settings(spark, {BROADCAST_BYTES_KEY: 2000}):
        with recorded_plans(spark) as plans:
            normalize.build_normalized_tables(*raw_tables, warehouse)
        assert count_shuffled_rows(normalize.read_enriched_numbers(warehouse)) < 12_000
    (validation_plan,) = {plan for plan in plans if "unknown filing" in plan}
    assert not re.search(r"\bExchange ", validation_plan)


@pytest.mark.parametrize("broadcast_bytes", [0, 2000])
def test_row_counts_reconcile_with_hot_keys_rare_tags_and_orphans(
    spark, raw_tables, warehouse, broadcast_bytes
):
    with settings(
        spark, {BROADCAST_BYTES_KEY: broadcast_bytes, ROWS_PER_TASK_KEY: 400}
    ):
        normalize.build_normalized_tables(*raw_tables, warehouse)
        counts_df = (
            normalize.read_enriched_numbers(warehouse)
            .groupBy("tlabel", "source_rows")
            .count()
        )
        assert_rows_equal(
            counts_df, [("Standard", 1, 9999), ("Standard", 501, 1), ("Custom", 1, 200)]
        )
    reasons_df = warehouse.read(normalize.REJECTED_NUMBERS).groupBy("reason").count()
    assert_rows_equal(reasons_df, [("unknown filing", 2), ("unknown tag", 2)])


def test_hash_collisions_are_not_reported_as_duplicate_keys(spark):
    # Nulls do not change the hash, so the first two keys collide.
    df = create_df(
        spark, "a string, b string", [("x", None), (None, "x"), *[("y", None)] * 2]
    )
    report_df = constraint_report({"rows": df}, {"rows": Constraints(("a", "b"))})
    assert_rows_equal(report_df.select("failures"), [(1,)])
