"""Tests for data quality checks and the check suite on passing, failing, null and empty input."""

from __future__ import annotations

import json
from datetime import UTC, datetime

import pytest

from quarterbook import quality
from quarterbook.quality import Constraints, ForeignKey
from tests.support import assert_rows_equal, create_df


def test_not_empty_string(spark):
    df = create_df(spark, "v string", ["a", "", " ", "\t", None])
    assert_rows_equal(quality.not_empty_string(df, "v"), [("",), (" ",)])
    assert_rows_equal(quality.not_empty_string(df, "v", trim_whitespace=False), [("",)])


def test_columns_equal(spark):
    df = create_df(spark, "a int, b int", [(1, 1), (1, 2), (1, None), (None, None)])
    assert_rows_equal(quality.columns_equal(df, "a", "b"), [(1, 2)])
    assert_rows_equal(
        quality.columns_equal(df, "a", "b", null_safe=True), [(1, 2), (1, None)]
    )


def test_sequential_timestamps(spark):
    hours = [datetime(2022, 1, 1, hour, tzinfo=UTC) for hour in (0, 1, 3)]
    gaps_df = quality.sequential_values(
        create_df(spark, "at timestamp", hours), "at", datepart="hour"
    )
    assert_rows_equal(gaps_df, [(hours[2], hours[1])])


@pytest.mark.parametrize(
    ("gaps", "failing"),
    [("allowed", [3]), ("not_allowed", [1, 3]), ("required", [0, 3])],
)
def test_exclusive_ranges_gap_rules(spark, gaps, failing):
    df = create_df(spark, "low int, high int", [(0, 1), (1, 2), (3, 5), (4, 6)])
    violations_df = quality.exclusive_ranges(df, "low", "high", gaps=gaps)
    assert sorted(row.low for row in violations_df.collect()) == failing


def test_exclusive_ranges_flags_null_bounds_and_zero_length(spark):
    rows = [(1, 2, 2), (2, 0, 1), (2, None, 5), (3, 0, None)]
    df = create_df(spark, "g int, low int, high int", rows)
    null_bound_rows = [(2, 0, 1, None), (2, None, 5, None), (3, 0, None, None)]
    assert_rows_equal(
        quality.exclusive_ranges(df, "low", "high", "g"),
        [(1, 2, 2, None), *null_bound_rows],
    )
    violations_df = quality.exclusive_ranges(
        df, "low", "high", "g", zero_length_allowed=True
    )
    assert_rows_equal(violations_df, null_bound_rows)
    with pytest.raises(ValueError, match="gaps"):
        quality.exclusive_ranges(df, "low", "high", gaps="sometimes")


def test_constraint_report(spark):
    tables = {
        "child": create_df(
            spark, "k int, extra int", [(1, 0), (2, 0), (2, 0), (None, 0)]
        ),
        "parent": create_df(spark, "id int", [1]),
    }
    constraints = Constraints(
        ("k",), (ForeignKey("k", "parent", "id"),), ("k", "extra"), ("K", "gone")
    )
    report_df = quality.constraint_report(tables, {"child": constraints})
    failure_counts = {
        "primary_key": 1,
        "foreign_key": 2,
        "not_null_k": 1,
        "column_set": 2,
    }
    expected = [("child", name, count, False) for name, count in failure_counts.items()]
    assert_rows_equal(report_df, [*expected, ("child", "not_null_extra", 0, True)])
