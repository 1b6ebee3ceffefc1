"""Test that operators that split large groups match their unsplit equivalents."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, lead, rank, zeroifnull

from quarterbook.operators import ordering
from quarterbook.operators.components import connected_components
from quarterbook.operators.limits import first_fraction, largest_fraction, top
from quarterbook.operators.ordering import (
    SortedGroups,
    with_global_row_number,
    with_rank,
)
from quarterbook.operators.quantiles import exact_quantile
from quarterbook.operators.skew import SALT_COLUMN, salted
from tests.support import assert_rows_equal, create_df, settings


@pytest.fixture
def skewed(spark):
    """Create data with two hot keys (one null) and many rare keys; a third of the values tie."""
    rng = random.Random(3)
    groups = ["hot"] * 30 + [None] * 20 + list(map(str, range(40)))
    values = [0] * 20 + [None]
    rows = [
        (n, rng.choice(groups), rng.choice([*values, *range(-9, 30)]))
        for n in range(700)
    ]
    return create_df(spark, "id int, g string, v int", rows).repartition(6, "id")


@pytest.mark.parametrize("by", [["g"], []], ids=["grouped", "whole table"])
def test_group_functions_match_native_window_functions(skewed, tiny_tasks, by):
    window = Window.partitionBy(*by).orderBy(desc("v"), "id")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cases = {
        "before": (ordering.group_lag("v"), lag("v").over(window)),
        "after": (ordering.group_lead("v"), lead("v").over(window)),
        "nth": (ordering.row_number(), F.row_number().over(window)),
        "total": (ordering.running_total("v"), F.sum(zeroifnull("v")).over(window)),
        "peak": (ordering.running_max("id"), F.max("id").over(window)),
        "last_id": (ordering.group_max("id"), F.max("id").over(unbounded_window)),
        "size": (ordering.group_size(), F.count("*").over(unbounded_window)),
    }
    groups = SortedGroups.of(skewed, by, ["v desc", "id"])
    assert groups.has_slices
    sliced = groups.with_columns(
        **{name: group_fn for name, (group_fn, _) in cases.items()}
    )
    expected_df = skewed.withColumns(
        {name: window_col for name, (_, window_col) in cases.items()}
    )
    assert_rows_equal(sliced.rows(), expected_df)


def test_group_lag_skips_slices_emptied_by_filter(spark, tiny_tasks):
    groups = SortedGroups.of(spark.range(0, 400, 1, 4), [], "id").where(
        "id IN (1, 398)"
    )
    assert_rows_equal(
        groups.with_columns(before=ordering.group_lag("id")).rows(),
        [(1, None), (398, 1)],
    )


def test_group_of_duplicate_rows_is_split(spark, tiny_tasks):
    duplicates_df = spark.range(0, 800, 1, 8).selectExpr("'hot' AS g", "1 AS v")
    groups = SortedGroups.of(duplicates_df, "g", "v")
    assert groups.sliced.groupBy("_slice").count().agg(F.max("count")).first()[0] <= 200
    numbered_df = groups.with_columns(nth=ordering.row_number()).rows()
    assert_rows_equal(numbered_df.select("nth"), [(n,) for n in range(1, 801)])


def test_salted_join_matches_unsalted_join_and_distributes_duplicates(
    spark, tiny_tasks
):
    def create_duplicates(value_col: str, **counts: int):
        rows = [(key, 1) for key, count in counts.items() for _ in range(count)]
        return create_df(
            spark, f"k string, {value_col} int", [*rows, *[(None, 1)] * 9]
        ).coalesce(1)

    left = create_duplicates("a", left=80, right=2, both=40, cold=1, unmatched=30)
    right = create_duplicates("b", left=3, right=80, both=16, cold=2)
    salted_left, salted_right = salted(left, right, ["k"])
    joined_df = salted_left.join(salted_right, ["k", SALT_COLUMN])
    assert_rows_equal(joined_df.drop(SALT_COLUMN), left.join(right, "k"))
    max_rows_per_salt_df = (
        joined_df.groupBy("k", SALT_COLUMN).count().groupBy("k").max("count")
    )
    assert_rows_equal(
        max_rows_per_salt_df, [("left", 30), ("right", 20), ("both", 80), ("cold", 2)]
    )


def test_small_groups_are_not_sliced(skewed):
    assert not SortedGroups.of(skewed, "g", "v").has_slices


def test_ties_share_a_rank_across_slices(skewed, tiny_tasks):
    window = Window.partitionBy("g")
    window_cols = {
        "rank": rank().over(window.orderBy(desc("v"))),
        "size": F.count("*").over(window),
    }
    ranked_df = with_rank(skewed, "g", "v", "rank", "size")
    assert_rows_equal(
        ranked_df.select("id", *window_cols),
        skewed.withColumns(window_cols).select("id", *window_cols),
    )


def _rank_by_value_desc(df) -> list[tuple]:
    rows = sorted(df.collect(), key=lambda row: (row.v is None, -(row.v or 0), row.id))
    return [(*row, row_number) for row_number, row in enumerate(rows, 1)]


def test_with_global_row_number(skewed, tiny_tasks):
    assert_rows_equal(
        with_global_row_number(skewed, ["v desc", "id"]), _rank_by_value_desc(skewed)
    )
    assert with_global_row_number(skewed.limit(0), "v").collect() == []


@pytest.mark.parametrize("divisor", [1, 2, 10, 701])
def test_first_and_largest_fraction(skewed, tiny_tasks, divisor):
    expected = _rank_by_value_desc(skewed)[: 700 // divisor]
    assert_rows_equal(first_fraction(skewed, ["v desc", "id"], divisor), expected)
    assert_rows_equal(largest_fraction(skewed, "v", ["id"], divisor), expected)


def test_largest_fraction_includes_nulls_when_too_few_values(spark):
    df = create_df(
        spark, "id int, v double", [(n, 5.0 if n == 9 else None) for n in range(30)]
    )
    assert_rows_equal(
        largest_fraction(df, "v", ["id"]), [(9, 5.0, 1), (0, None, 2), (1, None, 3)]
    )


def test_top(skewed):
    expected = [
        (row_number, *row) for *row, row_number in _rank_by_value_desc(skewed)[:12]
    ]
    assert_rows_equal(top(skewed, ["v desc", "id"], 12), expected)


@pytest.mark.parametrize(
    "share", [Fraction(1, 100), Fraction(1, 2), Fraction(9, 10), Fraction(1)]
)
def test_exact_quantile(spark, tiny_tasks, share):
    rng = random.Random(5)
    groups = {
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(200)
        ],
        "one bin": [1000 + rng.random() for _ in range(200)],
        "copies": [7.0] * 50 + [0.0] * 50,
        "single": [3.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    expected = [
        (name, sorted(values)[math.ceil(share * len(values)) - 1], len(values))
        for name, values in groups.items()
    ]
    df = create_df(spark, "g string, v double", [*rows, (None, 1.0)])
    assert_rows_equal(exact_quantile(df, ["g"], "v", share), expected)


@pytest.mark.parametrize("threshold", ["10m", -1], ids=["broadcast", "shuffled"])
def test_connected_components(spark, threshold):
    chain = [f"c{n}" for n in random.Random(1).sample(range(120), 120)]
    star = [f"s{n}" for n in range(40)]
    edges = [*zip(chain, chain[1:]), *((star[7], leaf) for leaf in star)]
    edges += [("x", "y"), ("y", "x"), ("alone", "alone"), ("x", None)]
    nodes_by_root = defaultdict(list)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        roots = connected_components(
            create_df(spark, "a string, b string", edges)
        ).collect()
    for node, root in roots:
        nodes_by_root[root].append(node)
    assert sorted(map(sorted, nodes_by_root.values())) == [
        sorted(chain),
        sorted(star),
        ["x", "y"],
    ]
