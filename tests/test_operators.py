"""Test the table operators on small, inline DataFrames."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from quarterbook.operators.columns import (
    MissingColumnsError,
    empty_strings_to_null,
    star,
)
from quarterbook.operators.joins import Lookup, left_join, semi_join, anti_join
from quarterbook.operators.reshape import pivot, union_tables, unpivot
from quarterbook.operators.rows import (
    deduplicate,
    drop_null_rows,
    drop_negative,
    filter_numeric,
)
from quarterbook.operators.series import date_spine, expand_ranges, generate_series
from quarterbook.operators.summaries import (
    get_column_values,
    profile_columns,
    count_rows_by_table,
    with_scalar_value,
)
from quarterbook.session import BROADCAST_BYTES_KEY
from tests.support import assert_rows_equal, get_executed_plan, create_df, settings


@pytest.fixture
def shirts(spark):
    rows = [
        ("S", "red", 1),
        ("S", "blue's", 2),
        ("S", "red", 1),
        ("M", "red", 4),
        (None, None, 8),
    ]
    return create_df(spark, "size string, colour string, sold int", rows)


def test_star_excludes_case_insensitively_and_renames(spark):
    df = create_df(spark, "`a.b` int, `c d` int, e int", [(1, 2, 3)])
    assert df.select(star(df, ["E"], prefix="x_", suffix="_y")).columns == [
        "x_a.b_y",
        "x_c d_y",
    ]
    assert star(df, df.columns) == []
    joined_df = df.alias("one").join(df.alias("two"), "e")
    assert_rows_equal(joined_df.select(star(df, "e", alias="two")), [(1, 2)])


def test_only_empty_strings_become_null(spark):
    df = create_df(
        spark, "a string, `b.c` string, n int", [("", "", 0), (" ", "NA", None)]
    )
    assert_rows_equal(empty_strings_to_null(df), [(None, None, 0), (" ", "NA", None)])
    assert_rows_equal(
        empty_strings_to_null(df, ["A"]), [(None, "", 0), (" ", "NA", None)]
    )


def test_drop_null_rows_reports_all_missing_columns(shirts):
    assert drop_null_rows(shirts, ["size", "sold"]).count() == 4
    with pytest.raises(MissingColumnsError, match="price, brand"):
        drop_null_rows(shirts, ["price", "size", "brand"])


def test_filter_numeric_and_drop_negative(spark):
    strings_df = create_df(
        spark, "value string", ["1", " 0 ", "-2.5", "NaN", "x", None]
    )
    assert_rows_equal(filter_numeric(strings_df), [(1.0,), (0.0,), (-2.5,)])
    assert_rows_equal(
        filter_numeric(filter_numeric(strings_df)), filter_numeric(strings_df)
    )
    doubles_df = create_df(spark, "value double", [1.0, 0.0, -2.5, math.nan, None])
    assert_rows_equal(drop_negative(doubles_df), [(1.0,), (0.0,)])


@pytest.mark.parametrize(
    ("order", "kept"),
    [("v", None), ("v desc", 2), ("v ASC NULLS LAST", 1), ("-v nulls last", 2)],
)
def test_deduplicate_preserves_rows_with_nulls(spark, order, kept):
    df = create_df(
        spark,
        "k string, v int",
        [("a", 1), ("A", 2), ("a", None), (None, 5), (None, 5)],
    )
    assert_rows_equal(deduplicate(df, "lower(k)", order).select("v"), [(kept,), (5,)])


def test_lookup_is_broadcast_only_within_size_limit(spark, shirts):
    def create_lookup(note_length: int) -> Lookup:
        return Lookup.of(
            create_df(spark, "size string, note string", [("M", "x" * note_length)])
        )

    with settings(spark, {BROADCAST_BYTES_KEY: 1000}):
        small = create_lookup(900)
        large = create_lookup(1100)
    assert "BroadcastHashJoin" in get_executed_plan(shirts.join(small.rows, "size"))
    assert "Broadcast" not in get_executed_plan(shirts.join(large.rows, "size"))
    assert [lookup.narrow(shirts, ["size"]).count() for lookup in (small, large)] == [
        1,
        1,
    ]


def test_semi_join_and_anti_join(spark, shirts):
    sizes_df = create_df(spark, "size string", ["S", "S", None])
    assert semi_join(shirts, sizes_df, ["size"]).count() == 3
    assert_rows_equal(
        anti_join(shirts, sizes_df, ["size"]).select("sold"), [(4,), (8,)]
    )


def test_left_join_renames_conflicting_columns(spark, shirts):
    stock_df = create_df(spark, "size string, SOLD int, left int", [("M", 9, 3)])
    joined_df = left_join(shirts, stock_df, ["size"], "_stock")
    assert joined_df.columns == ["size", "colour", "sold", "SOLD_stock", "left"]
    assert joined_df.count() == 5


def test_pivot_counts_by_default(shirts):
    wide_df = pivot(shirts, "size", "colour", ["red", "blue's"])
    assert wide_df.columns == ["size", "red", "blue's"]
    assert_rows_equal(wide_df, [("S", 2, 1), ("M", 1, 0), (None, 0, 0)])


def test_pivot_options(shirts):
    options = {
        "then_value": "sold",
        "else_value": "NULL",
        "distinct": True,
        "slugify_names": True,
    }
    wide_df = pivot(
        shirts, [], "colour", ["R%"], "count", "ilike", prefix="Like ", **options
    )
    assert wide_df.columns == ["like_r"]
    assert_rows_equal(wide_df, [(2,)])
    with pytest.raises(ValueError, match="cmp"):
        pivot(shirts, "size", "colour", ["red"], cmp="~")


def test_unpivot_preserves_null_values(spark):
    df = create_df(
        spark, "id int, gone int, ok boolean, `a.b` string", [(1, 0, True, None)]
    )
    long_df = unpivot(df, keep="ID", remove=["GONE"], field_name="f", value_name="v")
    assert_rows_equal(long_df, [(1, "ok", "true"), (1, "a.b", None)])


def test_union_tables_merges_columns_by_name(spark):
    tables = {
        "old": create_df(spark, "id int, Name string", [(1, "a"), (9, "z")]),
        "new": create_df(
            spark, "name string, id string, age int", [("b", "2.0", 30), ("c", "x", 4)]
        ),
    }
    union_df = union_tables(tables, where="name != 'z'")
    assert union_df.columns == ["source_relation", "id", "Name", "age"]
    assert_rows_equal(
        union_df, [("old", 1, "a", None), ("new", 2, "b", 30), ("new", None, "c", 4)]
    )
    ids_df = union_tables(
        tables, include=["ID"], column_types={"id": "string"}, source_column=None
    )
    assert_rows_equal(ids_df, [("1",), ("9",), ("2.0",), ("x",)])
    with pytest.raises(ValueError, match="not both"):
        union_tables(tables, include=["id"], exclude=["age"])
    with pytest.raises(ValueError, match="no columns"):
        union_tables(tables, exclude=["id", "name", "age"])


def test_generate_series(spark):
    assert_rows_equal(generate_series(spark, 3), [(1,), (2,), (3,)])
    with pytest.raises(ValueError):
        generate_series(spark, 0)


def test_date_spine_excludes_end_date(spark):
    days_df = date_spine(spark, "day", "2018-01-01", date(2018, 1, 10))
    assert days_df.columns == ["date_day"]
    assert_rows_equal(days_df, [(date(2018, 1, day),) for day in range(1, 10)])
    months_df = date_spine(spark, "month", "2020-01-31", "2020-04-01")
    assert_rows_equal(
        months_df, [(date(2020, 1, 31),), (date(2020, 2, 29),), (date(2020, 3, 31),)]
    )
    assert date_spine(spark, "hour", "2020-01-01", "2020-01-02").count() == 24
    with pytest.raises(ValueError):
        date_spine(spark, "day", "2020-01-01", "2020-01-01")


def test_expand_ranges_splits_large_range_across_partitions(spark):
    max_int = 2**31 - 1
    ranges_df = create_df(
        spark, "a int, b int", [(1, 45_000), (max_int, max_int), (5, 4), (None, 3)]
    )
    expanded_df = expand_ranges(ranges_df, "a", "b", "n")
    assert_rows_equal(
        expanded_df.select("n"), [(n,) for n in [*range(1, 45_001), max_int]]
    )
    partition_counts_df = (
        expanded_df.where("a = 1").groupBy(spark_partition_id()).count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] <= 10_000


def test_get_column_values(shirts):
    assert_rows_equal(
        get_column_values(shirts, "colour"),
        [("red", 3, 1), ("blue's", 1, 2), (None, 1, 3)],
    )
    least_sold_df = get_column_values(
        shirts, "colour", rank_by="sum(sold)", descending=False, max_records=1
    )
    assert_rows_equal(least_sold_df, [("blue's", 1, 1)])
    assert_rows_equal(
        get_column_values(shirts, "size", where="sold > 9", default=["L"]),
        [("L", 0, 1)],
    )


def test_row_counts_include_empty_tables(shirts):
    tables = {"all": shirts, "none": shirts.limit(0)}
    assert_rows_equal(count_rows_by_table(tables), [("all", 5), ("none", 0)])
    assert_rows_equal(
        count_rows_by_table(tables, "size").where("size = 'S'"),
        [("all", "S", 3), ("none", "S", 0)],
    )


def test_profile_columns(spark):
    df = create_df(
        spark, "`a.b` string, n int", [("", 100), ("  ", None), ("\t", None), (None, 1)]
    )
    assert_rows_equal(profile_columns(df), [("a.b", 4, 1, 2, 2), ("n", 4, 2, 0, 3)])
    assert_rows_equal(
        profile_columns(df.limit(0)), [("a.b", 0, 0, 0, None), ("n", 0, 0, 0, None)]
    )


def test_with_scalar_value_uses_default_only_for_empty_query(spark, shirts):
    def collect_scalar_values(values):
        query_df = create_df(spark, "n int", values)
        return {
            row.n
            for row in with_scalar_value(shirts, query_df, "n", default=7).collect()
        }

    assert (
        collect_scalar_values([3]),
        collect_scalar_values([None]),
        collect_scalar_values([]),
    ) == ({3}, {None}, {7})
