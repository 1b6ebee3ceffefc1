"""Helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.schemas import INPUT_TABLES


def create_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples, dicts (which may omit columns) or single values."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(
                zip(
                    arrow_schema.names,
                    row if isinstance(row, tuple) else (row,),
                    strict=True,
                )
            )
        )
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def create_input_df(spark: SparkSession, table_name: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame with the given input table's schema."""
    return create_df(spark, INPUT_TABLES[table_name].schema, rows)


def _to_nested_tuples(value):
    """Recursively convert rows, structs and arrays to tuples."""
    if isinstance(value, dict):
        return tuple(map(_to_nested_tuples, value.values()))
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    return (0, 0) if value is None else (1, value)


def collect_sorted_rows(source: DataFrame | Iterable) -> list[tuple]:
    """Collect all rows as a sorted list of plain tuples."""
    rows = source.toArrow().to_pylist() if isinstance(source, DataFrame) else source
    return sorted(map(_to_nested_tuples, rows), key=_sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    if actual == expected:
        return
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as DuckDB's result for ``sql``."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        expected = conn.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(actual_field.type)
            or actual_field.type == expected_field.type
        ), f"{actual_field} != {expected_field}"
    assert_rows_equal(actual.to_pylist(), expected.to_pylist())


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Collect ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Collect ``df`` and return the number of shuffle records written by its final plan."""

    def count_in_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        children = node.children()
        child_total = sum(
            count_in_subtree(children.apply(i)) for i in range(children.size())
        )
        if node.nodeName() != "Exchange":
            return child_total
        return child_total + node.metrics().apply("shuffleRecordsWritten").value()

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that captures the physical plan of each checkpoint, collect, count or write."""
    df_class, plans = type(spark.range(0)), []

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args, **kwargs):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df, *args, **kwargs)

        return wrapper

    action_names = "checkpoint", "collect", "count"
    patches = {
        name: with_plan_capture(getattr(df_class, name)) for name in action_names
    }
    with mock.patch.multiple(
        df_class, write=property(with_plan_capture(df_class.write.fget)), **patches
    ):
        yield plans
