"""Tests for warehouse table writes, overwrites and catalog lookups."""

from __future__ import annotations

import os
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from quarterbook.jobs.refresh import describe_quarters, refresh_quarter
from quarterbook.session import (
    CHECKPOINT_DIR_KEY,
    RECOMMENDED_SETTINGS,
    build_session,
    run_concurrently,
    make_scratch_path,
    get_checkpoint_dir,
)
from quarterbook.sources import files
from quarterbook.sources.catalog import (
    write_quarter_shards,
    find_tables_by_pattern,
    union_by_pattern,
)
from quarterbook.sources.inputs import read_table
from quarterbook.sources.keyed_table import KeyedTable
from quarterbook.sources.table import Table, string_columns
from quarterbook.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, create_df, settings

NUMBERS_TABLE = Table(
    "numbers", string_columns("adsh", "value", "quarter"), ("quarter",)
)
STORED_ROWS = [("a", "1", "2021q3"), ("a", "1", "2021q3"), ("b", "x", "2021q4")]


@pytest.fixture
def loaded(spark, warehouse):
    warehouse.replace(
        NUMBERS_TABLE, create_df(spark, NUMBERS_TABLE.schema, STORED_ROWS)
    )
    return warehouse


def inject_task_failure(df, column: str):
    """Return ``df`` with a final task that fails after the other tasks have written their files."""
    failing_df = df.sparkSession.range(0, 1, 1, 1).select(
        raise_error(lit("stopped")).alias(column)
    )
    return df.unionByName(failing_df, allowMissingColumns=True)


def test_append_creates_the_table_and_fills_defaults(spark, warehouse):
    columns = {"n": "int", "note": "string", "created_at": "timestamp"}
    table = Table("log", columns, defaults={"created_at": "current_timestamp()"})
    assert warehouse.read(table).dtypes == list(columns.items())
    start_time = datetime.now(UTC)
    for text in ("1", "2"):
        warehouse.append(table, create_df(spark, "ignored int, N string", [(0, text)]))
    stored_df = warehouse.read(table).withColumn(
        "created_at", col("created_at") >= start_time
    )
    assert_rows_equal(stored_df, [(1, None, True), (2, None, True)])


def test_refresh_overwrites_only_the_target_partition(spark, loaded):
    other_partition_files = loaded.read(NUMBERS_TABLE, ["2021q3"]).inputFiles()
    for _ in range(2):
        corrected_df = create_df(spark, "adsh string, value string", [("c", "2")])
        refresh_quarter(corrected_df, NUMBERS_TABLE, loaded, 2021, 4)
        assert_rows_equal(
            loaded.read(NUMBERS_TABLE), [*STORED_ROWS[:2], ("c", "2", "2021q4")]
        )
    assert loaded.read(NUMBERS_TABLE, ["2021q3"]).inputFiles() == other_partition_files


def test_refresh_with_empty_input_clears_the_partition(spark, loaded):
    assert_rows_equal(
        describe_quarters(loaded.read(NUMBERS_TABLE)),
        [("2021q3", 2, 1, 0), ("2021q4", 1, 1, 1)],
    )
    refresh_quarter(NUMBERS_TABLE.empty(spark), NUMBERS_TABLE, loaded, 2021, 4)
    assert_rows_equal(loaded.read(NUMBERS_TABLE), STORED_ROWS[:2])


def test_glob_characters_in_quarter_do_not_affect_other_partitions(spark, loaded):
    glob_rows = [("c", "2", "*"), ("c", "2", "x,2021q3")]
    loaded.replace_quarters(
        NUMBERS_TABLE,
        create_df(spark, NUMBERS_TABLE.schema, glob_rows),
        lambda: ["*", "x,2021q3"],
    )
    assert_rows_equal(loaded.read(NUMBERS_TABLE), [*STORED_ROWS, *glob_rows])


def test_failed_refresh_preserves_existing_rows_and_can_be_retried(spark, loaded):
    corrected_df = create_df(spark, NUMBERS_TABLE.schema, [("c", "2", "2021q4")])
    with pytest.raises(PySparkException, match="stopped"):
        refresh_quarter(
            inject_task_failure(corrected_df, "adsh"), NUMBERS_TABLE, loaded, 2021, 4
        )
    assert_rows_equal(loaded.read(NUMBERS_TABLE), STORED_ROWS)
    refresh_quarter(corrected_df, NUMBERS_TABLE, loaded, 2021, 4)
    assert_rows_equal(
        loaded.read(NUMBERS_TABLE), [*STORED_ROWS[:2], ("c", "2", "2021q4")]
    )


def test_refresh_rejects_rows_from_another_quarter(spark, loaded):
    with pytest.raises(PySparkException, match="another quarter"):
        refresh_quarter(
            create_df(spark, NUMBERS_TABLE.schema, STORED_ROWS),
            NUMBERS_TABLE,
            loaded,
            2021,
            4,
        )
    assert_rows_equal(loaded.read(NUMBERS_TABLE), STORED_ROWS)


def test_materialize(spark, warehouse):
    for kind, in_catalog, on_disk in [
        ("view", 1, 0),
        ("table", 1, 1),
        ("ephemeral", 0, 0),
    ]:
        name = f"model_as_{kind}"
        assert warehouse.materialize(spark.range(3), name, kind).count() == 3
        assert spark.catalog.tableExists(name) == in_catalog
        assert Path(warehouse.root, name).exists() == on_disk
    warehouse.materialize(spark.range(1), "model_as_table", "table")
    assert spark.table("model_as_table").count() == 1
    with pytest.raises(ValueError, match="kind"):
        warehouse.materialize(spark.range(1), "model", "snapshot")


@pytest.mark.parametrize("name", ["", ".", "..", "a/../..", "/a"])
def test_table_path_must_be_a_warehouse_subdirectory(spark, loaded, name):
    with pytest.raises(ValueError, match="folder of its own"):
        loaded.materialize(spark.range(1), name, "table")
    assert_rows_equal(loaded.read(NUMBERS_TABLE), STORED_ROWS)


def test_shard_tables_are_named_by_quarter(spark, warehouse):
    database = f"db{uuid.uuid4().hex}"
    write_quarter_shards(
        create_df(spark, NUMBERS_TABLE.schema, STORED_ROWS), "n", warehouse, database
    )
    expected = [(f"n_{quarter}", adsh, value) for adsh, value, quarter in STORED_ROWS]
    assert_rows_equal(union_by_pattern(spark, database, "%"), expected)


def test_registered_tables_are_found_by_pattern(spark, loaded):
    database = f"db{uuid.uuid4().hex}"
    loaded.register(NUMBERS_TABLE, database)
    assert_rows_equal(spark.table(f"{database}.numbers"), STORED_ROWS)
    for quarter, name in [
        ("2021q3", "n_q3"),
        ("2021q4", "n_q4"),
        ("2021q4", "n_q4_backup"),
    ]:
        loaded.register(NUMBERS_TABLE.part(quarter), database, name)
    matched_tables = find_tables_by_pattern(spark, database.upper(), "N_Q_")
    assert matched_tables == [(database, "n_q3"), (database, "n_q4")]
    shards_df = union_by_pattern(
        spark, database, "N_Q%", exclude="%BACKUP", include=["adsh"]
    )
    assert_rows_equal(shards_df, [("n_q3", "a"), ("n_q3", "a"), ("n_q4", "b")])
    with pytest.raises(ValueError, match="No table"):
        union_by_pattern(spark, database, "n.*")


def test_register_supports_relative_warehouse_path(spark, tmp_path):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path / "with space"))
    warehouse.replace(
        NUMBERS_TABLE, create_df(spark, NUMBERS_TABLE.schema, STORED_ROWS)
    )
    database = f"db{uuid.uuid4().hex}"
    warehouse.register(NUMBERS_TABLE, database)
    assert_rows_equal(spark.table(f"{database}.numbers"), STORED_ROWS)


def test_keyed_table_upsert_handles_replays_failures_and_compaction(spark, warehouse):
    schema = "k string, v int"
    table_def = Table("keyed", {"k": "string", "v": "int"})
    table = KeyedTable(warehouse, table_def, ["k"], compact_every=2)
    assert (table.last_commit(), table.read().collect()) == (-1, [])
    expected = {}
    for commit_id, changes in enumerate(
        [{"a": 1, "b": 1}, {"a": None}, {}, {"c": 3}, {"b": 4}]
    ):
        with pytest.raises(Exception, match="stopped"):
            table.upsert(
                inject_task_failure(create_df(spark, schema, [("z", 0)]), "k"),
                commit_id,
            )
        assert_rows_equal(table.read(), expected.items())
        table.upsert(create_df(spark, schema, changes.items()), commit_id)
        table.upsert(create_df(spark, schema, [("replayed", 0)]), commit_id)
        expected |= changes
    assert_rows_equal(table.read(), expected.items())
    assert_rows_equal(
        table.read(keys=create_df(spark, "k string", ["b", "b", "x"])), [("b", 4)]
    )


def test_missing_ticker_list_reads_as_empty(spark, tmp_path):
    assert read_table(spark, str(tmp_path), "tickers").collect() == []
    with pytest.raises(PySparkException, match="raw_sub"):
        read_table(spark, str(tmp_path), "raw_sub")


def test_staging_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    unrelated_path = make_scratch_path(spark, "job")
    assert unrelated_path.startswith(
        spark.conf.get(CHECKPOINT_DIR_KEY, get_checkpoint_dir(spark))
    )
    spark.range(1).write.parquet(unrelated_path)
    with files.staged(spark.range(4)) as staged_df:
        paths = staged_df.inputFiles()
        assert staged_df.count() == 4 and all(
            get_checkpoint_dir(spark).split(":")[-1] in p for p in paths
        )
    assert files.exists(spark, unrelated_path) and not any(
        files.exists(spark, path) for path in paths
    )


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_cluster_config_overrides_recommended_settings(spark):
    key = "spark.sql.files.maxPartitionBytes"
    assert spark.conf.get(key) == RECOMMENDED_SETTINGS[key]
    with settings(spark, {key: "1g"}):
        assert build_session().conf.get(key) == "1g"
