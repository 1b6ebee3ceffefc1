"""Test that streaming results match batch regardless of arrival order, restarts and replays."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from quarterbook.queries import streams_sql
from quarterbook.schemas import NUM_COLUMNS
from quarterbook.sources.inputs import stream_table
from quarterbook.sources.warehouse import Warehouse
from quarterbook.streaming import ingest
from quarterbook.streaming.latest_filings import latest_filings, track_latest_filings
from quarterbook.streaming.load_state import get_load_state_table, track_load_states
from tests import brute_force, samples
from tests.support import assert_matches_sql, assert_rows_equal

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def run_with_one_crash(monkeypatch, start_query) -> None:
    """Fail a streaming query after its first write but before Spark commits, then restart it."""
    original_replace = Warehouse.replace

    def write_then_crash(*args, **kwargs):
        original_replace(*args, **kwargs)
        raise InterruptedError("crashed")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(Warehouse, "replace", write_then_crash)
        start_query().awaitTermination()
    start_query().awaitTermination()


def split_into_batches(
    messy_dir: str, table_name: str, num_batches: int
) -> list[list[dict]]:
    rows = samples.read_rows(messy_dir, table_name)
    random.Random(2).shuffle(rows)
    return [rows[batch_id::num_batches] for batch_id in range(num_batches)]


def write_input_batch(
    input_dir: Path, table_name: str, batch_id: int, rows: list[dict]
) -> None:
    samples.write_table(
        input_dir / f"{table_name}.parquet" / f"wave-{batch_id}.parquet",
        table_name,
        rows,
    )


def test_latest_filings(spark, warehouse, messy_dir, tmp_path, monkeypatch):
    def start_query():
        return track_latest_filings(
            stream_table(spark, str(tmp_path), "raw_sub"), warehouse
        )

    for batch_id, rows in enumerate(split_into_batches(messy_dir, "raw_sub", 3)):
        write_input_batch(tmp_path, "raw_sub", batch_id, rows)
        run_with_one_crash(monkeypatch, start_query)
    stored_df = latest_filings(warehouse).read()
    assert_matches_sql(stored_df, streams_sql.STREAM_LATEST_FILINGS, messy_dir)


def test_load_states_are_independent_of_arrival_order(
    spark, warehouse, messy_dir, tmp_path, monkeypatch
):
    def start_query():
        streams = (
            stream_table(spark, str(tmp_path), name) for name in ("raw_sub", "raw_num")
        )
        return track_load_states(*streams, warehouse)

    sub_batches = split_into_batches(messy_dir, "raw_sub", 2)
    num_batches = split_into_batches(messy_dir, "raw_num", 2)
    batches = [
        ([], num_batches[0]),
        (sub_batches[0], []),
        (sub_batches[1], num_batches[1]),
    ]
    for batch_id, (sub, num) in enumerate(batches):
        write_input_batch(tmp_path, "raw_sub", batch_id, sub)
        write_input_batch(tmp_path, "raw_num", batch_id, num)
        run_with_one_crash(monkeypatch, start_query)
    states_df = (
        get_load_state_table(warehouse)
        .read()
        .drop("filing_quarter", "numbers_by_quarter")
    )
    assert_matches_sql(states_df, streams_sql.STREAM_FILING_NUMBERS, messy_dir)


def test_restart_loads_only_new_matching_files(spark, warehouse, messy_dir, tmp_path):
    batches = split_into_batches(messy_dir, "raw_num", 2)
    input_dir = tmp_path / "inbox"
    samples.write_table(input_dir / "other.parquet", "raw_num", batches[0])
    for batch_id, rows in enumerate([*batches, None]):
        if rows:
            samples.write_table(input_dir / f"{batch_id}-num.parquet", "raw_num", rows)
        stream_df = ingest.read_parquet_stream(
            spark, str(input_dir), "num", "*num.parquet"
        )
        ingest.ingest_files(stream_df, "num", warehouse).awaitTermination()
    stored_df = warehouse.read(ingest.FILE_TABLES["num"])
    assert_rows_equal(
        stored_df.selectExpr("right(source_file, 13)", "tag", "data_date", "value"),
        [
            (
                f"{batch_id}-num.parquet",
                row["tag"] or None,
                brute_force.day(row["ddate"]),
                brute_force.number(row["value"]),
            )
            for batch_id, rows in enumerate(batches)
            for row in rows
        ],
    )


def test_text_ingest_uses_per_file_headers_and_skips_invalid_files(
    spark, warehouse, tmp_path, monkeypatch
):
    def start_query():
        return ingest.ingest_text_folder(
            str(tmp_path / "inbox"), warehouse, prefix="{,late-}"
        )

    num_tsv = samples.to_tsv(samples.NUM, NUM_COLUMNS)
    batches = [
        {"2020q1/sub.txt": samples.MEMBERS["sub.txt"], "2020q1/num.txt": num_tsv},
        {
            "2020q1/7/num.txt": samples.to_tsv(
                samples.NUM, ["value", "uom", "tag", "adsh"]
            ),
            "2020q1/8/num.txt": num_tsv + b"short\n",
            "2020q1/late-num.txt": num_tsv,
            "2020q1/other-num.txt": num_tsv,
            "misplaced/sub.txt": samples.MEMBERS["sub.txt"],
        },
    ]
    for batch in batches:
        for relative_path, content in batch.items():
            path = tmp_path / "inbox" / relative_path
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content)
        run_with_one_crash(monkeypatch, start_query)
    status_df = ingest.publish_load_status(warehouse, ingest.TEXT_FILE_TARGET).drop(
        "last_landed_at"
    )
    assert_rows_equal(status_df, [("SUB", "2020q1", 1, 3), ("NUM", "2020q1", 3, 30)])
    reordered_df = ingest.read_ingested_rows(warehouse, ingest.TEXT_FILE_TARGET).where(
        "archive_id = 7"
    )
    expected = [
        (row["adsh"], None, brute_force.number(row["value"])) for row in samples.NUM
    ]
    assert_rows_equal(reordered_df.select("adsh", "data_date", "value"), expected)
    rejected_df = ingest.read_ingest_log(warehouse, ingest.TEXT_FILE_TARGET).where(
        "error IS NOT NULL"
    )
    rejected_paths_df = rejected_df.selectExpr(
        "substring_index(source_path, '/inbox/', -1)"
    )
    assert_rows_equal(
        rejected_paths_df, [("2020q1/8/num.txt",), ("misplaced/sub.txt",)]
    )
