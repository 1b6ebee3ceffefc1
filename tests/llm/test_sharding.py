"""Tests for the Hilbert index and for shard balance, contiguity and pruning."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import array, lit, shiftright

from quarterbook.llm import queries
from quarterbook.llm.hilbert import hilbert_index
from quarterbook.llm.sharding import (
    shard_ranges,
    shards_to_read,
    with_shards,
    write_shards,
)
from tests import samples
from tests.llm import corpus
from tests.support import assert_rows_equal, recorded_plans, settings


def assert_shards_follow_curve_order(rows: list[dict]) -> Counter:
    """Assert contiguous slots and curve order across shards. Return the row count per shard."""
    rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    counts = Counter(row["shard"] for row in rows)
    assert [row["slot"] for row in rows] == [
        n for count in counts.values() for n in range(count)
    ]
    assert all(
        prev["curve_index"] <= curr["curve_index"] for prev, curr in pairwise(rows)
    )
    return counts


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 5), (3, 3), (4, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    coords = [shiftright("id", axis * bits) % 2**bits for axis in range(dimensions)]
    grid_df = spark.range(2 ** (dimensions * bits))
    path = sorted(grid_df.select(hilbert_index(coords, bits), array(*coords)).collect())
    assert [index for index, _ in path] == list(range(len(path)))
    for (_, prev), (_, curr) in pairwise(path):
        assert sum(abs(a - b) for a, b in zip(prev, curr)) == 1
    first_subcube = [cell for _, cell in path[: len(path) >> dimensions]]
    assert max(map(max, first_subcube)) == 2 ** (bits - 1) - 1


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid_df = spark.range(1024).selectExpr(
        "id AS doc_id",
        "'x' AS text",
        "format_string('s%02d', id % 32) AS a",
        "exp(id div 32) AS b",
    )
    sharded_df = with_shards(grid_df, ["a", "b"], 16, balance="rows")
    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert_rows_equal(written_df.select(grid_df.columns), grid_df)
    ranges = shard_ranges(written_df, ["a", "b"])
    filters = [
        {"a": ("s09", "s12")},
        {"b": (2.0, 30.0)},
        {"a": ("s09", "s09"), "b": (1.0, 1.0)},
    ]
    assert [len(shards_to_read(ranges, bounds)) for bounds in filters] == [4, 4, 1]
    expected_shard = written_df.where("a = 's09' AND b = 1").first().shard
    assert shards_to_read(ranges, filters[2]) == [expected_shard]
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded_df, str(tmp_path / "shards"))


def test_shard_bytes_are_balanced_regardless_of_partitioning(spark):
    rows = [
        (n, "x" * (n * n % 300), "en", "hot" if n % 3 else f"s{n % 7}")
        for n in range(500)
    ]
    docs_df = corpus.documents(spark, rows)
    sharded_rows = with_shards(docs_df, ["source"], 7).toArrow().to_pylist()
    shard_bytes = Counter()
    for row in sharded_rows:
        shard_bytes[row["shard"]] += len(row["text"]) + 8
    assert sorted(assert_shards_follow_curve_order(sharded_rows)) == list(range(7))
    assert all(
        abs(size - shard_bytes.total() / 7) < 308 for size in shard_bytes.values()
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_rows_equal(
            with_shards(docs_df.repartition(5), ["source"], 7), sharded_rows
        )


def test_handles_edge_case_rows_and_many_duplicates(spark, tiny_tasks):
    rows = [
        *corpus.EDGE_CASE_ROWS,
        *[(5, "again", "en", "a")] * 40,
        (6, "other", None, "b"),
    ]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    stale_shard_df = docs_df.withColumn("shard", lit("old"))
    sharded = with_shards(stale_shard_df, ["source", "n_chars"], 5, balance="rows")
    sharded = corpus.collect_and_check_passthrough(sharded)
    assert_rows_equal(
        [(row["doc_id"], row["text"]) for row in sharded], [row[:2] for row in rows]
    )
    assert sorted(assert_shards_follow_curve_order(sharded).values()) == [
        10,
        10,
        11,
        11,
        11,
    ]


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_rows_than_shards(spark, tmp_path, count):
    docs_df = corpus.documents(spark, [(n, "x") for n in range(count)])
    written_df = write_shards(
        with_shards(docs_df, ["lang"], 24, balance="rows"), str(tmp_path / "out")
    )
    assert (
        list(assert_shards_follow_curve_order(written_df.collect()).values())
        == [1] * count
    )


def test_hilbert_shards_query_runs_without_python_udfs(spark, data_dir):
    with recorded_plans(spark) as plans:
        result = queries.hilbert_shards(spark, data_dir).collect()
    assert not re.search("Python|Arrow|Pandas", "".join(plans))
    counts = assert_shards_follow_curve_order(result)
    assert (
        list(counts) == list(range(24))
        and max(counts.values()) - min(counts.values()) <= 1
    )
    texts = {
        d["doc_id"]: d["text"].encode()
        for d in samples.read_rows(data_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert_rows_equal([row[:4] for row in result], expected)
