"""Hilbert curve sharding over multiple metadata columns, in pure Spark SQL.

Each column is quantised by percentile rank, so strings and skewed numbers fill the grid evenly.
Rows are sorted by the Hilbert index of their cell and split into contiguous ranges. Each range is
compact in all dimensions, so a filter on any of them can skip most files.

Boundaries are computed on a narrow projection. The full rows are shuffled once into task-sized
*segments* of the sort order, so neither a large shard nor a hot key ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from quarterbook.expressions import all_of, bind, named, evaluate_once
from quarterbook.llm.hilbert import hilbert_index
from quarterbook.operators.ordering import SortedGroups, row_number, running_total
from quarterbook.session import (
    run_concurrently,
    checkpoint,
    get_rows_per_task,
    get_shuffle_partitions,
)

# Per-row overhead on top of the text size. It also gives empty rows a non-zero weight.
ROW_OVERHEAD_BYTES = 8


def stored_size(text: Column) -> Column:
    """Return a document's size in bytes: its text length (0 if null) plus the row overhead."""
    return coalesce(octet_length(text), lit(0)).cast("long") + ROW_OVERHEAD_BYTES


def with_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    *,
    balance: Literal["bytes", "rows"] = "bytes",
    bits: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard`` and a zero-based ``slot`` within the shard.

    ``dimensions`` names up to five columns, each quantised to ``bits`` bits. When balanced by
    ``rows``, shard row counts differ by at most one. When balanced by ``bytes``, each shard is
    within one document of the mean size. Some shards may be empty if there are too few rows or a
    document is larger than that mean.

    Nulls sort first. Rows within a cell are ordered by text hash and id hash, so identical texts
    are adjacent and the result does not depend on the partitioning. Null ids and texts are
    allowed, and each duplicate row gets its own slot. ``docs`` is scanned twice.
    """
    if shards < 1 or balance not in ("bytes", "rows"):
        raise ValueError("shards must be positive, and balance 'bytes' or 'rows'")
    spark = docs.sparkSession
    axes = [f"axis_{axis}" for axis in range(len(dimensions))]
    rows = docs.select(
        struct("*").alias("row"),
        stored_size(named(text_col)).alias("size"),
        xxhash64(named(text_col)).alias("text"),
        xxhash64(named(id_col)).alias("id"),
        *(named(name).alias(axis) for name, axis in zip(dimensions, axes)),
    )
    metadata = checkpoint(rows.drop("row"))
    count, total_bytes = metadata.agg(
        F.count("*"), coalesce(F.sum("size"), lit(1))
    ).first()
    cells = run_concurrently(
        spark, *(partial(_quantise_axis, metadata, axis, count, bits) for axis in axes)
    )
    key = evaluate_once(
        struct(hilbert_index(cells, bits).alias("curve"), "text", "id")
    ).alias("key")

    if balance == "rows":
        shard = expr(f"(position - 1) * {shards} div {max(count, 1)}")
    else:
        shard = expr(
            f"cast(2 * through - size AS decimal(20)) * {shards} div {2 * total_bytes}"
        )
    segments, shard_starts = _find_boundaries(
        metadata.select(key, "size"), shard, total_bytes
    )
    numbered = _with_positions(rows.select(key, "row"), segments)

    shard_ids, starts = (
        _array_literal(column, "bigint") for column in _transpose_rows(shard_starts, 2)
    )
    index = _binary_search_floor(starts, len(shard_starts), col("position"))
    row = (
        col("row")
        .withField("curve_index", col("key.curve"))
        .withField("shard", shard_ids[index].cast("int"))
        .withField("slot", col("position") - starts[index])
    )
    return numbered.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the output of :func:`with_shards` to a new directory and read it back.

    The Parquet output is partitioned by shard, and each file holds consecutive slots.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def shard_ranges(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return per-``shard`` statistics: ``rows`` and each dimension's ``least`` and ``greatest``."""

    def agg_dimensions(agg_fn: Callable[[Column], Column]) -> Column:
        return struct(*(agg_fn(named(name)).alias(name) for name in dimensions))

    stats = sharded.groupBy("shard").agg(
        F.count("*"), agg_dimensions(F.min), agg_dimensions(F.max)
    )
    return stats.toDF("shard", "rows", "least", "greatest")


def shards_to_read(
    ranges: DataFrame, query_bounds: Mapping[str, tuple[Any, Any]]
) -> list[int]:
    """Return the shards whose min/max ranges overlap all of the inclusive ``query_bounds``."""
    overlaps = all_of(
        (col("greatest")[name] >= low) & (col("least")[name] <= high)
        for name, (low, high) in query_bounds.items()
    )
    return sorted(
        shard for (shard,) in ranges.where(overlaps).select("shard").collect()
    )


def _quantise_axis(rows: DataFrame, axis: str, count: int, bits: int) -> Column:
    """Map each value of the column ``axis`` to a grid cell by its mid-rank among all rows."""
    value_counts = SortedGroups.of(rows.groupBy(axis).count(), [], axis)
    ranked = value_counts.with_columns(through=running_total("count")).rows()
    cell = expr(f"(2 * through - count) * {1 << bits} div {2 * max(count, 1)}")
    buckets = sorted(
        ranked.where(col(axis).isNotNull()).groupBy(cell).agg(F.min(axis)).collect()
    )
    if not buckets:
        return expr("0L")
    cells, lower_bounds = _transpose_rows(buckets, 2)
    index = _binary_search_floor(lit(lower_bounds), len(lower_bounds), col(axis))
    return when(col(axis).isNull(), 0).otherwise(_array_literal(cells, "bigint")[index])


def _find_boundaries(
    df: DataFrame, shard: Column, total_bytes: int
) -> tuple[list[Row], list[Row]]:
    """Return the start boundaries of the segments and of the shards.

    A segment is described by its first ``key``, that key's ``position`` and its row count
    (``copies``). The segment count is at most the number of shards plus shuffle partitions.
    """
    sorted_keys = SortedGroups.of(df, [], "key").with_columns(
        position=row_number(), through=running_total("size")
    )
    numbered = checkpoint(sorted_keys.rows())
    bucket = expr(
        f"(through - 1) div {-(-total_bytes // get_shuffle_partitions(df.sparkSession))}"
    )
    by_segment = numbered.groupBy(shard.alias("shard"), bucket.alias("stretch"))
    starts = checkpoint(
        by_segment.agg(F.min("key").alias("key"), F.min("position").alias("position"))
    )
    by_start_key = numbered.join(broadcast(starts), "key", "left_semi").groupBy("key")
    segments = by_start_key.agg(
        F.min("position").alias("position"), F.count("*").alias("copies")
    )
    return sorted(segments.collect()), sorted(
        starts.groupBy("shard").min("position").collect()
    )


def _with_positions(rows: DataFrame, segments: Sequence[Row]) -> DataFrame:
    """Add a one-based global ``position`` ordered by ``key``, sorting each segment separately."""
    keys, positions, key_counts = _transpose_rows(segments, 3)
    key_literals = [
        f"({curve}L, {text_hash}L, {id_hash}L)" for curve, text_hash, id_hash in keys
    ]
    start_keys = _array_literal(
        key_literals, "struct<curve: bigint, text: bigint, id: bigint>"
    )
    rows = rows.withColumn(
        "segment", _binary_search_floor(start_keys, len(keys), col("key"))
    )
    # Key boundaries cannot separate duplicate rows, so segments skewed by them are split further.
    rows_per_task = get_rows_per_task(rows.sparkSession)
    skewed_segments = [
        segment for segment, count in enumerate(key_counts) if count > rows_per_task
    ]
    is_skewed = col("segment").isin(skewed_segments)
    repartitioned = rows.where(~is_skewed).repartitionById(max(len(keys), 1), "segment")
    window = Window.partitionBy("segment").orderBy("key")
    ranked = repartitioned.withColumn("rank", F.row_number().over(window))
    if skewed_segments:
        skewed_groups = SortedGroups.of(rows.where(is_skewed), "segment", "key")
        ranked = ranked.unionByName(
            skewed_groups.with_columns(rank=row_number()).rows()
        )
    segment_offset = _array_literal(positions, "bigint")[col("segment")] - 1
    return ranked.withColumn("position", segment_offset + col("rank"))


def _transpose_rows(rows: Sequence[Sequence], num_columns: int) -> list[list]:
    return [[row[column] for row in rows] for column in range(num_columns)]


def _array_literal(values: Sequence[int | str], element_type: str) -> Column:
    """Parse numbers or SQL strings as an array literal, much faster than composing Columns."""
    return expr(f"array({', '.join(map(str, values))})").cast(f"array<{element_type}>")


def _binary_search_floor(array: Column, length: int, value: Column) -> Column:
    """Return the last index in the ascending ``array`` with an element <= ``value``, or 0."""
    steps = _array_literal(
        [1 << power for power in reversed(range(length.bit_length()))], "int"
    )

    def search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(get(array, index + step) <= target, index + step).otherwise(
                index
            )

        return aggregate(steps, lit(0), advance)

    return bind(value, search)
