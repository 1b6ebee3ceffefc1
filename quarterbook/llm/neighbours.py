"""Nearest neighbour search by inner product, as a block matrix join over int8 vectors.

Queries and candidates are hash-partitioned into bounded-size blocks and quantised once. Each pair
of a query block and a candidate block forms a *tile*. Multiplying a tile's int8 codes estimates
each score within a known error bound, which prunes nearly all pairs. The remaining pairs are
rescored from the original vectors and pushed onto a top-k heap per query. Each task reuses its
heaps across tiles, and the heaps of all tasks are merged into the final result. Pruning never
discards a true neighbour, so recall is 1.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from quarterbook.expressions import named
from quarterbook.operators.joins import lookup

_MAX_QUANTISED_VALUE = 127
# Approximate number of query-candidate pairs scored per batch within a tile.
_STRIP_PAIRS = 1 << 20
_BLOCK = "ids binary, digests binary, codes binary, scales binary, errors binary, vectors binary"


class _Block(NamedTuple):
    """Vectors equal to ``scales * (codes + residual)``; ``errors`` bounds the residual norm."""

    ids: np.ndarray
    digests: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray
    vectors: np.ndarray


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_own: bool = True,
    block_values: int = 1 << 19,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision inner product of the original vectors. Ranks start at 1, with
    ties broken by ascending id. ``exclude_own`` skips candidates with the same id as the query.
    Each block holds about ``block_values`` vector components.

    Rows with a null id are dropped, as are vectors that are null, zero or empty or have a null or
    non-finite component. Only vectors of the same length are compared. Rows are deduplicated by id
    and vector; queries that share only an id are ranked separately. A query with fewer than ``k``
    candidates returns all of them, and one with no candidates returns no rows. Other columns are
    ignored.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    query_df, candidate_df = (
        _filter_valid_vectors(df, id_col, vector_col) for df in (queries, candidates)
    )
    n_blocks = ceil(count("*") * col("length") / block_values)
    grid = lookup(
        query_df.groupBy("length")
        .agg(n_blocks.alias("rows"))
        .join(candidate_df.groupBy("length").agg(n_blocks.alias("columns")), "length")
    )
    left = _build_blocks(query_df, grid, "rows").withColumnsRenamed(
        {"index": "row", "block": "queries"}
    )
    right = _build_blocks(candidate_df, grid, "columns").withColumnsRenamed(
        {"index": "column"}
    )
    tiles = _replicate_blocks(left, grid, "columns", "column").join(
        _replicate_blocks(right, grid, "rows", "row").hint("merge"),
        ["length", "row", "column"],
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_tiles = (
            tile.as_py() for batch in batches for tile in batch.to_struct_array()
        )
        for (length, _), group in groupby(
            local_tiles, lambda tile: (tile["length"], tile["row"])
        ):
            heaps = []
            for tile in group:
                block = _unpack_block(tile["queries"], length)
                heaps = heaps or [[] for _ in block.ids]
                _search_tile(
                    block, _unpack_block(tile["block"], length), heaps, k, exclude_own
                )
            yield _heap_rows(block, heaps)

    matches = tiles.mapInArrow(
        search, "query_id long, digest long, vec_id long, score double"
    )
    rank_window = Window.partitionBy("query_id", "digest").orderBy(
        desc("score"), "vec_id"
    )
    ranked = matches.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Quantise non-zero vectors into int8 codes, scales and error bounds in units of the scale."""
    max_abs = np.abs(vectors).max(axis=1).astype(np.float64)
    scaled = vectors / max_abs[:, None] * _MAX_QUANTISED_VALUE
    codes = np.rint(scaled)
    # Add a small margin for floating-point rounding error.
    errors = np.linalg.norm(scaled - codes, axis=1) + 1e-6
    return codes.astype(np.int8), max_abs / _MAX_QUANTISED_VALUE, errors


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return coalesce(F.abs(component) < float("inf"), lit(False))

    vectors = df.select(
        named(id_col).cast("long").alias("id"), named(vector_col).alias("vector")
    )
    if dict(vectors.dtypes)["vector"] != "array<float>":
        vectors = vectors.withColumn("vector", col("vector").cast("array<double>"))
    is_valid = forall("vector", is_finite) & exists("vector", lambda value: value != 0)
    valid_df = vectors.where(col("id").isNotNull() & is_valid)
    return valid_df.withColumns(
        {"length": size("vector"), "digest": xxhash64("id", "vector")}
    )


def _build_blocks(vectors: DataFrame, grid: DataFrame, count_col: str) -> DataFrame:
    """Build one quantised ``block`` per ``length`` and hash bucket ``index`` < ``count_col``."""

    def pack(rows: pa.Table) -> pa.Table:
        values = (
            rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        )
        block = _Block(
            rows["id"].to_numpy(), rows["digest"].to_numpy(), *quantise(values), values
        )
        packed = {name: [array.tobytes()] for name, array in block._asdict().items()}
        return pa.table(
            {"length": rows["length"][:1], "index": rows["index"][:1], **packed}
        )

    deduped = vectors.dropDuplicates(["id", "digest"]).join(grid, "length")
    bucketed = deduped.withColumn("index", pmod("digest", count_col)).groupBy(
        "length", "index"
    )
    packed = bucketed.applyInArrow(pack, f"length int, index long, {_BLOCK}")
    return packed.select("length", "index", struct(*_Block._fields).alias("block"))


def _replicate_blocks(
    blocks: DataFrame, grid: DataFrame, count_col: str, alias: str
) -> DataFrame:
    """Replicate each block once per block on the other side of the join."""
    other_index = explode(sequence(expr("0L"), col(count_col) - 1)).alias(alias)
    return blocks.join(grid, "length").select(*blocks.columns, other_index)


def _unpack_block(packed: dict[str, bytes], length: int) -> _Block:
    ids, digests = (
        np.frombuffer(packed[name], np.int64) for name in ("ids", "digests")
    )
    scales, errors = (np.frombuffer(packed[name]) for name in ("scales", "errors"))
    codes = np.frombuffer(packed["codes"], np.int8).reshape(-1, length)
    vectors = np.frombuffer(
        packed["vectors"], f"f{len(packed['vectors']) // codes.size}"
    )
    # Inner products of codes are integers, so choose a float type that represents them exactly.
    dtype = np.float32 if length * _MAX_QUANTISED_VALUE**2 < 1 << 24 else np.float64
    return _Block(
        ids, digests, codes.astype(dtype), scales, errors, vectors.reshape(-1, length)
    )


def _search_tile(
    queries: _Block, candidates: _Block, heaps: list[list], k: int, exclude_own: bool
) -> None:
    """Update each query's top-k heap of ``(score, ~id)`` with a block of candidates."""
    norm_bounds = (
        np.linalg.norm(candidates.codes.astype(np.float64), axis=1) + candidates.errors
    )
    error_terms = np.stack([candidates.errors, norm_bounds]) * candidates.scales
    batch_size = max(_STRIP_PAIRS // len(candidates.ids), 1)
    kth = -min(k, len(candidates.ids))
    for start in range(0, len(heaps), batch_size):
        batch = _Block(*(array[start : start + batch_size] for array in queries))
        batch_heaps = heaps[start : start + batch_size]
        # By Cauchy-Schwarz, a score is within `margin` of `estimate`, in units of the query scale.
        estimate = (batch.codes @ candidates.codes.T) * candidates.scales
        norms = np.linalg.norm(batch.codes.astype(np.float64), axis=1)
        margin = np.stack([norms, batch.errors], axis=1) @ error_terms
        is_self = (batch.ids[:, None] == candidates.ids) & exclude_own
        kth_bound = np.partition(
            np.where(is_self, -np.inf, estimate - margin), kth, axis=1
        )[:, kth]
        heap_min = np.array(
            [heap[0][0] if len(heap) == k else -np.inf for heap in batch_heaps]
        )
        thresholds = np.maximum(kth_bound, heap_min / batch.scales)
        keep_mask = ~(estimate + margin < thresholds[:, None]) & ~is_self
        for vector, heap, row_mask in zip(
            batch.vectors.astype(np.float64), batch_heaps, keep_mask
        ):
            indices = np.flatnonzero(row_mask)
            # Sum left to right so that equal vectors get equal scores regardless of position.
            scores = np.cumsum(candidates.vectors[indices] * vector, axis=1)[:, -1]
            top_k = np.lexsort((candidates.ids[indices], -scores))[:k]
            for entry in zip(
                scores[top_k].tolist(), (~candidates.ids[indices[top_k]]).tolist()
            ):
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, entry)


def _heap_rows(queries: _Block, heaps: list[list]) -> pa.RecordBatch:
    sizes = list(map(len, heaps))
    entries = np.array(
        [entry for heap in heaps for entry in heap], [("score", "f8"), ("id", "i8")]
    )
    return pa.record_batch(
        {
            "query_id": np.repeat(queries.ids, sizes),
            "digest": np.repeat(queries.digests, sizes),
            "vec_id": ~entries["id"],
            "score": entries["score"].copy(),
        }
    )
