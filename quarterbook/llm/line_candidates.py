"""Candidate generation for similar lines, using character n-grams because edits affect them locally.

Lines that share an anchor (see :mod:`quarterbook.llm.line_anchors`) are *candidates* if their
lengths are compatible with the similarity threshold and their *sketches*, 256-bit SimHashes of
their short n-grams, are closer in Hamming distance than those of unrelated lines.

A *hot* anchor is shared by many lines, so its candidate pairs grow quadratically. They are never
fully materialized: the lines are shuffled with their texts and compared within each bucket.

An anchor with too many lines for one task is split into slices, and each pair of slices gets its
own bucket. This bounds the group size per task without losing candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, expr, struct

from quarterbook.llm.hamming import BUCKET_ROWS, Pairs, rebatch_by_bucket
from quarterbook.llm.kernels import batch_by_bytes, run_starts, mix64
from quarterbook.llm.line_anchors import (
    LENGTH_STEPS,
    SharedAnchorFilter,
    find_anchors,
    ngram_hashes,
)
from quarterbook.llm.line_links import similar_in_buckets
from quarterbook.llm.waves import WavePartitioner
from quarterbook.operators.joins import Lookup, lookup

# Filters pairs of rows down to candidate pairs.
Search = Callable[[Pairs], Pairs]

# Shuffle bytes per anchor of a line.
ANCHOR_BYTES = 60
# An anchor shared by more lines than this is hot.
SMALL_BUCKET_LINES = 16

_SKETCH_CHARS = 4
_SKETCH_BINS = 1024
_SKETCH_WORDS = 4
# Sketch distance thresholds for all candidates and for likely ones, in standard deviations.
# See ``_max_sketch_distance``.
_POSSIBLE, _LIKELY = 2, -4
_BATCH_SIZE = 1 << 16
# A tile holds the pairs between two blocks of a bucket, each with at most this many lines.
_TILE_LINES = 128
# Target lines per slice when texts are included, and the length above which a line counts as several.
_SLICE_LINES, _SLICE_LINE_CHARS = 1024, 4096


def with_blocking_features(
    lines: DataFrame, min_similarity: float, few: int = SMALL_BUCKET_LINES
) -> DataFrame:
    """Keep lines that may share an anchor, and add those ``anchors``, ``length`` and ``sketch``.

    ``lines`` must have one row per ``digest``, with the normalized line as ``text``, and is scanned
    twice. ``crowded`` lists the hot anchors, which may occur in more than ``few`` lines; ``text`` is
    null if there are none. Input that already has blocking features is returned unchanged.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, not {min_similarity}"
        )
    if "anchors" in lines.columns:
        return lines
    broadcast_filters = lines.sparkSession.sparkContext.broadcast(
        SharedAnchorFilter.of(lines, min_similarity, few)
    )

    def add_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared_filter, hot_filter = broadcast_filters.value
        for batch in batches:
            anchors, line_indices = find_anchors(batch["text"], min_similarity)
            shared_indices = np.flatnonzero(shared_filter.may_hold(anchors))
            if len(shared_indices):
                shared_indices = shared_indices[
                    np.argsort(line_indices[shared_indices], kind="stable")
                ]
                anchors = anchors[shared_indices]
                offsets = np.append(
                    run_starts(line_indices[shared_indices]), len(shared_indices)
                )
                rows = batch.take(line_indices[shared_indices][offsets[:-1]])
                hot_indices = np.flatnonzero(hot_filter.may_hold(anchors))
                hot_offsets = np.searchsorted(hot_indices, offsets)
                yield (
                    rows.drop_columns("text")
                    .append_column(
                        "text", pc.if_else(np.diff(hot_offsets) > 0, rows["text"], None)
                    )
                    .append_column(
                        "length", pc.utf8_length(rows["text"]).cast(pa.int32())
                    )
                    .append_column("sketch", _compute_sketches(rows["text"]))
                    .append_column(
                        "anchors", pa.ListArray.from_arrays(offsets, anchors)
                    )
                    .append_column(
                        "crowded",
                        pa.ListArray.from_arrays(hot_offsets, anchors[hot_indices]),
                    )
                )

    feature_schema = "text string, length int, sketch binary, anchors array<long>, crowded array<long>"
    return lines.mapInArrow(
        add_features, f"{lines.drop('text').schema.toDDL()}, {feature_schema}"
    )


def find_initial_pairs(
    lines: DataFrame,
    min_similarity: float,
    bucket_rows: int = BUCKET_ROWS,
    *,
    tiled: bool = False,
) -> DataFrame:
    """Return candidate pairs ``a < b``: the likely ones for hot anchors, and all for other anchors.

    See :func:`with_blocking_features` for the requirements on ``lines``. A dense group of ``n``
    lines produces O(n) pairs. If ``tiled``, each pair has a ``tile`` id shared with other pairs
    from the same small set of lines.
    """

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_bucket(batches):
            if candidates := list(_initial_bucket_pairs(rows, min_similarity)):
                pair_indices = np.concatenate(candidates, axis=1)
                endpoints = rows["digest"].to_numpy()[pair_indices]
                tiles = _assign_tiles(rows, *pair_indices)
                yield pa.record_batch(
                    {
                        "a": endpoints.min(axis=0),
                        "b": endpoints.max(axis=0),
                        "tile": tiles,
                    }
                )

    lines = with_blocking_features(lines, min_similarity)
    anchor_rows = lines.selectExpr(
        "digest", "length", "sketch", "explode(anchors) AS anchor"
    )
    # An inaccurate estimate only changes which anchors are sliced, never the result.
    sample_modulus = max(bucket_rows // 64, 1)
    sample = lines.where(col("digest") % sample_modulus == 0)
    by_anchor = sample.selectExpr("explode(crowded) AS anchor").groupBy("anchor")
    slice_counts = by_anchor.agg(
        ceil(count("*") * sample_modulus / bucket_rows).alias("slices")
    )
    sliced = anchor_rows.join(
        lookup(slice_counts.where("slices > 1")), "anchor", "left"
    ).fillna(1, "slices")
    rows = _replicate_to_buckets(sliced, "pmod(xxhash64(digest), slices)", "slices")
    # A total ordering ensures that a retried task selects the same pairs.
    partitioned = rows.select("bucket", "digest", "length", "sketch").repartition(
        "bucket"
    )
    ordered = partitioned.sortWithinPartitions("bucket", "digest")
    pairs = distinct_pairs(
        ordered.mapInArrow(generate_pairs, "a long, b long, tile long")
    )
    return pairs if tiled else pairs.drop("tile")


def pairs_between_groups(
    lines: DataFrame,
    min_similarity: float,
    bucket_rows: int = _SLICE_LINES,
    *,
    few: int = 1,
    waves: WavePartitioner | None = None,
) -> DataFrame:
    """Return all candidate pairs ``a < b`` that are similar and differ in their numeric ``group``.

    See :func:`with_blocking_features` for the requirements on ``lines``. Candidates whose shared
    anchor occurs in at most ``few`` lines may be omitted.
    """

    def select_pairs(rows: pa.Table) -> Pairs:
        return _make_search(rows, min_similarity)(
            _drop_redundant_pairs(rows, _cross_group_pairs(rows))
        )

    def assign_buckets(part: DataFrame) -> DataFrame:
        anchor_rows = part.withColumn("anchor", explode("anchors")).join(
            hot_anchors.rows, "anchor"
        )
        is_isolated = "group = largest AND apart > 0"
        digest_hash = "xxhash64(digest)"
        slice_expr = f"if({is_isolated}, slices + pmod({digest_hash}, apart), pmod({digest_hash}, slices))"
        return _replicate_to_buckets(
            anchor_rows, slice_expr, f"if({is_isolated}, slices, slices + apart)"
        ).selectExpr(
            *("bucket", "group", "digest", "length", "sketch", "text"),
            "tinyint(sign(own - other)) AS side",
            "filter(crowded, lesser -> lesser < anchor) AS lesser",
        )

    lines = with_blocking_features(lines, min_similarity, few).withColumn(
        "anchors", col("crowded")
    )
    hot_anchors = Lookup.of(_find_hot_anchors(lines, bucket_rows, few))
    parts = [lines]
    if waves:
        shuffle_bytes = hot_anchors.pinned.agg(F.sum("bytes")).first()[0] or 0
        parts = waves.split_array(lines, "anchors", shuffle_bytes)
    links = similar_in_buckets(
        list(map(assign_buckets, parts)), select_pairs, min_similarity, "group"
    )
    return links.distinct()


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs, keeping the smallest tile id for each."""
    return pairs.groupBy("a", "b").agg(F.min("tile").alias("tile"))


def _find_hot_anchors(lines: DataFrame, bucket_rows: int, few: int) -> DataFrame:
    """Return each hot ``anchor`` spanning several groups, with its ``slices`` and shuffle ``bytes``.

    If the ``largest`` group fills a slice, it is isolated in ``apart`` additional slices, which are
    paired only with the slices of the other groups.
    """
    anchor_rows = lines.selectExpr(
        "explode(crowded) AS anchor",
        "group",
        f"ceil(length / {_SLICE_LINE_CHARS}) AS weight",
        f"octet_length(text) + {ANCHOR_BYTES} + 4 * size(crowded) AS bytes",
    )
    sums = [F.sum(name).alias(name) for name in ("weight", "bytes")]
    group_stats = anchor_rows.groupBy("anchor", "group").agg(*sums)
    anchor_stats = group_stats.groupBy("anchor").agg(
        *sums, F.max(struct("weight", "group")).alias("most")
    )
    isolated_weight = f"if(most.weight >= {bucket_rows}, most.weight, 0)"
    num_slices = f"ceil((weight - {isolated_weight}) / {bucket_rows})"
    return anchor_stats.where(f"weight > greatest(most.weight, {few})").selectExpr(
        "anchor",
        "most.group AS largest",
        f"ceil({isolated_weight} / {bucket_rows}) AS apart",
        f"{num_slices} AS slices",
        f"bytes * {num_slices} AS bytes",
    )


def _replicate_to_buckets(
    anchor_rows: DataFrame, slice_expr: str, num_slices_expr: str
) -> DataFrame:
    """Replicate each row to the buckets pairing its slice with the first ``num_slices_expr`` slices."""
    replicated = anchor_rows.selectExpr(
        "*",
        f"{slice_expr} AS own",
        f"explode(sequence(0L, {num_slices_expr} - 1)) AS other",
    )
    bucket_expr = "xxhash64(anchor, least(own, other), greatest(own, other))"
    return replicated.withColumn("bucket", expr(bucket_expr))


def _assign_tiles(rows: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each pair's tile id. Larger buckets get smaller ids, as they reuse each text more."""
    buckets = rows["bucket"].to_numpy()
    starts = run_starts(buckets)
    sizes = np.diff(starts, append=len(buckets))
    block_ids = (np.arange(len(buckets)) - np.repeat(starts, sizes)) // _TILE_LINES
    hashes = (mix64((buckets + block_ids).view(np.uint64)) >> 9).view(np.int64)
    ranks = np.repeat(-np.log2(sizes).astype(np.int64) << 56, sizes)
    return ranks[left] + hashes[left] + hashes[right]


@cache
def _sketch_hyperplanes() -> np.ndarray:
    """Return the +1/-1 projection matrix from short n-gram bins to sketch bits."""
    hashes = mix64(np.arange(_SKETCH_BINS * _SKETCH_WORDS, dtype=np.uint64))
    return (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(_SKETCH_BINS, -1)
        .astype(np.float32)
        * 2
        - 1
    )


def _compute_sketches(texts: pa.Array) -> pa.Array:
    """Compute a SimHash sketch for each line.

    Each n-gram is weighted by the square root of its count, so that it contributes in proportion
    to its share of the line.
    """
    lines = texts.to_numpy(zero_copy_only=False)
    sketches = []
    for batch in batch_by_bytes(
        pc.binary_length(texts).to_numpy() + _SKETCH_BINS // 8, _BATCH_SIZE
    ):
        hashes, line_indices = ngram_hashes(lines[batch], _SKETCH_CHARS)
        bins = line_indices * _SKETCH_BINS + (hashes & _SKETCH_BINS - 1)
        sums = np.bincount(
            bins, np.sign(hashes), (len(lines[batch]) + 1) * _SKETCH_BINS
        )
        sums = sums.astype(np.float32).reshape(-1, _SKETCH_BINS)[:-1]
        projections = np.copysign(np.sqrt(np.abs(sums)), sums) @ _sketch_hyperplanes()
        sketches += map(bytes, np.packbits(projections > 0, axis=1))
    return pa.array(sketches, pa.binary())


def _max_sketch_distance(min_similarity: float, num_stddevs: int) -> int:
    """Return the Hamming distance ``num_stddevs`` from the mean expected for scattered edits."""
    num_bits = 64 * _SKETCH_WORDS
    flip_prob = np.arccos(min_similarity**_SKETCH_CHARS) / np.pi
    return int(
        num_bits * flip_prob
        + num_stddevs * np.sqrt(num_bits * flip_prob * (1 - flip_prob))
    )


def _make_search(
    rows: pa.Table, min_similarity: float, num_stddevs: int = _POSSIBLE
) -> Search:
    lengths = rows["length"].to_numpy()
    max_distance = _max_sketch_distance(min_similarity, num_stddevs)
    packed = rows["sketch"].cast(pa.binary(8 * _SKETCH_WORDS)).combine_chunks()
    words = np.frombuffer(packed.buffers()[1], np.uint64)[
        packed.offset * _SKETCH_WORDS :
    ]
    words = words[: len(rows) * _SKETCH_WORDS].reshape(len(rows), -1).T.copy()

    def filter_candidates(pairs: Pairs) -> Pairs:
        for left, right in pairs:
            pair_lengths = lengths[left], lengths[right]
            max_lengths = np.maximum(*pair_lengths)
            is_eligible = (
                np.minimum(*pair_lengths) + 1e-6 >= min_similarity * max_lengths
            ) & (left != right)
            left, right = left[is_eligible], right[is_eligible]
            distances = sum(
                np.bitwise_count(word[left] ^ word[right]).astype(int) for word in words
            )
            # The shortest lines have too few n-grams for their sketches to be reliable.
            is_candidate = (distances <= max_distance) | (
                max_lengths[is_eligible] <= LENGTH_STEPS[0]
            )
            yield left[is_candidate], right[is_candidate]

    return filter_candidates


def _range_pairs(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Pairs:
    """Pair each given row with every row in its ``[start, end)`` range."""
    for batch in batch_by_bytes(ends - starts, _BATCH_SIZE):
        sizes = ends[batch] - starts[batch]
        left = np.repeat(row_indices[batch], sizes)
        yield left, np.arange(len(left)) + np.repeat(
            ends[batch] - np.cumsum(sizes), sizes
        )


def _initial_bucket_pairs(rows: pa.Table, min_similarity: float) -> Pairs:
    """Yield all candidate pairs in small buckets, and only the leaders' pairs in larger ones.

    A leader's unlikely candidates are only worth emitting if the bucket is too large for one slice.
    """
    filter_candidates = _make_search(rows, min_similarity)
    filter_likely = _make_search(rows, min_similarity, _LIKELY)
    starts = run_starts(rows["bucket"].to_numpy())
    sizes = np.diff(starts, append=len(rows))
    ends = starts + sizes
    small_indices = np.flatnonzero(np.repeat(sizes <= SMALL_BUCKET_LINES, sizes))
    yield from filter_candidates(
        _range_pairs(
            small_indices, small_indices + 1, np.repeat(ends, sizes)[small_indices]
        )
    )
    is_large = sizes > _SLICE_LINES
    is_medium = (sizes > SMALL_BUCKET_LINES) & ~is_large
    yield from filter_likely(
        _leader_pairs(starts[is_medium], ends[is_medium], filter_candidates)
    )
    yield from _leader_pairs(starts[is_large], ends[is_large], filter_candidates)


def _leader_pairs(
    starts: np.ndarray, ends: np.ndarray, filter_candidates: Search
) -> Pairs:
    """Repeatedly pick each bucket's next unpaired row as leader and yield its candidate pairs."""
    is_paired = np.zeros(ends.max(initial=0) + 1, bool)
    leaders = starts
    unpaired = np.arange(len(is_paired))
    while len(leaders):
        for left, right in filter_candidates(_range_pairs(leaders, starts, ends)):
            is_paired[right] = True
            yield left, right
        unpaired = unpaired[~is_paired[unpaired]]
        leaders = unpaired[np.searchsorted(unpaired, leaders, "right")]
        is_active = leaders < ends
        leaders = leaders[is_active]
        starts = starts[is_active]
        ends = ends[is_active]


def _cross_group_pairs(rows: pa.Table) -> Pairs:
    """Pair each row with the rows of all later groups in its bucket."""
    row_indices = np.arange(len(rows))
    bucket_offsets = np.append(run_starts(rows["bucket"].to_numpy()), len(rows))
    group_offsets = np.union1d(bucket_offsets, run_starts(rows["group"].to_numpy()))
    starts, ends = (
        offsets[np.searchsorted(offsets, row_indices, "right")]
        for offsets in (group_offsets, bucket_offsets)
    )
    return _range_pairs(row_indices, starts, ends)


def _drop_redundant_pairs(rows: pa.Table, pairs: Pairs) -> Pairs:
    """Drop pairs that are also compared under a smaller anchor or in their own slice's bucket.

    Each row's bitmask has a bit for its ``side`` and one for each of the bucket's most frequent
    ``lesser`` anchors. Pairs that share only rarer anchors are kept and compared more than once.
    """
    smaller_anchors = rows["lesser"].combine_chunks()
    row_indices = smaller_anchors.value_parent_indices().to_numpy()
    anchors = smaller_anchors.flatten().to_numpy()
    buckets = np.searchsorted(
        run_starts(rows["bucket"].to_numpy()), row_indices, "right"
    )
    keys = buckets << 32 | np.unique(anchors, return_inverse=True)[1]
    keys, key_indices, counts = np.unique(keys, return_inverse=True, return_counts=True)
    ranks = np.argsort(np.lexsort((-counts, keys >> 32))) - np.searchsorted(
        keys, keys >> 32 << 32
    )
    bits = np.where(ranks < 62, np.uint64(4) << ranks.astype(np.uint64), 0)
    masks = (rows["side"].to_numpy() % 3).astype(np.uint64)
    np.bitwise_or.at(masks, row_indices, bits[key_indices])
    for left, right in pairs:
        is_first = masks[left] & masks[right] == 0
        yield left[is_first], right[is_first]
