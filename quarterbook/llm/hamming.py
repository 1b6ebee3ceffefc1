"""Exact self-join of 64-bit fingerprints by Hamming distance.

When split into ``m`` segments, two fingerprints within ``r`` bits of each other have a segment that
differs by at most ``r // m`` bits (Norouzi, Punjani and Fleet, "Fast search in Hamming space
with multi-index hashing", CVPR 2012). Each segment has a hash table: a fingerprint is an *entry* in
the bucket for its own value, and *probes* the buckets in the Hamming ball around that value. One
shuffle co-locates probes and entries, and the full distance of each candidate pair is verified.
With ``m = r + 1`` the balls have radius zero, which gives an equi-join on pigeonhole blocks.

Oversized buckets are recursively re-indexed on their remaining bits. This bounds the group size in
each task without losing matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, xxhash64

from quarterbook.llm.kernels import run_starts, mix64
from quarterbook.operators.joins import Lookup
from quarterbook.session import checkpoint

BUCKET_ROWS = 1 << 15

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]

_BUCKET = ["mask", "value"]
# Expected number of rows sampled from a bucket at the size limit when estimating bucket sizes.
_ESTIMATE_ROWS = 64
# Buckets with up to this many rows are compared pairwise, without a secondary index in the task.
_DIRECT_ROWS = 128


def spanning_links(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return edges ``a``, ``b`` spanning each connected component of pairs within ``max_distance``.

    ``fingerprints`` must be unique on ``fingerprint`` and is scanned several times. Each task skips
    edges between fingerprints that it has already connected, so a dense cluster of ``n``
    fingerprints produces ``O(n)`` edges.
    """
    return _similarity_join(
        fingerprints.select("fingerprint"),
        max_distance,
        segments,
        bucket_rows,
        _spanning_forest,
    )


def links_between_labels(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return all edges ``a < b`` within ``max_distance`` whose numeric ``label`` values differ."""

    def filter_cross_label_pairs(rows: pa.Table, pairs: Pairs) -> Pairs:
        labels = rows["label"].to_numpy()
        for left, right in pairs:
            labels_differ = labels[left] != labels[right]
            yield left[labels_differ], right[labels_differ]

    labelled_df = fingerprints.select("fingerprint", "label")
    return _similarity_join(
        labelled_df, max_distance, segments, bucket_rows, filter_cross_label_pairs
    ).distinct()


def _similarity_join(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int,
    bucket_rows: int,
    filter_pairs: Callable[[pa.Table, Pairs], Pairs],
) -> DataFrame:
    if max_distance < 0 or not 1 <= segments <= 64:
        raise ValueError(
            "max_distance must not be negative, and segments must be from 1 to 64"
        )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_bucket(batches):
            fingerprint_values = rows["fingerprint"].to_numpy()
            buckets = rows["bucket"].to_numpy()
            is_entry = rows["is_entry"].to_numpy()
            matches = _find_matches(
                buckets, fingerprint_values.view(np.uint64), is_entry, max_distance
            )
            if selected_pairs := list(filter_pairs(rows, matches)):
                endpoints = fingerprint_values[np.concatenate(selected_pairs, axis=1)]
                yield pa.record_batch(
                    {"a": endpoints.min(axis=0), "b": endpoints.max(axis=0)}
                )

    indexed_df = _build_hash_tables(
        fingerprints, max_distance, segments, bucket_rows
    ).select(
        xxhash64(*_BUCKET).alias("bucket"),
        expr("fingerprint & mask = value").alias("is_entry"),
        *fingerprints.columns,
    )
    # A total ordering keeps edge selection deterministic across task retries.
    sort_keys = "bucket", desc("is_entry"), "fingerprint"
    partitioned_df = indexed_df.repartition("bucket").sortWithinPartitions(*sort_keys)
    # Drop self-loops: different split orders can put a fingerprint in the same bucket twice.
    return partitioned_df.mapInArrow(verify, "a long, b long").where("a != b")


def _build_hash_tables(
    fingerprints: DataFrame, max_distance: int, segments: int, bucket_rows: int
) -> DataFrame:
    """Return entries and probes keyed by bucket: a bit ``mask`` and the ``value`` of those bits."""
    rows = fingerprints.selectExpr("*", "0L AS mask", "0L AS value")
    masks = [0]
    finalized_dfs = []
    # Sampling error only affects which buckets are split, never the result.
    sample_interval = max(bucket_rows // _ESTIMATE_ROWS, 1)
    is_sampled = xxhash64("fingerprint") % sample_interval == 0
    is_oversized = (
        f"count * {sample_interval} > {bucket_rows} AND bit_count(~mask) >= {segments}"
    )
    while masks:
        sampled_buckets = _index_by_segment(
            rows.where(is_sampled), masks, max_distance, segments
        ).groupBy(*_BUCKET)
        oversized = Lookup.of(
            sampled_buckets.count().where(is_oversized).select(*_BUCKET)
        )
        rows = _index_by_segment(rows, masks, max_distance, segments)
        masks = [
            mask for (mask,) in oversized.pinned.select("mask").distinct().collect()
        ]
        if masks:
            finalized_dfs.append(rows.join(oversized.rows, _BUCKET, "left_anti"))
            rows = checkpoint(rows.join(oversized.rows, _BUCKET, "left_semi"))
    return reduce(DataFrame.unionByName, finalized_dfs, rows)


def _index_by_segment(
    rows: DataFrame, masks: list[int], max_distance: int, segments: int
) -> DataFrame:
    """Explode rows with the given bucket masks into one hash table per segment of unmasked bits."""

    def build_probes_sql(mask: int) -> str:
        return ", ".join(
            f"({_to_long_literal(segment)} AS segment, {_to_long_literal(flip)} AS flip)"
            for segment in _split_mask(~mask, segments)
            for flip in _hamming_ball(segment, max_distance // segments)
        )

    probes_by_mask = ", ".join(
        f"{_to_long_literal(mask)}, array({build_probes_sql(mask)})" for mask in masks
    )
    exploded_df = rows.selectExpr("*", f"inline(map({probes_by_mask})[mask])")
    # For two entries with different segment values, only the larger needs to probe the other.
    exploded_df = exploded_df.where(
        "fingerprint & mask != value OR (fingerprint ^ flip) <= fingerprint"
    )
    bucket_exprs = {
        "mask": "mask | segment",
        "value": "value | ((fingerprint ^ flip) & segment)",
    }
    exploded_df = exploded_df.withColumns(
        {name: expr(sql) for name, sql in bucket_exprs.items()}
    )
    candidates_df = exploded_df.where(
        f"bit_count((fingerprint & mask) ^ value) <= {max_distance}"
    )
    return candidates_df.drop("segment", "flip")


def _single_bit_masks(mask: int) -> list[int]:
    return [1 << position for position in range(64) if mask >> position & 1]


def _split_mask(mask: int, num_parts: int) -> list[int]:
    bits = _single_bit_masks(mask)
    return [
        sum(bits[len(bits) * i // num_parts : len(bits) * (i + 1) // num_parts])
        for i in range(num_parts)
    ]


def _hamming_ball(segment: int, radius: int) -> list[int]:
    return [
        sum(bits)
        for size in range(radius + 1)
        for bits in combinations(_single_bit_masks(segment), size)
    ]


def _to_long_literal(bits: int) -> str:
    return f"{(bits + (1 << 63)) % (1 << 64) - (1 << 63)}L"


def rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no bucket spans a batch boundary."""
    buffered = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered, batch])
        last_bucket_start = run_starts(rows["bucket"].to_numpy())[-1]
        buffered = rows.slice(last_bucket_start).to_batches()
        if last_bucket_start:
            yield rows.slice(0, last_bucket_start)
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_matches(
    buckets: np.ndarray,
    fingerprints: np.ndarray,
    is_entry: np.ndarray,
    max_distance: int,
) -> Pairs:
    """Yield index pairs matching each entry to later rows in its bucket within ``max_distance``."""
    starts = run_starts(buckets)
    sizes = np.diff(starts, append=len(buckets))
    is_direct = is_entry.copy()
    is_large = sizes > _DIRECT_ROWS
    for start, size in zip(starts[is_large], sizes[is_large]):
        for blocks in _select_pigeonhole_blocks(
            fingerprints[start : start + size], max_distance
        ):
            is_direct[start : start + size] = False
            order = np.argsort(blocks, kind="stable")
            indices = start + order
            for left, right in _find_matches(
                blocks[order], fingerprints[indices], is_entry[indices], max_distance
            ):
                yield indices[left], indices[right]
    rows_after = np.repeat(starts + sizes, sizes) - np.arange(len(buckets)) - 1
    entries = np.flatnonzero(is_direct & (rows_after > 0))
    entries = entries[np.argsort(rows_after[entries])]
    entry_values = fingerprints[entries]
    offsets = np.arange(1, rows_after[entries].max(initial=0) + 1)
    for offset, first in zip(
        offsets.tolist(), np.searchsorted(rows_after[entries], offsets).tolist()
    ):
        is_match = (
            np.bitwise_count(
                entry_values[first:] ^ fingerprints[offset:][entries[first:]]
            )
            <= max_distance
        )
        if is_match.any():
            yield entries[first:][is_match], entries[first:][is_match] + offset


def _select_pigeonhole_blocks(
    fingerprints: np.ndarray, max_distance: int
) -> list[np.ndarray]:
    """Return hashed pigeonhole blocks of the varying bits, or [] unless they halve the comparisons."""
    varying_bits = int(np.bitwise_or.reduce(fingerprints ^ fingerprints[0]))
    masks = map(np.uint64, _split_mask(varying_bits, max_distance + 1))
    blocks = [(mix64(fingerprints & mask) >> 52).astype(np.uint16) for mask in masks]
    num_comparisons = sum(np.square(np.bincount(block)).sum() for block in blocks)
    return blocks if 2 * num_comparisons < len(fingerprints) ** 2 else []


def _spanning_forest(rows: pa.Table, pairs: Pairs) -> Pairs:
    """Yield only the pairs that merge two connected components, using union-find."""
    roots = np.arange(len(rows))
    for left, right in pairs:
        while (roots_differ := roots[left] != roots[right]).any():
            left = left[roots_differ]
            right = right[roots_differ]
            endpoint_roots = roots[left], roots[right]
            merged_roots, selected = np.unique(
                np.maximum(*endpoint_roots), return_index=True
            )
            roots[merged_roots] = np.minimum(*endpoint_roots)[selected]
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
            yield left[selected], right[selected]
