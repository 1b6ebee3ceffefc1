"""Character n-gram blocking keys for lines, and Bloom filters for detecting shared keys.

A line's *anchors* are its blocking keys: the minimum hash of its long n-grams in each of several
bins (Li, Owen and Zhang, "One permutation hashing", NIPS 2012). Most anchors occur in only one line
and cannot produce a pair. Counting them first, at four bytes each, filters those out before the
join, whose rows are much wider.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quarterbook.llm.hamming import rebatch_by_bucket
from quarterbook.llm.kernels import batch_by_bytes, code_units, run_starts, mix64
from quarterbook.session import get_shuffle_partitions

# Upper bounds on the length of a pair's longer line, and the n-gram size for each length range.
LENGTH_STEPS = (12, 24, 64, 160)
_ANCHOR_CHARS = (3, 5, 9, 12, 16)

_BINS = 32
_BATCH_CHARS = 1 << 15
_PRIME = 0x100000001B3
_NO_HASH = np.iinfo(np.int64).max
# Minimum number of buckets for counting anchors. Each bucket builds one shard of the filter.
_COUNT_BUCKETS = 1024
# Anchors per 64-bit Bloom filter word, and the word limits of the shared and hot anchor filters.
_KEYS_PER_WORD = 4
_FILTER_WORDS = 1 << 23
_CROWDED_WORDS = 1 << 21


def find_anchors(
    texts: pa.Array, min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return all anchors of the normalized lines, and the line index of each anchor."""
    lines = texts.to_numpy(zero_copy_only=False)
    lengths = pc.utf8_length(texts).to_numpy()
    # Also use the n-gram sizes for every length up to the longest line that could be similar.
    steps = np.searchsorted(
        LENGTH_STEPS, [lengths, np.floor(lengths / min_similarity + 1e-9)]
    )
    anchors, line_indices = [], []
    for step, ngram_size in enumerate(_ANCHOR_CHARS):
        selected = np.flatnonzero((steps[0] <= step) & (step <= steps[1]))
        for batch in batch_by_bytes(lengths[selected] + _BINS, _BATCH_CHARS):
            hashes, batch_indices = ngram_hashes(lines[selected[batch]], ngram_size)
            min_hashes = np.full((len(selected[batch]) + 1) * _BINS, _NO_HASH)
            np.minimum.at(
                min_hashes, batch_indices * _BINS + (hashes & _BINS - 1), hashes
            )
            filled_bins = np.flatnonzero(min_hashes[:-_BINS] != _NO_HASH)
            anchors.append(min_hashes[filled_bins])
            line_indices.append(selected[batch][filled_bins // _BINS])
    return np.concatenate(anchors), np.concatenate(line_indices)


def ngram_hashes(lines: np.ndarray, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's hash and line index, which is ``len(lines)`` if it spans two lines."""
    units = code_units(" " + " \n ".join(lines) + " \n")
    line_ends = np.flatnonzero(units == ord("\n"))
    line_indices = np.repeat(np.arange(len(lines)), np.diff(line_ends, prepend=-1))
    line_indices[np.maximum(line_ends[:, None] - np.arange(ngram_size), 0)] = len(lines)
    return (
        mix64(_rolling_hashes(units.astype(np.uint64), ngram_size)).view(np.int64),
        line_indices,
    )


def _rolling_hashes(units: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute the polynomial hash of the n-gram at each offset by combining shorter hashes."""
    if ngram_size == 1:
        return units
    prefix_size = ngram_size - 1 if ngram_size % 2 else ngram_size // 2
    prefix_hashes = _rolling_hashes(units, prefix_size)
    hashes = prefix_hashes * np.uint64(pow(_PRIME, ngram_size - prefix_size, 1 << 64))
    hashes[:-prefix_size] += (units if ngram_size % 2 else prefix_hashes)[prefix_size:]
    return hashes


@dataclass(frozen=True)
class SharedAnchorFilter:
    """A Bloom filter of anchors shared by multiple lines. False positives are possible."""

    words: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(
        cls, lines: DataFrame, min_similarity: float, hot_threshold: int
    ) -> list[SharedAnchorFilter]:
        """Build filters for anchors in more than one ``text`` and in more than ``hot_threshold``."""
        num_buckets = max(_COUNT_BUCKETS, get_shuffle_partitions(lines.sparkSession))
        max_copies = hot_threshold + 1

        def bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = np.sort(
                    _anchor_keys(
                        find_anchors(batch["text"], min_similarity)[0], num_buckets
                    )
                )
                # Keep just enough copies to detect a hot anchor, so it does not skew its bucket.
                keys = np.append(
                    keys[:max_copies],
                    keys[max_copies:][keys[max_copies:] != keys[:-max_copies]],
                )
                starts = run_starts(keys >> 32)
                chunks = np.split(keys.astype(np.uint32), starts)[1:]
                packed = pa.array([chunk.tobytes() for chunk in chunks], pa.binary())
                yield pa.record_batch({"bucket": keys[starts] >> 32, "keys": packed})

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in rebatch_by_bucket(batches):
                buckets = rows["bucket"].to_numpy()
                starts = run_starts(buckets)
                filters = {"bucket": buckets[starts], "shared": [], "crowded": []}
                for chunks in np.split(rows["keys"].to_numpy(), starts[1:]):
                    keys = np.sort(np.frombuffer(b"".join(chunks), np.uint32))
                    filters["shared"].append(
                        _build_bloom_filter(keys, 1, _FILTER_WORDS // num_buckets)
                    )
                    filters["crowded"].append(
                        _build_bloom_filter(
                            keys, hot_threshold, _CROWDED_WORDS // num_buckets
                        )
                    )
                yield pa.record_batch(filters)

        def merge_shards(column: str) -> SharedAnchorFilter:
            words = {row.bucket: row[column] for row in shard_rows}
            shards = [
                np.frombuffer(words.get(bucket, bytes(8)), np.uint64)
                for bucket in range(num_buckets)
            ]
            return cls(np.concatenate(shards), np.array(list(map(len, shards))))

        bucketed = lines.select("text").mapInArrow(
            bucket_keys, "bucket long, keys binary"
        )
        partitioned = bucketed.repartition("bucket").sortWithinPartitions("bucket")
        shard_rows = partitioned.mapInArrow(
            build_shards, "bucket long, shared binary, crowded binary"
        ).collect()
        return [merge_shards("shared"), merge_shards("crowded")]

    def may_hold(self, anchors: np.ndarray) -> np.ndarray:
        """Test each anchor for membership. False means it is definitely not in the filter."""
        keys = _anchor_keys(anchors, len(self.sizes))
        buckets = keys >> 32
        offsets = np.cumsum(self.sizes) - self.sizes
        word_indices, masks = _bloom_positions(
            keys.astype(np.uint32), self.sizes[buckets]
        )
        return self.words[offsets[buckets] + word_indices] & masks == masks


def _anchor_keys(anchors: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each anchor to a key with its bucket id in the high 32 bits and a hash in the low 32."""
    return (mix64(anchors.view(np.uint64)) % np.uint64(num_buckets << 32)).view(
        np.int64
    )


def _bloom_positions(
    keys: np.ndarray, num_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and the mask of its three bits within that word."""
    one = np.uint64(1)
    masks = one << (keys & 63) | one << (keys >> 6 & 63) | one << (keys >> 12 & 63)
    return keys.astype(np.int64) * num_words >> 32, masks


def _build_bloom_filter(keys: np.ndarray, threshold: int, max_words: int) -> bytes:
    """Build a Bloom filter of the sorted ``keys`` that occur more than ``threshold`` times."""
    duplicates = keys[threshold:][keys[threshold:] == keys[:-threshold]]
    frequent_keys = duplicates[run_starts(duplicates)]
    words = np.zeros(
        max(min(len(frequent_keys) // _KEYS_PER_WORD, max_words), 1), np.uint64
    )
    np.bitwise_or.at(words, *_bloom_positions(frequent_keys, len(words)))
    return words.tobytes()
