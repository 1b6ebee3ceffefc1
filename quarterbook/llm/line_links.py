"""Verification of candidate line pairs by exact edit similarity.

Lines are shuffled into buckets, such as the *tiles* assigned to materialized pairs. Each text is
sent once per bucket that needs it rather than once per pair, and tasks compare pairs in batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, size

from quarterbook.llm.edit_bands import EncodedLines
from quarterbook.llm.hamming import Pairs, rebatch_by_bucket
from quarterbook.llm.waves import WavePartitioner
from quarterbook.session import checkpoint, get_shuffle_partitions
from quarterbook.sources.files import staged_in_turn

# Shuffle bytes per pair, including its tile id.
PAIR_BYTES = 30

# Approximate limits on the row bytes and the number of pairs that a task buffers at a time.
_HELD_BYTES, _HELD_PAIRS = 40 << 20, 1 << 20


def similar_pairs(
    pairs: DataFrame, lines: DataFrame, min_similarity: float, waves: WavePartitioner
) -> DataFrame:
    """Return ``a`` and ``b`` for the ``pairs`` whose lines are similar. Each pair needs a ``tile``.

    ``lines`` must have one row per ``digest``, with the normalized line as ``text`` and its byte
    length as ``size``. Both inputs are scanned several times.
    """

    def get_pair_indices(rows: pa.Table) -> Pairs:
        partners = rows["partners"].combine_chunks()
        digests, first_indices = np.unique(rows["digest"].to_numpy(), return_index=True)
        partner_indices = first_indices[
            np.searchsorted(digests, partners.flatten().to_numpy())
        ]
        yield partners.value_parent_indices().to_numpy(), partner_indices

    def join_texts(endpoints: DataFrame, texts: DataFrame) -> DataFrame:
        grouped = endpoints.repartition("digest").groupBy("digest", "bucket")
        partner_lists = grouped.agg(collect_list("partner").alias("partners"))
        return partner_lists.join(
            texts.select("digest", "size", "text").hint("merge"), "digest"
        )

    endpoints = pairs.selectExpr(
        "tile AS bucket", "stack(2, a, b, b, NULL) AS (digest, partner)"
    )
    shuffle_bytes = waves.text_bytes + pairs.count() * PAIR_BYTES
    join_sides = (
        waves.split(side, "digest", shuffle_bytes) for side in (endpoints, lines)
    )
    with staged_in_turn(list(map(join_texts, *join_sides))) as tiles:
        shuffle_bytes = (
            tiles.agg(F.sum(col("size") + 8 * size("partners"))).first()[0] or 0
        )
        parts = waves.split(tiles.drop("size"), "bucket", shuffle_bytes)
        return similar_in_buckets(parts, get_pair_indices, min_similarity)


def similar_in_buckets(
    parts: list[DataFrame],
    select_pairs: Callable[[pa.Table], Pairs],
    min_similarity: float,
    *sort_cols: str,
) -> DataFrame:
    """Verify the row pairs from ``select_pairs`` and return the similar ones as digests ``a < b``.

    Rows must have ``bucket``, ``digest`` and ``text`` columns. ``parts`` are shuffled one at a time,
    and ``select_pairs`` receives complete buckets, each sorted by ``sort_cols``.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tables in _batch_by_size(
            rebatch_by_bucket(batches), lambda rows: rows.nbytes, _HELD_BYTES
        ):
            rows = pa.concat_tables(tables)
            lines = EncodedLines(rows["text"])
            digests = rows["digest"].to_numpy()
            for candidates in _batch_by_size(
                select_pairs(rows), lambda pairs: len(pairs[0]), _HELD_PAIRS
            ):
                pair_indices = np.concatenate(candidates, axis=1)
                endpoints = digests[
                    pair_indices[:, lines.are_similar(*pair_indices, min_similarity)]
                ]
                yield pa.record_batch(
                    {"a": endpoints.min(axis=0), "b": endpoints.max(axis=0)}
                )

    def shuffle_and_verify(rows: DataFrame) -> DataFrame:
        # A small partition can produce many pairs, so partitions must not be coalesced by size.
        partitioned = rows.repartition(num_partitions, "bucket").sortWithinPartitions(
            "bucket", *sort_cols
        )
        return checkpoint(partitioned.mapInArrow(verify_batches, "a long, b long"))

    spark = parts[0].sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark) // len(parts),
        spark.sparkContext.defaultParallelism,
    )
    return reduce(DataFrame.union, map(shuffle_and_verify, parts))


def are_similar(
    texts: pa.Array | pa.ChunkedArray,
    left: np.ndarray,
    right: np.ndarray,
    min_similarity: float,
) -> np.ndarray:
    """Return whether ``1 - edit distance / longer length >= min_similarity`` for each index pair."""
    return EncodedLines(texts).are_similar(left, right, min_similarity)


def _batch_by_size(
    items: Iterable, size_of: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Yield all items in batches, ending each once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_of(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
