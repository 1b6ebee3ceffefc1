"""Near-duplicate detection using SimHash and multi-index hashing.

Exact duplicates share a fingerprint and are aggregated before any comparison. The distinct
fingerprints are then searched by :mod:`quarterbook.llm.hamming`: for a distance of 3, each of two
32-bit segments is indexed and probed within Hamming radius 1. A duplicate group is a connected
component of the resulting fingerprint graph.

Edge cases: a null text, or one without words, has fingerprint 0 and is matched like any other. Long
texts are not truncated. Null ids sort last, and rows with the same id are distinguished by their
text. Empty input gives an empty result, and other columns do not affect matching.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count
from xxhash import xxh64_intdigest

from quarterbook.expressions import named
from quarterbook.llm.hamming import spanning_links
from quarterbook.llm.kernels import bit_votes, chunk_text, make_text_udf, majority_bits
from quarterbook.llm.rows import (
    ROW_KEY,
    one_row_per_key,
    row_key,
    unique_column_name,
    join_row_results,
)
from quarterbook.operators.components import connected_components
from quarterbook.operators.joins import lookup
from quarterbook.session import checkpoint

_HASH_SEED = 42


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit fingerprint: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a
    shingle counts, and a text with fewer than ``shingle_words`` words is a single shingle.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, not {shingle_words}")
    return make_text_udf(partial(_fingerprint, length=shingle_words), "long")(text)


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    ``component_id`` is the smallest id in the row's group, and null only if all its ids are null.
    """
    rows = _with_representatives(docs, shingle_words, max_distance, id_col, text_col)
    return rows.selectExpr(
        f"{ROW_KEY}.id AS doc_id", "fingerprint", "leader.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per duplicate group, choosing the smallest id and keeping all columns.

    Rows are dropped by row key, so a document without a duplicate is rarely shuffled.
    """
    rows = _with_representatives(docs, shingle_words, max_distance, id_col, text_col)
    key_counts = rows.groupBy(
        ROW_KEY, (col(ROW_KEY) == col("leader")).alias("leads")
    ).count()
    duplicates = checkpoint(key_counts.where("NOT leads OR count > 1").drop("count"))
    key = row_key(id_col, text_col)
    flag_col = unique_column_name(docs, "leads")
    flagged = join_row_results(
        docs, key, duplicates, lambda flag: {flag_col: flag}, are_rare=True
    )
    deduped = flagged.where(col(flag_col).isNull()).drop(flag_col)
    if duplicates.where("leads").isEmpty():
        return deduped
    # Exact duplicates of a representative share its row key, so they need a separate scan.
    return deduped.union(
        one_row_per_key(flagged.where(flag_col).drop(flag_col), key).select("row.*")
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's key, its fingerprint and its group's minimum key as ``leader``."""
    fingerprint = simhash(named(text_col), shingle_words).alias("fingerprint")
    rows = checkpoint(docs.select(row_key(id_col, text_col), fingerprint))
    aggregates = F.min(ROW_KEY).alias("leader"), count("*").alias("copies")
    fingerprints = checkpoint(rows.groupBy("fingerprint").agg(*aggregates))
    edges = spanning_links(fingerprints, max_distance, segments=max_distance // 2 + 1)
    roots = lookup(connected_components(edges).toDF("fingerprint", "root"))
    dupes = fingerprints.join(roots, "fingerprint", "left").where(
        "copies > 1 OR root IS NOT NULL"
    )
    dupes = dupes.withColumn("root", coalesce("root", "fingerprint"))
    min_keys = lookup(dupes.groupBy("root").agg(F.min("leader").alias("leader")))
    representatives = lookup(
        dupes.drop("leader").join(min_keys, "root").select("fingerprint", "leader")
    )
    joined = rows.join(representatives, "fingerprint", "left")
    return joined.withColumn("leader", coalesce("leader", ROW_KEY))


def _fingerprint(text: str, length: int) -> int:
    votes, words, has_shingle = 0, [], False
    for chunk in chunk_text(text):
        words = (
            words[max(len(words) - length + 1, 0) :] + chunk.encode().lower().split()
        )
        if len(words) >= length:
            votes = votes + _shingle_votes(words, length)
            has_shingle = True
    if not has_shingle:
        if not words:
            return 0
        votes = _shingle_votes(words, len(words))
    return majority_bits(votes).item()


def _shingle_votes(words: list[bytes], length: int) -> np.ndarray:
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(length))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    return bit_votes(hashes, np.zeros(1, np.intp))
