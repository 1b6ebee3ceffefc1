"""Tests for tiled, batched line similarity verification against a naive pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from quarterbook.llm.line_dedup import drop_repeated_lines
from quarterbook.llm.line_links import are_similar
from quarterbook.llm.lines import normalize_line, is_within_edit_distance
from quarterbook.session import MIN_SHUFFLE_BATCH_BYTES_KEY, SHUFFLE_CLEANUP_KEY
from tests.llm import corpus
from tests.support import assert_rows_equal, create_df, settings

WIDE_ALPHABET = "".join(map(chr, range(0x4E00, 0x5200))) + "𠀀𠀁"


def add_typos(rng: random.Random, line: str, alphabet: str) -> str:
    """Return ``line`` with random synthetic typos."""
    max_span = rng.choice([1, 1, 12])
    for _ in range(rng.randrange(len(line) // (2 * max_span) + 2)):
        pos = rng.randint(0, len(line))
        inserted = rng.choices(alphabet, k=rng.randint(0, max_span))
        line = line[:pos] + "".join(inserted) + line[pos + rng.randint(0, max_span) :]
    return line or alphabet[0]


@pytest.mark.parametrize("min_similarity", [0.5, 0.8, 1.0])
@pytest.mark.parametrize("alphabet", ["ab", "abcdefghij ", WIDE_ALPHABET], ids=len)
def test_vectorized_similarity_matches_pairwise_comparison(alphabet, min_similarity):
    rng, lines = random.Random(2), []
    for size in (1, 10, 62, 63, 64, 126, 200, 400):
        base = "".join(rng.choices(alphabet, k=size))
        lines += [base, base, *(add_typos(rng, base, alphabet) for _ in range(20))]
    expected = [
        is_within_edit_distance(
            *pair, int((1 - min_similarity) * max(map(len, pair)) + 1e-9)
        )
        for pair in combinations(lines, 2)
    ]
    result = are_similar(
        pa.array(lines), *np.triu_indices(len(lines), 1), min_similarity
    )
    assert result.tolist() == expected and set(expected) == {False, True}


def test_normalizes_lines(spark):
    rows = [
        (" Page 12, of: X! ", "page 00 of x"),
        ("--", ""),
        ("", ""),
        (None, ""),
        ("É𠀀", "é𠀀"),
    ]
    lines = create_df(spark, "line string", [row[:1] for row in rows]).coalesce(1)
    assert_rows_equal(lines.select("line", normalize_line(col("line"))), rows)


def test_batching_preserves_all_edges_and_restores_session_config(spark):
    words = corpus.words("chain", 200)
    lines = [
        " ".join(words[start : start + 40])
        for start in range(0, 160, 2)
        if start % 20 > 4
    ]
    components = corpus.components_from_predicate(
        lines, lambda *pair: is_within_edit_distance(*pair, max(map(len, pair)) // 5)
    )
    duplicate_flags = [
        not components[line].isdisjoint(lines[:n]) for n, line in enumerate(lines)
    ]
    assert 1 < duplicate_flags.count(False) < 20
    with settings(
        spark,
        {
            MIN_SHUFFLE_BATCH_BYTES_KEY: sum(map(len, lines)) * 2,
            SHUFFLE_CLEANUP_KEY: "false",
        },
    ):
        deduped = drop_repeated_lines(corpus.documents(spark, enumerate(lines)))
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
    expected = [
        (n, [0] * is_duplicate) for n, is_duplicate in enumerate(duplicate_flags)
    ]
    assert_rows_equal(deduped.select("doc_id", "removed_lines"), expected)
