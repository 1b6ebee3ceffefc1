"""Tests that source mixing meets its token targets and that blocks match the reported usage."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quarterbook.llm import queries
from quarterbook.llm.mixing import (
    draw_counts,
    draw_shards,
    mix_sources,
    permute,
    source_targets,
)
from tests import samples
from tests.llm import corpus
from tests.support import assert_rows_equal, settings


def compute_capped_targets(sizes: list[int], weights: list[int]) -> list[float]:
    """Allocate 150% of the total size by weight, redistributing any excess over a 2x source cap."""
    capped = set()
    while True:
        remaining = 1.5 * sum(sizes) - sum(2 * sizes[n] for n in capped)
        uncapped_weight = sum(
            weight for n, weight in enumerate(weights) if n not in capped
        )
        targets = [
            2.0 * size if n in capped else remaining * weights[n] / uncapped_weight
            for n, size in enumerate(sizes)
        ]
        over_cap = {n for n, size in enumerate(sizes) if targets[n] > 2 * size}
        if not over_cap:
            return targets
        capped |= over_cap


def count_tokens(text: str | None) -> int:
    return len((text or "").encode().split())


@given(st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 9)), min_size=1))
def test_source_targets_match_reference(sources):
    sizes, weights = map(list, zip(*sources))
    assert source_targets(sizes, weights, 1.5, 2) == pytest.approx(
        compute_capped_targets(sizes, weights)
    )


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_returns_a_permutation_for_each_key(size):
    permutations = [
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 16 or sorted(permutations[0]) != permutations[0] != permutations[1]


def test_draw_counts_has_multinomial_variance_and_exact_totals():
    block_totals = np.array([60_000, 0, 30_000, 10_050])
    counts = np.array(list(draw_counts(block_totals, 100, seed=0)))
    assert counts.sum(axis=0).tolist() == block_totals.tolist() and counts.min() == 0
    assert counts.sum(axis=1).tolist() == [100] * 1000 + [50]
    assert counts[:-1, 0].var() == pytest.approx(100 * 0.6 * 0.4, rel=0.2)


def generate_numbered_documents() -> list[tuple]:
    """Generate documents skewed towards one source, with tokens of the form ``doc_id:position``."""
    sources = ["hot", "hot", "hot", "b", "c", None]
    return [
        (
            n,
            " " + "\t ".join(f"{n}:{pos}" for pos in range(n * 7 % 40)),
            None,
            sources[n % 6],
        )
        for n in range(90)
    ]


def test_blocks_documents_and_usage_are_consistent(spark, tiny_tasks):
    rows = generate_numbered_documents()
    weights = {"hot": 1, "b": 9, "c": 1, None: 1}
    docs_df = corpus.documents(spark, rows)
    options = {
        "total_share": 0.9,
        "max_epochs": 2,
        "block_tokens": 16,
        "blocks_per_shard": 10,
    }
    mix = mix_sources(docs_df, weights, **options)
    usage = mix.usage().collect()
    blocks = mix.blocks().collect()

    word_counts = Counter(word for block in blocks for word in block.text.split())
    assert word_counts == Counter(
        word for row in mix.documents().collect() for word in row.text.split()
    )
    tokens_by_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert tokens_by_doc == Counter({row.doc_id: row.taken for row in usage})
    for source in weights:
        source_usage = [row for row in usage if row.source == source]
        assert sum(row.taken for row in source_usage) == round(source_usage[0].target)
        repeats = [
            word_counts[word]
            for row in source_usage
            for word in rows[row.doc_id][1].split()
        ]
        assert max(repeats) <= min(2, min(repeats) + 1)
        assert (
            sum(block.n_tokens != 16 for block in blocks if block.source == source) <= 2
        )
    assert sorted(block[:2] for block in blocks) == [
        divmod(n, 10) for n in range(len(blocks))
    ]
    assert all(block.n_tokens == len(block.text.split()) for block in blocks)

    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_rows_equal(
            mix_sources(docs_df.repartition(5), weights, **options).blocks(), blocks
        )


def test_handles_edge_case_rows(spark):
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.EDGE_CASE_ROWS)
    )
    mix = mix_sources(docs_df, {None: 1}, total_share=2, max_epochs=2)
    expected = [
        (doc_id, count_tokens(text), 2 * count_tokens(text))
        for doc_id, text in corpus.EDGE_CASE_ROWS
    ]
    assert_rows_equal(mix.usage().select("doc_id", "size", "taken"), expected)
    mixed_rows = [
        (row["doc_id"], row["text"])
        for row in corpus.collect_and_check_passthrough(mix.documents())
    ]
    assert_rows_equal(
        mixed_rows, [row for row in corpus.EDGE_CASE_ROWS if count_tokens(row[1])] * 2
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "unweighted", None, "other")]])
def test_mix_is_empty_without_eligible_tokens(spark, rows):
    mix = mix_sources(corpus.documents(spark, rows), {None: 1})
    assert [(row.target, row.taken) for row in mix.usage().collect()] == [
        (0.0, 0)
    ] * len(rows)
    assert mix.blocks().collect() == []


def test_source_mix_query_meets_targets(spark, data_dir):
    docs = samples.read_rows(data_dir, "documents")
    sizes = Counter()
    sampled_tokens = defaultdict(int)
    for doc in docs:
        sizes[doc["source"]] += count_tokens(doc["text"])
    sources = sorted(sizes)
    weights = [[5, 2, 1][n % 3] for n in range(len(sources))]
    targets = dict(
        zip(
            sources,
            compute_capped_targets([sizes[source] for source in sources], weights),
        )
    )
    result = queries.source_mix(spark, data_dir).collect()
    assert_rows_equal(
        [row[:4] for row in result],
        [
            (
                d["doc_id"],
                count_tokens(d["text"]),
                sizes[d["source"]],
                targets[d["source"]],
            )
            for d in docs
        ],
    )
    for row in result:
        assert 0 <= row.taken <= 2 * row.size
        sampled_tokens[row.source] += row.taken
    assert sampled_tokens == pytest.approx(targets, abs=0.5)


def test_shards_sampled_separately_match_full_run():
    block_totals = np.array([30_000, 0, 10_001, 7])
    shards = range(2501)
    full_run = list(draw_shards(block_totals, 16, 5, shards))
    shard_ids, counts, offsets = map(np.array, zip(*full_run))
    assert shard_ids.tolist() == list(shards) and counts.sum(axis=1).tolist() == [
        16
    ] * 2500 + [8]
    assert (counts.sum(axis=0) == block_totals).all() and (
        counts.cumsum(axis=0) - counts == offsets
    ).all()
    assert all(
        abs(chunk.mean() - 12) < 0.5 for chunk in np.array_split(counts[:, 0], 5)
    )
    for subset in ([], [0], [1023, 1024], [2500]):
        np.testing.assert_equal(
            list(draw_shards(block_totals, 16, 5, subset)),
            [full_run[n] for n in subset],
        )
