"""Tests SimHash fingerprints, the Hamming join and grouping against a brute-force reference."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from quarterbook.llm import queries
from quarterbook.llm.hamming import links_between_labels, spanning_links
from quarterbook.llm.simhash_dedup import drop_near_duplicates, near_duplicate_groups
from tests import samples
from tests.llm import corpus
from tests.llm.corpus import hamming_distance
from tests.support import assert_rows_equal, create_df, settings, count_shuffled_rows


def fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def compute_expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprinted = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = corpus.components_from_predicate(
        list({bits for _, bits in fingerprinted}),
        lambda a, b: hamming_distance(a, b) <= 3,
    )
    with_id = [(doc_id, bits) for doc_id, bits in fingerprinted if doc_id is not None]
    return [
        (
            doc_id,
            bits,
            min(
                (
                    other_id
                    for other_id, other_bits in with_id
                    if other_bits in components[bits]
                ),
                default=None,
            ),
        )
        for doc_id, bits in fingerprinted
    ]


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def generate_skewed_fingerprints() -> list[int]:
    """Generate skewed fingerprints.

    About a third share their upper 32 bits, a third cluster around a centre, and some form a chain.
    """
    rng = random.Random(5)

    def flip_bits(bits: int, count: int, positions: range = range(64)) -> int:
        return bits ^ sum(1 << pos for pos in rng.sample(positions, count))

    centre, chain = rng.getrandbits(64), [2**64 - 1]
    for _ in range(30):
        chain.append(flip_bits(chain[-1], 3))
    scattered = [rng.getrandbits(64) for _ in range(100)] + [
        rng.getrandbits(32) for _ in range(300)
    ]
    clustered = [
        flip_bits(centre, rng.randint(1, 5), range(0, 64, 4)) for _ in range(400)
    ]
    neighbours = [flip_bits(bits, rng.randint(1, 6)) for bits in scattered[::2]]
    return sorted(
        {
            to_signed_int64(bits)
            for bits in [0, *chain, *scattered, *clustered, *neighbours]
        }
    )


@pytest.mark.parametrize(
    "reach, segments, bucket_rows",
    [(3, 2, 10_000), (3, 2, 60), (3, 4, 150), (5, 6, 10_000)],
)
def test_spanning_links_preserve_connected_components(
    spark, reach, segments, bucket_rows
):
    fingerprints = generate_skewed_fingerprints()
    df = create_df(spark, "fingerprint bigint", fingerprints)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 200}):
        edges = spanning_links(df, reach, segments, bucket_rows).distinct().collect()
    assert all(0 < hamming_distance(*edge) <= reach for edge in edges)
    expected = corpus.components_from_predicate(
        fingerprints, lambda a, b: hamming_distance(a, b) <= reach
    )
    assert corpus.components_from_edges(fingerprints, edges) == expected
    assert len(edges) < 6 * len(fingerprints)


@pytest.mark.parametrize("bucket_rows", [10_000, 60])
def test_links_between_labels_finds_all_cross_label_edges(spark, bucket_rows):
    fingerprints = generate_skewed_fingerprints()
    df = create_df(
        spark,
        "fingerprint bigint, label bigint",
        [(bits, bits % 5) for bits in fingerprints],
    )
    expected = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(a, b) <= 3 and (a - b) % 5
    ]
    assert_rows_equal(links_between_labels(df, 3, 2, bucket_rows), expected)


def generate_near_duplicates() -> list[tuple]:
    original = corpus.words("original", 1500)
    variants = [
        " ".join([*original[:i], "EDITED", *original[i + 1 :]])
        for i in range(0, 1500, 75)
    ]
    texts = [
        *variants,
        variants[0].upper(),
        "one",
        "ONE\t",
        "one two",
        "É",
        "é",
        corpus.LONG_TEXT + " x",
    ]
    return [*corpus.EDGE_CASE_ROWS, *enumerate(texts)]


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = generate_near_duplicates()
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    expected = [
        (doc_id, to_signed_int64(bits), group_id)
        for doc_id, bits, group_id in compute_expected_groups(rows)
    ]
    assert len({bits for _, bits, group_id in expected if group_id == 0}) > 3
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_rows_equal(near_duplicate_groups(docs_df), expected)
    deduped_rows = corpus.collect_and_check_passthrough(drop_near_duplicates(docs_df))
    components = corpus.components_from_predicate(
        list({row[1] for row in expected}), lambda a, b: hamming_distance(a, b) <= 3
    )
    assert_rows_equal(
        [
            (row["doc_id"], min(components[to_signed_int64(fingerprint(row["text"]))]))
            for row in deduped_rows
        ],
        {(group_id, min(components[bits])) for _, bits, group_id in expected},
    )
    assert all((row["doc_id"], row["text"]) in rows for row in deduped_rows)


@pytest.mark.parametrize("threshold", ["10m", -1])
@pytest.mark.parametrize("repeats", [1, 3])
def test_unique_documents_are_not_shuffled(spark, threshold, repeats):
    unique_rows = [(n, corpus.generate_text(n, 40)) for n in range(300)]
    canonical_rows = [(300, "the first text"), (None, "a text that lacks an id")]
    duplicates = [
        (301, "THE first text"),
        (None, "the first text"),
        (302, unique_rows[0][1]),
    ]
    docs_df = create_df(
        spark,
        "doc_id bigint, text string",
        unique_rows + (canonical_rows + duplicates) * repeats,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        deduped_df = drop_near_duplicates(docs_df)
        assert count_shuffled_rows(deduped_df) < 60
        assert_rows_equal(deduped_df, unique_rows + canonical_rows)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(corpus.documents(spark, [])).collect() == []
    assert drop_near_duplicates(corpus.documents(spark, [])).collect() == []


def test_simhash_groups_query_matches_reference(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in samples.read_rows(data_dir, "documents")
    ]
    expected = [
        (doc_id, f"{bits:016x}", group_id)
        for doc_id, bits, group_id in compute_expected_groups(rows)
    ]
    assert_rows_equal(queries.simhash_groups(spark, data_dir), expected)
