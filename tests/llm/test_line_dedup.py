"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from string import ascii_lowercase

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from quarterbook.llm import queries
from quarterbook.llm.line_candidates import pairs_between_groups
from quarterbook.llm.line_dedup import drop_repeated_lines
from quarterbook.llm.lines import line_signature, is_within_edit_distance
from tests import samples
from tests.llm import corpus
from tests.support import assert_rows_equal, create_df, settings


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def normal(line: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", re.sub(r"\d", "0", line.lower())))


def compute_signatures(spark, lines) -> dict:
    df = create_df(spark, "line string", list(lines))
    return dict(df.select("line", line_signature(col("line"))).collect())


@given(st.text("abc ", max_size=40), st.text("abc ", max_size=40))
def test_edit_distance_threshold_is_exact(left, right):
    distance = edit_distance(left, right)
    assert is_within_edit_distance(
        left, right, distance
    ) and not is_within_edit_distance(left, right, distance - 1)


def test_long_lines_are_compared_without_truncation():
    edited = "#" + corpus.LONG_TEXT[:200_000] + "##" + corpus.LONG_TEXT[200_000:-1]
    assert is_within_edit_distance(corpus.LONG_TEXT, edited, 4)
    assert not is_within_edit_distance(corpus.LONG_TEXT[:9000], edited[:9001] + "#", 1)
    assert not is_within_edit_distance(
        corpus.LONG_TEXT[:60_000], corpus.LONG_TEXT[-60_000:], 12_000
    )


def test_signatures_use_normalized_text(spark):
    lines = [
        "Page 12, of: X",
        "page 00 of x!",
        "x of page 00",
        "page 0 of x",
        "--",
        "",
        None,
    ]
    base, equivalent, reordered, different, *no_words = map(
        compute_signatures(spark, lines).get, lines
    )
    assert base == equivalent and no_words == [None] * 3
    assert len({*base, *reordered, *different}) == 6


def test_lines_sharing_only_vocabulary_are_not_candidates(spark):
    rng = random.Random(1)
    words = corpus.words("shared", 30)
    shuffled_lines = [" ".join(rng.sample(words, 30)) for _ in range(100)]
    numeric_lines = [
        " ".join("7" * rng.randint(1, 4) for _ in range(20)) for _ in range(100)
    ]
    fingerprints = [
        signature.fingerprint
        for signature in compute_signatures(
            spark, shuffled_lines + numeric_lines
        ).values()
    ]
    assert (
        min(corpus.hamming_distance(*pair) for pair in combinations(fingerprints, 2))
        > 5
    )


def generate_edited_documents() -> list[tuple[int, str]]:
    """Generate documents of edited lines.

    Appending a long word barely changes the fingerprint but adds a large edit distance.
    """
    rng, lines = random.Random(3), ["Share this page", "SHARE this page!", "---", ""]
    for _ in range(4):
        base = " ".join("".join(rng.choices(ascii_lowercase, k=2)) for _ in range(60))
        lines += [
            f"{base} {letter * count}" for letter in "xyz" for count in (1, 60, 62, 64)
        ]
    return [(doc_id, "\n".join(rng.choices(lines, k=5))) for doc_id in range(30)]


def test_keeps_first_occurrence_per_connected_component(spark):
    rows = generate_edited_documents()
    signatures = compute_signatures(
        spark, {normal(line) for _, text in rows for line in text.split("\n")}
    )
    outcomes = Counter()

    def is_near_duplicate(left: str, right: str) -> bool:
        is_similar = 5 * edit_distance(left, right) <= max(len(left), len(right))
        outcomes[is_similar] += 1
        return is_similar

    components = corpus.components_from_predicate(
        [line for line in signatures if line], is_near_duplicate
    )
    seen = set()
    expected = []
    for doc_id, text in rows:
        retained_lines, removed_indices = [], []
        for index, line in enumerate(text.split("\n")):
            (
                removed_indices.append(index)
                if normal(line) in seen
                else retained_lines.append(line)
            )
            seen |= components.get(normal(line), set())
        expected.append((doc_id, "\n".join(retained_lines), removed_indices))
    assert outcomes[True] > 20 and outcomes[False] > 20
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduped = drop_repeated_lines(corpus.documents(spark, rows))
        assert_rows_equal(deduped.select("doc_id", "text", "removed_lines"), expected)


def test_removes_near_duplicates_regardless_of_fingerprint_distance(spark):
    # The word substitutions and typos are synthetic.
    rng = random.Random(5)
    pairs = [("hello", "hallo"), ("share this page", "share that page")]
    for num_words, num_edits in [
        (8, 1),
        (20, 1),
        (20, 2),
        (45, 1),
        (45, 5),
        (100, 1),
    ] * 12:
        words = corpus.words(rng.random(), num_words)
        edit_positions = rng.sample(range(num_words), num_edits)
        edited = (
            "other" if pos in edit_positions else word for pos, word in enumerate(words)
        )
        pairs.append((" ".join(words), " ".join(edited)))
    for line in (corpus.generate_text(("typos", n), 20) for n in range(12)):
        pairs.append(
            (line, "".join("x" if rng.random() < 0.04 else char for char in line))
        )
    similarity_flags = [
        5 * edit_distance(*pair) <= max(map(len, pair)) for pair in pairs
    ]
    assert sum(similarity_flags) > 75
    deduped = drop_repeated_lines(
        corpus.documents(spark, enumerate(map("\n".join, pairs)))
    )
    expected = [(n, [1] * is_similar) for n, is_similar in enumerate(similarity_flags)]
    assert_rows_equal(deduped.select("doc_id", "removed_lines"), expected)


def test_splitting_skewed_anchor_buckets_preserves_all_candidates(spark):
    rows = [
        (n, n % 5, f"{corpus.generate_text('crowd', 20)} {'x' * (n % 7)}")
        for n in range(30)
    ]
    lines = create_df(spark, "digest bigint, group bigint, text string", rows)
    expected = [(a, b) for a, b in combinations(range(30), 2) if a % 5 != b % 5]
    assert_rows_equal(pairs_between_groups(lines, 0.8, bucket_rows=4), expected)


def test_handles_edge_case_rows(spark):
    rows = [
        *corpus.EDGE_CASE_ROWS,
        (1, f"new {corpus.LONG_TEXT}\nown"),
        (2, "again\n\n" * 3000),
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    expected_changes = {(None, corpus.generate_text("twice", 30)): "", rows[-2]: "own"}
    expected_changes[rows[-1]] = "again" + "\n" * 3001
    deduped = corpus.collect_and_check_passthrough(drop_repeated_lines(docs))
    assert_rows_equal(
        [(row["doc_id"], row["text"]) for row in deduped],
        [(row[0], expected_changes.get(row, row[1])) for row in rows],
    )


def test_handles_empty_input(spark):
    assert drop_repeated_lines(corpus.documents(spark, [])).collect() == []


def find_similar_pairs(lines) -> list[tuple[str, str]]:
    """Find similar pairs among all short lines and by blocking on each line's rarest shared words."""
    lines_by_word = defaultdict(list)
    for line in lines:
        for word in set(line.split()):
            lines_by_word[word].append(line)
    candidates = set(combinations((line for line in lines if len(line) <= 40), 2))
    for line in lines:
        word_counts = sorted(
            (len(lines_by_word[word]), word) for word in set(line.split())
        )
        for word in [word for count, word in word_counts if count > 1][:2]:
            candidates.update(
                (min(line, other), max(line, other)) for other in lines_by_word[word]
            )
    return [
        pair
        for pair in candidates
        if is_within_edit_distance(*pair, max(map(len, pair)) // 5)
    ]


def test_query_keeps_exactly_one_line_per_connected_component(spark, data_dir):
    def count_lines(texts) -> Counter:
        return Counter(
            filter(None, (normal(line) for text in texts for line in text.split("\n")))
        )

    input_counts = count_lines(
        row["text"] for row in samples.read_rows(data_dir, "documents")
    )
    result = queries.deduplicated_lines(spark, data_dir).collect()
    output_counts = count_lines(row.text for row in result)
    assert (
        set(output_counts.values()) == {1}
        and output_counts.keys() < input_counts.keys()
    )
    components = corpus.components_from_edges(
        input_counts, find_similar_pairs(input_counts)
    )
    assert {
        sum(output_counts[line] for line in component)
        for component in components.values()
    } == {1}
    assert (
        sum(row.n_removed for row in result)
        == input_counts.total() - output_counts.total()
    )
