"""Tests that spaced-seed matching finds the same overlaps as a brute-force alignment search."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from quarterbook.llm import queries
from quarterbook.llm.decontamination import (
    DEFAULT_SEEDS,
    SpacedSeeds,
    drop_contaminated,
    with_overlaps,
)
from tests import samples
from tests.llm import corpus
from tests.llm.corpus import generate_text
from tests.support import (
    assert_rows_equal,
    create_df,
    recorded_plans,
    settings,
    count_shuffled_rows,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def find_contaminated_positions(text: str | None, items: list[str]) -> set[int]:
    """Return token positions in ``text`` covered by a benchmark window matching within tolerance."""
    doc_tokens = tokens(text)
    positions = defaultdict(list)
    covered = set()
    for pos, token in enumerate(doc_tokens):
        positions[token].append(pos)
    for item in filter(None, map(tokens, items)):
        for window in (
            item[start : start + 13] for start in range(max(len(item) - 12, 1))
        ):
            max_mismatches = (
                2 if len(window) == 13 else DEFAULT_SEEDS.tolerance(len(window))
            )
            match_counts = Counter(
                index - offset
                for offset, word in enumerate(window)
                for index in positions[word]
            )
            for start in (
                start
                for start, matches in match_counts.items()
                if matches + max_mismatches >= len(window)
            ):
                covered.update(
                    range(max(start, 0), min(start + len(window), len(doc_tokens)))
                )
    return covered


def test_matches_with_two_substitutions_but_not_three(spark):
    item = corpus.words("item", 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("x" if n in positions else w for n, w in enumerate(item))
        for positions in substitutions
    ]
    docs = corpus.documents(
        spark, [(n, f"Before: {text}!") for n, text in enumerate(texts)]
    )
    result = with_overlaps(
        docs, create_df(spark, BENCHMARK_SCHEMA, [(7, ", ".join(item).upper())])
    )
    expected = [
        (n, [(1, 14, 7, 2)] * (len(changed) == 2))
        for n, changed in enumerate(substitutions)
    ]
    assert_rows_equal(result.select("doc_id", "overlaps"), expected)


def test_overlaps_match_brute_force(spark):
    rng = random.Random(4)
    items = [
        generate_text(n, length) for n, length in enumerate([7, 8, 10, 12, 13, 30, 60])
    ]
    texts = []
    for n in range(120):
        substitution_rate, offset = rng.choice([0, 0.1, 0.2, 0.4]), rng.choice(
            [0, 0, 1, 2]
        )
        passage = [
            "x" if rng.random() < substitution_rate else word
            for word in rng.choice(items).split()
        ]
        prefix = generate_text(("before", n), rng.choice([0, 5, rng.randint(480, 520)]))
        texts.append(
            " ".join(
                [
                    prefix,
                    *passage[offset:],
                    generate_text(("after", n), rng.choice([0, 20])),
                ]
            )
        )
    docs = corpus.documents(spark, enumerate(texts))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result = with_overlaps(
            docs, create_df(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
        ).collect()
    assert 30 < sum(bool(row.overlaps) for row in result) < 90
    for row in result:
        positions = [
            pos for overlap in row.overlaps for pos in range(overlap.start, overlap.end)
        ]
        assert positions == sorted(find_contaminated_positions(row.text, items))


def test_short_items_require_full_exact_match(spark):
    items = {size: [f"w{size}n{n}" for n in range(size)] for size in range(1, 8)}
    texts, expected = [], []
    for size, item in items.items():
        for start in (0, 510):
            texts.append(" ".join(["x"] * start + item).upper())
            expected.append([(start, start + size, size, 0)])
        texts += [" ".join([*item[:n], "x", *item[n + 1 :]]) for n in range(size)]
        texts.append(" ".join(item[:-1]))
        expected += [[]] * (size + 1)
    benchmark = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [(size, " ".join(item)) for size, item in items.items()],
    )
    result = with_overlaps(corpus.documents(spark, enumerate(texts)), benchmark)
    assert_rows_equal(result.select("doc_id", "overlaps"), list(enumerate(expected)))


def test_unspaced_scripts_are_matched_by_character(spark):
    # The questions and their variants are synthetic.
    question = "一列火车每小时行驶六十公里需要多久"
    items = [(1, question), (2, "แมวกินอะไร"), (3, "これはなにですか")]
    texts = [f"请问{question}呢", question.replace("六", "八"), "ถามแมวกินอะไรนะ"]
    texts += ["abcこれはなにですかね", "火车今天没有来"]
    result = with_overlaps(
        corpus.documents(spark, enumerate(texts)),
        create_df(spark, BENCHMARK_SCHEMA, items),
    )
    expected = [[(2, 19, 1, 0)], [(0, 17, 1, 1)], [(3, 12, 2, 0)], [(1, 9, 3, 0)], []]
    assert_rows_equal(result.select("doc_id", "overlaps"), list(enumerate(expected)))


def test_clean_documents_are_not_shuffled_when_broadcast_is_disabled(spark):
    rows = [(n, generate_text(n, 20)) for n in range(2000)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result = drop_contaminated(
            corpus.documents(spark, rows), create_df(spark, BENCHMARK_SCHEMA, rows[:10])
        )
        assert count_shuffled_rows(result) < 40
        assert_rows_equal(result.select("doc_id", "text"), rows[10:])


@pytest.mark.parametrize("threshold", [-1, "10m"])
def test_handles_edge_case_rows(spark, threshold):
    suffix = corpus.LONG_TEXT[-200:]
    duplicate_text = generate_text("twice", 30)
    items = [
        (1, None),
        (2, ""),
        (None, suffix),
        (3, duplicate_text),
        (3, duplicate_text),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.EDGE_CASE_ROWS)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        result = corpus.collect_and_check_passthrough(
            drop_contaminated(docs, create_df(spark, BENCHMARK_SCHEMA, items))
        )
    expected = [
        row
        for row in corpus.EDGE_CASE_ROWS
        if row[1] not in (corpus.LONG_TEXT, duplicate_text)
    ]
    assert_rows_equal([(row["doc_id"], row["text"]) for row in result], expected)


def test_handles_empty_inputs(spark):
    rows = [(1, generate_text(1, 20))]
    result = drop_contaminated(
        corpus.documents(spark, rows), create_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert result.count() == 1
    assert (
        with_overlaps(
            corpus.documents(spark, []), create_df(spark, BENCHMARK_SCHEMA, rows)
        ).collect()
        == []
    )


def test_rejects_masks_that_would_miss_overlaps():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("111111",))


def test_query_flags_contaminated_documents_without_python_udfs(spark, data_dir):
    items = [
        " ".join(tokens(row["text"]))
        for row in samples.read_rows(data_dir, "benchmark")
    ]
    docs = samples.read_rows(data_dir, "documents")
    texts = {doc["doc_id"]: " ".join(tokens(doc["text"])) for doc in docs}
    with recorded_plans(spark) as plans:
        result = queries.benchmark_contamination(spark, data_dir).collect()
    assert not re.search("Python|Arrow|Pandas", "".join(plans))
    flagged = {row.doc_id: row.overlap_tokens for row in result if row.contaminated}
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert (
        len(result) == len(texts)
        and exact_match_ids
        and exact_match_ids <= flagged.keys()
    )
    assert flagged == {
        doc_id: len(find_contaminated_positions(texts[doc_id], items))
        for doc_id in flagged
    }
