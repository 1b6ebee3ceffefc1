"""Tests for the quality and language classifiers: components, held-out accuracy and edge cases."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from quarterbook.llm import queries
from quarterbook.llm.language_id import (
    fit_language_model,
    spherical_kmeans,
    with_language,
)
from quarterbook.llm.quality_classifier import (
    fit_hinge,
    fit_quality_model,
    log_count_ratios,
    with_quality,
)
from quarterbook.llm.training import bounded_sample, feature_frequencies
from tests import samples
from tests.llm import corpus
from tests.llm.corpus import generate_text
from tests.support import assert_rows_equal, create_df


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_feature_frequencies_count_all_examples(spark):
    examples = create_df(
        spark, "label int, text string", [(0, "ab"), (0, "ab"), (1, "bc"), (1, None)]
    )

    def encode_letters(text: str) -> np.ndarray:
        return np.array([ord(letter) - ord("a") for letter in text], int)

    assert feature_frequencies(examples, encode_letters, 2, 3).tolist() == [
        [2, 2, 0],
        [0, 1, 1],
    ]


def test_sample_is_bounded_distinct_and_deterministic(spark):
    rows = (
        [(0, f"text {n}") for n in range(900)] + [(1, "copy")] * 900 + [(2, "x" * 9000)]
    )
    rows += [(3, f"{n:100}") for n in range(900)]
    examples = create_df(spark, "label int, text string", rows)
    sample = bounded_sample(examples, max_texts=100, max_bytes=2000)
    counts = dict(sample.groupBy("label").count().collect())
    assert (
        85 <= counts[0] <= 100 and counts[1] == counts[2] == 1 and 15 <= counts[3] <= 20
    )
    assert_rows_equal(bounded_sample(examples.repartition(3), 100, 2000), sample)


def test_log_count_ratios():
    ratios = log_count_ratios(np.array([[3, 0, 0], [1, 5, 0]]))
    assert ratios == pytest.approx(
        [math.log(2 / 9 / (4 / 6)), math.log(6 / 9 / (1 / 6)), 0]
    )


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 3))
    labels = np.sign(points @ [1, -2, 0] + 0.5 + rng.normal(size=60))
    vectors = [(np.arange(3), point) for point in points]
    fitted = np.append(*fit_hinge(vectors, labels, np.full(60, 0.5), 3, 1e-8, 20_000))

    def loss(weights: np.ndarray) -> float:
        margins = labels * (points @ weights[:3] + weights[3])
        return weights @ weights / 2 + 0.5 * np.maximum(1 - margins, 0).sum()

    assert all(
        loss(fitted) < loss(fitted + step) for step in rng.normal(0, 1e-3, (500, 4))
    )


def generate_corrupted_text(seed: int) -> str:
    """Generate low-quality text with all caps, symbol noise or repeated words."""
    words = corpus.words(seed, 60)
    variants = (
        "!! ".join(words).upper(),
        " ### ".join(words),
        " ".join(sorted(words[:3] * 20)),
    )
    return variants[seed % 3]


def test_quality_model_scores_unseen_and_edge_case_rows(spark):
    rows = [(generate_text(n, 60), 1) for n in range(90)] + [
        (generate_corrupted_text(n), 0) for n in range(100, 160)
    ]
    ignored = [(generate_text(n, 60), label) for n in range(90) for label in (None, 2)]
    train_df = create_df(
        spark, "text string, quality int", [*rows, *ignored, (None, 0)]
    )
    model = fit_quality_model(train_df, max_texts_per_class=50)
    unseen = [
        (n, generate_corrupted_text(n) if n % 2 else generate_text(n, 60))
        for n in range(200, 230)
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [*unseen, *corpus.EDGE_CASE_ROWS])
    )
    scored = corpus.collect_and_check_passthrough(
        with_quality(docs.withColumn("score", lit("x")), model)
    )
    assert len(scored) == len(unseen) + len(corpus.EDGE_CASE_ROWS)
    assert all(0 <= row["score"] <= 1 for row in scored)
    by_id = {row["doc_id"]: row for row in scored}
    assert [by_id[n]["predicted"] for n, _ in unseen] == [1, 0] * 15
    assert by_id[-1]["score"] == by_id[-2]["score"]
    assert with_quality(docs.limit(0), model).collect() == []


@pytest.mark.parametrize("labels, predicted", [([], 1), ([0], 0), ([1, 1], 1)])
def test_quality_model_handles_missing_classes(spark, labels, predicted):
    model = fit_quality_model(
        create_df(spark, "text string, quality int", [("a", n) for n in labels])
    )
    scored = with_quality(corpus.documents(spark, [(1, "b")]), model).first()
    assert scored.predicted == predicted and (scored.score == 0.5) == (not labels)


def test_quality_query_recall_on_held_out_documents(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in samples.read_rows(data_dir, "labels")
    }
    scored = queries.quality_scores(spark, data_dir).collect()
    assert len(scored) == len(samples.read_rows(data_dir, "documents"))
    assert all(row.held_out == held_out(row.doc_id) for row in scored)
    for label in (0, 1):
        predictions = [
            r.predicted for r in scored if r.held_out and labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_kmeans_separates_orthogonal_vectors():
    vectors = [(np.array([axis]), np.ones(1)) for axis in (0, 2, 0, 2, 2)]
    assert spherical_kmeans(vectors, 4, 3).tolist() == [[1, 0, 0], [0, 0, 1]]


def test_language_model_scores_unseen_and_edge_case_rows(spark):
    # Language "two" uses two scripts, so a single centroid would fit it poorly.
    labels = {"aa": "one", "bb": "two", "cc": "two"}
    rows = [
        (n, generate_text(n, 20 + n, lang), labels[lang])
        for n in range(60)
        for lang in labels
    ]
    ignored = [(1, None, "null text"), (1, "1 2 3", "no letter"), (1, "αβγ δεζ", None)]
    model = fit_language_model(
        corpus.documents(spark, rows + ignored), max_texts_per_language=40
    )
    assert model.languages == ["one", "two"]
    known_examples = [
        (generate_text("new", size, lang), labels[lang])
        for lang in labels
        for size in (3, 80, 900)
    ]
    unknown_texts = ["αβγ δεζ ηθι " * 30, "qxj wyf pzzq jjxw " * 20]
    texts = [*(text for text, _ in known_examples), *unknown_texts]
    docs = corpus.documents(spark, [*enumerate(texts), *corpus.EDGE_CASE_ROWS])
    scored = corpus.collect_and_check_passthrough(
        with_language(corpus.with_conflicting_columns(docs), model)
    )
    assert len(scored) == len(texts) + len(corpus.EDGE_CASE_ROWS)
    predictions = {
        row["text"]: (row["lang_pred"], row["rejected"], row["score"]) for row in scored
    }
    for text, label in [*known_examples, (corpus.LONG_TEXT, "one")]:
        assert predictions[text][:2] == (label, False) and (
            len(text) < 100 or 0.85 < predictions[text][2] <= 1
        )
    assert all(
        predictions[text][0] in model.languages and predictions[text][1]
        for text in unknown_texts
    )
    assert {predictions[text] for text in (None, "", " \t\n", "12 34 ?!")} == {
        ("und", True, 0.0)
    }
    assert with_language(docs.limit(0), model).collect() == []


def test_language_model_without_training_data_predicts_undetermined(spark):
    model = fit_language_model(corpus.documents(spark, []))
    scored = with_language(corpus.documents(spark, [(1, "text")]), model)
    assert_rows_equal(
        scored.select("lang_pred", "score", "rejected"), [("und", 0.0, True)]
    )


def test_language_model_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="at most 256 languages"):
        fit_language_model(
            corpus.documents(spark, [(n, "a", f"l{n}") for n in range(257)])
        )


def test_language_query_accuracy_on_held_out_documents(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in samples.read_rows(data_dir, "documents")
    }
    scored = queries.languages(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in scored} == {
        n: held_out(n) for n in labels
    }
    test_rows = [row for row in scored if row.held_out]
    assert sum(row.lang_pred == labels[row.doc_id] for row in test_rows) >= 0.98 * len(
        test_rows
    )
    assert sum(row.rejected for row in test_rows) <= 0.05 * len(test_rows)
