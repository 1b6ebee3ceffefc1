"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalized TF-IDF vector of character n-grams. Training examples
are clustered per language with spherical k-means, so a language can cover several scripts or
styles. A text is assigned the language of the centroid with the highest cosine similarity, and is
*rejected* if that similarity is too low. Short texts score low against every centroid, so the
threshold is relative to training examples of the same language and similar length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit

from quarterbook.expressions import named, translate
from quarterbook.llm.kernels import (
    code_units,
    lower_letter,
    chunk_text,
    make_text_udf,
    run_starts,
    iter_strings,
    build_code_unit_table,
)
from quarterbook.llm.rows import with_struct_fields
from quarterbook.llm.training import bounded_sample, feature_frequencies

UNDETERMINED = "und"

_MAX_MODEL_BYTES = 256 << 20
# A text's length class is the bit length of its n-gram count.
_LENGTH_CLASSES = 40
_CLUSTER_PASSES = 10
# Odd multipliers that spread n-grams over the high bits of a 32-bit hash.
_NEXT_CHAR, _SPREAD = 0x01000193, 0x9E3779B1


@dataclass(frozen=True)
class LanguageModel:
    """Model parameters learned by :func:`fit_language_model`.

    ``centroids`` has one row per feature and one column per centroid. ``owners`` maps each centroid
    to an index into ``languages``. ``usual`` holds the mean cosine similarity of the training
    examples, by language and length class.
    """

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    usual: np.ndarray


def fit_language_model(
    labelled: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    centroids_per_language: int = 4,
    feature_bits: int = 16,
    max_texts_per_language: int = 2000,
    max_bytes_per_language: int = 16 << 20,
) -> LanguageModel:
    """Fit a model on the rows that have a language label and at least one letter in their text.

    Document frequencies and mean cosine similarities use all of those rows, including duplicates.
    Each language is clustered in a single task, on a sample of distinct, untruncated texts capped
    by ``max_texts_per_language`` and ``max_bytes_per_language``. Raises ``ValueError`` if there are
    too many languages to fit in a 256 MB model.
    """
    spark = labelled.sparkSession
    num_features = 1 << feature_bits
    rows = labelled.select(named(lang_col).cast("string"), named(text_col)).toDF(
        "lang", "text"
    )
    rows = rows.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    max_languages = _MAX_MODEL_BYTES // (4 * num_features * centroids_per_language)
    doc_counts = dict(
        rows.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"A model with these settings holds at most {max_languages} languages"
        )
    languages = list(doc_counts)
    mean_cosines = np.zeros((len(doc_counts), _LENGTH_CLASSES))
    if not languages:
        return LanguageModel(
            [],
            np.ones(num_features),
            np.zeros((num_features, 0)),
            np.zeros(0, int),
            mean_cosines,
        )

    labels = {language: label for label, language in enumerate(languages)}
    examples = rows.select(translate("lang", labels).alias("label"), "text")
    count_ngrams = partial(
        _ngram_counts, letters=_build_letter_table(), bits=feature_bits
    )
    pooled = examples.withColumn("label", lit(0))
    [frequencies] = feature_frequencies(
        pooled, lambda text: count_ngrams(text)[0], 1, num_features
    )
    idf = (np.log((1 + sum(doc_counts.values())) / (1 + frequencies)) + 1).astype(
        np.float32
    )

    def fit_centroids(sample: pa.Table) -> pa.Table:
        ngram_counts = (
            count_ngrams(text) for text in iter_strings(sample.sort_by("draw")["text"])
        )
        vectors = [
            (features, _tfidf_weights(features, counts, idf))
            for features, counts in ngram_counts
        ]
        centroids = spherical_kmeans(vectors, centroids_per_language, num_features)
        return pa.table(
            {"label": sample["label"][:1], "centroids": [centroids.tobytes()]}
        )

    sample = bounded_sample(examples, max_texts_per_language, max_bytes_per_language)
    clustered = sample.groupBy("label").applyInArrow(
        fit_centroids, "label int, centroids binary"
    )
    lang_centroids = [
        np.frombuffer(row.centroids, np.float32) for row in sorted(clustered.collect())
    ]
    centroid_labels = np.repeat(
        np.arange(len(lang_centroids)),
        [len(values) // num_features for values in lang_centroids],
    )
    centroids = np.ascontiguousarray(
        np.concatenate(lang_centroids).reshape(-1, num_features).T
    )
    model = LanguageModel(languages, idf, centroids, centroid_labels, mean_cosines)

    scored = with_struct_fields(
        examples, _predict_language(spark, model, col("text"), min_ratio=0)
    )
    correct_predictions = scored.where(translate("lang_pred", labels) == col("label"))
    # Sum scores as integer millionths so the result does not depend on summation order.
    mean_score = F.sum(floor(col("score") * 1e6)) / count("*") / 1e6
    means = (
        correct_predictions.groupBy("label", "length_class").agg(mean_score).collect()
    )
    return replace(model, usual=_impute_mean_cosines(sorted(means), len(languages)))


def with_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    min_ratio: float = 0.5,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity to the nearest centroid) and ``rejected``.

    A text is rejected if its score is below ``min_ratio`` times the training mean for its language
    and length class. ``lang_pred`` still holds the nearest language, with ties broken by name. Null
    texts, texts without letters, and all texts scored by an empty model are labelled ``und``, score
    0 and are rejected.

    Texts are never truncated. Rows are scored independently, so null ids, duplicate rows and empty
    DataFrames pass through.
    """
    prediction = _predict_language(docs.sparkSession, model, named(text_col), min_ratio)
    return with_struct_fields(docs, prediction.dropFields("length_class"))


def spherical_kmeans(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    num_clusters: int,
    num_features: int,
) -> np.ndarray:
    """Fit up to ``num_clusters`` unit centroids to sparse unit vectors, seeded by the first ones."""
    features, values = map(np.concatenate, zip(*vectors))
    row_indices = np.repeat(
        np.arange(len(vectors)), [len(indices) for indices, _ in vectors]
    )
    assignments = np.arange(len(vectors))
    for _ in range(_CLUSTER_PASSES):
        cluster_masks = (
            assignments[row_indices] == cluster
            for cluster in np.unique(assignments)[:num_clusters]
        )
        sums = np.array(
            [
                np.bincount(features[mask], values[mask], num_features)
                for mask in cluster_masks
            ]
        )
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), 1e-12
        )
        cosines = [
            np.bincount(row_indices, centroid[features] * values, len(vectors))
            for centroid in centroids
        ]
        previous, assignments = assignments, np.argmax(cosines, axis=0)
        if np.array_equal(previous, assignments):
            break
    return centroids.astype(np.float32)


def _predict_language(
    spark: SparkSession, model: LanguageModel, text: Column, min_ratio: float
) -> Column:
    letters = _build_letter_table()
    bits = len(model.idf).bit_length() - 1
    broadcast_model = spark.sparkContext.broadcast(astuple(model))

    def classify(text: str) -> tuple[str, float, bool, int]:
        languages, idf, centroids, centroid_labels, mean_cosines = broadcast_model.value
        if not languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True, 0
        features, counts = _ngram_counts(text, letters, bits)
        cosines = _tfidf_weights(features, counts, idf) @ centroids.take(
            features, axis=0
        )
        label = centroid_labels[cosines.argmax()]
        score = min(float(cosines.max()), 1.0)
        length_class = int(counts.sum()).bit_length()
        is_rejected = bool(score < min_ratio * mean_cosines[label, length_class])
        return languages[label], score, is_rejected, length_class

    return_schema = "lang_pred string, score double, rejected boolean, length_class int"
    return make_text_udf(classify, return_schema)(text)


def _impute_mean_cosines(
    means: Sequence[tuple[int, int, float]], num_languages: int
) -> np.ndarray:
    """Impute each language's mean cosine similarity for length classes with no examples."""
    mean_cosines = np.zeros((num_languages, _LENGTH_CLASSES))
    classes = np.arange(_LENGTH_CLASSES)
    for label in {label for label, _, _ in means}:
        _, observed_classes, cosines = zip(
            *(mean for mean in means if mean[0] == label)
        )
        # Below the shortest example, cosine similarity scales with the square root of the length.
        log_length_ratio = np.minimum(classes - observed_classes[0], 0)
        mean_cosines[label] = np.interp(classes, observed_classes, cosines) * np.sqrt(
            2.0**log_length_ratio
        )
    return mean_cosines


def _tfidf_weights(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return weights / (np.sqrt(np.square(weights).sum()) or 1)


@cache
def _build_letter_table() -> np.ndarray:
    return build_code_unit_table(lower_letter)


def _ngram_counts(
    text: str, letters: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct hashed character 1- to 3-grams, including word boundaries, with counts."""
    chunk_counts = []
    for chunk in chunk_text(text):
        units = letters.take(code_units(f" {chunk} ")).astype(np.uint32)
        is_letter = units > 0
        bigrams = (units[:-1] + 1) * np.uint32(_NEXT_CHAR) + units[1:]
        trigrams = bigrams[:-1] * np.uint32(_NEXT_CHAR) + units[2:]
        ngrams = (
            units[is_letter],
            bigrams[is_letter[:-1] | is_letter[1:]],
            trigrams[is_letter[1:-1]],
        )
        features = np.sort(np.concatenate(ngrams) * np.uint32(_SPREAD) >> (32 - bits))
        starts = run_starts(features)
        chunk_counts.append((features[starts], np.diff(starts, append=len(features))))
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    counts = np.bincount(*map(np.concatenate, zip(*chunk_counts)))
    return np.flatnonzero(counts), counts[counts > 0]
