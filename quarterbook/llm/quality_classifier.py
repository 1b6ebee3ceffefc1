"""Text quality classification using an SVM with Naive Bayes features (NBSVM).

Each text is represented as a set of hashed n-grams. Each binary feature is scaled by the log-count
ratio of the two classes (Wang and Manning, "Baselines and bigrams", ACL 2012), and a linear model
with hinge loss is fitted by dual coordinate descent (Hsieh et al., ICML 2008).

Features are token unigrams and bigrams, where a token is a word or a run of symbols, plus longer
n-grams of token *shapes*. Shapes capture all-caps text, symbol noise and repeated tokens, even for
out-of-vocabulary words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from quarterbook.expressions import named
from quarterbook.llm.kernels import (
    code_units,
    chunk_text,
    make_text_udf,
    run_hashes,
    run_starts,
    mix64,
    iter_strings,
    build_code_unit_table,
)
from quarterbook.llm.rows import with_struct_fields
from quarterbook.llm.training import bounded_sample, feature_frequencies
from quarterbook.sources.files import staged

SparseVector = tuple[np.ndarray, np.ndarray]

# Bit flags that make up a token's shape.
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_SYMBOL = 8
_SEVERAL_SYMBOLS = 16
_SAME_AGAIN = 32
_TOKEN_ORDERS, _SHAPE_ORDERS = (1, 2), (2, 4, 6)
_MAX_FEATURE_BITS = 22
# Sigmoid slope, chosen so that a text on its class margin scores 0.95 or 0.05.
_SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class QualityModel:
    """NBSVM parameters: log-count ``ratios`` and ``weights`` per hashed n-gram, plus the bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def fit_quality_model(
    labelled: DataFrame,
    *,
    text_col: str = "text",
    label_col: str = "quality",
    feature_bits: int = 20,
    cost: float = 1.0,
    max_texts_per_class: int = 5000,
    max_bytes_per_class: int = 16 << 20,
) -> QualityModel:
    """Fit a model on rows labelled 0 or 1, ignoring other labels and treating null text as empty.

    Log-count ratios are computed over all of these rows, including duplicates. The hinge loss is
    minimised in a single task over a sample of distinct, untruncated texts, capped by
    ``max_texts_per_class`` and ``max_bytes_per_class`` and reweighted to match the overall class
    distribution. N-grams are hashed to ``2 ** feature_bits`` features, so none are dropped.

    With no examples, the model scores every text 0.5; with a single class, it predicts that class.
    """
    if not 1 <= feature_bits <= _MAX_FEATURE_BITS:
        raise ValueError(
            f"feature_bits must be from 1 to {_MAX_FEATURE_BITS}, not {feature_bits}"
        )
    dim = 1 << feature_bits
    ngrams = partial(_ngrams, kinds=_build_char_class_table(), bits=feature_bits)
    df = labelled.select(
        named(label_col).try_cast("int"), coalesce(named(text_col), lit(""))
    )
    with staged(df.toDF("label", "text").where("label IN (0, 1)")) as examples:
        counts = np.array(
            examples.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
        )
        if not counts.all():
            return QualityModel(
                *np.zeros((2, dim), np.float32), np.sign(counts[1] - counts[0])
            )
        ratios = log_count_ratios(feature_frequencies(examples, ngrams, 2, dim))

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vectors, labels = [], []
            for batch in batches:
                vectors += [
                    _scale_features(ngrams(text), ratios)
                    for text in iter_strings(batch["text"])
                ]
                labels += batch["label"].to_pylist()
            costs = cost * len(labels) * counts / counts.sum() / np.bincount(labels)
            weights, bias = fit_hinge(
                vectors, 2 * np.array(labels) - 1, costs[labels], dim
            )
            yield pa.record_batch(
                {"weights": [weights.astype("f4").tobytes()], "bias": [bias]}
            )

        sample = bounded_sample(examples, max_texts_per_class, max_bytes_per_class)
        sorted_sample = sample.repartition(1).sortWithinPartitions("draw", "label")
        [(weights, bias)] = sorted_sample.mapInArrow(
            fit, "weights binary, bias double"
        ).collect()
    return QualityModel(ratios, np.frombuffer(weights, "f4"), bias)


def with_quality(
    docs: DataFrame, model: QualityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` from 0 to 1 (higher means label 1 is likelier) and the ``predicted`` label.

    Texts are never truncated. A null or empty text is scored from the bias alone, and a score of
    exactly 0.5 predicts 1. Rows are scored independently, so null ids, duplicate rows and empty
    tables pass through.
    """
    char_classes = _build_char_class_table()
    bits = len(model.weights).bit_length() - 1
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.ratios, model.weights, model.bias)
    )

    def classify(text: str) -> tuple[float, int]:
        ratios, weights, bias = model_bc.value
        features, values = _scale_features(_ngrams(text, char_classes, bits), ratios)
        margin = (weights[features] * values).sum(dtype=np.float64) + bias
        score = (1 + np.tanh(_SCORE_SLOPE * margin / 2)) / 2
        return score, int(score >= 0.5)

    return with_struct_fields(
        docs, make_text_udf(classify, "score double, predicted int")(named(text_col))
    )


def log_count_ratios(frequencies: np.ndarray) -> np.ndarray:
    """Return the smoothed log ratio of each feature's probability in class 1 versus class 0."""
    smoothed = frequencies + 1.0
    probs = smoothed / smoothed.sum(axis=1, keepdims=True)
    return np.where(frequencies.any(axis=0), np.log(probs[1] / probs[0]), 0).astype(
        np.float32
    )


def fit_hinge(
    vectors: Sequence[SparseVector],
    labels: np.ndarray,
    costs: np.ndarray,
    dim: int,
    tolerance: float = 0.01,
    max_epochs: int = 100,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias that minimise half their squared norm plus cost-weighted hinge loss.

    Each step solves for one dual variable exactly. Each epoch visits the examples in a seeded
    random order, and training stops once no projected gradient exceeds ``tolerance``.
    """
    weights = np.zeros(dim)
    bias = 0.0
    duals = np.zeros(len(vectors))
    hessian_diag = [float(values @ values) + 1 for _, values in vectors]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for index in rng.permutation(len(vectors)).tolist():
            (features, values), label, dual = (
                vectors[index],
                labels[index],
                duals[index],
            )
            active_weights = weights.take(features)
            gradient = label * (active_weights @ values + bias) - 1
            duals[index] = min(
                max(dual - gradient / hessian_diag[index], 0.0), costs[index]
            )
            if step := (duals[index] - dual) * label:
                max_gradient = max(max_gradient, abs(gradient))
                weights.put(features, active_weights + step * values)
                bias += step
        if max_gradient <= tolerance:
            break
    return weights, float(bias)


def _scale_features(features: np.ndarray, ratios: np.ndarray) -> SparseVector:
    """Scale binary features by their ratios and L2-normalize to remove text length bias."""
    values = ratios[features]
    return features, values / (np.sqrt(np.square(values).sum()) or 1)


@cache
def _build_char_class_table() -> np.ndarray:
    def classify_char(char: str) -> int:
        if char.isalpha():
            return _UPPER if char.isupper() else _LOWER
        return 0 if char.isspace() else _DIGIT if char.isdigit() else _SYMBOL

    return build_code_unit_table(classify_char)


def _ngrams(text: str, kinds: np.ndarray, bits: int) -> np.ndarray:
    """Return the distinct hashed token and shape n-grams of a text."""
    tokenized_chunks = [_tokenize(chunk, kinds) for chunk in chunk_text(text)]
    tokens, shapes = map(np.concatenate, zip(*tokenized_chunks))
    shapes[1:][tokens[1:] == tokens[:-1]] |= _SAME_AGAIN
    hashes = [
        *_ngram_hashes(tokens, _TOKEN_ORDERS),
        *_ngram_hashes(shapes.astype(np.uint64), _SHAPE_ORDERS),
    ]
    features = np.sort((mix64(np.concatenate(hashes)) >> (64 - bits)).astype(np.int32))
    return features[run_starts(features)]


def _tokenize(text: str, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and shape of each token."""
    units = code_units(text + " ")
    char_classes = kinds.take(units)
    starts = run_starts((char_classes & _SYMBOL) | (char_classes > 0))
    shapes = np.bitwise_or.reduceat(char_classes, starts)
    shapes[:-1][
        (shapes[:-1] == _SYMBOL) & (starts[1:] - starts[:-1] > 1)
    ] |= _SEVERAL_SYMBOLS
    is_token = shapes > 0
    return run_hashes(units, starts)[is_token], shapes[is_token]


def _ngram_hashes(values: np.ndarray, orders: Sequence[int]) -> Iterator[np.ndarray]:
    """Yield the rolling hashes of all n-grams for each n in ``orders``."""
    hashes = values
    for order in range(1, max(orders) + 1):
        if order in orders:
            yield hashes
        hashes = hashes[:-1] * np.uint64(257) + values[order:]
