"""A naive Bayes classifier over token sets, with evaluation on a held-out test split."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    pmod,
    substring,
    transform,
    when,
    xxhash64,
)

# Number of hash buckets. Feature hashing bounds the model size without dropping any tokens.
FEATURES = 1 << 18


@dataclass(frozen=True)
class Predictions:
    """The predicted ``rows`` and a one-row summary of ``test_size`` and held-out ``accuracy``."""

    rows: DataFrame
    accuracy: DataFrame


def assign_split(label: Column, identifier: Column) -> Column:
    """Assign ``unlabelled`` to null labels, ``test`` to ids ending in 0 or 1, else ``train``."""
    is_test = substring(identifier, -1, 1).isin("0", "1")
    return when(label.isNull(), "unlabelled").when(is_test, "test").otherwise("train")


def feature_index(token: Column, num_features: int = FEATURES) -> Column:
    """Hash a token to its feature index, returned as a string."""
    return pmod(xxhash64(token), lit(num_features)).cast("string")


def classify(
    train_df: DataFrame,
    input_df: DataFrame,
    min_examples: int = 1,
    num_features: int = FEATURES,
    **model_params,
) -> DataFrame:
    """Fit on ``train_df`` and add a ``predicted`` label to ``input_df`` based on its ``tokens``.

    ``train_df`` needs ``tokens``, a low-cardinality ``label`` and a ``weight``. Tokens are hashed
    into ``num_features`` features, and those in fewer than ``min_examples`` training rows are
    ignored. The prediction is always a label seen in training, or null if there are no labels.
    """
    label_weights = train_df.groupBy("label").sum("weight").collect()
    labels = [
        label for label, _ in sorted(label_weights, key=lambda row: (-row[1], row[0]))
    ]
    baseline = input_df.withColumn(
        "predicted", lit(next(iter(labels), None)).cast("string")
    )
    if len(labels) < 2:
        return baseline
    hashed = transform("tokens", lambda token: feature_index(token, num_features))
    train_df, hashed_input = (
        df.withColumn("_hashed", hashed) for df in (train_df, input_df)
    )
    vectorizer = CountVectorizer(
        inputCol="_hashed",
        outputCol="features",
        vocabSize=num_features,
        minDF=min_examples,
        binary=True,
    ).fit(train_df)
    if not vectorizer.vocabulary:
        return baseline
    classes = lit(labels)
    indexed = train_df.withColumn("label", array_position(classes, col("label")) - 1)
    bayes = NaiveBayes(
        weightCol="weight", rawPredictionCol="", probabilityCol="", **model_params
    )
    scored = bayes.fit(vectorizer.transform(indexed)).transform(
        vectorizer.transform(hashed_input)
    )
    return scored.select(
        *input_df.columns, classes[col("prediction").cast("int")].alias("predicted")
    )


def held_out_accuracy(scored: DataFrame) -> DataFrame:
    """Compute the weighted accuracy of ``predicted`` against ``label`` on the ``test`` split."""
    return scored.where("split = 'test'").selectExpr(
        "coalesce(sum(weight), 0) AS test_size",
        "sum(IF(predicted = label, weight, 0)) / sum(weight) AS accuracy",
    )
