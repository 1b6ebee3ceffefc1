"""Predict the financial statement for line items with a missing or invalid statement code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    lit,
    trim,
    upper,
    when,
)

from quarterbook.learning.classifier import (
    Predictions,
    classify,
    held_out_accuracy,
    assign_split,
)
from quarterbook.learning.words import word_bigrams, split_words
from quarterbook.operators.joins import lookup
from quarterbook.session import checkpoint

LABELS = ("BS", "IS", "CF", "EQ", "CI")
_TEXT = ["tag_text", "label_text"]


def predict_statements(pre: DataFrame) -> Predictions:
    """Add ``split`` and ``predicted_stmt`` to each line, predicting from its tag and ``plabel``.

    Lines repeat heavily, so each distinct text is tokenised and scored once, weighted by its count.
    """
    code = upper(trim("stmt"))
    label = when(code.isin(*LABELS), code)
    lines = pre.withColumns(
        {
            "tag_text": coalesce("tag", lit("")),
            "label_text": coalesce("plabel", lit("")),
            "label": label,
            "split": assign_split(label, col("adsh")),
        }
    )
    examples = checkpoint(
        lines.groupBy(*_TEXT, "label", "split").agg(count("*").alias("weight"))
    )
    train_df = _with_tokens(examples.where("split = 'train'"))
    scored = classify(
        train_df, _with_tokens(examples.select(_TEXT).distinct()), smoothing=0.01
    )
    # Without training data, default to the balance sheet, which has the most lines.
    predictions = lookup(
        scored.select(*_TEXT, coalesce("predicted", lit("BS")).alias("predicted"))
    )
    scored_lines = lines.join(predictions, _TEXT)
    result = scored_lines.selectExpr(
        *pre.columns, "split", "predicted AS predicted_stmt"
    )
    return Predictions(result, held_out_accuracy(examples.join(predictions, _TEXT)))


def _with_tokens(df: DataFrame) -> DataFrame:
    """Add ``tokens``: the full tag for known concepts, plus words and bigrams for unseen ones."""
    tokenized = df.withColumns(
        {"_tag": split_words("tag_text"), "_label": split_words("label_text")}
    )
    full_tag = array(concat(lit("tag:"), "tag_text"))
    tokens = concat(
        full_tag, "_tag", word_bigrams("_tag"), "_label", word_bigrams("_label")
    )
    return tokenized.select(*df.columns, tokens.alias("tokens"))
