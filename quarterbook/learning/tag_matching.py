"""Suggest the most similar standard tag for each company-defined tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode,
    expr,
    struct,
    trim,
    upper,
    when,
)

from quarterbook.learning.statements import LABELS
from quarterbook.learning.words import word_bigrams, split_words
from quarterbook.operators.joins import lookup
from quarterbook.operators.rows import deduplicate
from quarterbook.operators.summaries import with_scalar_value

# Fraction by which the score is reduced for each attribute that differs between the two tags.
_PENALTIES = {"datatype": 0.3, "iord": 0.3, "stmt": 0.2}


def suggest_standard_tags(
    custom_tags: DataFrame, standard_tags: DataFrame, pre: DataFrame
) -> DataFrame:
    """Return the best ``standard_tag`` and its ``score`` for each custom ``tag`` and ``version``.

    The score, from 0 to 1, is the IDF-weighted cosine similarity of the terms in the tags' names
    and labels. It is penalised for a mismatch in data type, period type (instant or duration) or
    most common statement. Both columns are null if no standard tag shares a term.

    Tags with identical text and attributes are scored once, and only against standard tags that
    share a term, so the work per custom tag is bounded by the size of the standard taxonomy.
    """
    statements = lookup(_most_common_statements(pre))
    distinct_tags = custom_tags.select(
        "tag", "version", "tlabel", "datatype", "iord"
    ).distinct()
    profile = struct("tag", "tlabel", *_PENALTIES)
    custom = distinct_tags.join(statements, "tag", "left").select(
        "version", profile.alias("custom")
    )
    latest = deduplicate(standard_tags, "tag", "version desc").join(
        statements, "tag", "left"
    )
    postings = lookup(_weighted_terms(latest.select(profile.alias("standard"))))
    matches = _best_matches(custom.select("custom").distinct(), postings)
    return custom.join(lookup(matches), "custom", "left").select(
        "custom.tag", "version", "custom.tlabel", "standard_tag", "score"
    )


def _most_common_statements(pre: DataFrame) -> DataFrame:
    normalized = pre.select("tag", upper(trim("stmt")).alias("stmt"))
    counts = normalized.where(col("stmt").isin(*LABELS)).groupBy("tag", "stmt").count()
    return deduplicate(counts, "tag", ["count desc", "stmt"]).drop("count")


def _extract_terms(tags: DataFrame, struct_col: str) -> DataFrame:
    """Explode each tag into its distinct name words, name bigrams and label words."""
    words = {
        "name": split_words(f"{struct_col}.tag"),
        "label": split_words(f"{struct_col}.tlabel"),
    }
    terms = array_distinct(concat("name", word_bigrams("name"), "label"))
    return tags.withColumns(words).select(struct_col, explode(terms).alias("term"))


def _weighted_terms(standard: DataFrame) -> DataFrame:
    """Return each standard tag's terms with their squared IDF ``weight`` and per-tag ``total``."""
    terms = _extract_terms(standard, "standard")
    counts = with_scalar_value(
        terms.groupBy("term").count(), standard.groupBy().count(), "tags"
    )
    weights = counts.selectExpr(
        "term", "bigint(1e6 * pow(ln(1 + tags / count), 2)) AS weight"
    )
    weighted = terms.join(weights, "term")
    return weighted.withColumn(
        "total", F.sum("weight").over(Window.partitionBy("standard"))
    )


def _best_matches(custom: DataFrame, postings: DataFrame) -> DataFrame:
    terms = _extract_terms(custom, "custom")
    # Ignore terms that no standard tag uses, such as product names, since they carry no signal.
    known_terms = terms.join(postings.select("term", "weight").distinct(), "term")
    custom_totals = known_terms.groupBy("custom").agg(
        F.sum("weight").alias("own_total")
    )
    shared_terms = terms.join(postings, "term").groupBy("custom", "standard", "total")
    pairs = shared_terms.agg(F.sum("weight").alias("overlap")).join(
        custom_totals, "custom"
    )
    score = expr("overlap / sqrt(double(total) * own_total)")
    for name, penalty in _PENALTIES.items():
        score *= when(expr(f"custom.{name} != standard.{name}"), 1 - penalty).otherwise(
            1.0
        )
    scored = pairs.select(
        "custom", expr("standard.tag AS standard_tag"), score.alias("score")
    )
    return deduplicate(scored, "custom", ["score desc", "standard_tag"])
