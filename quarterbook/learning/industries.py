"""Predict a company's industry division from the tags it reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_list, lit

from quarterbook.learning.classifier import (
    Predictions,
    classify,
    feature_index,
    held_out_accuracy,
    assign_split,
)
from quarterbook.operators.joins import lookup
from quarterbook.plans.filings import get_company_filings, parse_filings
from quarterbook.session import checkpoint


def predict_industries(
    sub: DataFrame, num: DataFrame, min_examples: int = 3
) -> Predictions:
    """Return the known ``division``, ``split`` and ``predicted_division`` for each company.

    Tags are hashed into the classifier's 262,144 features. Features used by fewer than
    ``min_examples`` training companies are dropped as noise.
    """
    filings = parse_filings(sub, "cik", "division").where("cik IS NOT NULL")
    labelled = filings.groupBy("cik").agg(F.min("division").alias("label"))
    # Hash before aggregating to bound each company's token set, however many custom tags it has.
    tokens = num.where("tag IS NOT NULL").select(
        "adsh", feature_index(col("tag")).alias("token")
    )
    company_tokens = (
        tokens.join(lookup(get_company_filings(sub)), "adsh")
        .select("cik", "token")
        .distinct()
    )
    token_sets = company_tokens.groupBy("cik").agg(
        collect_list("token").alias("tokens")
    )
    companies = checkpoint(
        labelled.join(token_sets, "cik", "left").withColumns(
            {
                "tokens": coalesce("tokens", array()),
                "split": assign_split(col("label"), col("cik")),
                "weight": lit(1),
            }
        )
    )
    # Complement naive Bayes is better suited to imbalanced classes.
    train_df = companies.where("split = 'train'")
    scored = classify(train_df, companies, min_examples, modelType="complement")
    result = scored.selectExpr(
        "cik", "label AS division", "split", "predicted AS predicted_division"
    )
    return Predictions(result, held_out_accuracy(scored))
