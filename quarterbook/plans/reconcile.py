"""Row count reconciliation across the raw, document and fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from quarterbook.functions import parse_number
from quarterbook.operators.columns import empty_strings_to_null
from quarterbook.operators.joins import lookup
from quarterbook.plans.cleaning import usable_rows
from quarterbook.plans.facts import FILING_KEY, LINE_KEY, placements

# Row counts per statement line, computed from distinct rows and their frequencies (``copies``).
_LINE_METRICS = {
    "raw_rows": "sum(copies)",
    "numbers": "sum(IF(value IS NOT NULL, copies, 0))",
    "negatives": "sum(IF(value < 0, copies, 0))",
    "kept": "count_if(value >= 0)",
    "lines": "count(stmt)",
}
_QUARTER_METRICS = {
    "raw_rows": "raw_rows",
    "no_number": "raw_rows - numbers",
    "no_key": "IF(has_key, 0, numbers)",
    "negative": "IF(has_key, negatives, 0)",
    "repeated": "IF(has_key, numbers - negatives - kept, 0)",
    "no_filing": "IF(has_key AND filed IS NULL, kept, 0)",
    "document_rows": "IF(has_key AND filed, kept, 0)",
    "placed_rows": "IF(lines > 0, numbers, 0)",
    "placements": "lines * numbers",
}


def reconcile_row_counts(num: DataFrame, pre: DataFrame, sub: DataFrame) -> DataFrame:
    """Reconcile each quarter's raw ``num`` row count with the document and fact row counts.

    The columns ``no_number`` through ``document_rows`` follow the document pipeline's cleaning
    steps and sum to ``raw_rows``. ``placed_rows`` counts the rows that reach the fact tables,
    where they fan out to ``placements`` rows before filings and tickers are joined.
    """
    parsed = empty_strings_to_null(num).withColumn("value", parse_number("value"))
    distinct_rows = parsed.groupBy(parsed.columns).agg(count("*").alias("copies"))
    unioned = distinct_rows.select(*LINE_KEY, "value", "copies").unionByName(
        placements(pre).select(*LINE_KEY, "stmt"), allowMissingColumns=True
    )
    per_line = unioned.groupBy(LINE_KEY).agg(
        *(F.expr(expr).alias(name) for name, expr in _LINE_METRICS.items())
    )
    valid_filings = (
        usable_rows(sub, "sub").selectExpr(*FILING_KEY, "true AS filed").distinct()
    )
    lines = per_line.where("raw_rows > 0").join(
        lookup(valid_filings), FILING_KEY, "left"
    )
    flagged = lines.withColumn(
        "has_key", F.expr("adsh IS NOT NULL AND tag IS NOT NULL")
    )
    return flagged.groupBy("quarter").agg(
        *(F.expr(f"sum({expr})").alias(name) for name, expr in _QUARTER_METRICS.items())
    )
