"""Key financial figures: company-wide USD values for each filing's reporting period."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, regexp_replace, struct, when

from quarterbook.expressions import evaluate_once
from quarterbook.functions import (
    parse_date,
    parse_integer,
    safe_add,
    safe_divide,
    safe_subtract,
)
from quarterbook.operators.joins import hashed_lookup
from quarterbook.operators.rows import filter_numeric
from quarterbook.plans.filings import get_distinct_filings

COMPANY_WIDE_FILTER = "segments IS NULL AND coreg IS NULL"


def parse_dated_numbers(num: DataFrame) -> DataFrame:
    """Parse ``value`` and ``data_date``, dropping rows without a tag, number or valid date."""
    numbers = filter_numeric(num.where("tag IS NOT NULL"))
    return numbers.withColumn("data_date", evaluate_once(parse_date("ddate"))).where(
        "data_date IS NOT NULL"
    )


def filter_dollar_figures(
    num: DataFrame, tags: Iterable[str] | None = None
) -> DataFrame:
    """Return company-wide USD figures with a valid date, optionally filtered to ``tags``."""
    filtered = num if tags is None else num.where(col("tag").isin(*tags))
    return parse_dated_numbers(filtered.where(f"uom = 'USD' AND {COMPANY_WIDE_FILTER}"))


def join_at_period_end(
    figures: DataFrame, filings: DataFrame, filing_key: Sequence[str] = ("adsh",)
) -> DataFrame:
    """Join figures to their filing on its period end date, excluding prior-period comparatives."""
    renamed = figures.withColumnRenamed("data_date", "period_date")
    return renamed.join(hashed_lookup(filings), [*filing_key, "period_date"])


def max_by_for_tag(tag: str, *order_by: str) -> Column:
    """Build an aggregate returning the last ``order_by`` column of the maximum row for ``tag``."""
    if len(order_by) == 1:
        return F.max(when(col("tag") == tag, col(order_by[0])))
    return F.max(when(col("tag") == tag, struct(*order_by))).getField(order_by[-1])


def compute_filing_ratios(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Compute funding, operating income, debt ratio and net margin for every filing."""
    tags = "Assets Liabilities StockholdersEquity Revenues OperatingExpenses NetIncomeLoss".split()
    figures = filter_dollar_figures(num, tags).withColumn("span", parse_integer("qtrs"))
    current = join_at_period_end(figures, get_distinct_filings(sub, "period_date"))
    pivoted = current.groupBy("adsh").agg(
        *(max_by_for_tag(t, "span", "value").alias(t) for t in tags)
    )
    return (
        sub.select("adsh")
        .distinct()
        .join(pivoted, "adsh", "left")
        .select(
            "adsh",
            safe_add(["Liabilities", "StockholdersEquity"]).alias("funding"),
            safe_subtract(["Revenues", "OperatingExpenses"]).alias("operating_income"),
            safe_divide("Liabilities", "Assets").alias("debt_ratio"),
            safe_divide("NetIncomeLoss", "Revenues").alias("net_margin"),
        )
    )


def compute_balance_differences(num: DataFrame) -> DataFrame:
    """Compute each balance sheet's rounded totals and the ``difference`` between its two sides."""
    tags = {
        "assets": "Assets",
        "liabilities": "Liabilities",
        "equity": "StockholdersEquity",
    }
    sheet_key = ["adsh", "ddate", "uom"]
    rows = (
        num.where(COMPANY_WIDE_FILTER)
        .where(col("tag").isin(*tags.values()))
        .dropna(subset=sheet_key)
    )
    totals = [
        F.round(max_by_for_tag(tag, "value")).alias(name) for name, tag in tags.items()
    ]
    balance_sheets = filter_numeric(rows).groupBy(sheet_key).agg(*totals)
    return balance_sheets.withColumn(
        "difference", expr("assets - (liabilities + equity)")
    )


def compute_segment_totals(num: DataFrame, tolerance: int = 1) -> DataFrame:
    """Sum each segment breakdown and compute its ``difference`` from the company-wide total.

    Segments such as ``Division=A;`` and ``Division=B;`` form one breakdown with ``axes`` set to
    ``Division;``. Each segment and total uses its maximum reported value, rounded to a whole
    number. ``status`` is ``pass`` within ``tolerance``, ``fail`` beyond it, or ``no_total``.
    """
    figure_key = struct("adsh", "tag", "ddate", "qtrs", "uom").alias("figure")
    amount = F.round(F.max("value")).alias("amount")
    rows = num.where("adsh IS NOT NULL AND tag IS NOT NULL AND coreg IS NULL")
    company_totals = (
        filter_numeric(rows.where("segments IS NULL")).groupBy(figure_key).agg(amount)
    )
    segments = (
        filter_numeric(rows.where("segments != ''"))
        .groupBy(figure_key, "segments")
        .agg(amount)
    )
    # Decimal sums are exact and order-independent. Fall back to doubles for oversized amounts.
    decimal_amount = when(
        F.abs("amount") < 1e24, col("amount").try_cast("decimal(28, 0)")
    )
    exact_sum = when(
        count(decimal_amount) == count("*"), F.sum(decimal_amount).cast("double")
    )
    segment_totals = segments.groupBy(
        "figure", regexp_replace("segments", "=[^;]*", "").alias("axes")
    ).agg(
        count("*").alias("part_count"),
        exact_sum.otherwise(F.sum("amount")).alias("parts_total"),
    )
    return segment_totals.join(
        company_totals.hint("merge"), "figure", "left"
    ).selectExpr(
        "figure.*",
        "axes",
        "part_count",
        "parts_total",
        "amount AS company_total",
        "amount - parts_total AS difference",
        f"""CASE WHEN amount IS NULL THEN 'no_total'
                 WHEN abs(amount - parts_total) <= {tolerance} THEN 'pass'
                 ELSE 'fail' END AS status""",
    )
