"""Reporting history: latest values, restatements, time series and point-in-time snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    last_day,
    lead,
    lit,
    regexp_replace,
    sequence,
    struct,
    trunc,
    when,
    year,
)

from quarterbook.functions import safe_divide
from quarterbook.operators.joins import Lookup, hashed_lookup
from quarterbook.operators.ordering import SortedGroups, group_lag, running_total
from quarterbook.operators.rows import deduplicate
from quarterbook.operators.skew import SkewProfile
from quarterbook.plans.figures import (
    COMPANY_WIDE_FILTER,
    join_at_period_end,
    parse_dated_numbers,
    filter_dollar_figures,
)
from quarterbook.plans.filings import get_company_filings
from quarterbook.session import checkpoint

# Sort by latest filing first, breaking ties by highest value.
LATEST_FIRST = ("filed_date desc", "adsh desc", "value desc")


def get_latest_values(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Return the most recently filed value for each company and figure."""
    figure_key = ["cik", "tag", "data_date", "qtrs", "uom", "segments", "coreg"]
    reported = parse_dated_numbers(num).join(
        hashed_lookup(get_company_filings(sub, "filed_date")), "adsh"
    )
    candidates = reported.select(*figure_key, "adsh", "filed_date", "value")
    return deduplicate(
        candidates, figure_key, LATEST_FIRST, SkewProfile.of(num, ["adsh"])
    )


def find_restatements(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Find company-wide figures whose value differs between the earliest and latest filing."""
    figure_key = ["tag", "data_date", "qtrs", "uom"]
    numbers = parse_dated_numbers(num.where(COMPANY_WIDE_FILTER))
    per_filing = numbers.groupBy("adsh", *figure_key).agg(F.max("value").alias("value"))
    filings = get_company_filings(sub, "filed_date").where("filed_date IS NOT NULL")
    version = struct("filed_date", "adsh", "value")
    grouped = per_filing.join(hashed_lookup(filings), "adsh").groupBy(
        "cik", *figure_key
    )
    earliest_and_latest = grouped.agg(
        F.min(version).alias("earliest"),
        F.max(version).alias("latest"),
        count("*").alias("filing_count"),
    )
    return earliest_and_latest.where("earliest.value != latest.value").selectExpr(
        "cik",
        *figure_key,
        "earliest.adsh AS first_adsh",
        "earliest.value AS original_value",
        "latest.adsh AS last_adsh",
        "latest.value AS restated_value",
        "filing_count",
    )


def compute_annual_growth(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Compute year-over-year growth of full-year USD figures, comparing consecutive years only."""
    figures = filter_dollar_figures(num.where("qtrs = '4'")).withColumn(
        "data_year", year("data_date")
    )
    reported = figures.join(
        hashed_lookup(get_company_filings(sub, "filed_date")), "adsh"
    )
    order_by = ["data_date desc", *LATEST_FIRST]
    yearly = deduplicate(
        reported, ["cik", "tag", "data_year"], order_by, SkewProfile.of(num, ["adsh"])
    )
    # Each window partition has at most one row per year, regardless of filing volume.
    prior_year_window = (
        Window.partitionBy("cik", "tag").orderBy("data_year").rangeBetween(-1, -1)
    )
    prior_value = F.max("value").over(prior_year_window).alias("prior_value")
    with_prior = yearly.select("cik", "tag", "data_year", "value", prior_value)
    return with_prior.withColumn(
        "growth", safe_divide("value - prior_value", "abs(prior_value)")
    )


def build_monthly_snapshots(
    num: DataFrame, sub: DataFrame, tag: str, first_month: date, last_month: date
) -> DataFrame:
    """Build monthly point-in-time snapshots of each company's ``value`` for ``tag``.

    Each snapshot uses only reports filed before the first day of its month. The latest period
    takes precedence, so a late amendment to an older period does not overwrite it. Reports are
    reduced to one per effective month and then forward-filled, which avoids a cross join of
    reports and months.
    """
    start, end = (lit(month.replace(day=1)) for month in (first_month, last_month))
    filings = get_company_filings(sub, "period_date", "filed_date").where(
        col("filed_date") < end
    )
    known_from = greatest(add_months(trunc("filed_date", "month"), 1), start)
    reports = join_at_period_end(filter_dollar_figures(num, [tag]), filings)
    updates = reports.groupBy("cik", known_from.alias("known_from")).agg(
        F.max(struct("period_date", "filed_date", "adsh", "value")).alias("report")
    )
    window = Window.partitionBy("cik").orderBy("known_from")
    known_until = coalesce(add_months(lead("known_from").over(window), -1), end)
    intervals = updates.withColumns(
        {"best": F.max("report").over(window), "known_until": known_until}
    )
    as_of = explode(sequence("known_from", "known_until", expr("INTERVAL 1 MONTH")))
    return intervals.select("cik", as_of.alias("as_of"), "best.*")


def compute_quarterly_flows(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Compute single-quarter USD flows from the latest filings.

    Cash flows and fourth quarters are usually reported only as year-to-date values. These quarters
    are ``derived`` by subtracting the cumulative value that ends three months earlier and spans
    one quarter less. A directly reported quarterly value always takes precedence.
    """
    flows = filter_dollar_figures(
        num.where("qtrs IN ('1', '2', '3', '4')")
    ).withColumns(
        {"span": col("qtrs").cast("int"), "quarter_end": last_day("data_date")}
    )
    reported = flows.join(hashed_lookup(get_company_filings(sub, "filed_date")), "adsh")
    version = struct("filed_date", "adsh", "value")
    latest_by_span = [
        F.max(when(col("span") == span, version))["value"] for span in (1, 2, 3, 4)
    ]
    pivoted = reported.groupBy("cik", "tag", "quarter_end").agg(
        array(*latest_by_span).alias("to_date")
    )
    # Each window partition has at most one row per month, regardless of filing volume.
    month = _month_number("quarter_end")
    prior_quarter_window = (
        Window.partitionBy("cik", "tag").orderBy(month).rangeBetween(-3, -3)
    )
    differences = ", ".join(
        f"to_date[{span}] - earlier[{span - 1}]" for span in (1, 2, 3)
    )
    quarterly = pivoted.withColumn(
        "earlier", first("to_date").over(prior_quarter_window)
    ).selectExpr(
        "cik",
        "tag",
        "quarter_end",
        f"coalesce(to_date[0], {differences}) AS value",
        "to_date[0] IS NULL AS derived",
    )
    return quarterly.where("value IS NOT NULL")


def compute_trailing_twelve_months(flows: DataFrame) -> DataFrame:
    """Sum :func:`compute_quarterly_flows` over the trailing four quarters, where all four exist."""
    # Partition by month modulo 3, so a fiscal year-end change cannot mix overlapping quarters.
    month = _month_number("quarter_end")
    ttm_window = (
        Window.partitionBy("cik", "tag", month % 3).orderBy(month).rangeBetween(-9, 0)
    )
    rolling_totals = flows.select(
        "cik",
        "tag",
        "quarter_end",
        F.sum("value").over(ttm_window).alias("value"),
        count_if("derived").over(ttm_window).alias("derived_quarters"),
        count("*").over(ttm_window).alias("quarters"),
    )
    return rolling_totals.where("quarters = 4").drop("quarters")


def _month_number(date_column: str) -> Column:
    return year(date_column) * 12 + F.month(date_column)


def count_amendment_changes(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Count the added, removed, changed and unchanged company-wide figures in each amendment.

    An amendment (a form ending in ``/A``) is compared with the filing it ``amends``, inferred as
    the company's previous filing for the same form and period. The source data has no explicit
    link, so ``candidate_count`` gives the number of preceding originals. If there are several, as
    when a trust files for each of its funds, the match is a guess and is flagged ``is_ambiguous``.
    """
    figure_key = ["tag", "data_date", "qtrs", "uom"]
    pairs = checkpoint(_link_amendments(sub))
    versions = pairs.selectExpr(
        "adsh AS amendment",
        "inline(array((adsh, true AS is_new), (amends AS adsh, false AS is_new)))",
    )
    numbers = parse_dated_numbers(
        Lookup.of(versions).inner_join(num.where(COMPANY_WIDE_FILTER), ["adsh"])
    )
    compared = numbers.groupBy("amendment", *figure_key).agg(
        expr("max(IF(is_new, NULL, value)) AS old"),
        expr("max(IF(is_new, value, NULL)) AS new"),
    )
    change_types = {
        "added": "old IS NULL",
        "removed": "new IS NULL",
        "changed": "old != new",
        "unchanged": "old = new",
    }
    counts = compared.groupBy(col("amendment").alias("adsh")).agg(
        *(
            count_if(expr(condition)).alias(name)
            for name, condition in change_types.items()
        )
    )
    return pairs.join(counts, "adsh", "left").fillna(0)


def _link_amendments(sub: DataFrame) -> DataFrame:
    filings = get_company_filings(sub, "form", "period_date", "filed_date").dropna()
    versions = filings.withColumns(
        {
            "report": regexp_replace("form", r"/A\z", ""),
            "amending": col("form").endswith("/A"),
        }
    )
    sorted_versions = SortedGroups.of(
        checkpoint(versions),
        ["cik", "report", "period_date"],
        ["filed_date", "amending", "adsh"],
    )
    linked = sorted_versions.with_columns(
        amends=group_lag("adsh"), candidate_count=running_total("int(NOT amending)")
    )
    return (
        linked.rows()
        .where("amending AND amends IS NOT NULL")
        .selectExpr(
            "adsh",
            "cik",
            "amends",
            "candidate_count",
            "candidate_count > 1 AS is_ambiguous",
        )
    )
