"""Statements in their printed layout: numbered lines, each with a label and its figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from quarterbook.functions import parse_integer
from quarterbook.operators.joins import lookup
from quarterbook.operators.ordering import SortedGroups, group_max, group_lag
from quarterbook.operators.series import expand_ranges
from quarterbook.plans.facts import placements
from quarterbook.plans.figures import COMPANY_WIDE_FILTER, parse_dated_numbers
from quarterbook.plans.filings import get_distinct_filings


def parse_line_numbers(pre: DataFrame, *columns: str) -> DataFrame:
    """Select ``adsh``, ``report``, ``line`` parsed as an integer, and any extra ``columns``."""
    return pre.select("adsh", "report", parse_integer("line").alias("line"), *columns)


def find_missing_lines(pre: DataFrame) -> DataFrame:
    """Find the line numbers missing between 1 and the last line of each printed statement.

    Only gaps between adjacent lines are expanded, so a complete statement generates no rows.
    """
    lines = parse_line_numbers(pre.dropna(subset=["adsh", "report"])).where("line >= 1")
    sorted_lines = SortedGroups.of(lines, ["adsh", "report"], "line").with_columns(
        line_before=group_lag("line"), last_line=group_max("line")
    )
    gaps = expand_ranges(
        sorted_lines.rows(), "coalesce(line_before, 0) + 1L", "line - 1", "skipped"
    )
    return gaps.selectExpr(
        "adsh", "report", "int(skipped) AS missing_line", "last_line"
    )


def build_printed_statements(
    num: DataFrame, pre: DataFrame, sub: DataFrame
) -> DataFrame:
    """Return each distinct line of the three main statements with its current and prior values.

    ``value`` is the company-wide figure for the filing's reporting period, and ``prior_value`` is
    the figure for the most recent earlier date. Both span the same ``qtrs`` quarters: the longest
    span with both figures, falling back to the longest available. Duplicates resolve to the
    maximum value. A line with no current figure still gets its ``prior_value``, and headings have
    neither. A line whose tag has multiple units produces one row per unit.
    """
    lines = parse_line_numbers(placements(pre), "stmt", "plabel", "tag").distinct()
    periods = lookup(get_distinct_filings(sub, "period_date"))
    numbers = parse_dated_numbers(num.where(COMPANY_WIDE_FILTER)).join(periods, "adsh")
    figure = struct("data_date", "value")
    is_current = col("data_date") == col("period_date")
    by_span = (
        numbers.where("data_date <= period_date")
        .groupBy("adsh", "tag", "uom", parse_integer("qtrs").alias("qtrs"))
        .agg(
            F.max("data_date").alias("latest"),
            F.max(when(is_current, figure)).alias("own"),
            F.max(when(~is_current, figure)).alias("earlier"),
        )
    )
    sort_key = struct("latest", isnotnull("earlier"), "qtrs", "own", "earlier")
    figures = by_span.groupBy("adsh", "tag", "uom").agg(F.max(sort_key).alias("shown"))
    return lines.join(figures.hint("merge"), ["adsh", "tag"], "left").selectExpr(
        *lines.columns,
        "uom",
        "shown.qtrs",
        "shown.own.value",
        "shown.earlier.data_date AS prior_date",
        "shown.earlier.value AS prior_value",
    )
