"""Data quality checks on the raw tables. Most return failing rows, so an empty result is a pass.

Strings are compared exactly, duplicate rows count, and nulls pass unless a check targets nulls.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, lower, trunc

from quarterbook import quality
from quarterbook.functions import parse_date, parse_number
from quarterbook.jobs.raw_checks import RAW_CONSTRAINTS, check_raw_tables
from quarterbook.operators.rows import filter_numeric
from quarterbook.plans.figures import (
    compute_balance_differences,
    compute_segment_totals,
)
from quarterbook.plans.filings import get_company_filings, parse_filings
from quarterbook.plans.printed import parse_line_numbers
from quarterbook.quarters import date_to_period
from quarterbook.schemas import NUMBER_KEY, STATEMENT_CODES
from quarterbook.session import checkpoint
from quarterbook.sources.inputs import (
    read_with_inferred_schema,
    read_table,
    read_tables,
)
from quarterbook.sources.warehouse import Warehouse

_NUMBER_COLUMNS = ["quarter", "adsh", "tag", "ddate", "value"]


def _read_custom_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the placements of custom tags, whose version is the filing's accession number."""
    return read_table(spark, data_dir, "raw_pre").where("version = adsh")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate accession numbers in the filing table.

    A duplicate filing row duplicates all of that filing's facts.
    """
    return quality.unique(read_table(spark, data_dir, "raw_sub"), "adsh")


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys among the reported numbers.

    The key includes every column that identifies a figure, so two rows that share it are either
    duplicates or conflicting records. Nulls compare as equal.
    """
    return quality.unique_combination(
        read_table(spark, data_dir, "raw_num"), NUMBER_KEY
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported numbers with a null accession number, tag or value.

    A row is returned once for each of these columns that is null, identified by ``column_name``.
    """
    num = read_table(spark, data_dir, "raw_num")
    return quality.not_null(num.select(_NUMBER_COLUMNS), "adsh", "tag", "value")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned numbers, whose filing is missing from the filing table.

    They are loaded into the fact tables without a company and are excluded from documents.
    """
    num, sub = read_tables(spark, data_dir, "raw_num", "raw_sub")
    return quality.relationships(num.select(_NUMBER_COLUMNS), "adsh", sub, "adsh")


def check_relationships_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find annual and quarterly reports that have no balance sheet.

    Other forms do not require one, so only ``10-K`` and ``10-Q`` are checked.
    """
    sub, pre = read_tables(spark, data_dir, "raw_sub", "raw_pre")
    orphans = quality.relationships(
        sub, "adsh", pre, "adsh", "form IN ('10-K', '10-Q')", "upper(stmt) = 'BS'"
    )
    return orphans.select("adsh", "cik", "form", "quarter")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statement codes that are not in the allowlist.

    Each code is returned with its ``row_count``. Lowercase and padded codes also fail.
    """
    return quality.accepted_values(
        read_table(spark, data_dir, "raw_pre"), "stmt", STATEMENT_CODES
    )


def check_not_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units that are in the denylist.

    These are misspellings and placeholders, whose rows would be excluded from USD figures.
    """
    num = read_table(spark, data_dir, "raw_num")
    return quality.not_accepted_values(num, "uom", ["usd", "NA", "unknown", "none"])


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative balances and any values above one trillion.

    Flows may be negative, so the lower bound applies only where ``qtrs`` is 0.
    """
    num = read_table(spark, data_dir, "raw_num")
    numbers = filter_numeric(num.select("adsh", "tag", "ddate", "qtrs", "uom", "value"))
    return quality.accepted_range(numbers, "value", "IF(qtrs = '0', 0, NULL)", 1e12)


def check_balance_equation(
    spark: SparkSession, data_dir: str, rule: str = "difference BETWEEN -1 AND 1"
) -> DataFrame:
    """Find balance sheets where assets differ from liabilities plus equity.

    Each total is rounded to an integer, so the default ``rule`` has a tolerance of 1. A balance
    sheet that is missing any of the three totals passes.
    """
    balance_sheets = compute_balance_differences(read_table(spark, data_dir, "raw_num"))
    return quality.expression_is_true(balance_sheets, rule)


def reconcile_segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each segment breakdown of a figure, such as by division, with the company total.

    Returns every breakdown, with the status ``pass``, ``fail`` or ``no_total``.
    """
    return compute_segment_totals(read_table(spark, data_dir, "raw_num"))


def check_not_empty_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statement lines whose printed label is empty or contains only spaces."""
    pre = read_table(spark, data_dir, "raw_pre")
    return quality.not_empty_string(
        pre.select("adsh", "report", "line", "tag", "plabel"), "plabel"
    )


def check_at_least_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings in which every ``value`` is null.

    Any string counts as a value here. The check detects filings that lost the entire column.
    """
    return quality.at_least_one(
        read_table(spark, data_dir, "raw_num"), "value", by="adsh"
    )


def check_not_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings in which every reported number has the same value.

    This suggests a placeholder value, or a filing that lost all but one of its numbers.
    """
    num = read_table(spark, data_dir, "raw_num")
    return quality.not_constant(num, parse_number("value"), by="adsh")


def check_not_null_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings in which fewer than 95% of the ``raw_num`` rows have a non-null value."""
    num = read_table(spark, data_dir, "raw_num")
    return quality.not_null_proportion(num, "value", at_least=0.95, by="adsh")


def check_recency(
    spark: SparkSession, data_dir: str, as_of: date = date(2023, 1, 1)
) -> DataFrame:
    """Find companies whose latest filing is more than six months before ``as_of``.

    Either the company has stopped reporting or its filings are no longer being delivered.
    """
    filings = parse_filings(read_table(spark, data_dir, "raw_sub"), "cik", "filed_date")
    return quality.recency(filings, "filed_date", "month", 6, by="cik", as_of=as_of)


def check_equal_rowcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row counts of custom tag placements and definitions for each filing.

    Returns every filing; the failure count is the sum of ``diff_count``. ``strict_diff_count`` also
    counts filings that exist on only one side.
    """
    definitions = read_table(spark, data_dir, "custom_tags").withColumnRenamed(
        "version", "adsh"
    )
    return quality.equal_rowcount(
        _read_custom_placements(spark, data_dir), definitions, by="adsh"
    )


def check_fewer_rows_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each filing has fewer statement lines than reported numbers.

    A line usually has numbers for several dates, so too few numbers indicates data loss.
    Returns every filing; the failure count is the sum of ``row_count_delta``.
    """
    pre, num = read_tables(spark, data_dir, "raw_pre", "raw_num")
    row_counts = quality.fewer_rows_than(pre, num, by="adsh").where("adsh IS NOT NULL")
    return row_counts.withColumnsRenamed(
        {"count_a": "pre_count", "count_b": "num_count"}
    )


def check_cardinality_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find custom tag names whose placement and definition counts differ.

    A mismatched tag has one row for each ``side`` that contains it, with that side's ``num_rows``.
    """
    placements = _read_custom_placements(spark, data_dir)
    definitions = read_table(spark, data_dir, "custom_tags")
    return quality.cardinality_equality(
        placements, "tag", definitions, "tag", ("raw_pre", "custom_tags")
    )


def check_table_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each filing's tags that appear in only one of ``raw_num`` and ``raw_pre``.

    ``a_minus_b`` marks numbers without a line and ``b_minus_a`` lines without a number, such as
    headings. The tag's version must also match.
    """
    num, pre = read_tables(spark, data_dir, "raw_num", "raw_pre")
    return quality.equality(num, pre, compare_columns=["adsh", "tag", "version"])


def check_sequential_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statement line numbers that do not increment by exactly one.

    The line after a gap fails, as does every duplicate of a line number after the first occurrence.
    """
    lines = parse_line_numbers(read_table(spark, data_dir, "raw_pre"))
    return quality.sequential_values(lines, "line", by=["adsh", "report"])


def check_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each company's sequence of quarterly reporting periods.

    Periods are compared by month. An interval other than three months indicates a missing report
    or a change of fiscal year end.
    """
    reports = read_table(spark, data_dir, "raw_sub").where(
        "form IN ('10-K', '10-Q', '20-F')"
    )
    filings = parse_filings(reports, "cik", "period_date").dropna()
    months = filings.select(
        "cik", trunc("period_date", "month").alias("period_month")
    ).distinct()
    gaps = quality.sequential_values(
        checkpoint(months), "period_month", 3, "month", by="cik"
    )
    return gaps.withColumnRenamed("previous_period_month", "previous_month")


def check_exclusive_ranges(
    spark: SparkSession, data_dir: str, gaps: str = "allowed"
) -> DataFrame:
    """Find reports from the same company whose three-month ranges overlap or have null bounds.

    Overlapping reports double-count months. ``gaps`` controls whether gaps between consecutive
    reports are ``allowed``, ``not_allowed`` or ``required``.
    """
    reports = read_table(spark, data_dir, "raw_sub").where("form IN ('10-K', '10-Q')")
    month = trunc("period_date", "month")
    ranges = get_company_filings(reports, "period_date").select(
        "adsh",
        "cik",
        add_months(month, -2).alias("lower_bound"),
        add_months(month, 1).alias("upper_bound"),
    )
    return quality.exclusive_ranges(
        checkpoint(ranges),
        "lower_bound",
        "upper_bound",
        by="cik",
        gaps=gaps,
        tie_break="adsh",
    )


def check_columns_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings that were delivered in another quarter than the one they were filed in.

    They are the reason why a search by date has to look at all delivered quarters.
    """
    filed_quarter = lower(date_to_period(parse_date("filed"))).alias("expected")
    sub = read_table(spark, data_dir, "raw_sub")
    quarters = sub.select("adsh", col("quarter").alias("actual"), filed_quarter)
    return quality.columns_equal(quarters, "actual", "expected")


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the raw tables' key, not-null and column set constraints.

    Parquet enforces none of these. Returns one row per constraint, including those that ``passed``.
    """
    tables = {
        name: read_with_inferred_schema(spark, data_dir, name)
        for name in RAW_CONSTRAINTS
    }
    return quality.constraint_report(tables, RAW_CONSTRAINTS)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard check suite on the raw tables and write its failing rows and report.

    Returns each check's ``failures`` and its ``status``: ``pass``, ``warn`` or ``error``.
    """
    raw_tables = read_tables(spark, data_dir, "raw_num", "raw_pre", "raw_sub")
    return check_raw_tables(*raw_tables, Warehouse.scratch(spark, "quality"))
