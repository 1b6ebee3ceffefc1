"""Analytical queries on reported figures and the companies that file them.

A company reports a figure several times: in its first filing, in amendments, and as a comparative
in later reports. The *latest* filing is determined by filing date, with ties broken by the
highest accession number. Duplicate rows only affect queries that count rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quarterbook.plans import companies, figures, history, profiles
from quarterbook.sources.inputs import read_table, read_tables


def _read_numbers_and_filings(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "raw_num", "raw_sub")


def filing_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null-safe sums, differences and ratios of each filing's main figures.

    A missing figure counts as 0 in ``funding`` and ``operating_income``, and makes ``debt_ratio``
    or ``net_margin`` null. Filings without numbers are retained.
    """
    return figures.compute_filing_ratios(*_read_numbers_and_filings(spark, data_dir))


def latest_reported_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently filed value of every figure that a company has reported.

    This is the current view of history, with all amendments and restatements applied.
    """
    return history.get_latest_values(*_read_numbers_and_filings(spark, data_dir))


def restated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find figures whose latest value differs from the originally reported value.

    Each row includes both values, their source filings and the number of filings with the figure.
    """
    return history.find_restatements(*_read_numbers_and_filings(spark, data_dir))


def annual_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year growth of every full-year USD figure.

    Growth is relative to the absolute prior value, so a shrinking loss counts as growth. It is
    null when the prior year's value is missing or 0.
    """
    return history.compute_annual_growth(*_read_numbers_and_filings(spark, data_dir))


def quarterly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute single-quarter USD flows, deriving them from year-to-date figures where needed."""
    return history.compute_quarterly_flows(*_read_numbers_and_filings(spark, data_dir))


def trailing_twelve_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing twelve-month total of every USD flow at each quarter end.

    This makes companies with different fiscal years comparable without waiting for annual reports.
    """
    return history.compute_trailing_twelve_months(quarterly_flows(spark, data_dir))


def amendment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each amendment to the filing it amends and count the figures that differ."""
    return history.count_amendment_changes(*_read_numbers_and_filings(spark, data_dir))


def point_in_time_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's total assets as known at the start of each month from 2020 to 2022.

    Only reports filed before the snapshot date are used, which avoids look-ahead bias in backtests.
    """
    num, sub = _read_numbers_and_filings(spark, data_dir)
    snapshots = history.build_monthly_snapshots(
        num, sub, "Assets", date(2020, 1, 1), date(2022, 12, 1)
    )
    return snapshots.withColumnRenamed("value", "assets")


def peer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies within their industry for every USD balance and calendar quarter.

    Peers are companies in the same industry division that report the same tag. Rank 1 is the
    highest value, and ties share a rank.
    """
    return profiles.compute_peer_ranks(*_read_numbers_and_filings(spark, data_dir))


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each tag's USD values, with 20 buckets from 0 to 100 million.

    Negative values go to bucket 0, and values of 100 million or more to bucket 21.
    """
    return profiles.compute_value_histogram(
        read_table(spark, data_dir, "raw_num"), 0, 100_000_000, 20
    )


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values over 100 times their tag's 90th percentile, which may indicate a scaling error.

    The percentile is exact and is computed over the absolute non-zero values per tag and unit.
    """
    return profiles.find_value_outliers(
        read_table(spark, data_dir, "raw_num"), factor=100
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of the values per tag and unit.

    They are computed in a single pass and are intended for choosing the bounds of range checks.
    """
    return profiles.estimate_value_quantiles(read_table(spark, data_dir, "raw_num"))


def approx_companies_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct companies using each tag, per quarter and overall.

    This shows which tags are common enough to justify a column in a mart.
    """
    return profiles.estimate_companies_per_tag(
        *_read_numbers_and_filings(spark, data_dir)
    )


def company_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each company's name history (SCD Type 2), so that searches can follow name changes.

    Differences in case and padding are ignored. A range ends on the day that the next one begins,
    and the current range has a null ``valid_to``.
    """
    return companies.build_name_history(read_table(spark, data_dir, "raw_sub"))


def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of company IDs linked by shared tax IDs or names.

    A business that reorganises often files under a new ID. Every ID gets the minimum ID of its
    component as ``group_cik``, regardless of the path length between them.
    """
    return companies.build_identity_groups(read_table(spark, data_dir, "raw_sub"))
