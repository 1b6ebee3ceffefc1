"""Helpers for delivery quarters and calendar periods.

A *delivery quarter* (``2021q4``) identifies a row's source dataset and is the partition key.
A *period* (``2021Q4``) is the calendar quarter that a date falls in. Reports arrive late, so the
rows of one period are spread over many deliveries.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, lpad, nullif, regexp_extract

from quarterbook.expressions import Expression, as_column

# Years for which quarterly datasets exist.
DELIVERY_YEARS = range(2009, 2025)


def format_delivery_quarter(year: int, quarter: int) -> str:
    """Return a delivery quarter label such as ``2021q4``; raise ValueError for invalid input."""
    if type(year) is not int or year not in DELIVERY_YEARS:
        min_year = DELIVERY_YEARS[0]
        max_year = DELIVERY_YEARS[-1]
        raise ValueError(f"year must be from {min_year} to {max_year}, not {year!r}")
    if type(quarter) is not int or not 1 <= quarter <= 4:
        raise ValueError(f"quarter must be from 1 to 4, not {quarter!r}")
    return f"{year}q{quarter}"


def resolve_quarter(year: int | None, quarter: int | None) -> str | None:
    """Return the delivery quarter that a job should process, or None for all quarters."""
    return (
        None
        if year is None and quarter is None
        else format_delivery_quarter(year, quarter)
    )


def filter_quarter(df: DataFrame, quarter: str | None) -> DataFrame:
    """Filter to one delivery quarter, or return all rows if ``quarter`` is None."""
    return df if quarter is None else df.where(col("quarter") == quarter)


def quarters_of(df: DataFrame) -> list[str]:
    """Collect the distinct delivery quarters in ``df``, oldest first (at most four per year)."""
    return sorted(
        row.quarter for row in df.select("quarter").dropna().distinct().collect()
    )


def parse_archive_quarter(file_name: Expression) -> Column:
    """Extract the delivery quarter from an archive name like ``2021q4.zip``; null if no match."""
    year_pattern = "|".join(map(str, DELIVERY_YEARS))
    quarter = regexp_extract(
        as_column(file_name), rf"^((?:{year_pattern})q[1-4])\.zip\z", 1
    )
    return nullif(quarter, lit(""))


def get_period_bounds(period: str) -> tuple[date, date]:
    """Return the inclusive start and exclusive end dates of a period such as ``2021Q4``."""
    match = (
        re.fullmatch(r"([0-9]{4})Q([1-4])", period) if isinstance(period, str) else None
    )
    if not match:
        raise ValueError(f"period must be written like 2021Q4, not {period!r}")
    year, quarter = int(match[1]), int(match[2])
    return date(year, 3 * quarter - 2, 1), date(
        year + quarter // 4, 3 * quarter % 12 + 1, 1
    )


def date_to_period(date_col: Expression) -> Column:
    """Convert a date to its calendar period, such as ``2021Q4``."""
    date_col = as_column(date_col)
    year = lpad(F.year(date_col).cast("string"), 4, "0")
    return concat(year, lit("Q"), F.quarter(date_col).cast("string"))
