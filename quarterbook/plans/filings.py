"""Typed filing attributes and filing-level metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, substring

from quarterbook.functions import (
    company_id,
    haversine_distance,
    intervals_between,
    parse_date,
    parse_integer,
)
from quarterbook.operators.joins import left_join
from quarterbook.operators.series import date_spine
from quarterbook.operators.summaries import with_scalar_value

_TYPED_ATTRIBUTES = {
    "cik": lambda: company_id("cik"),
    "period_date": lambda: parse_date("period"),
    "filed_date": lambda: parse_date("filed"),
    "fiscal_year": lambda: parse_integer("fy"),
    "division": lambda: expr("nullif(regexp_extract(sic, '^[0-9]', 0), '')"),
}


def parse_filings(sub: DataFrame, *attributes: str) -> DataFrame:
    """Select ``adsh`` and the requested attributes from every row of ``sub``.

    Each attribute is either a raw column or one of these parsed columns: ``cik`` (company id),
    ``period_date``, ``filed_date``, ``fiscal_year`` or ``division`` (industry division).
    """
    return sub.select(
        "adsh",
        *(
            _TYPED_ATTRIBUTES[name]().alias(name) if name in _TYPED_ATTRIBUTES else name
            for name in attributes
        ),
    )


def get_distinct_filings(sub: DataFrame, *attributes: str) -> DataFrame:
    """Return :func:`parse_filings` rows, deduplicating filings delivered more than once."""
    return parse_filings(sub, *attributes).distinct()


def get_company_filings(sub: DataFrame, *attributes: str) -> DataFrame:
    """Return distinct filings with a non-null company id, included as ``cik``."""
    return get_distinct_filings(sub, "cik", *attributes).where("cik IS NOT NULL")


def with_tickers(df: DataFrame, tickers: DataFrame | None) -> DataFrame:
    """Left join tickers on ``cik``, producing one row per match or a null ``ticker`` if unmatched.

    If ``df`` already has a ``ticker`` column, the lookup only fills its nulls.
    """
    if tickers is None:
        tickers = df.sparkSession.sql("SELECT '' AS ticker, '' AS cik LIMIT 0")
    ticker_lookup = tickers.select(company_id("cik").alias("cik"), "ticker")
    joined = left_join(df, ticker_lookup, ["cik"], suffix="_listed")
    if "ticker" not in df.columns:
        return joined
    return joined.withColumn("ticker", coalesce("ticker", "ticker_listed")).drop(
        "ticker_listed"
    )


def compute_filing_delays(sub: DataFrame) -> DataFrame:
    """Count the calendar boundaries crossed between each filing's period end and filed date."""
    delays = {
        f"delay_{datepart}s": intervals_between("period_date", "filed_date", datepart)
        for datepart in ("day", "month", "quarter", "year")
    }
    return get_distinct_filings(sub, "period_date", "filed_date").withColumns(delays)


def compute_address_distances(sub: DataFrame, postal_codes: DataFrame) -> DataFrame:
    """Compute the distance between each filing's business and mailing address, in miles and km."""
    filings = get_distinct_filings(sub, "zipba", "zipma")
    for suffix in ("ba", "ma"):
        coordinates = postal_codes.selectExpr(
            "zip", f"lat AS lat_{suffix}", f"lon AS lon_{suffix}"
        )
        filings_with_zip = filings.withColumn("zip", substring(f"zip{suffix}", 1, 5))
        filings = filings_with_zip.join(coordinates, "zip", "left")
    coordinate_columns = ("lat_ba", "lon_ba", "lat_ma", "lon_ma")
    return filings.select(
        "adsh",
        haversine_distance(*coordinate_columns, unit="mi").alias("miles"),
        haversine_distance(*coordinate_columns, unit="km").alias("km"),
    )


def compare_to_high_water_mark(
    sub: DataFrame, loaded_through: str, default: date
) -> DataFrame:
    """Compare filings delivered after ``loaded_through`` with the latest loaded ``filed_date``."""
    filings = parse_filings(sub, "quarter", "filed_date")
    is_loaded = col("quarter") <= loaded_through
    loaded_stats = filings.where(is_loaded).agg(
        F.max("filed_date"), count("*").alias("filings")
    )
    high_water_mark = loaded_stats.where("filings > 0")
    new_filings = with_scalar_value(
        filings.where(~is_loaded), high_water_mark, "high_water_mark", default
    )
    return new_filings.withColumn("is_past", expr("filed_date > high_water_mark"))


def build_filing_calendar(
    sub: DataFrame, num: DataFrame, start: date, end: date
) -> DataFrame:
    """Count filings, companies and numbers for every day from ``start`` to ``end`` (exclusive)."""
    filings = get_distinct_filings(sub, "cik", "filed_date")
    in_range = filings.where((col("filed_date") >= start) & (col("filed_date") < end))
    filings_with_counts = in_range.join(num.groupBy("adsh").count(), "adsh", "left")
    daily = filings_with_counts.groupBy(col("filed_date").alias("date_day")).agg(
        count("*").alias("filing_count"),
        count_distinct("cik").alias("company_count"),
        F.sum("count").alias("number_count"),
    )
    return (
        date_spine(sub.sparkSession, "day", start, end)
        .join(daily, "date_day", "left")
        .fillna(0)
    )
