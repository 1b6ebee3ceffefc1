"""Date and timestamp arithmetic by date part."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_trunc,
    datediff,
    floor,
    lit,
    make_interval,
    month,
    timestamp_add,
    timestamp_diff,
    year,
)

from quarterbook.expressions import Expression, as_column

_MONTHS_PER_PART = {"year": 12, "quarter": 3, "month": 1}
_DAYS_PER_PART = {"week": 7, "day": 1}
_SECONDS_PER_PART = {"hour": 3600, "minute": 60, "second": 1}

CALENDAR_PARTS = (*_MONTHS_PER_PART, *_DAYS_PER_PART)
DATE_PARTS = (*CALENDAR_PARTS, *_SECONDS_PER_PART)


def _validate_datepart(datepart: str) -> str:
    if datepart.lower() not in DATE_PARTS:
        raise ValueError(
            f"datepart must be one of {', '.join(DATE_PARTS)}, not {datepart!r}"
        )
    return datepart.lower()


def intervals_between(start: Expression, end: Expression, datepart: str) -> Column:
    """Count the ``datepart`` boundaries crossed between two dates or timestamps.

    31 December to 1 January counts as one day, month, quarter and year. Weeks start on Monday.
    """
    part = _validate_datepart(datepart)
    start, end = as_column(start), as_column(end)
    if part in _SECONDS_PER_PART:
        return timestamp_diff(part, date_trunc(part, start), date_trunc(part, end))
    return (_period_index(end, part) - _period_index(start, part)).cast("int")


def _period_index(timestamp: Column, part: str) -> Column:
    if part in _MONTHS_PER_PART:
        return floor(
            (year(timestamp) * 12 + month(timestamp) - 1) / _MONTHS_PER_PART[part]
        )
    epoch_monday = lit("1970-01-05")
    return floor(datediff(timestamp, epoch_monday) / _DAYS_PER_PART[part])


def add_intervals(timestamp: Expression, datepart: str, count: Column | int) -> Column:
    """Add ``count`` intervals to a date or timestamp. Only sub-day parts change a date's type."""
    part = _validate_datepart(datepart)
    timestamp = as_column(timestamp)
    count = lit(count)
    if part in _MONTHS_PER_PART:
        return timestamp + make_interval(
            months=(count * _MONTHS_PER_PART[part]).cast("int")
        )
    if part in _DAYS_PER_PART:
        return timestamp + make_interval(
            days=(count * _DAYS_PER_PART[part]).cast("int")
        )
    return timestamp_add(part, count, timestamp)
