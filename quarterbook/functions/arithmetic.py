"""Null-safe arithmetic functions."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, try_divide, when

from quarterbook.expressions import Expression, as_column


def safe_add(terms: Sequence[Expression]) -> Column:
    """Sum ``terms``, treating null as 0."""
    return reduce(operator.add, _null_as_zero(terms))


def safe_subtract(terms: Sequence[Expression]) -> Column:
    """Subtract the remaining ``terms`` from the first, treating null as 0."""
    return reduce(operator.sub, _null_as_zero(terms))


def _null_as_zero(terms: Sequence[Expression]) -> list[Column]:
    if not isinstance(terms, (list, tuple)) or not terms:
        raise ValueError("terms must be a non-empty list of columns")
    return [coalesce(as_column(term), lit(0)) for term in terms]


def safe_divide(numerator: Expression, denominator: Expression) -> Column:
    """Return the quotient, or null if the denominator is 0 or either operand is null."""
    return try_divide(as_column(numerator), as_column(denominator))


def width_bucket(
    value: Expression,
    min_value: Column | float,
    max_value: Column | float,
    num_buckets: Column | int,
) -> Column:
    """Return the 1-based bucket index of ``value`` among ``num_buckets`` equal-width buckets.

    Lower bounds are inclusive. Values below the range get 0, and values at or above its upper
    bound get ``num_buckets + 1``.
    """
    low = lit(min_value)
    high = lit(max_value)
    count = lit(num_buckets)
    return F.width_bucket(as_column(value), low, high, count).cast("int")


def clamp(value: Expression, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Unlike ``least`` and ``greatest``, preserves nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def finite(value: Expression) -> Column:
    """Return ``value`` as a double, or null if it is NaN or infinite."""
    # Modulo infinity keeps finite values and turns the rest into NaN, evaluating its input once.
    return nanvl(as_column(value) % math.inf, lit(None))
