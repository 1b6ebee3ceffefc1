"""Strict parsers for string fields in source files. Malformed values parse to null.

Spark's built-in casts are too lenient for financial data: they accept ``NaN`` and ``1d`` as
numbers and ``202112`` as a year. Each parser therefore validates the format before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, regexp_replace, trim, when

from quarterbook.expressions import Expression, as_column
from quarterbook.functions.arithmetic import finite
from quarterbook.functions.text import empty_to_null

_NUMBER = r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
# Fast paths for common formats, which are known to be in range without casting.
_PLAIN_NUMBER = r"^-?+[0-9]{1,99}+(?:\.[0-9]*+)?+\z"
_PLAIN_INTEGER = r"^[0-9]{1,9}+\z"

_COMPACT_DATE = r"^(?!0000)[0-9]{8}\z"
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_ISO_DATE_OR_YEAR = r"^(?!0000)[0-9]{4}(?:-[0-9]{2}-[0-9]{2})?\z"


def parse_number(text: Expression) -> Column:
    """Parse a finite double from digits with an optional sign, decimal point and exponent."""
    text = as_column(text)
    return finite(when(text.rlike(_NUMBER), text).try_cast("double"))


def is_number(text: Expression) -> Column:
    """Return whether :func:`parse_number` can parse ``text``, or null for null input."""
    text = as_column(text)
    return text.rlike(_PLAIN_NUMBER) | parse_number(text).isNotNull()


def parse_integer(text: Expression) -> Column:
    """Parse a whole number that fits in an INT. For example, ``2021.0`` parses to 2021."""
    text = as_column(text)
    number = parse_number(text)
    fast_path = when(text.rlike(_PLAIN_INTEGER), text.try_cast("int"))
    return fast_path.when(number % 1 == 0, number.try_cast("int"))


def parse_amount(text: Expression) -> Column:
    """Parse a number as ``decimal(38,2)``, rounding half away from zero.

    The string is cast directly to decimal. Casting through a double would round 1.005 to 1.00
    and lose cent precision on very large amounts.
    """
    text = as_column(text)
    magnitude = F.abs(parse_number(text))
    # Handle extreme magnitudes first so the cast never expands an exponent like 1e-999999999.
    return (
        when(magnitude < 1e-3, "0")
        .when(magnitude < 1e36, trim(text))
        .try_cast("decimal(38,2)")
    )


def parse_date(text: Expression) -> Column:
    """Parse a valid date in ``yyyyMMdd`` or ``yyyy-MM-dd`` format, or ``yyyy`` as 1 January."""
    text = trim(as_column(text))
    dashed = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    iso = when(text.rlike(_COMPACT_DATE), dashed).when(
        text.rlike(_ISO_DATE_OR_YEAR), text
    )
    return iso.try_cast("date")


def parse_iso_date(text: Expression) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE), text).try_cast("date")


def company_id(cik: Expression) -> Column:
    """Return the company join key: trimmed, without leading zeros if numeric, null if blank."""
    return empty_to_null(regexp_replace(trim(as_column(cik)), r"^0+(?=[0-9]+\z)", ""))
