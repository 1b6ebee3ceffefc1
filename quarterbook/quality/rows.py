"""Row-level data quality checks. None of them requires a shuffle."""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, explode, lit, trim, when

from quarterbook.expressions import Expression, any_of, as_column, named


def not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return rows with nulls in ``columns``, once per null column, named in ``column_name``."""
    null_checks = {name: named(name).isNull() for name in columns}
    null_columns = array_compact(
        array(*(when(is_null, name) for name, is_null in null_checks.items()))
    )
    return df.where(any_of(null_checks.values())).select(
        explode(null_columns).alias("column_name"), "*"
    )


def accepted_range(
    df: DataFrame,
    column: Expression,
    min_value: Expression | float | None = None,
    max_value: Expression | float | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Return rows outside the bounds. Bounds may vary by row, and null bounds are ignored."""
    value = as_column(column)
    exceeds = operator.gt if inclusive else operator.ge
    lower_bound, upper_bound = (
        lit(as_column(bound)) for bound in (min_value, max_value)
    )
    return df.where(exceeds(lower_bound, value) | exceeds(value, upper_bound))


def expression_is_true(
    df: DataFrame, rule: Expression, column: str | None = None
) -> DataFrame:
    """Return rows where ``rule`` is false. With ``column``, the rule is a suffix like ``>= 0``."""
    return df.where(~as_column(f"{column} {rule}" if column else rule))


def not_empty_string(
    df: DataFrame, column: Expression, trim_whitespace: bool = True
) -> DataFrame:
    """Return rows where ``column`` is an empty string. Spaces are trimmed first by default."""
    text = as_column(column)
    return df.where((trim(text) if trim_whitespace else text) == "")


def columns_equal(
    df: DataFrame, actual: Expression, expected: Expression, null_safe: bool = False
) -> DataFrame:
    """Return rows where two columns differ. A null on one side passes unless ``null_safe``."""
    left = as_column(actual)
    right = as_column(expected)
    is_equal: Column = left.eqNullSafe(right) if null_safe else left == right
    return df.where(~is_equal)
