"""Data quality checks that compare adjacent rows, in groups of any size or across a whole table."""

from __future__ import annotations

import operator
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, try_add

from quarterbook.expressions import Expression, named, parse_sort_orders
from quarterbook.functions import add_intervals
from quarterbook.operators.ordering import SortedGroups, group_lead, group_lag

# Required comparison between a range's upper bound and the next range's lower bound.
_GAP_RULES = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}


def sequential_values(
    df: DataFrame,
    column: str,
    interval: int = 1,
    datepart: str | None = None,
    by: str | Iterable[str] = (),
) -> DataFrame:
    """Return rows that are not exactly ``interval`` units or date parts past ``previous_<column>``.

    Gaps and duplicates fail; nulls and the first row of each group pass.
    """
    value = named(column)
    previous = named(f"previous_{column}")
    groups = SortedGroups.of(df.where(value.isNotNull()), by, value)
    with_previous = groups.with_columns(
        **{f"previous_{column}": group_lag(value)}
    ).rows()
    if datepart:
        expected = add_intervals(previous, datepart, interval)
    else:
        expected = try_add(previous, lit(interval))
    return with_previous.where(previous.isNotNull() & ~value.eqNullSafe(expected))


def exclusive_ranges(
    df: DataFrame,
    lower_column: str,
    upper_column: str,
    by: str | Iterable[str] = (),
    gaps: str = "allowed",
    zero_length_allowed: bool = False,
    tie_break: Expression | Iterable[Expression] = (),
) -> DataFrame:
    """Return ranges that are empty, have a null bound, overlap the next range or violate ``gaps``.

    ``gaps`` specifies whether gaps between adjacent ranges are ``allowed``, ``not_allowed`` or
    ``required``. Ranges are ordered by their bounds, nulls last, and then by ``tie_break``.
    A comparison that evaluates to null is a violation. The result includes ``next_lower_bound``.
    """
    if gaps not in _GAP_RULES:
        raise ValueError(f"gaps must be one of {', '.join(_GAP_RULES)}, not {gaps!r}")
    lower_bound = named(lower_column)
    upper_bound = named(upper_column)
    order_by = [
        lower_bound.asc_nulls_last(),
        upper_bound.asc_nulls_last(),
        *parse_sort_orders(tie_break),
    ]
    groups = SortedGroups.of(df, by, order_by)
    with_next = groups.with_columns(
        next_lower_bound=group_lead(lower_bound), _has_next=group_lead("true")
    ).rows()
    has_valid_bounds = (
        lower_bound <= upper_bound if zero_length_allowed else lower_bound < upper_bound
    )
    meets_gap_rule = col("_has_next").isNull() | _GAP_RULES[gaps](
        upper_bound, col("next_lower_bound")
    )
    return with_next.where(~(has_valid_bounds & meets_gap_rule).eqNullSafe(True)).drop(
        "_has_next"
    )
