"""Row numbering and skew-tolerant window functions.

A standard window processes each group in a single task. Here, oversized groups are
range-partitioned into consecutive *slices*. The window is evaluated on each slice independently,
and a one-row summary per slice carries state across slice boundaries, such as the adjacent row or
the running count. Results are identical to those of a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from quarterbook.expressions import (
    Expression,
    as_column,
    as_list,
    quoted,
    parse_sort_orders,
)
from quarterbook.operators.skew import oversized_groups
from quarterbook.session import checkpoint

_SLICE, _SLOT = "_slice", "_slot"
_WHOLE_GROUP = -1


def _range_partition(df: DataFrame, order: Sequence[Expression]) -> DataFrame:
    """Add a partition ID (``_slice``) and a unique row ID (``_slot``), both ascending by ``order``.

    The source partition ID breaks ties, so equal rows can span slices. The result is checkpointed
    because Spark may choose different range boundaries each time it evaluates the plan.
    """
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *order, "_origin"
    )
    ids = {_SLICE: spark_partition_id(), _SLOT: monotonically_increasing_id()}
    return checkpoint(
        partitioned.sortWithinPartitions(*order).withColumns(ids).drop("_origin")
    )


def with_global_row_number(
    df: DataFrame, order_by: Expression | Iterable[Expression], name: str = "position"
) -> DataFrame:
    """Add a 1-based row number by ``order_by``, using one distributed sort instead of a window."""
    sliced = _range_partition(df, parse_sort_orders(order_by))
    slice_stats = sorted(sliced.groupBy(_SLICE).agg(count("*"), F.min(_SLOT)).collect())
    first_positions = accumulate(
        (row_count for _, row_count, _ in slice_stats), initial=1
    )
    offsets = [0] * (slice_stats[-1][0] + 1 if slice_stats else 1)
    for (slice_id, _, first_slot), first_position in zip(slice_stats, first_positions):
        offsets[slice_id] = first_position - first_slot
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})[{_SLICE}]")
    return sliced.withColumn(name, col(_SLOT) + offset).drop(_SLICE, _SLOT)


@dataclass(frozen=True)
class GroupWindowFunction:
    """A window function split into within-slice, cross-slice and merge steps."""

    within: Callable[[WindowSpec], Column]
    across: Callable[[WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class SortedGroups:
    """A grouped, ordered DataFrame that supports skew-tolerant window functions.

    >>> groups = SortedGroups.of(filings, by="cik", order_by="filed_date")
    >>> groups.with_columns(nth=row_number(), last_filed=group_lag("filed_date")).rows()
    """

    sliced: DataFrame
    by: tuple[str, ...]
    order: tuple[Column, ...]
    has_slices: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: str | Iterable[str],
        order_by: Expression | Iterable[Expression],
    ) -> SortedGroups:
        """Group ``df`` by zero or more ``by`` columns and range-partition the oversized groups.

        ``df`` is evaluated more than once, so checkpoint it first if it is expensive to compute.
        """
        keys = tuple(map(quoted, as_list(by)))
        order = tuple(parse_sort_orders(order_by))
        if not keys:
            return cls(_range_partition(df, order), keys, order, has_slices=True)
        unsliced = df.withColumns(
            {_SLICE: lit(_WHOLE_GROUP), _SLOT: lit(0).cast("long")}
        )
        oversized = oversized_groups(df, keys)
        if not oversized:
            return cls(unsliced, keys, order, has_slices=False)
        is_oversized = xxhash64(*keys).isin(*oversized)
        slices = _range_partition(df.where(is_oversized), [*keys, *order])
        return cls(
            unsliced.where(~is_oversized).unionByName(slices),
            keys,
            order,
            has_slices=True,
        )

    def with_columns(self, **functions: GroupWindowFunction) -> SortedGroups:
        """Add a column for each named window function."""
        df, carry_values = self.sliced, dict.fromkeys(functions, lit(None))
        if self.has_slices:
            # Struct equality is null-safe, which matches groupBy semantics.
            join_key = struct(*self.by, _SLICE)
            df = df.join(
                broadcast(self._carry(functions)), join_key == col("_at"), "left"
            )
            carry_values = {name: col("_carry").getField(name) for name in functions}
        window = Window.partitionBy(*self.by, _SLICE).orderBy(*self.order, _SLOT)
        columns = {
            name: fn.merge(fn.within(window), carry_values[name])
            for name, fn in functions.items()
        }
        return replace(self, sliced=df.withColumns(columns).drop("_at", "_carry"))

    def _carry(self, functions: dict[str, GroupWindowFunction]) -> DataFrame:
        """Compute the state each slice needs from the other slices in its group.

        With P shuffle partitions there are at most P oversized groups in P consecutive slices,
        so the result has fewer than 2P rows.
        """
        window = Window.partitionBy(*self.by).orderBy(_SLICE)
        carry_values = struct(
            *(fn.across(window).alias(name) for name, fn in functions.items())
        )
        slices = self.sliced.where(col(_SLICE) != _WHOLE_GROUP).groupBy(
            *self.by, _SLICE
        )
        join_key = struct(*self.by, _SLICE).alias("_at")
        return slices.agg(carry_values.alias("_carry")).select(join_key, "_carry")

    def where(self, condition: Expression) -> SortedGroups:
        """Filter by ``condition``; subsequent window functions see only the matching rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def rows(self) -> DataFrame:
        """Return the DataFrame with all added columns, dropping the internal ones."""
        return self.sliced.drop(_SLICE, _SLOT)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _offset_function(
    value: Expression, offset_fn: Callable, boundary_agg: Callable
) -> GroupWindowFunction:
    # Wrap in a struct to distinguish a null adjacent value from no adjacent row in this slice.
    wrapped = struct(as_column(value).alias("value"))
    return GroupWindowFunction(
        within=lambda window: offset_fn(wrapped).over(window),
        across=lambda window: offset_fn(boundary_agg(wrapped, _SLOT)).over(window),
        merge=lambda local, carry: coalesce(local, carry).getField("value"),
    )


def group_lag(value: Expression) -> GroupWindowFunction:
    """Return ``value`` from the previous row, or null for a group's first row."""
    return _offset_function(value, lag, max_by)


def group_lead(value: Expression) -> GroupWindowFunction:
    """Return ``value`` from the next row, or null for a group's last row."""
    return _offset_function(value, lead, min_by)


def running_total(value: Expression) -> GroupWindowFunction:
    """Return the cumulative sum of ``value`` through the current row, treating null as 0."""
    total = F.sum(coalesce(as_column(value), lit(0)))
    return GroupWindowFunction(
        within=lambda window: total.over(_cumulative_frame(window)),
        across=lambda window: F.sum(total).over(_preceding_frame(window)),
        merge=lambda local, carry: local + coalesce(carry, lit(0)),
    )


def row_number() -> GroupWindowFunction:
    """Return the 1-based row number within each group."""
    return running_total(lit(1))


def running_max(value: Expression) -> GroupWindowFunction:
    """Return the cumulative maximum of ``value`` through the current row."""
    max_value = F.max(as_column(value))
    return GroupWindowFunction(
        within=lambda window: max_value.over(_cumulative_frame(window)),
        across=lambda window: F.max(max_value).over(_preceding_frame(window)),
        merge=greatest,
    )


def group_max(value: Expression) -> GroupWindowFunction:
    """Return the maximum of ``value`` over the entire group."""
    max_value = F.max(as_column(value))
    return GroupWindowFunction(
        within=lambda window: max_value.over(_unbounded_frame(window)),
        across=lambda window: F.max(max_value).over(_unbounded_frame(window)),
        merge=greatest,
    )


def group_size() -> GroupWindowFunction:
    """Return the row count of the entire group."""
    return GroupWindowFunction(
        within=lambda window: count("*").over(_unbounded_frame(window)),
        across=lambda window: F.sum(count("*")).over(_unbounded_frame(window)),
        merge=greatest,
    )


def with_rank(
    df: DataFrame,
    by: str | Iterable[str],
    score: Expression,
    rank_column: str,
    size_column: str,
) -> DataFrame:
    """Add the group size and the in-group rank by descending ``score``, like SQL ``RANK``."""
    score = as_column(score)
    numbered = SortedGroups.of(df, by, score.desc()).with_columns(
        _place=row_number(),
        _score_before=group_lag(score),
        **{size_column: group_size()},
    )
    is_new_rank = (col("_place") == 1) | ~score.eqNullSafe(col("_score_before"))
    ranked = numbered.with_columns(
        **{rank_column: running_max(when(is_new_rank, col("_place")))}
    )
    return ranked.rows().drop("_place", "_score_before")
