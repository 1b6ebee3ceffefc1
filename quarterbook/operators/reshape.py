"""Union, pivot and unpivot operators."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, ilike, like, lit, when

from quarterbook.expressions import Expression, as_column, as_list, named, quoted
from quarterbook.functions import parse_date, parse_integer, parse_number
from quarterbook.functions.text import slugify_name
from quarterbook.operators.columns import exclude_names

_COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "like": like,
    "ilike": ilike,
}
_STRING_PARSERS = {"int": parse_integer, "double": parse_number, "date": parse_date}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching by name and keeping duplicates."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There are no tables to stack")
    if len(dfs) == 1:
        return dfs[0]
    # A balanced union tree keeps plan analysis from growing quadratically with the input count.
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def union_tables(
    tables: Mapping[str, DataFrame],
    include: Iterable[str] = (),
    exclude: Iterable[str] = (),
    column_types: Mapping[str, str] | None = None,
    source_column: str | None = "source_relation",
    where: Expression | None = None,
) -> DataFrame:
    """Union named tables with different schemas.

    The result has the columns of all tables, in first-seen order and with the first-seen type
    unless overridden by ``column_types``. Missing columns and values that cannot be cast become
    null. Column names are case-insensitive. ``source_column`` comes first and identifies each
    row's source table; ``where`` filters every table before the union.
    """
    include = as_list(include)
    exclude = as_list(exclude)
    if include and exclude:
        raise ValueError(
            "Give either columns to include or columns to exclude, not both"
        )
    all_columns: dict[str, tuple[str, str]] = {}
    for table in tables.values():
        for name, dtype in table.dtypes:
            all_columns.setdefault(name.lower(), (name, dtype))
    selected = exclude_names(
        all_columns, exclude_names(all_columns, include) if include else exclude
    )
    if not selected:
        raise ValueError("There are no columns to stack")
    overrides = {
        name.lower(): dtype.lower() for name, dtype in (column_types or {}).items()
    }
    schema = {
        all_columns[key][0]: overrides.get(key, all_columns[key][1]) for key in selected
    }

    def align_schema(source: str, table: DataFrame) -> DataFrame:
        source_types = {name.lower(): dtype for name, dtype in table.dtypes}
        columns = [lit(source).alias(source_column)] if source_column else []
        for name, dtype in schema.items():
            source_type = source_types.get(name.lower())
            value = named(name) if source_type else lit(None)
            if source_type == "string" and dtype in _STRING_PARSERS:
                value = _STRING_PARSERS[dtype](value)
            elif source_type != dtype:
                value = value.try_cast(dtype)
            columns.append(value.alias(name))
        return (table if where is None else table.where(where)).select(*columns)

    return union_all(align_schema(source, table) for source, table in tables.items())


def pivot(
    df: DataFrame,
    by: str | Iterable[str],
    column: Expression,
    values: Sequence[Any],
    agg: str = "sum",
    cmp: str = "=",
    then_value: Expression = "1",
    else_value: Expression = "0",
    distinct: bool = False,
    prefix: str = "",
    suffix: str = "",
    slugify_names: bool = False,
) -> DataFrame:
    """Pivot to one row per group and one column per entry in ``values``.

    Each cell aggregates ``then_value`` for rows where ``column <cmp> value`` is true and
    ``else_value`` for all other rows; by default it counts the matches. Unlike Spark's built-in
    pivot, this supports comparisons beyond equality and defaults empty cells to 0 instead of null.
    """
    if cmp.lower() not in _COMPARISONS:
        raise ValueError(f"cmp must be one of {', '.join(_COMPARISONS)}, not {cmp!r}")
    if not values:
        raise ValueError("There are no values to pivot")
    compare = _COMPARISONS[cmp.lower()]
    column = as_column(column)
    then_expr = as_column(then_value)
    else_expr = as_column(else_value)
    case_exprs, aggregates = {}, []
    for index, value in enumerate(values):
        temp_name = f"_cell_{index}"
        name = f"{prefix}{value}{suffix}"
        case_exprs[temp_name] = when(compare(column, lit(value)), then_expr).otherwise(
            else_expr
        )
        aggregate = expr(f"{quoted(agg)}({'DISTINCT ' if distinct else ''}{temp_name})")
        aggregates.append(
            aggregate.alias(slugify_name(name) if slugify_names else name)
        )
    return (
        df.withColumns(case_exprs).groupBy(*map(quoted, as_list(by))).agg(*aggregates)
    )


def unpivot(
    df: DataFrame,
    keep: Iterable[str] = (),
    remove: Iterable[str] = (),
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot all columns not listed in ``keep`` or ``remove``, preserving null values."""
    keep = as_list(keep)
    fields = exclude_names(df.columns, [*keep, *as_list(remove)])
    if not fields:
        raise ValueError("There are no columns to unpivot")
    value_columns = [named(field).cast(cast_to).alias(field) for field in fields]
    return df.unpivot(
        [quoted(name) for name in keep], value_columns, field_name, value_name
    )
