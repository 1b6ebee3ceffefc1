"""Helpers for accepting a Column, a column name or a SQL expression interchangeably."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import Any, TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import array, col, create_map, explode, expr, lit, transform

Expression = Column | str
T = TypeVar("T")

_SORT_SUFFIX = re.compile(
    r"(?:\s+(asc|desc))?(?:\s+nulls\s+(first|last))?\s*\Z", re.IGNORECASE
)


def as_column(value: Expression) -> Column:
    """Convert ``value`` to a Column, parsing strings as SQL expressions."""
    return expr(value) if isinstance(value, str) else value


def as_list(values: T | Iterable[T]) -> list[T]:
    """Convert a single name or Column, or an iterable of them, to a list."""
    return [values] if isinstance(values, (str, Column)) else list(values)


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or spaces."""
    return col(quoted(name))


def parse_sort_orders(order_by: Expression | Iterable[Expression]) -> list[Column]:
    """Build sort expressions from Columns or strings such as ``"filed desc nulls last"``."""
    return [
        _parse_sort_order(key) if isinstance(key, str) else key
        for key in as_list(order_by)
    ]


def _parse_sort_order(sort_spec: str) -> Column:
    suffix = _SORT_SUFFIX.search(sort_spec)
    direction = (suffix[1] or "asc").lower()
    null_order = suffix[2]
    method = f"{direction}_nulls_{null_order.lower()}" if null_order else direction
    return getattr(expr(sort_spec[: suffix.start()]), method)()


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` for ``withColumn`` so it is evaluated once per row, even when reused.

    The optimizer inlines a regular column's expression into every filter that references it.
    Generators are not inlined, which avoids repeating expensive parsing.
    """
    return explode(array(value))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a loop."""
    return transform(array(value), func)[0]


def translate(key: Expression, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``key`` in a small, static ``mapping``, returning null if it is missing."""
    literals = [lit(item) for entry in mapping.items() for item in entry]
    return create_map(*literals)[as_column(key)]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND, returning true if there are none."""
    return reduce(lambda left, right: left & right, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR, returning false if there are none."""
    return reduce(lambda left, right: left | right, list(conditions) or [lit(False)])
