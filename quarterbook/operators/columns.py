"""Schema-driven column operators that need no hard-coded column list."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from quarterbook.expressions import as_list, quoted


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""

    def __init__(self, missing: Iterable[str]):
        self.missing = list(missing)
        super().__init__(f"Missing required columns: {', '.join(self.missing)}")


def exclude_names(names: Iterable[str], exclude: Iterable[str]) -> list[str]:
    """Return the ``names`` that are not in ``exclude``, compared case-insensitively."""
    exclude_lower = {name.lower() for name in as_list(exclude)}
    return [name for name in as_list(names) if name.lower() not in exclude_lower]


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise an error listing every missing required column."""
    missing = exclude_names(required, df.columns)
    if missing:
        raise MissingColumnsError(missing)
    return df


def star(
    df: DataFrame,
    exclude: Iterable[str] = (),
    prefix: str = "",
    suffix: str = "",
    alias: str | None = None,
) -> list[Column]:
    """Return a ``select`` list of the columns not in ``exclude``, adding ``prefix`` and ``suffix``.

    ``alias`` is the table alias of ``df`` in a join.
    """
    qualifier = f"{quoted(alias)}." if alias else ""
    return [
        col(qualifier + quoted(name)).alias(f"{prefix}{name}{suffix}")
        for name in exclude_names(df.columns, exclude)
    ]


def empty_strings_to_null(
    df: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Replace empty strings with null in the given string columns (default: all of them)."""
    excluded = () if columns is None else exclude_names(df.columns, columns)
    projection = []
    for field in df.schema:
        name = quoted(field.name)
        should_convert = (
            isinstance(field.dataType, StringType) and field.name not in excluded
        )
        projection.append(f"nullif({name}, '') AS {name}" if should_convert else name)
    return df.selectExpr(*projection)
