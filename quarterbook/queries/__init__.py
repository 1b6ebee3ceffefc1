"""Predefined queries and jobs, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that write tables use a new
warehouse in the session's shared directory. Each module has a companion ``*_sql`` module with
equivalent DuckDB SQL, which the tests use as a reference.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_MODULES = "loading statements documents dashboard toolkit analysis checks streams models".split()


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
