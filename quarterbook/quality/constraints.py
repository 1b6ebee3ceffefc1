"""Validation of declared key and column constraints, which Parquet tables do not enforce."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit, xxhash64

from quarterbook.expressions import named, quoted
from quarterbook.operators.joins import Lookup
from quarterbook.operators.reshape import union_all
from quarterbook.quality.comparisons import relationships
from quarterbook.quality.groups import unique_combination


@dataclass(frozen=True)
class ForeignKey:
    """Every non-null ``column`` value must exist in ``parent_column`` of the ``parent`` table."""

    column: str
    parent: str
    parent_column: str
    name: str = "foreign_key"


@dataclass(frozen=True)
class Constraints:
    """A table's declared constraints. ``columns`` is the complete, case-insensitive column set."""

    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    not_null: tuple[str, ...] = ()
    columns: tuple[str, ...] = ()


def constraint_report(
    tables: Mapping[str, DataFrame], constraints_by_table: Mapping[str, Constraints]
) -> DataFrame:
    """Report the number of ``failures`` for each declared constraint and whether it ``passed``."""
    results = [
        counts.unpivot(
            [], [quoted(c) for c in counts.columns], "constraint_name", "failures"
        ).withColumn("table_name", lit(name))
        for name, constraints in constraints_by_table.items()
        for counts in _count_violations(tables[name], constraints, tables)
    ]
    return union_all(results).selectExpr(
        "table_name", "constraint_name", "failures", "failures = 0 AS passed"
    )


def _count_violations(
    table: DataFrame, constraints: Constraints, tables: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    """Yield single-row DataFrames of violation counts, with a column named for each constraint."""
    if constraints.primary_key:
        candidates = _find_duplicate_candidates(table, constraints.primary_key)
        duplicates = unique_combination(candidates, constraints.primary_key)
        yield duplicates.agg(count("*").alias("primary_key"))
    for key in constraints.foreign_keys:
        child_counts = table.groupBy(quoted(key.column)).agg(count("*").alias("_rows"))
        orphans = relationships(
            child_counts, key.column, tables[key.parent], key.parent_column
        )
        yield orphans.agg(coalesce(F.sum("_rows"), lit(0)).alias(key.name))
    if constraints.not_null:
        required = constraints.not_null
        yield table.agg(
            *(count_if(named(c).isNull()).alias(f"not_null_{c}") for c in required)
        )
    if constraints.columns:
        mismatched = {name.lower() for name in table.columns} ^ {
            c.lower() for c in constraints.columns
        }
        yield table.sparkSession.sql(f"SELECT {len(mismatched)}L AS column_set")


def _find_duplicate_candidates(table: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Return a superset of the duplicate-key rows. Composite keys are shuffled only as hashes."""
    if len(key) == 1:
        return table
    hashed = table.withColumn("_key_hash", xxhash64(*map(quoted, key)))
    duplicate_hashes = unique_combination(hashed, ["_key_hash"]).select("_key_hash")
    return Lookup.of(duplicate_hashes).narrow(hashed, ["_key_hash"])
