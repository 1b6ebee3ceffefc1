"""Table definitions: schema, partitioning and storage format."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from quarterbook.expressions import quoted


def string_columns(*names: str) -> dict[str, str]:
    """Map each column name to the ``string`` type."""
    return dict.fromkeys(names, "string")


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    Tables are always read with their declared schema, so no types are inferred and an empty
    table still has its columns. ``defaults`` holds SQL expressions for columns that are missing
    on write.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    folder: str | None = None

    def __post_init__(self) -> None:
        # Overwriting a table replaces its directory, so that must never be the warehouse root.
        if {"", ".", ".."} & set(self.location.split("/")):
            raise ValueError(
                f"A table needs a folder of its own, not {self.location!r}"
            )

    @classmethod
    def like(
        cls, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> Table:
        """Create a table definition from the schema of ``df``."""
        return cls(name, dict(df.dtypes), partition_by)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in self.columns.items()
        )

    @property
    def location(self) -> str:
        """The table's directory, relative to the warehouse root."""
        return self.folder or self.name

    def with_columns(self, **columns: str) -> Table:
        """Return a copy of this table definition with ``columns`` appended."""
        return replace(self, columns={**self.columns, **columns})

    def part(self, value: str | int) -> Table:
        """Return the top-level partition for ``value`` as a table named after that value."""
        column, *subpartition_columns = self.partition_by
        return replace(
            self,
            name=str(value),
            columns={
                name: dtype for name, dtype in self.columns.items() if name != column
            },
            partition_by=tuple(subpartition_columns),
            folder=f"{self.location}/{column}={value}",
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to this table's schema, matching columns by name."""
        df_columns = {name.lower() for name in df.columns}
        projection = []
        for name, dtype in self.columns.items():
            expr = (
                quoted(name)
                if name.lower() in df_columns
                else self.defaults.get(name, "NULL")
            )
            projection.append(f"CAST({expr} AS {dtype}) AS {quoted(name)}")
        return df.selectExpr(*projection)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        return self.conform(spark.range(0).select().limit(0))
