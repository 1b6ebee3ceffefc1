"""Row keys and helpers for adding result columns to a DataFrame.

Operators that compare documents work on a narrow projection and join results back on a *row key*.
An added column replaces one of the same name; all other columns pass through, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, struct, xxhash64

from quarterbook.expressions import named, evaluate_once
from quarterbook.operators.joins import Lookup

ROW_KEY = "row_key"


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a non-null key from the id and a content hash. It sorts by id, with null ids last."""
    hash_inputs = [
        expr for name in content_cols for expr in (named(name).isNull(), named(name))
    ]
    return struct(
        named(id_col).isNull().alias("lacks_id"),
        named(id_col).alias("id"),
        xxhash64(*hash_inputs).alias("digest"),
    ).alias(ROW_KEY)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores until it collides with no column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate the expensive ``struct_expr`` once and add each of its fields as a column."""
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, evaluate_once(struct_expr))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_row_results(
    df: DataFrame,
    key: Column,
    results: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
    *,
    are_rare: bool = False,
) -> DataFrame:
    """Left-join ``results`` on the row key and add the columns built by ``derive_columns``.

    ``results`` has two columns: a unique row key and the result. Unmatched rows get a null result.
    Set ``are_rare`` for sparse results: most unmatched rows then skip the shuffle, at the cost of a
    second scan when the results are too large to broadcast.
    """
    key_col = unique_column_name(df, ROW_KEY)
    result_col = unique_column_name(df, "finding")
    keyed = df.withColumn(key_col, key)
    result_lookup = Lookup.of(results.toDF(key_col, result_col))
    if are_rare:
        joined = result_lookup.sparse_left_join(keyed, [key_col])
    else:
        joined = keyed.join(result_lookup.rows, key_col, "left")
    return joined.withColumns(derive_columns(col(result_col))).drop(key_col, result_col)


def one_row_per_key(df: DataFrame, key: Column) -> DataFrame:
    """Deduplicate deterministically by row key, returning each key and its ``row`` struct."""
    keyed = df.select(key, struct("*").alias("row"))
    min_hash_row = min_by("row", xxhash64(col("row").cast("string")))
    return keyed.groupBy(ROW_KEY).agg(min_hash_row.alias("row"))
