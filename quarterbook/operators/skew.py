"""Hot key detection, shuffle sizing by row count, and salting for skewed joins.

Adaptive query execution splits partitions based on compressed size. Duplicate rows compress to
almost nothing, so it can leave millions of them, and all their join output, in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
    xxhash64,
)

from quarterbook.expressions import quoted
from quarterbook.session import (
    run_concurrently,
    get_rows_per_task,
    get_shuffle_partitions,
)

SALT_COLUMN = "salt"

# Expected number of rows sampled from a group at the size limit when estimating group sizes.
_SAMPLE_ROWS = 200
# Up to this partition count, tasks stream rows to the shuffle files; above it, they buffer them.
# Partitions may therefore grow to a multiple of their usual size before the count is exceeded.
_STREAMED_PARTITIONS, _PARTITION_GROWTH = 200, 8


def oversized_groups(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Estimate the row counts of groups too large for one task, keyed by ``xxhash64`` of ``keys``.

    An inaccurate estimate affects only the plan, never the result. With P shuffle partitions, only
    the P largest groups are returned: any other group is smaller than an average partition.
    """
    spark = df.sparkSession
    limit = get_rows_per_task(spark)
    fraction = min(1.0, _SAMPLE_ROWS / limit)
    sample_counts = (
        df.select(*keys).sample(fraction, seed=0).groupBy(xxhash64(*keys)).count()
    )
    oversized = sample_counts.where(col("count") > limit * fraction).orderBy(
        desc("count")
    )
    return {
        key: round(count / fraction)
        for key, count in oversized.take(get_shuffle_partitions(spark))
    }


@dataclass(frozen=True)
class SkewProfile:
    """A table's number of bounded-size ``partitions`` and its hot key predicate, ``is_hot``."""

    partitions: int
    is_hot: Column

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> SkewProfile:
        """Count the rows of ``df``, which should be cheap to scan, and sample ``keys`` for skew."""
        spark, keys = df.sparkSession, [quoted(key) for key in keys]
        row_count, hot_keys = run_concurrently(
            spark, df.count, partial(oversized_groups, df, keys)
        )
        target_tasks = max(
            row_count / get_rows_per_task(spark), spark.sparkContext.defaultParallelism
        )
        partitions = max(
            min(target_tasks, _STREAMED_PARTITIONS), target_tasks / _PARTITION_GROWTH
        )
        return cls(
            math.ceil(partitions),
            xxhash64(*keys).isin(*hot_keys) if hot_keys else lit(False),
        )


def salted(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` join key to both sides of an inner join to spread hot keys across tasks.

    A hot key's rows are salted round-robin on the side that has more of them, and replicated for
    every salt value on the other side. All other rows get salt 0.
    """
    spark, keys = left.sparkSession, [quoted(key) for key in keys]
    sampling_jobs = [partial(oversized_groups, side, keys) for side in (left, right)]
    left_counts, right_counts = run_concurrently(spark, *sampling_jobs)
    left_hot_keys = {
        key for key, count in left_counts.items() if count >= right_counts.get(key, 0)
    }
    right_hot_keys = right_counts.keys() - left_hot_keys
    max_count = max([1, *left_counts.values(), *right_counts.values()])
    num_salts = min(
        math.ceil(max_count / get_rows_per_task(spark)), get_shuffle_partitions(spark)
    )
    return (
        _with_salt(
            left,
            xxhash64(*keys),
            num_salts,
            dealt=left_hot_keys,
            repeated=right_hot_keys,
        ),
        _with_salt(
            right,
            xxhash64(*keys),
            num_salts,
            dealt=right_hot_keys,
            repeated=left_hot_keys,
        ),
    )


def _with_salt(
    df: DataFrame, key_hash: Column, num_salts: int, dealt: set[int], repeated: set[int]
) -> DataFrame:
    salt = lit(0)
    if repeated:
        salt = explode(
            sequence(salt, when(key_hash.isin(*repeated), num_salts - 1).otherwise(0))
        )
    if not dealt:
        return df.withColumn(SALT_COLUMN, salt)
    is_hot = key_hash.isin(*dealt)
    # Sort first so that salt assignment is deterministic across task retries.
    sorted_df = df.where(is_hot).sortWithinPartitions(*map(quoted, df.columns))
    round_robin_salt = (monotonically_increasing_id() % num_salts).cast("int")
    return (
        df.where(~is_hot)
        .withColumn(SALT_COLUMN, salt)
        .union(sorted_df.withColumn(SALT_COLUMN, round_robin_salt))
    )
