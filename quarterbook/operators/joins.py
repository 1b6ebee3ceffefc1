"""Skew-aware joins of a large table to a smaller one, with the strategy chosen by measured size.

By default, Spark estimates a table's size from its compressed files and may broadcast millions of
well-compressed numbers to join a few thousand filings. It also stops splitting skewed partitions
when one side of a join was just grouped by the join key. A :class:`Lookup` avoids both problems.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from quarterbook.expressions import any_of, quoted
from quarterbook.operators.columns import exclude_names
from quarterbook.session import broadcast_bytes, checkpoint, get_shuffle_partitions

# Per-field hash table overhead, on top of the field's size as a string.
_FIELD_OVERHEAD_BYTES = 16
# Maximum lookup partition size for a shuffle hash join, because the hash table cannot spill.
_HASHED_PARTITION_BYTES = 128 << 20
# A Bloom filter has at most 2 ** 21 words of 64 bits, and each key sets three bits in one word.
_FILTER_ADDRESS_BITS, _FILTER_KEY_BITS = 21, 3
# Maximum number of hot keys, and the fraction of rows sampled to find them.
_COMMON_KEYS, _USAGE_SHARE = 100_000, 0.01


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, materialised and measured in a single pass.

    Joining to ``rows`` uses a broadcast join if the measured size is within the session's
    threshold. Otherwise it uses a sort-merge join whose skewed partitions AQE can split.
    """

    pinned: DataFrame
    is_broadcast: bool
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        """Checkpoint ``df`` and measure its size."""
        string_casts = ", ".join(f"string({quoted(name)})" for name in df.columns)
        overhead = _FIELD_OVERHEAD_BYTES * len(df.columns)
        row_bytes = f"octet_length(concat_ws('', {string_casts})) + {overhead}"
        metrics = Observation()
        rows = checkpoint(
            df.observe(metrics, expr(f"coalesce(sum({row_bytes}), 0) AS bytes"))
        )
        size_bytes = metrics.get["bytes"]
        return cls(rows, size_bytes <= broadcast_bytes(df.sparkSession), size_bytes)

    @property
    def rows(self) -> DataFrame:
        """The lookup rows, with a broadcast or merge join hint depending on their size."""
        return self.pinned.hint("broadcast" if self.is_broadcast else "merge")

    def narrow(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Pre-filter ``df`` without a shuffle, dropping all or nearly all unmatched rows."""
        if self.is_broadcast:
            return df.join(self.rows, list(keys), "left_semi")
        return bloom_semi_join(df, self.pinned, self._key_hash(df, keys))

    def inner_join(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Inner-join to ``df``, applying a Bloom filter first if the join needs a shuffle."""
        candidates = df if self.is_broadcast else self.narrow(df, keys)
        return candidates.join(self.rows, list(keys))

    def sparse_left_join(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Left-join ``df`` to the lookup, optimised for a low match rate.

        If the lookup is not broadcast, rows rejected by a Bloom filter bypass the shuffle. ``df``
        is then scanned twice, so it must be deterministic.
        """
        if self.is_broadcast:
            return df.join(self.rows, list(keys), "left")
        bloom, may_match = _build_bloom_filter(self.pinned, self._key_hash(df, keys))
        bloom = broadcast(checkpoint(bloom))
        joined = df.join(bloom, may_match, "left_semi").join(
            self.rows, list(keys), "left"
        )
        return joined.unionByName(
            df.join(bloom, may_match, "left_anti"), allowMissingColumns=True
        )

    def split_join(
        self, df: DataFrame, keys: Sequence[str], usage: DataFrame
    ) -> DataFrame:
        """Inner-join to a skewed ``df`` in which a few hot keys account for most rows.

        ``usage`` should approximate the key distribution of ``df`` and be cheap to scan. Lookup
        rows for its hot keys are broadcast even if the full lookup is too large, and only the
        remaining rows of ``df`` are shuffled. ``df`` is then scanned twice. The choice of hot keys
        never affects the result.
        """
        keys, key_cols = list(keys), list(map(quoted, keys))
        if self.is_broadcast:
            return df.join(self.rows, keys)
        counts = (
            usage.select(key_cols)
            .sample(_USAGE_SHARE, seed=0)
            .groupBy(key_cols)
            .count()
        )
        hot_keys = (
            counts.where("count > 2")
            .orderBy(desc("count"), *key_cols)
            .limit(_COMMON_KEYS)
        )
        hot_lookup = Lookup.of(self.pinned.join(broadcast(hot_keys), keys, "left_semi"))
        if not hot_lookup.is_broadcast:
            return df.join(self.rows, keys)
        remaining = df.join(hot_lookup.rows, keys, "left_anti")
        return df.join(hot_lookup.rows, keys).unionByName(
            remaining.join(self.rows, keys)
        )

    def _key_hash(self, df: DataFrame, keys: Sequence[str]) -> Column:
        # Cast to a common type: equal numbers of different types join but hash differently.
        names = list(map(quoted, keys))
        schema = df.select(names).union(self.pinned.select(names)).schema
        return xxhash64(
            *(col(name).cast(field.dataType) for name, field in zip(names, schema))
        )


def lookup(df: DataFrame) -> DataFrame:
    """Prepare ``df`` as the smaller side of a join: ``numbers.join(lookup(filings), "adsh")``."""
    return Lookup.of(df).rows


def hashed_lookup(df: DataFrame) -> DataFrame:
    """Like :func:`lookup`, but prefer a shuffle hash join to sorting a much larger other side."""
    side = Lookup.of(df)
    fits = side.size_bytes <= _HASHED_PARTITION_BYTES * get_shuffle_partitions(
        df.sparkSession
    )
    return (
        side.pinned.hint("shuffle_hash")
        if fits and not side.is_broadcast
        else side.rows
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join keys have a match in ``other``."""
    return df.join(_distinct_keys(other, keys), list(keys), "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` with no match in ``other``, including those with null keys."""
    return df.join(_distinct_keys(other, keys), list(keys), "left_anti")


def flag_unmatched(
    df: DataFrame, **references: tuple[DataFrame, Sequence[str]]
) -> DataFrame:
    """Add boolean columns marking the rows that :func:`anti_join` would return.

    ``references`` maps each flag column name to a table and its join keys. Only distinct keys are
    compared, and the unmatched ones are joined back. As long as those can be broadcast, no row of
    ``df`` is shuffled, however large the other tables are. ``df`` is scanned several times.
    """
    flagged = df
    for flag, (other, keys) in references.items():
        names = list(map(quoted, keys))
        all_keys = df.selectExpr(*names, "true AS _alone").union(
            other.selectExpr(*names, "false")
        )
        has_null_key = any_of(map(isnull, names))
        by_key = (
            all_keys.where(~has_null_key)
            .groupBy(names)
            .agg(bool_and("_alone").alias(flag))
        )
        joined = Lookup.of(by_key.where(flag)).sparse_left_join(flagged, keys)
        flagged = joined.withColumn(flag, coalesce(flag, has_null_key))
    return flagged


def bloom_semi_join(df: DataFrame, other: DataFrame, key_hash: Column) -> DataFrame:
    """Semi-join ``df`` to ``other`` on the 64-bit ``key_hash``, allowing false positives.

    Only a Bloom filter of bounded size is broadcast. With ten million keys in ``other``, the false
    positive rate is about 1 in 70.
    """
    bloom, may_match = _build_bloom_filter(other, key_hash)
    return df.join(broadcast(bloom), may_match, "left_semi")


def _build_bloom_filter(df: DataFrame, key_hash: Column) -> tuple[DataFrame, Column]:
    """Return the Bloom filter words for ``df`` and the join condition that tests membership."""
    word_index = shiftrightunsigned(key_hash, 64 - _FILTER_ADDRESS_BITS)
    offsets = (
        shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(_FILTER_KEY_BITS)
    )
    bits = (
        call_function("shiftleft", expr("1L"), offset.cast("int")) for offset in offsets
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    word = col("_word")
    words = df.groupBy(word_index.alias("_address")).agg(bit_or(mask).alias("_word"))
    may_match = (word_index == col("_address")) & (word.bitwiseOR(mask) == word)
    return words, may_match


def _distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return lookup(df.select(*map(quoted, keys)).distinct())


def left_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], suffix: str
) -> DataFrame:
    """Left-join ``other``, appending ``suffix`` to its non-key columns that ``df`` also has."""
    right_only = exclude_names(other.columns, df.columns)
    conflicting = exclude_names(other.columns, [*keys, *right_only])
    renamed = other.withColumnsRenamed({name: name + suffix for name in conflicting})
    return df.join(renamed, list(keys), "left")
