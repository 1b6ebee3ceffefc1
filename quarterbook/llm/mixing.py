"""Mix sources according to target weights, in blocks of a fixed number of tokens.

1. Each source's documents are concatenated in pseudorandom order, and the resulting stream is
   packed into blocks. A token is a run of characters other than ASCII whitespace.
2. Each output shard samples its slot count per source from a multinomial. Probabilities are
   proportional to the remaining blocks, so every source hits its target exactly.
3. A source's n-th slot is assigned the n-th block of a pseudorandom permutation. Each epoch has its
   own permutation, so no block repeats until all others have been used.
4. Slots are joined to blocks on the block index.

Planning uses only sizes and offsets. Text is shuffled only when blocks or documents are requested.
The layout is a single range-partitioned sort, so it scales to sources of any size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from quarterbook.expressions import bind, named, quoted
from quarterbook.llm.kernels import mix64
from quarterbook.llm.rows import ROW_KEY, one_row_per_key, row_key
from quarterbook.operators.ordering import SortedGroups, running_total
from quarterbook.session import checkpoint, get_shuffle_partitions

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

# The source table is collected and broadcast, so exceeding this limit raises an error.
MAX_SOURCES = 100_000

_FEISTEL_STEPS = 4
# Blocks are first allocated to volumes (groups of this many shards), each sampled independently.
_VOLUME_SHARDS = 1024


@dataclass(frozen=True)
class Mixture:
    """The sampling plan returned by :func:`mix_sources`.

    ``layout`` holds each input row's offset in its source's token stream. ``spans`` has one row per
    span of ``length`` tokens, from document offset ``first``, assigned to a ``shard`` and ``slot``.
    """

    docs: DataFrame
    key: Column
    text_col: str
    layout: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's size, source size, source target and tokens used (``taken``)."""
        join_keys = [ROW_KEY, "start"]
        sampled = (
            self.spans.groupBy(*join_keys)
            .agg(F.sum("length").alias("taken"))
            .hint("merge")
        )
        return self.layout.join(sampled, join_keys, "left").selectExpr(
            f"{ROW_KEY}.id AS doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it, keeping only the sampled text."""
        spans = sort_array(collect_list(struct("first", "length"))).alias("runs")
        is_whole = (F.sum("length") == F.max("size")).alias("is_whole")
        doc_spans = self.spans.groupBy(ROW_KEY, "start", "epoch").agg(spans, is_whole)
        partial_text = array_join(self._excerpts(), "\n")
        text = when(col("is_whole"), col("row")[self.text_col]).otherwise(partial_text)
        row = col("row").withField(quoted(self.text_col), text)
        return self._with_rows(doc_spans).select(row.alias("row")).select("row.*")

    def blocks(self) -> DataFrame:
        """Return ``source``, ``n_tokens``, ``doc_ids`` and ``text`` per ``shard`` and ``slot``."""
        group_keys = ["shard", "slot", "source"]
        spans = collect_list(struct(*group_keys, "first", "length")).alias("runs")
        doc_spans = self._with_rows(self.spans.groupBy(ROW_KEY, "start").agg(spans))
        doc_spans = doc_spans.select(
            ROW_KEY, "start", "runs", self._excerpts().alias("text")
        )
        excerpts = doc_spans.select(
            ROW_KEY, "start", inline(arrays_zip("runs", "text"))
        )
        sorted_excerpts = sort_array(
            collect_list(struct("start", f"{ROW_KEY}.id", "text"))
        )
        return excerpts.groupBy(*(f"runs.{name}" for name in group_keys)).agg(
            F.sum("runs.length").alias("n_tokens"),
            sorted_excerpts["id"].alias("doc_ids"),
            array_join(sorted_excerpts["text"], "\n").alias("text"),
        )

    def _with_rows(self, doc_spans: DataFrame) -> DataFrame:
        return one_row_per_key(self.docs, self.key).join(
            doc_spans.hint("merge"), ROW_KEY
        )

    def _excerpts(self) -> Column:
        """Extract the text of each span in a row's ``runs``, preserving internal whitespace."""

        def slice_span(tokens: Column, span: Column) -> Column:
            joined = array_join(F.slice(tokens, span["first"] + 1, span["length"]), "")
            return regexp_replace(joined, r"\A\s+", "")

        tokens = regexp_extract_all(col("row")[self.text_col], lit(r"\G\s*+\S++"), 0)
        return bind(
            tokens,
            lambda bound: transform("runs", lambda span: slice_span(bound, span)),
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    total_share: float = 1.0,
    max_epochs: int = 1,
    block_tokens: int = 1024,
    blocks_per_shard: int = 8192,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mixture:
    """Plan a mix of ``total_share`` times the corpus's tokens, allocated by :func:`source_targets`.

    ``weights`` is a mapping from source to weight (missing sources default to 0), or a callable
    that builds one from the list of sources, sorted by code point with null last. Each source meets
    its target to the nearest token. Only its final block and the last block of each epoch may be
    partial. The plan is determined by the rows and the seed, regardless of partitioning.

    Null is treated as a regular source. Null or empty texts have size 0 and are never sampled; long
    texts span multiple blocks. Null ids are allowed. Rows with the same id, text and source are
    packed separately, but all take their other columns from one of the duplicates. Empty input
    produces an empty mix.
    """
    if (
        min(block_tokens, blocks_per_shard, max_epochs) < 1
        or min(total_share, seed) < 0
    ):
        raise ValueError(
            "Sizes and epochs must be positive, the share and the seed 0 or more"
        )
    spark = docs.sparkSession
    key = row_key(id_col, text_col, source_col)
    size = coalesce(regexp_count(named(text_col), lit(r"\S+")), lit(0)).cast("long")
    doc_sizes = docs.select(key, named(source_col).cast("string"), size)
    doc_sizes = checkpoint(doc_sizes.toDF(ROW_KEY, "source", "size"))
    totals = doc_sizes.groupBy("source").sum("size").orderBy(asc_nulls_last("source"))
    totals = dict(totals.take(MAX_SOURCES + 1))
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"A mix takes at most {MAX_SOURCES} sources")
    names = list(totals)
    sizes = np.array(list(totals.values()), np.int64)
    weight_by_source = weights(names) if callable(weights) else weights
    source_weights = [weight_by_source.get(name, 0) for name in names]
    targets = source_targets(sizes.tolist(), source_weights, total_share, max_epochs)
    sources = pa.table(
        {
            "name": pa.array(names, pa.string()),
            "stream": np.arange(len(names)),
            "source_size": sizes,
            "source_start": np.cumsum(sizes) - sizes,
            "target": np.array(targets, np.float64),
        }
    )
    layout = checkpoint(
        _with_stream_offsets(doc_sizes, spark.createDataFrame(sources), seed)
    )
    quotas = np.array([round(target) for target in targets], np.int64)
    slots = _assign_slots(spark, sizes, quotas, block_tokens, blocks_per_shard, seed)
    return Mixture(
        docs, key, text_col, layout, _build_spans(layout, slots, block_tokens)
    )


def source_targets(
    sizes: Sequence[int], weights: Sequence[float], total_share: float, max_epochs: int
) -> list[Fraction]:
    """Allocate tokens by weight, capping sources at ``max_epochs`` and redistributing the rest."""
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights must not be negative")
    nonzero = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    tokens_left = Fraction(total_share) * sum(sizes)
    weight_left = sum(nonzero.values())
    targets = [Fraction(0)] * len(sizes)
    for index in sorted(nonzero, key=lambda index: sizes[index] / nonzero[index]):
        allocation = tokens_left * nonzero[index] / weight_left
        targets[index] = min(allocation, Fraction(max_epochs * sizes[index]))
        tokens_left = tokens_left - targets[index]
        weight_left = weight_left - nonzero[index]
    return targets


def draw_counts(
    block_counts: np.ndarray, blocks_per_shard: int, seed: int | Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield each shard's block counts by source, resampling slots when a source is exhausted."""
    rng = np.random.default_rng(seed)
    remaining = block_counts.copy()
    while needed := min(blocks_per_shard, remaining.sum()):
        previous = remaining.copy()
        while needed:
            active = np.flatnonzero(remaining)
            counts = np.minimum(
                rng.multinomial(needed, remaining[active] / remaining.sum()),
                remaining[active],
            )
            remaining[active] -= counts
            needed -= counts.sum()
        yield previous - remaining


def draw_shards(
    block_counts: np.ndarray, blocks_per_shard: int, seed: int, shards: Collection[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each of ``shards`` with its per-source counts and the totals of all earlier shards.

    Sampling is seeded, so each task recomputes the draws it depends on instead of receiving them:
    one per earlier volume and one per earlier shard in the same volume.
    """
    volume_ids = {shard // _VOLUME_SHARDS for shard in shards}
    base = np.zeros_like(block_counts)
    volumes = draw_counts(
        block_counts, blocks_per_shard * _VOLUME_SHARDS, [seed, 0, 0, 1]
    )
    for volume, volume_counts in zip(range(max(volume_ids, default=-1) + 1), volumes):
        if volume in volume_ids:
            offsets = base
            draws = draw_counts(volume_counts, blocks_per_shard, [seed, 0, volume])
            for shard, counts in enumerate(draws, volume * _VOLUME_SHARDS):
                if shard in shards:
                    yield shard, counts, offsets
                offsets = offsets + counts
        base = base + volume_counts


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``.

    Uses a Feistel network over a power-of-four domain, reapplied to out-of-range results (cycle
    walking), so the permutation is never materialized.
    """
    result = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    half_widths = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    while len(pending):
        half_width = half_widths[pending]
        key = keys[pending]
        mask = (np.uint64(1) << half_width) - np.uint64(1)
        high = result[pending] >> half_width
        low = result[pending] & mask
        for _ in range(_FEISTEL_STEPS):
            key = mix64(key)
            high, low = low, high ^ (mix64(low ^ key) & mask)
        result[pending] = high << half_width | low
        pending = pending[result[pending] >= sizes[pending]]
    return result.astype(np.int64)


def _with_stream_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add source metadata and each row's ``start`` offset in its source's token stream."""
    joined = doc_sizes.join(broadcast(sources), col("source").eqNullSafe(col("name")))
    joined = joined.withColumn("draw", xxhash64(lit(seed), ROW_KEY))
    sorted_docs = SortedGroups.of(joined, [], ["stream", "draw", ROW_KEY])
    cumulative = sorted_docs.with_columns(end=running_total("size")).rows()
    start = col("end") - col("size") - col("source_start")
    return cumulative.withColumn("start", start).drop(
        "name", "draw", "end", "source_start"
    )


def _assign_slots(
    spark: SparkSession,
    sizes: np.ndarray,
    quotas: np.ndarray,
    block_tokens: int,
    blocks_per_shard: int,
    seed: int,
) -> DataFrame:
    """Assign each slot a ``stream``, a ``block`` and the number of ``tokens`` to read from it."""
    blocks_per_epoch = -(-sizes // block_tokens)
    full_epochs, remainder = np.divmod(quotas, np.maximum(sizes, 1))
    block_counts = full_epochs * blocks_per_epoch - (-remainder // block_tokens)

    def plan_shard(
        shard: int, counts: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        stream = np.repeat(np.arange(len(counts)), counts)
        positions = np.arange(counts.sum())
        rank = positions + (offsets + counts - np.cumsum(counts))[stream]
        epoch, index = np.divmod(rank, blocks_per_epoch[stream])
        epoch_tokens = np.minimum(sizes[stream], quotas[stream] - epoch * sizes[stream])
        # Permute only full blocks; a stream's trailing partial block stays last.
        full_blocks = (sizes // block_tokens)[stream]
        block = index.copy()
        is_full = index < full_blocks
        keys = mix64((stream << 32 | epoch).astype(np.uint64)) + np.uint64(seed)
        block[is_full] = permute(index[is_full], full_blocks[is_full], keys[is_full])
        return pa.record_batch(
            {
                "shard": np.full(len(positions), shard),
                "slot": np.random.default_rng([seed, shard + 1]).permutation(positions),
                "stream": stream,
                "epoch": epoch,
                "block": block,
                "tokens": np.minimum(block_tokens, epoch_tokens - index * block_tokens),
            }
        )

    def plan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_ids = {shard for batch in batches for shard in batch["id"].to_pylist()}
        return starmap(
            plan_shard, draw_shards(block_counts, blocks_per_shard, seed, shard_ids)
        )

    n_shards = math.ceil(block_counts.sum() / blocks_per_shard)
    ids = spark.range(
        n_shards, numPartitions=max(min(n_shards, get_shuffle_partitions(spark)), 1)
    )
    schema = "shard long, slot long, stream long, epoch long, block long, tokens long"
    return ids.mapInArrow(plan_partition, schema)


def _build_spans(layout: DataFrame, slots: DataFrame, block_tokens: int) -> DataFrame:
    block_range = (
        f"sequence(start div {block_tokens}, (start + size - 1) div {block_tokens})"
    )
    doc_blocks = layout.where("size > 0").withColumn(
        "block", explode(expr(block_range))
    )
    block_start = col("block") * block_tokens - col("start")
    first = greatest(block_start, lit(0))
    end = least(block_start + col("tokens"), "size")
    joined = doc_blocks.join(slots.hint("merge"), ["stream", "block"])
    span_cols = {"first": first.cast("int"), "length": (end - first).cast("int")}
    return joined.withColumns(span_cols).where("length > 0")
