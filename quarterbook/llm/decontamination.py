"""Detect benchmark contamination in training documents using spaced seeds in pure Spark SQL.

Tokens are lowercased runs of letters and digits, or single characters in scripts written without
spaces. A document *overlaps* a benchmark item if it contains a window of the item's tokens in the
same order and spacing, allowing a limited number of substitutions.

A *mask* such as ``1101111`` hashes the tokens at its 1 positions and ignores the rest (Ma, Tromp
and Li, "PatternHunter", Bioinformatics 2002). The masks are chosen so that, for any placement of
the substitutions, at least one mask fits in the window and avoids them all. Joining both sides on
these hashes therefore finds every overlap, and the window around each hit is then verified. Items
too short to allow substitutions are hashed in full with an all-ones mask.

Each document produces one hash per token and mask. A size-capped Bloom filter of the benchmark
hashes prefilters these so that only likely hits reach the join. If the overlaps are too large to
broadcast, a second Bloom filter keeps clean documents out of the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quarterbook.expressions import named, translate
from quarterbook.llm.rows import ROW_KEY, row_key, unique_column_name, join_row_results
from quarterbook.operators.joins import Lookup, bloom_semi_join

# Hash long documents in chunks of this many tokens so that no row carries an entire document.
_CHUNK_TOKENS = 512

_UNSPACED_SCRIPTS = (
    "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tai_Le New_Tai_Lue Tai_Tham Tai_Viet"
    " Balinese Javanese"
).split()
# These scripts are all above U+0DFF, so a range check skips the slow script lookup for most letters.
_UNSPACED = (
    r"[[^\x00-\u0DFF]&&["
    + "".join(rf"\p{{Is{name}}}" for name in _UNSPACED_SCRIPTS)
    + "]]"
)
_TOKEN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]+|[\p{{L}}\p{{M}}\p{{N}}]\p{{M}}*"


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Matching thresholds and seed masks for overlap detection.

    Items shorter than ``window`` tokens must match in full, with fewer substitutions allowed. Items
    shorter than ``min_tokens`` must match exactly.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")
    min_tokens: int = 8

    def __post_init__(self) -> None:
        if not self._finds_all(self.window, self.substitutions):
            raise ValueError(
                f"The masks miss windows with {self.substitutions} substitutions"
            )
        if not min(map(len, self.masks)) <= self.min_tokens <= self.window:
            raise ValueError(
                "min_tokens must lie between the shortest mask and the window"
            )

    def tolerance(self, length: int) -> int:
        """Return the number of substitutions allowed in a window of ``length`` tokens."""
        if length < self.min_tokens:
            return 0
        scaled_limit = self.substitutions * length // self.window
        return max(
            count for count in range(scaled_limit + 1) if self._finds_all(length, count)
        )

    def placements(self, length: int) -> list[tuple[str, int]]:
        """Return every ``(mask, offset)`` pair that fits within ``length`` tokens."""
        return [
            (mask, offset)
            for mask in self.masks
            for offset in range(length - len(mask) + 1)
        ]

    def _finds_all(self, length: int, substitutions: int) -> bool:
        seeds = [
            {offset + pos for pos in _mask_positions(mask)}
            for mask, offset in self.placements(length)
        ]
        mismatch_sets = combinations(range(length), substitutions)
        return all(
            any(seed.isdisjoint(mismatches) for seed in seeds)
            for mismatches in mismatch_sets
        )


DEFAULT_SEEDS = SpacedSeeds()


def with_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = DEFAULT_SEEDS,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    output_col: str = "overlaps",
) -> DataFrame:
    """Add an array of each document's overlaps with ``benchmark`` (columns ``item_id``, ``text``).

    Overlapping or adjacent verified windows are merged. Each overlap has zero-based token offsets
    ``start`` (inclusive) and ``end`` (exclusive), the smallest matching ``item_id``, and the
    minimum ``substitutions`` across its windows.

    All rows are returned, with an empty array for clean documents. Texts without tokens never match
    on either side, and long texts are not truncated. Null ids, duplicate rows and empty inputs are
    supported; an empty benchmark leaves all documents clean.
    """
    key = row_key(id_col, text_col)
    seed_lookup = Lookup.of(_build_benchmark_seeds(benchmark, seeds))
    tokens = docs.select(key, _token_hashes(named(text_col)).alias("tokens"))
    hits = _find_candidate_hits(tokens, seed_lookup.pinned, seeds).join(
        seed_lookup.rows, "seed"
    )
    overlaps = _merge_windows(_verify_hits(hits, seeds))
    return join_row_results(
        docs,
        key,
        overlaps,
        lambda spans: {output_col: coalesce(spans, array())},
        are_rare=True,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = DEFAULT_SEEDS,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows where :func:`with_overlaps` finds an overlap, leaving the rest unchanged."""
    temp_col = unique_column_name(docs, "overlaps")
    annotated = with_overlaps(
        docs, benchmark, seeds, id_col=id_col, text_col=text_col, output_col=temp_col
    )
    return annotated.where(F.size(temp_col) == 0).drop(temp_col)


def _token_hashes(text: Column) -> Column:
    lowercased = lower(coalesce(text, lit("")))
    tokens = regexp_extract_all(lowercased, lit(_TOKEN), 0)
    return transform(tokens, lambda token: xxhash64(token))


def _seed_hash(tokens: str, start: Column, mask: str) -> Column:
    return xxhash64(
        lit(int(mask, 2)), *(get(tokens, start + pos) for pos in _mask_positions(mask))
    )


def _build_benchmark_seeds(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return one row per ``seed`` and ``offset`` in each distinct benchmark ``window``."""
    items = benchmark.select("item_id", _token_hashes(col("text")).alias("tokens"))
    starts = sequence(lit(1), greatest(F.size("tokens") - seeds.window + 1, lit(1)))
    slices = transform(starts, lambda start: F.slice("tokens", start, seeds.window))
    windows = (
        items.where(F.size("tokens") > 0)
        .select("item_id", explode(slices).alias("window"))
        .groupBy("window")
        .agg(F.min("item_id").alias("item_id"))
    )
    size = F.size("window")
    exact_placements = [
        ("1" * length, 0, size == length) for length in range(1, seeds.min_tokens)
    ]
    spaced_placements = [
        (mask, offset, size >= max(offset + len(mask), seeds.min_tokens))
        for mask, offset in seeds.placements(seeds.window)
    ]
    seed_structs = [
        struct(
            _seed_hash("window", lit(offset), mask).alias("seed"),
            lit(offset).alias("offset"),
            fits.alias("fits"),
        )
        for mask, offset, fits in exact_placements + spaced_placements
    ]
    return windows.select("*", inline(array(*seed_structs))).where("fits").drop("fits")


def _find_candidate_hits(
    tokens: DataFrame, seed_index: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return document seeds that pass the Bloom filter, with one window of ``context`` per side."""
    margin = seeds.window
    padding = array_repeat(lit(None).cast("long"), margin)
    padded = tokens.select(ROW_KEY, concat(padding, "tokens").alias("tokens"))
    starts = sequence(lit(0), F.size("tokens") - margin, lit(_CHUNK_TOKENS))
    chunks = transform(
        starts, lambda pos: F.slice("tokens", pos + 1, _CHUNK_TOKENS + 2 * margin)
    )
    offsets = sequence(
        lit(0), least(F.size("stretch") - margin, lit(_CHUNK_TOKENS - 1))
    )
    short_sizes = seed_index.select(F.size("window").alias("size")).where(
        col("size") < seeds.min_tokens
    )
    masks = {
        *seeds.masks,
        *("1" * size for (size,) in short_sizes.distinct().collect()),
    }
    hashes = [
        _seed_hash("stretch", col("place") + margin, mask) for mask in sorted(masks)
    ]
    doc_seeds = (
        padded.withColumn("length", F.size("tokens") - margin)
        .select(ROW_KEY, "length", posexplode(chunks).alias("number", "stretch"))
        .withColumn("place", explode(offsets))
        .withColumn("seed", explode(array(*hashes)))
    )
    return bloom_semi_join(doc_seeds, seed_index, col("seed")).select(
        ROW_KEY,
        "length",
        "seed",
        (col("number") * _CHUNK_TOKENS + col("place")).alias("position"),
        F.slice("stretch", col("place") + 1, 2 * margin).alias("context"),
    )


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Keep hits whose full window matches within the substitution tolerance."""
    aligned = F.slice("context", seeds.window + 1 - col("offset"), F.size("window"))
    # A higher-order function keeps this rarely run step out of the whole-stage codegen loop over
    # all seeds, which would otherwise grow too large for the JVM to compile.
    token_matches = zip_with(
        aligned, "window", lambda actual, expected: actual.eqNullSafe(expected)
    )
    substitutions = F.size(array_remove(token_matches, True))
    lengths = range(1, seeds.window + 1)
    tolerance = translate(
        F.size("window"), {length: seeds.tolerance(length) for length in lengths}
    )
    start = col("position") - col("offset")
    return hits.where(substitutions <= tolerance).select(
        ROW_KEY,
        greatest(start, lit(0)).alias("start"),
        least(start + F.size("window"), "length").alias("end"),
        "item_id",
        substitutions.alias("substitutions"),
    )


def _merge_windows(windows: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows into a sorted array of overlaps per row key."""
    min_exprs = [F.min(name).alias(name) for name in ("item_id", "substitutions")]
    deduplicated = windows.groupBy(ROW_KEY, "start").agg(
        F.max("end").alias("end"), *min_exprs
    )
    window_spec = Window.partitionBy(ROW_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = when(coalesce(prev_max_end, lit(-1)) < col("start"), col("start"))
    marked = deduplicated.withColumn("opening", span_start)
    spans = marked.withColumn("start", F.max("opening").over(window_spec)).groupBy(
        ROW_KEY, "start"
    )
    overlaps = spans.agg(F.max("end").alias("end"), *min_exprs)
    overlap_list = collect_list(struct("start", "end", "item_id", "substitutions"))
    return overlaps.groupBy(ROW_KEY).agg(sort_array(overlap_list))
