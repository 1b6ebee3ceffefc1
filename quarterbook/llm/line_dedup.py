"""Corpus-wide removal of exact and near-duplicate lines.

Two lines are *linked* if they have high edit similarity after normalization by
:mod:`quarterbook.llm.lines`. Only the first occurrence in each connected component is kept.

Exact duplicates are collapsed first. :mod:`quarterbook.llm.line_candidates` then generates
candidate pairs from the distinct lines, and they are verified in two passes:

1. All candidates for infrequent anchors, likely candidates for hot anchors, and pairs whose word
   fingerprints match on pigeonhole blocks. This resolves true near-duplicate groups of any size.
2. All candidates for hot anchors whose lines are still in different components, regardless of
   fingerprint distance. These are compared within their buckets, and only the links are kept.

Large shuffles run in waves, and each wave's shuffle files are deleted before the next starts.
Staged tables are deleted as soon as they are no longer needed.

The search is hash-based, so it can miss links, mainly when edits leave no long substring intact.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from quarterbook.expressions import bind, named, evaluate_once
from quarterbook.llm.hamming import spanning_links
from quarterbook.llm.line_candidates import (
    ANCHOR_BYTES,
    SMALL_BUCKET_LINES,
    with_blocking_features,
    distinct_pairs,
    find_initial_pairs,
    pairs_between_groups,
)
from quarterbook.llm.line_links import PAIR_BYTES, similar_pairs
from quarterbook.llm.lines import line_signature, normalize_line
from quarterbook.llm.rows import ROW_KEY, row_key, join_row_results
from quarterbook.llm.waves import WavePartitioner
from quarterbook.operators.components import connected_components
from quarterbook.operators.joins import Lookup
from quarterbook.session import checkpoint, shuffle_cleanup
from quarterbook.sources.files import staged_in_turn


def drop_repeated_lines(
    docs: DataFrame,
    *,
    max_distance: int = 5,
    min_similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate lines from each text and list their 0-based numbers in ``removed_lines``.

    Texts are split on line feeds. Lines are linked if their edit similarity is at least
    ``min_similarity``; those with fingerprints within ``max_distance`` bits are among the first to
    be compared. The first occurrence is the earliest line in the document with the smallest id,
    with null ids sorted last.

    Every row is returned. Lines without words are always kept, null texts stay null, and a text
    with all its lines removed becomes empty. Long lines are not truncated. Rows with the same id
    and text are treated as one document and get the same result; rows that share only the id are
    ordered by a hash of their text. Empty input produces empty output.
    """
    key = row_key(id_col, text_col)
    with shuffle_cleanup(docs.sparkSession):
        with staged_in_turn([_explode_lines(docs, key, text_col)]) as occurrences:
            exact_duplicates = Lookup.of(_repeated_lines(occurrences))
            marked = exact_duplicates.sparse_left_join(
                occurrences.drop("place"), ["digest"]
            )
            distinct_lines = marked.where("chosen IS NULL OR chosen = serial")
            roots = _cluster_lines(
                distinct_lines,
                max_distance,
                min_similarity,
                WavePartitioner.of(occurrences),
            )
            members = exact_duplicates.pinned.join(
                roots.hint("merge"), "digest", "full"
            )
            groups = Lookup.of(
                members.selectExpr("digest", "coalesce(root, digest) AS group")
            )
            positions = occurrences.select("digest", "place")
            duplicates = checkpoint(
                groups.inner_join(positions, ["digest"]).select("group", "place")
            )
    removals = _removed_line_numbers(
        duplicates, duplicates.groupBy("group").agg(F.min("place").alias("place"))
    )

    def build_output_columns(removed_numbers: Column) -> dict[str, Column]:
        text = named(text_col)
        return {
            text_col: when(removed_numbers.isNull(), text).otherwise(
                _remove_lines(text, removed_numbers)
            ),
            "removed_lines": coalesce(removed_numbers, array()),
        }

    return join_row_results(docs, key, removals, build_output_columns)


def _explode_lines(docs: DataFrame, key: Column, text_col: str) -> DataFrame:
    """Return ``place``, signature, normalized text and a unique ``serial`` per line with words."""
    lines = (
        docs.select(key, named(text_col).alias("text"))
        .select(ROW_KEY, posexplode(split("text", "\n")).alias("number", "text"))
        .select(struct(ROW_KEY, "number").alias("place"), "text")
    )
    text = col("text")
    line_struct = struct(
        line_signature(text).alias("signature"), normalize_line(text).alias("text")
    )
    lines_with_words = lines.select(
        "place", evaluate_once(line_struct).alias("line")
    ).where("line.signature IS NOT NULL")
    return lines_with_words.selectExpr(
        "place",
        "line.signature.*",
        "line.text",
        "octet_length(line.text) AS size",
        "monotonically_increasing_id() AS serial",
    )


def _repeated_lines(occurrences: DataFrame) -> DataFrame:
    """Return each duplicated ``digest``, with the serial of its representative as ``chosen``."""
    digest_counts = occurrences.groupBy("digest").agg(
        F.min("serial").alias("chosen"), count("*").alias("copies")
    )
    return digest_counts.where("copies > 1").drop("copies")


def _find_simhash_pairs(distinct_lines: DataFrame, max_distance: int) -> DataFrame:
    """Pair each line with its fingerprint's pivot, plus enough pivots to connect nearby ones."""
    pivots = checkpoint(
        distinct_lines.groupBy("fingerprint").agg(F.min("digest").alias("pivot"))
    ).hint("merge")
    links = spanning_links(pivots, max_distance, segments=max_distance + 1)
    linked_pivots = links.join(pivots.toDF("a", "digest"), "a").selectExpr(
        "b AS fingerprint", "digest"
    )
    pairs = (
        distinct_lines.select("fingerprint", "digest")
        .union(linked_pivots)
        .join(pivots, "fingerprint")
    )
    return pairs.where("digest != pivot").selectExpr(
        "least(digest, pivot) AS a",
        "greatest(digest, pivot) AS b",
        "shiftrightunsigned(xxhash64(digest, pivot), 1) AS tile",
    )


def _cluster_lines(
    distinct_lines: DataFrame,
    max_distance: int,
    min_similarity: float,
    waves: WavePartitioner,
) -> DataFrame:
    """Return the ``digest`` of each linked line and the ``root`` of its connected component."""
    with staged_in_turn(
        [
            with_blocking_features(
                distinct_lines.select("digest", "text"), min_similarity
            )
        ]
    ) as features:
        shuffle_bytes = ANCHOR_BYTES * (
            features.agg(F.sum(size("anchors"))).first()[0] or 0
        )
        parts = waves.split_array(features, "anchors", shuffle_bytes)
        anchor_pairs = [
            find_initial_pairs(part, min_similarity, tiled=True) for part in parts
        ]
        with _stage_distinct_pairs(
            [*anchor_pairs, _find_simhash_pairs(distinct_lines, max_distance)], waves
        ) as initial_pairs:
            links = similar_pairs(initial_pairs, distinct_lines, min_similarity, waves)
        roots = connected_components(links)
        hot_lines = features.where("size(crowded) > 0")
        with_roots = Lookup.of(roots.toDF("digest", "root")).sparse_left_join(
            hot_lines, ["digest"]
        )
        with_groups = with_roots.withColumn("group", coalesce("root", "digest"))
        links = pairs_between_groups(
            with_groups, min_similarity, few=SMALL_BUCKET_LINES, waves=waves
        )
    return connected_components(links.union(roots)).toDF("digest", "root")


@contextmanager
def _stage_distinct_pairs(
    searches: list[DataFrame], waves: WavePartitioner
) -> Iterator[DataFrame]:
    """Stage the deduplicated union of the candidate pairs in ``searches``."""
    with ExitStack() as stack:
        with staged_in_turn(searches) as candidates:
            parts = waves.split(candidates, "a", candidates.count() * PAIR_BYTES)
            pairs = stack.enter_context(
                staged_in_turn(list(map(distinct_pairs, parts)))
            )
        yield pairs


def _removed_line_numbers(
    duplicates: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Return each affected document's duplicate line numbers, excluding first occurrences."""
    marked = duplicates.selectExpr("place.*", "NULL AS kept").union(
        first_occurrences.selectExpr("place.*", "place.number AS kept")
    )
    removed_numbers = sort_array(
        array_except(collect_set("number"), collect_set("kept"))
    )
    return (
        marked.groupBy(ROW_KEY)
        .agg(removed_numbers.alias("gone"))
        .where("size(gone) > 0")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_numbers = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_numbers, lambda number: lines[number]), "\n"
        )

    return bind(split(text, "\n"), join_remaining)
