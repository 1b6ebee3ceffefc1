"""Connected components by randomised contraction.

In each pass, every node merges into its minimum neighbour under a random ordering that is reseeded
every few passes. This removes a constant fraction of the nodes regardless of graph topology, so
long chains need only O(log n) passes (Boegeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). Graphs of any size are contracted until no edges remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from quarterbook.operators.joins import Lookup
from quarterbook.session import checkpoint_and_count

# A star graph contracts within two passes under a fixed ordering, but slowly if it keeps changing.
_PASSES_PER_ORDER = 3


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node`` and its component's ``root`` for each node connected to another node.

    ``edge_list`` has columns ``a`` and ``b``. Two nodes share a root if and only if they are
    connected. Which member of a component becomes the root is unspecified.
    """
    edges, edge_count = checkpoint_and_count(_simple_edges(edge_list))
    parent_maps = []
    while edge_count:
        parent_maps.append(
            Lookup.of(_choose_parents(edges, len(parent_maps) // _PASSES_PER_ORDER))
        )
        edges, edge_count = checkpoint_and_count(_contract(edges, parent_maps[-1].rows))
    if not parent_maps:
        return edges.toDF("node", "root")
    roots = parent_maps.pop()
    for parents in reversed(parent_maps):
        joined = parents.pinned.join(
            roots.rows.toDF("parent", "root"), "parent", "left"
        )
        roots = Lookup.of(
            joined.select("node", coalesce("root", "parent").alias("root"))
        )
    return roots.pinned.toDF("node", "root")


def _simple_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    sort_keys = (
        struct(xxhash64(lit(seed), name), col(name).alias("id")) for name in "ab"
    )
    endpoints = explode(array("a", "b")).alias("node")
    candidates = edges.select(endpoints, least(*sort_keys).alias("best"))
    return candidates.groupBy("node").agg(F.min("best").getField("id").alias("parent"))


def _contract(edges: DataFrame, parents: DataFrame) -> DataFrame:
    relabelled = edges.join(parents.toDF("a", "new_a"), "a").join(
        parents.toDF("b", "new_b"), "b"
    )
    return _simple_edges(relabelled.selectExpr("new_a AS a", "new_b AS b"))
