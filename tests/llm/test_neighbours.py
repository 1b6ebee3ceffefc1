"""Tests that the block join returns the same nearest neighbours as a brute-force search."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pytest

from quarterbook.llm import queries, queries_sql
from quarterbook.llm.neighbours import nearest_neighbours, quantise
from tests.llm import corpus
from tests.support import assert_rows_equal, create_df


def brute_force_knn(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scores = np.cumsum(
            vectors.astype(float) * vectors[query_id].astype(float), axis=1
        )[:, -1]
        ranked_ids = sorted(
            set(range(len(vectors))) - {query_id}, key=lambda n: (-scores[n], n)
        )
        neighbours += [
            (query_id, rank, n, float(scores[n]))
            for rank, n in enumerate(ranked_ids[:k], 1)
        ]
    return neighbours


def test_quantisation_errors_are_bounded():
    vectors = np.random.default_rng(0).standard_cauchy((200, 16))
    codes, scales, errors = quantise(vectors)
    assert codes.dtype == np.int8
    assert (
        np.linalg.norm(vectors - codes * scales[:, None], axis=1) <= errors * scales
    ).all()


@pytest.mark.parametrize(
    "kind, values", [("float", 1 << 19), ("float", 400), ("double", 400)]
)
def test_full_recall_with_near_duplicates_ties_and_varying_norms(
    spark, request, kind, values
):
    if kind == "double":
        request.getfixturevalue("tiny_tasks")
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 12)) * rng.lognormal(size=(600, 1))
    vectors[::3] = 5 * vectors[1]
    vectors[1::6] = 7 * vectors[2] + rng.normal(0, 1e-4, (100, 12))
    vectors = vectors.astype({"float": np.float32, "double": np.float64}[kind])
    df = create_df(
        spark, f"vec_id bigint, embedding array<{kind}>", enumerate(vectors.tolist())
    )
    neighbours_df = nearest_neighbours(
        df.where("vec_id % 7 = 0"), df, 20, block_values=values
    )
    assert_rows_equal(neighbours_df, brute_force_knn(vectors, range(0, 600, 7), 20))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (-2, [-2.0, 0.0]),
        (3, [0.0, 1.0]),
        (4, [1.0] * 3),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    df = create_df(spark, "vec_id bigint, embedding array<float>", rows)
    df = corpus.with_conflicting_columns(df)
    assert_rows_equal(
        nearest_neighbours(df, df, 5),
        [
            *[(1, 1, 3, 0.0), (1, 2, -2, -2.0)],
            *[(-2, 1, 3, 0.0), (-2, 2, 1, -2.0)],
            *[(3, 1, -2, 0.0), (3, 2, 1, 0.0)],
        ],
    )
    self_match_df = nearest_neighbours(df.where("vec_id = 4"), df, 5, exclude_own=False)
    assert_rows_equal(self_match_df, [(4, 1, 4, 3.0)])
    assert nearest_neighbours(df.limit(0), df.limit(0), 5).collect() == []


def test_nearest_embeddings_query_matches_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(str(Path(data_dir, "embeddings.parquet"))).create_view(
            "embeddings"
        )
        expected = conn.sql(queries_sql.NEAREST_EMBEDDINGS).fetchall()
    assert_rows_equal(queries.nearest_embeddings(spark, data_dir), expected)
