"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

from __future__ import annotations

NEAREST_EMBEDDINGS = """
WITH usable AS (
    SELECT DISTINCT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE vec_id IS NOT NULL
      AND list_bool_and([coalesce(isfinite(value), false) FOR value IN embedding])
      AND list_bool_or([value <> 0 FOR value IN embedding])),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON len(q.vector) = len(c.vector) AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""
