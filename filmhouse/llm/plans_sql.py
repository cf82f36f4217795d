"""Brute-force DuckDB reference queries for the two embedding searches."""

_FINITE = "embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0"

_TOP_TWENTY = """
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""

EMBEDDING_NEIGHBOURS = f"""
WITH vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE {_FINITE} AND len(list_filter(embedding, lambda x: x != 0)) > 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v) AS score
    FROM vectors q JOIN vectors c ON c.vec_id != q.vec_id WHERE q.vec_id % 20 = 0
){_TOP_TWENTY}"""

EMBEDDING_TOP_SCORES = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v FROM embeddings WHERE {_FINITE}
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id != q.vec_id WHERE q.vec_id % 20 = 0
){_TOP_TWENTY}"""
