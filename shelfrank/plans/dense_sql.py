"""DuckDB SQL equivalents of the exact queries in ``dense``."""

from shelfrank.plans.common_sql import (
    BATCH_QUERIES,
    DENSE_RANKING,
    DISCOUNTED_GAINS,
    EXTENDED_NAMES,
    GRADED,
    NAME_VECTORS,
    RECORDS,
    STORED_NAMES,
    rank_cte,
    build_statement,
)


def _cosine_ranking_cte(name: str, vectors: str) -> str:
    similarity_sql = f"""(
        SELECT query_id, product_id, list_cosine_similarity(q.embedding, p.embedding) AS score
        FROM {vectors} q, name_vectors p WHERE p.norm > 0)"""
    return rank_cte(name, similarity_sql)


def _feedback_cte(name: str, hits: str) -> str:
    return f"""{name} AS MATERIALIZED (
        SELECT query_id, list_transform(embedding, lambda x, i:
            x + 0.75 * list_avg(list_transform(found, lambda vector: vector[i]))) AS embedding
        FROM query_vectors JOIN (
            SELECT query_id, list(embedding) AS found FROM {hits} JOIN name_vectors USING (product_id)
            WHERE rank < 10 GROUP BY query_id) USING (query_id))"""


PRODUCT_VECTORS = build_statement(
    STORED_NAMES,
    NAME_VECTORS,
    "SELECT product_id, n_known, embedding FROM name_vectors",
)

UPDATED_VECTORS = build_statement(
    RECORDS,
    EXTENDED_NAMES,
    NAME_VECTORS,
    "SELECT product_id, product_id IN (SELECT product_id FROM added) AS is_new, embedding FROM name_vectors",
)

RENAMED_VECTORS = build_statement(
    RECORDS,
    """
names AS (
    SELECT product_id, if(record_id IS NULL, p.name, l.name) AS name, p.name AS old_name
    FROM products p LEFT JOIN latest l USING (product_id))""",
    NAME_VECTORS,
    """
SELECT product_id, name IS DISTINCT FROM old_name AS is_renamed, embedding
FROM name_vectors JOIN names USING (product_id)""",
)

DENSE_HITS = build_statement(
    STORED_NAMES,
    BATCH_QUERIES,
    DENSE_RANKING,
    """
SELECT query_id, dense.rank - 1 AS rank, product_id, name, cosine AS score
FROM dense JOIN names USING (product_id) WHERE dense.rank BETWEEN 1 AND 10""",
)

FEEDBACK_HITS = build_statement(
    STORED_NAMES,
    BATCH_QUERIES,
    DENSE_RANKING,
    _cosine_ranking_cte("first_hits", "(SELECT * FROM query_vectors WHERE norm > 0)"),
    _feedback_cte("refined_once", "first_hits"),
    _cosine_ranking_cte("second_hits", "refined_once"),
    _feedback_cte("refined_twice", "second_hits"),
    _cosine_ranking_cte("final_hits", "refined_twice"),
    "SELECT query_id, rank, product_id, score FROM final_hits WHERE rank < 10",
)

DENSE_RANKING_QUALITY = build_statement(
    STORED_NAMES,
    BATCH_QUERIES,
    DENSE_RANKING,
    GRADED,
    "scores AS (SELECT *, cosine AS score FROM cosines)",
    DISCOUNTED_GAINS,
)

VECTOR_NEIGHBOURS = build_statement(
    """
usable AS MATERIALIZED (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
measured AS MATERIALIZED (SELECT *, len(vector) AS size, sqrt(list_dot_product(vector, vector)) AS norm FROM usable),
pairs AS (
    SELECT a.vec_id AS query_id, b.vec_id AS product_id,
        if(a.norm * b.norm > 0, list_dot_product(a.vector, b.vector) / (a.norm * b.norm), 0) AS score
    FROM measured a JOIN measured b ON a.size = b.size AND a.vec_id <> b.vec_id)""",
    rank_cte("nearest", "pairs"),
    "SELECT query_id AS vec_id, rank, product_id AS neighbour_id, score FROM nearest WHERE rank < 10",
)
