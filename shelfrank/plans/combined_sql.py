"""DuckDB reference SQL for the queries in ``combined`` that have exact results."""

from shelfrank.plans.common_sql import (
    BATCH_RANKING,
    DENSE_RANKING,
    rank_cte,
    build_statement,
)

FUSED_HITS = build_statement(
    BATCH_RANKING,
    DENSE_RANKING,
    """
fusion AS (
    SELECT query_id, product_id, sum(1 / (61 + rank)) AS fused
    FROM (SELECT * FROM lexical UNION ALL BY NAME SELECT * FROM dense) WHERE rank < 50 GROUP BY ALL)""",
    rank_cte("hybrid", "fusion", "fused"),
    "SELECT query_id, rank, product_id, fused FROM hybrid WHERE rank < 10",
)

RERANKED_HITS = build_statement(
    BATCH_RANKING,
    DENSE_RANKING,
    "candidates AS (SELECT * EXCLUDE (rank) FROM lexical JOIN cosines USING (query_id, product_id) WHERE rank < 100)",
    rank_cte("reranked", "candidates", "cosine"),
    "SELECT query_id, rank, product_id, score, cosine FROM reranked WHERE rank < 10",
)

RANKER_AGREEMENT = build_statement(
    BATCH_RANKING,
    DENSE_RANKING,
    """
found AS (
    SELECT query_id, score, cosine
    FROM (SELECT * FROM lexical WHERE rank < 10) FULL JOIN (SELECT * FROM dense WHERE rank BETWEEN 1 AND 10)
        USING (query_id, product_id))""",
    """
SELECT query_id, CAST(count(score) AS INT) AS n_lexical, CAST(count(cosine) AS INT) AS n_dense,
    CAST(count(score + cosine) AS INT) AS n_common
FROM queries LEFT JOIN found USING (query_id) WHERE query_text IS NOT NULL GROUP BY query_id""",
)
