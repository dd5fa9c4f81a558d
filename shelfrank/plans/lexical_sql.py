"""DuckDB SQL equivalents of the queries in ``lexical``."""

from shelfrank.plans.common_sql import (
    BATCH_QUERIES,
    BATCH_RANKING,
    DISCOUNTED_GAINS,
    EXTENDED_NAMES,
    GRADED,
    INDEX,
    LEXICAL_RANKING,
    QUERY_TERMS,
    RECORDS,
    STORED_NAMES,
    SYMMETRIC_QUERY_TERMS,
    rank_cte,
    build_statement,
    weight,
)

_NAMED_HITS = """
SELECT query_id, rank, product_id, name, score FROM lexical JOIN names USING (product_id) WHERE rank < 10"""

LEXICAL_HITS = build_statement(BATCH_RANKING, _NAMED_HITS)

SYMMETRIC_HITS = build_statement(
    STORED_NAMES,
    BATCH_QUERIES,
    INDEX,
    SYMMETRIC_QUERY_TERMS,
    LEXICAL_RANKING,
    _NAMED_HITS,
)

HITS_AFTER_LOAD = build_statement(
    RECORDS,
    EXTENDED_NAMES,
    BATCH_QUERIES,
    INDEX,
    QUERY_TERMS,
    LEXICAL_RANKING,
    _NAMED_HITS,
)

DOCUMENT_HITS = build_statement(
    "names AS (SELECT doc_id AS product_id, text AS name FROM documents)",
    "queries AS (SELECT item_id AS query_id, text AS query_text FROM benchmark)",
    INDEX,
    QUERY_TERMS,
    LEXICAL_RANKING,
    rank_cte("finely_ranked", "scores", decimals=9),
    "SELECT query_id AS item_id, rank, product_id AS doc_id, score FROM finely_ranked WHERE rank < 10",
)

FILTERED_HITS = build_statement(
    BATCH_RANKING,
    """
qualifying AS (
    SELECT query_id, product_id, score
    FROM scores JOIN search_queries q USING (query_id) JOIN products p USING (product_id)
    WHERE (max_price IS NULL OR price <= max_price)
        AND (q.colour IS NULL OR lower(trim(q.colour, ' ')) = lower(trim(p.colour, ' '))))""",
    rank_cte("filtered", "qualifying"),
    "SELECT query_id, rank, product_id, score FROM filtered WHERE rank < 10",
)

FACET_COUNTS = build_statement(
    BATCH_RANKING,
    """
facets AS (
    SELECT product_id, is_selling_fast, 'brand' AS facet, lower(trim(brand_name, ' ')) AS facet_value FROM products
    UNION ALL SELECT product_id, is_selling_fast, 'colour', lower(trim(colour, ' ')) FROM products)""",
    """
SELECT query_id, facet, facet_value, count(*) AS n_products, count(*) FILTER (is_selling_fast) AS n_selling_fast
FROM scores JOIN facets USING (product_id) WHERE facet_value <> '' GROUP BY ALL""",
)

HIT_CONTRIBUTIONS = build_statement(
    BATCH_RANKING,
    """
SELECT query_id, product_id, term, rank, query_weight, name_weight, query_weight * name_weight AS contribution
FROM lexical JOIN matches USING (query_id, product_id) WHERE rank < 10""",
)

RANKING_QUALITY = build_statement(BATCH_RANKING, GRADED, DISCOUNTED_GAINS)

PARAMETER_SWEEP = build_statement(
    BATCH_RANKING,
    GRADED,
    f"""
settings AS (
    SELECT CAST(k AS DECIMAL(3, 2)) AS k, CAST(unnest([0.25, 0.75, 1]) AS DECIMAL(3, 2)) AS b
    FROM (SELECT unnest([0.6, 1.2, 2]) AS k)),
swept AS (
    SELECT k, b, query_id, product_id, grade,
        sum({weight("occurrences", "query_len", "k", "b")} * {weight("tf", "doc_len", "k", "b")}) AS score
    FROM matches JOIN graded USING (query_id, product_id), settings GROUP BY k, b, query_id, product_id, grade),
hits AS (
    SELECT * FROM swept
    QUALIFY row_number() OVER (PARTITION BY k, b, query_id ORDER BY round(score, 6) DESC, product_id) <= 10)""",
    """
SELECT k, b, count(grade) AS n_hits, avg(grade) AS mean_grade
FROM settings LEFT JOIN hits USING (k, b) GROUP BY k, b""",
)
