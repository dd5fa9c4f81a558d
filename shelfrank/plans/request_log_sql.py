"""DuckDB SQL equivalents of the exact queries in ``request_log``."""

from shelfrank.plans.common_sql import (
    DENSE_RANKING,
    INDEX,
    LEXICAL_RANKING,
    QUERY_TERMS,
    REQUESTED_TEXTS,
    STORED_NAMES,
    tokenize_cte,
    build_statement,
    stems_cte,
    weight,
)

REQUEST_RANKING = f"""
{STORED_NAMES}, {REQUESTED_TEXTS}, {INDEX}, {QUERY_TERMS}, {LEXICAL_RANKING},
requests AS (SELECT DISTINCT *, query_text AS query_id, coalesce(top_n, 10) AS wanted FROM search_requests),
lexical_answers AS (
    SELECT request_id, rank, product_id, score FROM requests JOIN lexical USING (query_id)
    WHERE model_type = 'bm25' AND rank < wanted)"""

REQUEST_HITS = build_statement(
    REQUEST_RANKING,
    DENSE_RANKING,
    """
SELECT * FROM lexical_answers
UNION ALL
SELECT request_id, rank - 1, product_id, cosine FROM requests JOIN dense USING (query_id)
WHERE model_type = 'BERT' AND rank BETWEEN 1 AND wanted""",
)

QUERY_TERM_WEIGHTS = build_statement(
    REQUEST_RANKING,
    f"""
SELECT request_id, term, occurrences, query_len, df, {weight("occurrences", "query_len")} AS weight
FROM (
    SELECT request_id, term, occurrences, query_len, coalesce(t.df, 0) AS df,
        ln((SELECT nullif(n_docs, 0) FROM corpus) / (coalesce(t.df, 0) + 1)) AS idf
    FROM requests JOIN query_terms USING (query_id) LEFT JOIN terms t USING (term))""",
)

ZERO_HIT_TEXTS = build_statement(
    REQUEST_RANKING,
    """
SELECT query_text, count(*) AS n_requests, CAST(min(requested_at) AS DATE) AS first_date,
    CAST(max(requested_at) AS DATE) AS last_date
FROM requests ANTI JOIN (SELECT query_id FROM query_terms JOIN terms USING (term)) USING (query_id)
WHERE query_text IS NOT NULL GROUP BY query_text""",
)

SPELLING_SUGGESTIONS = build_statement(
    STORED_NAMES,
    INDEX,
    tokenize_cte(
        "asked",
        "(SELECT request_id, query_text FROM search_requests)",
        "query_text",
        "[a-z0-9]+",
    ),
    stems_cte("asked_stems", "asked"),
    """
unknown AS (
    SELECT word, count(DISTINCT request_id) AS n_requests
    FROM asked JOIN asked_stems USING (word) ANTI JOIN terms USING (term) GROUP BY word),
offered AS (
    SELECT word AS suggestion, count(*) AS n_occurrences
    FROM name_words WHERE NOT contains(word, '_') GROUP BY word)""",
    """
SELECT * FROM unknown LEFT JOIN offered ON damerau_levenshtein(word, suggestion) = 1
QUALIFY row_number() OVER (PARTITION BY word ORDER BY n_occurrences DESC, suggestion) = 1""",
)

PRODUCT_EXPOSURE = build_statement(
    REQUEST_RANKING,
    """
SELECT product_id, count(request_id) AS n_shown, min(rank) AS best_rank
FROM products LEFT JOIN lexical_answers USING (product_id) GROUP BY product_id""",
)

COMPLETIONS = build_statement(
    STORED_NAMES,
    INDEX,
    r"""
queries AS (
    SELECT phrase AS query_id, phrase AS query_text, count(DISTINCT request_id) AS n_requests
    FROM (
        SELECT request_id, trim(regexp_replace(lower(query_text), '[\x20\x09-\x0D]+', ' ', 'g'), ' ') AS phrase
        FROM search_requests)
    GROUP BY phrase)""",
    QUERY_TERMS,
    """
beginnings AS (
    SELECT left(query_text, unnest(range(1, len(query_text) + 1))) AS typed, query_text AS phrase, n_requests
    FROM queries SEMI JOIN (SELECT query_id FROM query_terms JOIN terms USING (term)) USING (query_id))""",
    """
SELECT typed, CAST(row_number() OVER (PARTITION BY typed ORDER BY n_requests DESC, phrase) - 1 AS INT) AS rank,
    phrase, n_requests
FROM beginnings QUALIFY rank < 10""",
)
