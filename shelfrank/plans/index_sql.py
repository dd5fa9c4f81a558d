"""DuckDB SQL equivalents of the exact queries in ``index``."""

from shelfrank.plans.common_sql import (
    EXTENDED_NAMES,
    INDEX,
    RECORDS,
    STORED_NAMES,
    build_statement,
    weight,
)

ANALYZED_NAMES = build_statement(
    STORED_NAMES,
    INDEX,
    """
split AS (SELECT product_id, coalesce(regexp_extract_all(lower(name), '[a-z0-9_]+'), []) AS words FROM products),
stemmed AS (
    SELECT product_id, list(word ORDER BY place) AS kept, list(term ORDER BY place) AS stemmed_words
    FROM (SELECT product_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    JOIN name_stems USING (word) GROUP BY product_id)""",
    """
SELECT product_id, words, coalesce(kept, []) AS kept, coalesce(stemmed_words, []) AS terms
FROM split LEFT JOIN stemmed USING (product_id)""",
)

STEM_DICTIONARY = build_statement(
    STORED_NAMES,
    INDEX,
    """
SELECT word, term AS stem, count(*) AS n_occurrences, count(*) OVER (PARTITION BY term) AS n_forms
FROM name_words JOIN name_stems USING (word) GROUP BY word, term""",
)

DOCUMENT_STATS = build_statement(
    STORED_NAMES,
    INDEX,
    """
SELECT product_id, coalesce(max(doc_len), 0) AS doc_len, CAST(count(term) AS INT) AS n_unique
FROM names LEFT JOIN postings USING (product_id) GROUP BY product_id""",
)

CORPUS_STATS = build_statement(
    STORED_NAMES,
    INDEX,
    """
SELECT (SELECT n_docs FROM corpus) AS n_docs, (SELECT n_docs FROM corpus) - count(DISTINCT product_id) AS n_empty,
    CAST(coalesce(sum(tf), 0) AS BIGINT) AS n_words, (SELECT avg_len FROM corpus) AS avg_len,
    count(DISTINCT term) AS n_terms, count(*) AS n_postings
FROM postings""",
)

TERM_IDF = build_statement(STORED_NAMES, INDEX, "SELECT * FROM terms")

POSTINGS = build_statement(STORED_NAMES, INDEX, "SELECT * FROM postings")

POSTING_WEIGHTS = build_statement(
    STORED_NAMES,
    INDEX,
    f"""
SELECT term, product_id, tf / doc_len AS tf_share, {weight("tf", "doc_len")} AS weight
FROM postings JOIN terms USING (term)""",
)

TERM_MAPS = build_statement(
    STORED_NAMES,
    INDEX,
    """
SELECT term, map_from_entries(list({'key': CAST(product_id AS VARCHAR), 'value': tf})) AS documents, count(*) AS df
FROM postings GROUP BY term""",
)

UPDATED_TERM_STATS = build_statement(
    RECORDS,
    EXTENDED_NAMES,
    INDEX,
    """
SELECT term, coalesce(df_before, 0) AS df_before, df, total_tf, idf
FROM terms LEFT JOIN (
    SELECT term, count(*) AS df_before FROM postings SEMI JOIN products USING (product_id) GROUP BY term)
    USING (term)""",
)

RENAMED_POSTINGS = build_statement(
    RECORDS,
    """
names AS (
    SELECT product_id, name, false AS is_new FROM products SEMI JOIN latest USING (product_id)
    UNION ALL SELECT product_id, name, true FROM latest SEMI JOIN products USING (product_id))""",
    INDEX,
    """
SELECT product_id, term, count(*) FILTER (NOT is_new) AS old_tf, count(*) FILTER (is_new) AS new_tf
FROM name_words JOIN name_stems USING (word) GROUP BY product_id, term HAVING old_tf <> new_tf""",
)
