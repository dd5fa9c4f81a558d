"""Common table expressions (CTEs) shared by the DuckDB reference queries.

They use brute force for readability and share no logic with the Spark code they verify.
"""


def build_statement(*parts: str) -> str:
    """Combine CTEs and a final SELECT into one statement."""
    return (
        "WITH RECURSIVE "
        + ",\n".join(part.strip() for part in parts[:-1])
        + "\n"
        + parts[-1].strip()
    )


def price(raw: str) -> str:
    """Return SQL that parses a price string, yielding NULL unless it is a finite decimal number."""
    return rf"""CASE WHEN regexp_full_match({raw}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST(trim({raw}) AS DOUBLE)) THEN TRY_CAST(trim({raw}) AS DOUBLE) END"""


def json_items(json_col: str, path: str) -> str:
    """Return SQL that extracts the JSON array at ``path`` as a list, or NULL if there is no such array."""
    return f"""CASE WHEN json_valid({json_col}) THEN
        CASE WHEN json_type({json_col}, '{path}') = 'ARRAY' THEN json_extract({json_col}, '{path}[*]') END END"""


def rank_cte(
    name: str, source: str, score_col: str = "score", decimals: int = 6
) -> str:
    """Build a CTE that adds each product's zero-based ``rank`` within its query to ``source``."""
    return f"""{name} AS (
        SELECT *, CAST(row_number() OVER (
            PARTITION BY query_id ORDER BY round({score_col}, {decimals}) DESC, product_id) - 1 AS INT) AS rank
        FROM {source})"""


STORE_COLUMNS = "product_id, name, price, colour, brand_name, category_id, is_selling_fast, facet_groups"

ITEM_PRODUCT_COLUMNS = f"""
    TRY_CAST(item ->> 'id' AS BIGINT) AS product_id, item ->> 'name' AS name,
    {price("(item ->> '$.price.current.value')")} AS price, item ->> 'colour' AS colour,
    item ->> 'brandName' AS brand_name, TRY_CAST(item ->> 'isSellingFast' AS BOOLEAN) AS is_selling_fast,
    item ->> 'facetGroupings' AS facet_groups"""

RESPONSES = f"""
responses AS (
    SELECT *, {json_items("body", "$.products")} AS items, len(items) AS n FROM (SELECT DISTINCT * FROM product_pages)),
page_items AS (
    SELECT response_id, category_id, page_offset, fetched_at, category_name, item_pos, {ITEM_PRODUCT_COLUMNS}
    FROM (
        SELECT * EXCLUDE (body, items), CASE WHEN n > 0 THEN body ->> 'categoryName' END AS category_name,
            unnest(items) AS item, CAST(unnest(range(n)) AS INT) AS item_pos
        FROM responses))"""

FILES = f"""
files AS (SELECT file_id, folder_date, {json_items("content", "$")} AS items FROM landed_files),
file_items AS (
    SELECT file_id, folder_date, item_pos, TRY_CAST(item ->> 'categoryId' AS BIGINT) AS category_id, {ITEM_PRODUCT_COLUMNS}
    FROM (SELECT file_id, folder_date, unnest(items) AS item, unnest(range(len(items))) AS item_pos FROM files))"""

RECORDS = f"""
records AS (
    SELECT * EXCLUDE (price), {price("raw_price")} AS price, facet_groupings AS facet_groups
    FROM (SELECT DISTINCT *, price.current.value AS raw_price FROM landed_products)),
valid AS (SELECT * FROM records WHERE product_id IS NOT NULL AND price IS NOT NULL),
added AS (
    SELECT * FROM valid ANTI JOIN products USING (product_id)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY arrived_at, record_id) = 1),
latest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY folder_date DESC, arrived_at DESC, record_id DESC) = 1)"""

STORED_NAMES = "names AS (SELECT product_id, name FROM products)"
EXTENDED_NAMES = "names AS (SELECT product_id, name FROM products UNION ALL SELECT product_id, name FROM added)"
BATCH_QUERIES = "queries AS (SELECT query_id, query_text FROM search_queries)"
REQUESTED_TEXTS = "queries AS (SELECT DISTINCT query_text AS query_id, query_text FROM search_requests)"

# Porter stemmer conditions as regular expressions. A consonant 'y' is encoded as 'Y'.
_MEASURE_1 = "'[aeiouy][^aeiouy]'"
_MEASURE_2 = "'[aeiouy][^aeiouy].*[aeiouy][^aeiouy]'"
_SHORT_STEM = "'^[^aeiouy]+[aeiouy][^aeiouywxY]$'"


def _suffix_step(source: str, rules: str, condition: str) -> str:
    """Return SQL that applies the longest matching ``suffix>replacement`` rule if the stem meets ``condition``."""
    replacements = dict(rule.split(">") for rule in rules.split())
    return f"""
        SELECT word, CASE WHEN suffix <> '' AND {condition} THEN base || (MAP {replacements})[suffix] ELSE w END AS w
        FROM (
            SELECT *, regexp_extract(w, '({"|".join(replacements)})$') AS suffix, left(w, len(w) - len(suffix)) AS base
            FROM ({source}))"""


def stems_cte(name: str, source: str) -> str:
    """Build a CTE that maps each distinct ``word`` in ``source`` to its Porter stem, ``term``."""
    step = rf"""
        SELECT word, regexp_replace(regexp_replace(word, '^y', 'Y'), '([aeiouy])y', '\1Y', 'g') AS w
        FROM (SELECT DISTINCT word FROM {source})"""
    step = _suffix_step(step, "sses>ss ies>i ss>ss s>", "true")
    step = rf"""
        SELECT word, regexp_replace(CASE
            WHEN w LIKE '%eed' THEN CASE WHEN regexp_matches(w[:-4], {_MEASURE_1}) THEN w[:-2] ELSE w END
            WHEN base = w OR NOT regexp_matches(base, '[aeiouy]') THEN w
            WHEN regexp_matches(base, '(at|bl|iz)$') OR regexp_matches(base, {_SHORT_STEM}) THEN base || 'e'
            WHEN lower(base[-1]) = lower(base[-2]) AND regexp_matches(base, '[^aeiouylsz]$') THEN base[:-2]
            ELSE base END, '([aeiouy].*)[yY]$', '\1i') AS w
        FROM (SELECT *, regexp_replace(w, '(ed|ing)$', '') AS base FROM ({step}))"""
    step = _suffix_step(
        step,
        """ational>ate tional>tion enci>ence anci>ance izer>ize abli>able alli>al entli>ent eli>e ousli>ous
        ization>ize ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous aliti>al iviti>ive biliti>ble""",
        f"regexp_matches(base, {_MEASURE_1})",
    )
    step = _suffix_step(
        step,
        "icate>ic ative> alize>al iciti>ic ical>ic ful> ness>",
        f"regexp_matches(base, {_MEASURE_1})",
    )
    step = _suffix_step(
        step,
        "al> ance> ence> er> ic> able> ible> ant> ement> ment> ent> ion> ou> ism> ate> iti> ous> ive> ize>",
        f"regexp_matches(base, {_MEASURE_2}) AND (suffix <> 'ion' OR base[-1] IN ('s', 't'))",
    )
    can_drop_final_e = f"regexp_matches(base, {_MEASURE_1}) AND NOT regexp_matches(base, {_SHORT_STEM})"
    step = _suffix_step(
        _suffix_step(step, "e>", can_drop_final_e),
        "ll>l",
        f"regexp_matches(w, {_MEASURE_2})",
    )
    return f"{name} AS MATERIALIZED (SELECT word, if(len(word) > 2, lower(w), word) AS term FROM ({step}))"


def tokenize_cte(
    name: str, source: str, text_col: str, pattern: str = "[a-z0-9_]+"
) -> str:
    """Build a CTE that tokenizes ``text_col`` into one row per ``word``, excluding stop words."""
    return f"""{name} AS (
        SELECT * FROM (
            SELECT * EXCLUDE ({text_col}), unnest(regexp_extract_all(lower({text_col}), '{pattern}')) AS word FROM {source})
        ANTI JOIN stop_words USING (word))"""


# Inverted index over the "names" table.
INDEX = f"""
{tokenize_cte("name_words", "names", "name")},
{stems_cte("name_stems", "name_words")},
postings AS MATERIALIZED (
    SELECT term, product_id, count(*) AS tf, CAST(sum(count(*)) OVER (PARTITION BY product_id) AS INT) AS doc_len
    FROM name_words JOIN name_stems USING (word) GROUP BY term, product_id),
corpus AS (SELECT count(*) AS n_docs, (SELECT count(*) FROM name_words) / nullif(count(*), 0) AS avg_len FROM names),
terms AS (
    SELECT term, count(*) AS df, CAST(sum(tf) AS BIGINT) AS total_tf,
        ln((SELECT n_docs FROM corpus) / (count(*) + 1)) AS idf
    FROM postings GROUP BY term)"""

_COUNTED_QUERY_TERMS = f"""
{stems_cte("query_stems", "query_words")},
query_terms AS MATERIALIZED (
    SELECT query_id, term, CAST(count(*) AS INT) AS occurrences,
        CAST(sum(count(*)) OVER (PARTITION BY query_id) AS INT) AS query_len
    FROM query_words JOIN query_stems USING (word) GROUP BY query_id, term)"""

# Terms of the "queries" table, using the default analysis or (symmetric) the same analysis as product names.
QUERY_TERMS = f"""
query_words AS (SELECT query_id, unnest(regexp_split_to_array(lower(query_text), '[^a-z0-9]+')) AS word FROM queries),
{_COUNTED_QUERY_TERMS}"""
SYMMETRIC_QUERY_TERMS = f"""{tokenize_cte("query_words", "queries", "query_text")}, {_COUNTED_QUERY_TERMS}"""


def weight(tf: str, doc_len: str, k: str = "1.2", b: str = "0.75") -> str:
    """Return SQL for the BM25-style weight of a term that occurs ``tf`` times in a text of length ``doc_len``."""
    relative_tf = f"({tf} / {doc_len})"
    return f"(idf * ({k} + 1) * {relative_tf} / ({relative_tf} + {k} * (1 - {b} + {b} * {doc_len} / (SELECT avg_len FROM corpus))))"


LEXICAL_RANKING = f"""
matches AS (
    SELECT *, {weight("occurrences", "query_len")} AS query_weight, {weight("tf", "doc_len")} AS name_weight
    FROM query_terms JOIN terms USING (term) JOIN postings USING (term)),
scores AS (SELECT query_id, product_id, sum(query_weight * name_weight) AS score FROM matches GROUP BY ALL),
{rank_cte("lexical", "scores")}"""

BATCH_RANKING = (
    f"{STORED_NAMES}, {BATCH_QUERIES}, {INDEX}, {QUERY_TERMS}, {LEXICAL_RANKING}"
)


def unit_vectors_cte(name: str, source: str, key: str, text_col: str) -> str:
    """Build a CTE with ``key``, ``n_known``, ``norm`` and a unit or zero ``embedding`` for each non-null text."""
    return f"""{name} AS MATERIALIZED (
        SELECT {key}, n_known, norm, list_transform(total, lambda x: if(norm > 0, x / norm, 0)) AS embedding
        FROM (
            SELECT {key}, CAST(coalesce(len(known), 0) AS INT) AS n_known,
                list_transform(range(1, 33), lambda i:
                    coalesce(list_sum(list_transform(known, lambda vector: CAST(vector[i] AS DOUBLE))), 0)) AS total,
                sqrt(list_dot_product(total, total)) AS norm
            FROM {source} LEFT JOIN (
                SELECT {key}, list(embedding) AS known
                FROM (SELECT {key}, unnest(regexp_extract_all(lower({text_col}), '[a-z0-9]+')) AS token FROM {source})
                JOIN token_vectors USING (token) GROUP BY {key}) USING ({key})
            WHERE {text_col} IS NOT NULL))"""


NAME_VECTORS = unit_vectors_cte("name_vectors", "names", "product_id", "name")

DENSE_RANKING = f"""
{NAME_VECTORS},
{unit_vectors_cte("query_vectors", "queries", "query_id", "query_text")},
cosines AS (
    SELECT query_id, product_id, list_dot_product(q.embedding, p.embedding) AS cosine
    FROM query_vectors q, name_vectors p),
{rank_cte("dense", "cosines", "cosine")}"""

GRADED = """
graded AS (
    SELECT query_id, product_id, avg(grade) AS grade
    FROM relevance_labels SEMI JOIN products USING (product_id) SEMI JOIN search_queries USING (query_id)
    WHERE grade IS NOT NULL GROUP BY query_id, product_id)"""

# Final SELECT: DCG@10 and NDCG@10 per query for the "graded" pairs, ranked by the "scores" table.
DISCOUNTED_GAINS = """
SELECT query_id, count(*) AS n_judged, sum(grade / log2(place + 1)) FILTER (place <= 10) AS dcg,
    dcg / nullif(sum(grade / log2(ideal_place + 1)) FILTER (ideal_place <= 10), 0) AS ndcg
FROM (
    SELECT query_id, grade, row_number() OVER (PARTITION BY query_id ORDER BY grade DESC) AS ideal_place,
        row_number() OVER (PARTITION BY query_id ORDER BY round(coalesce(score, 0), 6) DESC, product_id) AS place
    FROM graded LEFT JOIN scores USING (query_id, product_id))
GROUP BY query_id"""
