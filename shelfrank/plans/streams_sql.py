"""DuckDB SQL that reproduces the final output tables of the queries in ``streams``."""

from shelfrank.plans.common_sql import (
    EXTENDED_NAMES,
    FILES,
    INDEX,
    NAME_VECTORS,
    RECORDS,
    RESPONSES,
    build_statement,
)
from shelfrank.plans.request_log_sql import REQUEST_RANKING
from shelfrank.plans.store_sql import store_after_insert

STORE_AFTER_ALL_FILES = build_statement(
    FILES, store_after_insert("file_items", "file_id, item_pos")
)

HOURLY_PAGE_HEALTH = build_statement(
    RESPONSES,
    """
SELECT CAST(fetched_at AS DATE) AS fetch_date, CAST(hour(fetched_at) AS INT) AS fetch_hour, count(*) AS n_responses,
    count(*) - count(n) AS n_failed, count(*) FILTER (status_code = 429) AS n_throttled,
    count(*) FILTER (n < 48) AS n_last_pages, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_products
FROM responses GROUP BY ALL""",
)

UPDATED_POSTINGS = build_statement(
    RECORDS, EXTENDED_NAMES, INDEX, "SELECT * FROM postings"
)

STREAMED_VECTORS = build_statement(
    RECORDS,
    EXTENDED_NAMES,
    NAME_VECTORS,
    "SELECT product_id, n_known, embedding FROM name_vectors",
)

LEXICAL_REQUEST_HITS = build_statement(REQUEST_RANKING, "SELECT * FROM lexical_answers")

DAILY_TERM_DEMAND = build_statement(
    REQUEST_RANKING,
    """
SELECT CAST(requested_at AS DATE) AS request_date, term, count(*) AS n_requests, coalesce(max(df), 0) AS df
FROM requests JOIN query_terms USING (query_id) LEFT JOIN terms USING (term) WHERE term <> '' GROUP BY ALL""",
)
