"""DuckDB SQL equivalents of the queries in ``store``."""

from shelfrank.plans.common_sql import (
    FILES,
    INDEX,
    RECORDS,
    STORE_COLUMNS,
    build_statement,
)
from shelfrank.plans.crawl_sql import FIRST_RESPONSES, PENDING_CURSORS, run


def store_after_insert(source: str, order_by: str) -> str:
    """Build a final SELECT of the stored products plus the first valid ``source`` row for each new product."""
    return f"""
SELECT {STORE_COLUMNS} FROM products
UNION ALL
SELECT {STORE_COLUMNS} FROM {source} ANTI JOIN products USING (product_id)
WHERE product_id IS NOT NULL AND price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {order_by}) = 1"""


FILE_CHECKS = build_statement(
    FILES,
    """
valid_counts AS (
    SELECT file_id, count(product_id) AS n_valid, count(DISTINCT product_id) AS n_products
    FROM file_items WHERE price IS NOT NULL GROUP BY file_id)""",
    """
SELECT file_id, folder_date,
    CASE WHEN items IS NULL THEN 'corrupt' WHEN len(items) = 0 THEN 'empty' ELSE 'ok' END AS status,
    coalesce(len(items), 0) AS n_records, coalesce(n_valid, 0) AS n_valid, coalesce(n_products, 0) AS n_products
FROM files LEFT JOIN valid_counts USING (file_id)""",
)

CLEAN_RECORDS = build_statement(
    RECORDS, f"SELECT record_id, {STORE_COLUMNS} FROM valid"
)

REJECTED_RECORDS = build_statement(
    RECORDS,
    """
SELECT record_id, folder_date, file_name, product_id, raw_price,
    CASE WHEN product_id IS NULL THEN 'missing_id' WHEN raw_price IS NULL THEN 'missing_price'
        ELSE 'bad_price' END AS reason
FROM records ANTI JOIN valid USING (record_id)""",
)

NEW_PRODUCTS = build_statement(
    RECORDS,
    f"""
SELECT {STORE_COLUMNS}, n_duplicates
FROM added JOIN (SELECT product_id, count(*) - 1 AS n_duplicates FROM valid GROUP BY ALL) USING (product_id)""",
)

STORE_AFTER_LATEST_DAY = build_statement(
    FILES,
    "latest_day AS (SELECT * FROM file_items WHERE folder_date = (SELECT max(folder_date) FROM landed_files))",
    store_after_insert("latest_day", "file_id, item_pos"),
)

STORE_AFTER_DAILY_RUN = build_statement(
    FIRST_RESPONSES,
    PENDING_CURSORS,
    run("crawled", "pending"),
    "fetched AS (SELECT * FROM page_items SEMI JOIN crawled_pages USING (response_id))",
    store_after_insert("fetched", "category_id, page_offset, item_pos"),
)

BACKFILL_LEDGER = build_statement(
    RECORDS,
    """
insertions AS (
    SELECT folder_date, count(*) AS n
    FROM (SELECT min(folder_date) AS folder_date FROM valid ANTI JOIN products USING (product_id) GROUP BY product_id)
    GROUP BY folder_date),
days AS (
    SELECT folder_date, count(*) AS n_records, count(*) FILTER (product_id IS NULL OR price IS NULL) AS n_rejected,
        coalesce(max(n), 0) AS n_inserted
    FROM records LEFT JOIN insertions USING (folder_date) GROUP BY folder_date)""",
    """
SELECT *, n_records - n_rejected - n_inserted AS n_skipped,
    CAST((SELECT count(*) FROM products) + sum(n_inserted) OVER (ORDER BY folder_date) AS BIGINT) AS store_size
FROM days""",
)

REFRESHED_STORE = build_statement(
    RECORDS,
    f"SELECT {STORE_COLUMNS} FROM latest UNION ALL SELECT * FROM products ANTI JOIN latest USING (product_id)",
)

STORE_AFTER_CATCH_UP = build_statement(
    FILES,
    f"""
SELECT {STORE_COLUMNS}, CAST(NULL AS DATE) AS loaded_from FROM products
UNION ALL
SELECT {STORE_COLUMNS}, folder_date FROM file_items ANTI JOIN products USING (product_id)
WHERE product_id IS NOT NULL AND price IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY folder_date < (SELECT max(folder_date) FROM landed_files), folder_date, file_id, item_pos) = 1""",
)

POSTINGS_OF_LISTED_PRODUCTS = build_statement(
    FILES,
    """
listed AS (SELECT product_id FROM landed_products UNION SELECT product_id FROM file_items),
crawled AS (SELECT category_id FROM categories SEMI JOIN landed_products USING (category_id) WHERE complete),
retired AS (SELECT product_id FROM products SEMI JOIN crawled USING (category_id) ANTI JOIN listed USING (product_id)),
names AS (SELECT product_id, name FROM products ANTI JOIN retired USING (product_id))""",
    INDEX,
    "SELECT term, product_id, tf, df, idf FROM postings JOIN terms USING (term)",
)
