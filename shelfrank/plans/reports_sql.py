"""DuckDB SQL equivalents of the exact queries in ``reports``."""

from shelfrank.plans.common_sql import FILES, RECORDS, RESPONSES, build_statement

CRAWL_PROGRESS = build_statement(
    RESPONSES,
    """
SELECT category_id, web_url IS NOT NULL AS is_listed, complete, next_offset, coalesce(n_responses, 0) AS n_responses,
    coalesce(n_failed, 0) AS n_failed, coalesce(n_landed, 0) AS n_landed, coalesce(n_stored, 0) AS n_stored
FROM categories
FULL JOIN (SELECT category_id, count(*) AS n_responses, count(*) - count(n) AS n_failed FROM responses GROUP BY ALL)
    USING (category_id)
FULL JOIN (SELECT category_id, count(DISTINCT product_id) AS n_landed FROM landed_products GROUP BY ALL)
    USING (category_id)
FULL JOIN (SELECT category_id, count(*) AS n_stored FROM products GROUP BY ALL) USING (category_id)""",
)

UNLANDED_PRODUCTS = build_statement(
    RESPONSES,
    FILES,
    """
SELECT product_id, first(category_id ORDER BY fetched_at, response_id) AS category_id,
    first(page_offset ORDER BY fetched_at, response_id) AS page_offset, count(DISTINCT response_id) AS n_responses
FROM page_items
ANTI JOIN products USING (product_id)
ANTI JOIN landed_products USING (product_id)
ANTI JOIN file_items USING (product_id)
WHERE product_id IS NOT NULL GROUP BY product_id""",
)

STALE_PRICES = build_statement(
    RECORDS,
    """
SELECT product_id, p.price AS stored_price, l.price AS landed_price, l.price - p.price AS difference, folder_date
FROM products p JOIN latest l USING (product_id) WHERE isfinite(p.price) AND abs(l.price - p.price) > 0.005""",
)

PRICE_PERIODS = build_statement(
    RECORDS,
    """
daily AS (SELECT product_id, folder_date, last(price ORDER BY arrived_at, record_id) AS price FROM valid GROUP BY ALL),
marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY folder_date) AS changed
    FROM daily),
periods AS (
    SELECT product_id, min(folder_date) AS valid_from, min(price) AS price, count(*) AS n_days
    FROM (SELECT *, count_if(changed) OVER (PARTITION BY product_id ORDER BY folder_date) AS number FROM marked)
    GROUP BY product_id, number)""",
    """
SELECT product_id, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
    price, n_days
FROM periods""",
)

PRODUCT_CATEGORIES = """
SELECT product_id, list_sort(list(DISTINCT category_id)) AS category_ids,
    CAST(count(DISTINCT category_id) AS INT) AS n_categories, max(stored_id) AS stored_category_id,
    min(folder_date) AS first_landed, max(folder_date) AS last_landed
FROM (
    SELECT product_id, category_id, folder_date FROM landed_products WHERE product_id IS NOT NULL
    UNION ALL BY NAME SELECT product_id, category_id, category_id AS stored_id FROM products)
GROUP BY product_id"""

CATEGORY_GROUPS = build_statement(
    """
listings AS (SELECT DISTINCT product_id, category_id FROM landed_products),
sharing AS (
    SELECT product_id, a.category_id, b.category_id AS other
    FROM listings a JOIN listings b USING (product_id) WHERE a.category_id <> b.category_id),
links AS MATERIALIZED (SELECT DISTINCT category_id, other FROM sharing),
reach AS (
    SELECT category_id, category_id AS origin FROM listings
    UNION SELECT other, origin FROM reach JOIN links USING (category_id) WHERE origin < other),
grouped AS (SELECT category_id, min(origin) AS group_id FROM reach GROUP BY category_id)""",
    """
SELECT category_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, coalesce(n_shared, 0) AS n_shared
FROM grouped
LEFT JOIN (SELECT category_id, count(DISTINCT product_id) AS n_shared FROM sharing GROUP BY ALL) USING (category_id)""",
)

CATALOGUE_SUMMARY = """
SELECT category_id, coalesce(lower(trim(brand_name, ' ')), '') AS brand, category_name, count(*) AS n_products,
    count(*) FILTER (is_selling_fast) AS n_selling_fast, min(price) FILTER (isfinite(price)) AS min_price,
    avg(price) FILTER (isfinite(price)) AS mean_price, max(price) FILTER (isfinite(price)) AS max_price
FROM products LEFT JOIN categories USING (category_id) GROUP BY ALL"""
