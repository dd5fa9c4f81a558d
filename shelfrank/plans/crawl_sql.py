"""DuckDB reference SQL for the queries in ``crawl``."""

from shelfrank.plans.common_sql import RESPONSES, json_items, build_statement

_LINKS = f"""
brands AS (
    SELECT tree_id, fetched_at, unnest(items) AS brand, CAST(unnest(range(len(items))) AS INT) AS brand_pos
    FROM (SELECT *, {json_items("body", "$.brands")} AS items FROM category_trees)),
children AS (
    SELECT tree_id, fetched_at, brand_pos, unnest(items) AS child, CAST(unnest(range(len(items))) AS INT) AS child_pos
    FROM (SELECT *, {json_items("brand", "$.children")} AS items FROM brands)),
links AS (
    SELECT tree_id, fetched_at, brand_pos, child_pos,
        CASE WHEN regexp_full_match(CAST(json_extract(child, '$.link.categoryId') AS VARCHAR), '-?[0-9]+|"[0-9]+"')
            THEN TRY_CAST(child ->> '$.link.categoryId' AS BIGINT) END AS category_id,
        child ->> '$.link.webUrl' AS web_url, child ->> '$.link.appUrl' AS app_url,
        CASE WHEN (child ->> 'link') IS NULL THEN 'no_link' WHEN category_id IS NULL THEN 'bad_id'
            WHEN coalesce(len(string_split(web_url, '/')), 0) < 3 THEN 'bad_url' ELSE 'ok' END AS status
    FROM children),
listed AS (
    SELECT category_id, web_url, replace(string_split(web_url, '/')[-3], '-', ' ') AS slug
    FROM (
        SELECT * FROM links
        QUALIFY row_number() OVER (PARTITION BY tree_id, category_id ORDER BY brand_pos DESC, child_pos DESC) = 1)
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY fetched_at DESC, tree_id DESC) = 1)"""

FIRST_RESPONSES = f"""
{RESPONSES},
answers AS MATERIALIZED (
    SELECT category_id, page_offset, response_id, n FROM responses
    QUALIFY row_number() OVER (PARTITION BY category_id, page_offset ORDER BY fetched_at, response_id) = 1)"""

PENDING_CURSORS = "pending AS (SELECT category_id, coalesce(next_offset, 0) AS next_offset FROM categories WHERE NOT complete)"


def run(name: str, cursors: str) -> str:
    """Build CTEs for one crawl run from ``cursors``: ``NAME_pages`` (pages received) and ``NAME`` (final cursors)."""
    return f"""
{name}_pages AS (
    SELECT category_id, CAST(next_offset AS BIGINT) AS next_offset, 0 AS calls,
        CAST(NULL AS BIGINT) AS response_id, CAST(NULL AS BIGINT) AS n
    FROM {cursors}
    UNION ALL
    SELECT s.category_id, s.next_offset + a.n, s.calls + 1, a.response_id, a.n
    FROM {name}_pages s JOIN answers a ON a.category_id = s.category_id AND a.page_offset = s.next_offset
    WHERE s.calls < 5 AND coalesce(s.n, 48) >= 48 AND a.n IS NOT NULL),
{name} AS (
    SELECT category_id, max(next_offset) AS next_offset, coalesce(min(n) < 48, false) AS complete,
        count(*) FILTER (n >= 48) AS total_pages, sum(n) AS n_fetched
    FROM {name}_pages GROUP BY category_id)"""


CATEGORY_LINKS = build_statement(_LINKS, "SELECT * EXCLUDE (fetched_at) FROM links")

SYNCED_CATEGORIES = build_statement(
    _LINKS,
    r"""
SELECT category_id, web_url,
    coalesce(array_to_string(list_transform(range(1, len(slug) + 1), lambda i:
        if(i > 1 AND regexp_matches(slug[i - 1], '\p{L}'), lower(slug[i]), upper(slug[i]))), ''), '') AS category_name,
    false AS complete, CAST(0 AS BIGINT) AS next_offset
FROM listed
UNION ALL SELECT * FROM categories ANTI JOIN listed USING (category_id)""",
)

BOOTSTRAPPED_CURSORS = build_statement(
    _LINKS,
    FIRST_RESPONSES,
    run("first_run", "(SELECT category_id, 0 AS next_offset FROM listed)"),
    run("second_run", "(SELECT * FROM first_run WHERE NOT complete)"),
    """
SELECT category_id, next_offset, complete FROM first_run WHERE complete
UNION ALL SELECT category_id, next_offset, complete FROM second_run""",
)

ADVANCED_CURSORS = build_statement(
    FIRST_RESPONSES,
    PENDING_CURSORS,
    run("crawled", "pending"),
    """
SELECT category_id, web_url, category_name, coalesce(r.complete, c.complete) AS complete,
    coalesce(r.next_offset, c.next_offset) AS next_offset, CAST(coalesce(total_pages, 0) AS INT) AS total_pages,
    CAST(coalesce(n_fetched, 0) AS BIGINT) AS n_fetched
FROM categories c LEFT JOIN crawled r USING (category_id)""",
)

FETCHED_PRODUCTS = build_statement(
    FIRST_RESPONSES,
    PENDING_CURSORS,
    run("crawled", "(SELECT * FROM pending ORDER BY category_id LIMIT 5)"),
    """
SELECT category_id, page_offset + item_pos AS list_position, category_name, product_id, name
FROM page_items SEMI JOIN crawled_pages USING (response_id)""",
)

CAUGHT_UP_CURSORS = build_statement(
    RESPONSES,
    PENDING_CURSORS,
    """
attempts AS MATERIALIZED (
    SELECT category_id, page_offset, n,
        row_number() OVER (PARTITION BY category_id, page_offset ORDER BY fetched_at, response_id) AS attempt
    FROM responses),
walk AS (
    SELECT category_id, next_offset, false AS complete, 1 AS attempt, 0 AS calls_left,
        0 AS n_runs, 0 AS n_pages, 0 AS n_failures
    FROM pending
    UNION ALL
    SELECT w.category_id, w.next_offset + coalesce(n, 0), coalesce(n < 48, false), if(n IS NULL, w.attempt + 1, 1),
        if(n IS NULL, 0, (calls_left + 4) % 5), n_runs + if(calls_left = 0, 1, 0),
        n_pages + if(n IS NULL, 0, 1), n_failures + if(n IS NULL, 1, 0)
    FROM walk w JOIN attempts a
        ON a.category_id = w.category_id AND a.page_offset = w.next_offset AND a.attempt = w.attempt
    WHERE NOT complete)""",
    """
SELECT category_id, max(next_offset) AS next_offset, max(complete) AS complete, CAST(max(n_runs) AS BIGINT) AS n_runs,
    CAST(max(n_pages) AS BIGINT) AS n_pages, CAST(max(n_failures) AS BIGINT) AS n_failures
FROM walk GROUP BY category_id""",
)

PAGE_PRODUCTS = build_statement(
    RESPONSES,
    "SELECT response_id, item_pos, category_id, category_name, product_id, name, brand_name, price FROM page_items",
)

LANDED_COUNTS_BY_DAY = build_statement(
    RESPONSES,
    """
SELECT CAST(fetched_at AS DATE) AS folder_date, category_id, count(*) AS n_records,
    count(DISTINCT product_id) AS n_products
FROM page_items GROUP BY ALL""",
)
