"""Explicit schemas for the input tables and the catalogue API's JSON responses."""

TABLE_SCHEMAS = {
    "category_trees": "tree_id bigint, fetched_at timestamp_ntz, body string",
    "categories": "category_id bigint, web_url string, category_name string, complete boolean, next_offset bigint",
    "product_pages": """
        response_id bigint, category_id bigint, page_offset bigint, fetched_at timestamp_ntz,
        status_code int, body string""",
    "landed_files": "file_id bigint, folder_date date, file_name string, content string",
    "landed_products": """
        record_id bigint, folder_date date, file_name string, arrived_at timestamp_ntz, product_id bigint,
        name string, price struct<current struct<value string, text string>, currency string>,
        colour string, brand_name string, category_id bigint, category_name string,
        is_selling_fast boolean, facet_groupings string""",
    "products": """
        product_id bigint, name string, price double, colour string, brand_name string, category_id bigint,
        is_selling_fast boolean, facet_groups string""",
    "search_requests": "request_id bigint, requested_at timestamp_ntz, query_text string, model_type string, top_n int",
    "relevance_labels": "label_id bigint, query_id bigint, product_id bigint, grade int",
    "search_queries": "query_id bigint, query_text string, colour string, max_price double",
    "stop_words": "word string",
    "token_vectors": "token string, embedding array<float>",
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Prices arrive as either numbers or strings, so they are read as strings. Facets are kept as raw JSON.
PRODUCT_FIELDS = """
    id bigint, name string, price struct<current struct<value string>>, colour string,
    brandName string, categoryId bigint, isSellingFast boolean, facetGroupings string"""
PRODUCT_JSON = f"struct<{PRODUCT_FIELDS}>"

# Pruned product schemas, so that jobs avoid the cost of deserializing unused fields.
LISTED_PRODUCT_JSON = "struct<id bigint, name string, price struct<current struct<value string>>, brandName string>"
PRICED_PRODUCT_JSON = "struct<id bigint, price struct<current struct<value string>>>"
PRODUCT_ID_JSON = "struct<id bigint>"

# A product as written by the fetch job, tagged with its source listing and position.
FETCHED_PRODUCT_JSON = f"{PRODUCT_FIELDS}, categoryName string, responseId bigint, pageOffset bigint, itemPos int"

# The category tree has one schema per level, so that a malformed entry does not affect its siblings.
TREE_JSON = "struct<brands array<string>>"
BRAND_JSON = "struct<children array<string>>"
CHILD_JSON = "struct<link struct<categoryId variant, webUrl string, appUrl string>>"
