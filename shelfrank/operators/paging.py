"""Paginate the product listings of all categories in parallel, using recorded API responses.

Each request is a lookup by category and offset. Pagination only needs the length of each page, so response bodies
are parsed before the shuffle and only the small outcome columns are shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.payloads import (
    append_json_fields,
    page_length,
    parse_page,
    parse_raw_page,
)
from shelfrank.functions.values import parse_price
from shelfrank.operators.grouping import first_per_key, top_n_per_key
from shelfrank.operators.lookup import Lookup
from shelfrank.sources.schemas import LISTED_PRODUCT_JSON
from shelfrank.sources.workspace import materialize

# The API page size (a shorter page is the last in its category) and the request quota per category per run.
PAGE_SIZE = 48
REQUESTS_PER_RUN = 5

REQUEST_KEY = ["category_id", "page_offset"]


def response_outcomes(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with the page length ``n_products``, which is null for a failed response."""
    return pages.withColumn("n_products", page_length(F.col("body"))).drop("body")


def get_first_responses(pages: DataFrame) -> DataFrame:
    """Return the outcome of the earliest recorded response for each request."""
    earliest = first_per_key(
        response_outcomes(pages), REQUEST_KEY, ["fetched_at", "response_id"]
    )
    return materialize(
        earliest.select(*REQUEST_KEY, "response_id", "status_code", "n_products")
    )


def crawl(
    cursors: DataFrame, responses: DataFrame, max_requests: int = REQUESTS_PER_RUN
) -> DataFrame:
    """Make up to ``max_requests`` requests per cursor, stopping on a failure or after a partial page.

    Returns one row per category with the updated ``next_offset`` and ``complete``, plus ``requests``, an array of the
    requests made and their outcomes. Each request is one join on category and offset, which avoids collecting all
    of a category's responses.
    """
    outcome = F.struct("response_id", "status_code", "n_products").alias("outcome")
    outcomes = responses.select(
        "category_id", F.col("page_offset").alias("next_offset"), outcome
    )
    request = F.struct(F.col("next_offset").alias("page_offset"), "outcome.*")
    n_received = F.when(F.col("running"), F.col("outcome.n_products"))
    updates = {
        "requests": F.when(
            F.col("running"), F.concat("requests", F.array(request))
        ).otherwise(F.col("requests")),
        "next_offset": F.col("next_offset") + F.coalesce(n_received, F.lit(0)),
        "complete": F.coalesce(n_received < PAGE_SIZE, "complete"),
        "running": F.coalesce(n_received >= PAGE_SIZE, F.lit(False)),
    }
    state = cursors.withColumns(
        {"complete": F.lit(False), "running": F.lit(True), "requests": F.array()}
    )
    for _ in range(max_requests):
        state = (
            state.join(outcomes, ["category_id", "next_offset"], "left")
            .withColumns(updates)
            .drop("outcome")
        )
    return state.drop("running")


def crawl_pages(
    cursors: DataFrame, pages: DataFrame, max_requests: int = REQUESTS_PER_RUN
) -> DataFrame:
    """Run ``crawl`` and materialize the result, parsing only the response bodies that the run can request.

    Responses are selected by metadata alone, taking the next ``max_requests`` recorded offsets for each cursor. A
    category's remaining pages are parsed only if an oversized page advances its cursor past those offsets.
    """
    first_responses = first_per_key(
        pages.drop("body"), REQUEST_KEY, ["fetched_at", "response_id"]
    )
    pending = first_responses.join(cursors, "category_id").where(
        "page_offset >= next_offset"
    )

    def parse_outcomes(responses: DataFrame) -> DataFrame:
        parsed = select_response_pages(pages, responses, response_outcomes)
        return materialize(
            parsed.select(*REQUEST_KEY, "response_id", "status_code", "n_products")
        )

    next_outcomes = parse_outcomes(
        top_n_per_key(pending, ["category_id"], ["page_offset"], max_requests)
    )
    crawled = materialize(crawl(cursors, next_outcomes, max_requests))
    last_parsed = next_outcomes.groupBy("category_id").agg(
        F.count("*").alias("n"), F.max("page_offset").alias("last")
    )
    requests = explode_requests(crawled).join(
        last_parsed.where(F.col("n") == max_requests), "category_id"
    )
    out_of_range = requests.where("page_offset > last").select("category_id", "last")
    if out_of_range.isEmpty():
        return crawled
    remaining_outcomes = parse_outcomes(
        pending.join(out_of_range, "category_id").where("page_offset > last")
    )
    return materialize(
        crawl(cursors, next_outcomes.union(remaining_outcomes), max_requests)
    )


def select_response_pages(
    pages: DataFrame,
    responses: DataFrame,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one page per given response. Prefiltering and ``transform`` run first to reduce the data shuffled."""
    response_ids = Lookup(responses.select("response_id"), "response_id")
    candidates = (
        transform(response_ids.narrow(pages))
        if transform
        else response_ids.narrow(pages)
    )
    matched = (
        candidates
        if response_ids.is_small
        else candidates.join(response_ids.rows, "response_id", "left_semi")
    )
    return matched.dropDuplicates(["response_id"])


def explode_requests(crawled: DataFrame) -> DataFrame:
    """Return one row per request. ``n_products`` is null on failure; ``response_id`` is null if no response exists."""
    return crawled.select("category_id", F.inline("requests"))


def compute_crawl_totals(crawled: DataFrame) -> DataFrame:
    """Count the full pages and the products fetched per category in a run."""
    lengths = F.array_compact(F.col("requests.n_products"))
    return crawled.select(
        "category_id",
        F.size(F.filter(lengths, lambda length: length >= PAGE_SIZE)).alias(
            "total_pages"
        ),
        F.aggregate(
            lengths, F.lit(0).cast("bigint"), lambda total, length: total + length
        ).alias("n_fetched"),
    )


def parse_listed_products(pages: DataFrame) -> DataFrame:
    """Parse valid pages into one typed row per product, deduplicating responses by ``response_id``."""
    parsed = pages.select(
        "response_id",
        "category_id",
        parse_page(F.col("body"), LISTED_PRODUCT_JSON).alias("page"),
    )
    return _explode_products(
        parsed.dropDuplicates(["response_id"]), F.col("page")
    ).select(
        "response_id",
        "item_pos",
        "category_id",
        "category_name",
        F.col("product.id").alias("product_id"),
        "product.name",
        F.col("product.brandName").alias("brand_name"),
        parse_price(F.col("product.price.current.value")).alias("price"),
    )


def extract_tagged_products(pages: DataFrame) -> DataFrame:
    """Explode valid pages into raw product ``json``, tagged with the source category, response and position."""
    tags = F.struct(
        F.col("category_id").alias("categoryId"),
        F.col("category_name").alias("categoryName"),
        F.col("response_id").alias("responseId"),
        F.col("page_offset").alias("pageOffset"),
        F.col("item_pos").alias("itemPos"),
    )
    exploded = _explode_products(pages, parse_raw_page(F.col("body")))
    return exploded.withColumn("json", append_json_fields(F.col("product"), tags)).drop(
        "body", "product"
    )


def _explode_products(pages: DataFrame, page: Column) -> DataFrame:
    """Explode a parsed page's products. The outer explode stops Spark from inferring a filter that reparses it."""
    products = F.posexplode_outer("page.products").alias("item_pos", "product")
    exploded = pages.withColumn("page", page).select(
        "*", F.col("page.categoryName").alias("category_name"), products
    )
    return exploded.where(F.col("item_pos").isNotNull()).drop("page")
