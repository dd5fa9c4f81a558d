"""Reports on crawl progress, crawl health and missing products."""

from functools import reduce
from http import HTTPStatus

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.payloads import parse_page, parse_product_array
from shelfrank.operators.paging import PAGE_SIZE, response_outcomes
from shelfrank.sources.schemas import PRODUCT_ID_JSON


def summarize_crawl_progress(
    categories: DataFrame, pages: DataFrame, records: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each category's cursor and its counts of responses, failures, landed products and stored products."""
    responses = response_outcomes(
        pages.select("category_id", "response_id", "body")
    ).distinct()
    stage_metrics = [
        categories.select(
            "category_id", F.lit(True).alias("is_listed"), "complete", "next_offset"
        ),
        responses.groupBy("category_id").agg(
            F.count("*").alias("n_responses"),
            F.count_if(F.col("n_products").isNull()).alias("n_failed"),
        ),
        records.groupBy("category_id").agg(
            F.count_distinct("product_id").alias("n_landed")
        ),
        products.groupBy("category_id").agg(F.count("*").alias("n_stored")),
    ]
    count_columns = ["n_responses", "n_failed", "n_landed", "n_stored"]
    all_metrics = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        stage_metrics,
    )
    return all_metrics.groupBy("category_id").agg(
        F.max("is_listed").isNotNull().alias("is_listed"),
        F.max("complete").alias("complete"),
        F.max("next_offset").alias("next_offset"),
        *(
            F.coalesce(F.max(column), F.lit(0)).alias(column)
            for column in count_columns
        ),
    )


def summarize_hourly_health(outcomes: DataFrame) -> DataFrame:
    """Count total, failed, throttled and last-page responses and their products per hour, given distinct outcomes."""
    n_products = F.col("n_products")
    return outcomes.groupBy(
        F.to_date("fetched_at").alias("fetch_date"),
        F.hour("fetched_at").alias("fetch_hour"),
    ).agg(
        F.count("*").alias("n_responses"),
        F.count_if(n_products.isNull()).alias("n_failed"),
        F.count_if(F.col("status_code") == HTTPStatus.TOO_MANY_REQUESTS.value).alias(
            "n_throttled"
        ),
        F.count_if(n_products < PAGE_SIZE).alias("n_last_pages"),
        F.coalesce(F.sum(n_products), F.lit(0)).alias("n_products"),
    )


def find_unlanded_products(
    pages: DataFrame, files: DataFrame, records: DataFrame, products: DataFrame
) -> DataFrame:
    """Return products that were fetched but neither landed nor stored, with the category and offset to refetch."""
    product_ids = F.array_distinct(
        parse_page(F.col("body"), PRODUCT_ID_JSON).products.id
    )
    response_columns = ["fetched_at", "response_id", "category_id", "page_offset"]
    responses = pages.select(*response_columns, product_ids.alias("ids")).distinct()
    fetched = (
        responses.select(*response_columns, F.explode_outer("ids").alias("product_id"))
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.min(F.struct(*response_columns)).alias("earliest"),
            F.count("*").alias("n_responses"),
        )
    )
    ids_in_files = files.select(
        F.explode(parse_product_array(F.col("content"), PRODUCT_ID_JSON).id).alias(
            "product_id"
        )
    )
    known_ids = (
        ids_in_files.union(records.select("product_id"))
        .union(products.select("product_id"))
        .distinct()
    )
    return fetched.join(known_ids, "product_id", "left_anti").select(
        "product_id", "earliest.category_id", "earliest.page_offset", "n_responses"
    )


def estimate_distinct_products_by_day(
    records: DataFrame, log2_entries: int = 14
) -> DataFrame:
    """Estimate daily and cumulative counts of distinct landed products, with a standard error of about 0.8%.

    Each day is aggregated into one theta sketch, so the window for the cumulative union covers only a few rows.
    """
    daily_sketches = records.groupBy("folder_date").agg(
        F.count("*").alias("n_rows"),
        F.theta_sketch_agg("product_id", log2_entries).alias("sketch"),
    )
    cumulative_sketch = F.theta_union_agg("sketch", log2_entries).over(
        Window.orderBy("folder_date")
    )
    return daily_sketches.select(
        "folder_date",
        "n_rows",
        F.theta_sketch_estimate("sketch").alias("n_products"),
        F.theta_sketch_estimate(cumulative_sketch).alias("n_products_to_date"),
    )
