"""Queries for the category table and product list pagination."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.jobs import crawling
from shelfrank.operators import paging
from shelfrank.operators.categories import parse_category_trees
from shelfrank.plans.inputs import Inputs


def category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the category trees to one row per entry and flag invalid links."""
    return (
        parse_category_trees(Inputs(spark, data_dir)["category_trees"])
        .where("child_pos IS NOT NULL")
        .drop("fetched_at")
    )


def category_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the category table from the trees, resetting the crawl cursor of every listed category."""
    inputs = Inputs(spark, data_dir)
    path = inputs.copy_categories()
    crawling.sync_categories(inputs["category_trees"], path)
    return crawling.read_categories(spark, path)


def category_bootstrap(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Bootstrap a crawl: the first run creates the category table, and later runs resume from its cursors."""
    inputs = Inputs(spark, data_dir)
    path = inputs.layout.crawl
    responses = paging.get_first_responses(inputs["product_pages"])
    for _ in range(runs):
        crawling.ensure_categories(inputs["category_trees"], path)
        crawling.advance_cursors(responses, path)
    return crawling.read_categories(spark, path).select(
        "category_id", "next_offset", "complete"
    )


def advance_crawl_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the crawl once for every pending category and return the updated cursors with page and product counts."""
    inputs = Inputs(spark, data_dir)
    path = inputs.copy_categories()
    totals = paging.compute_crawl_totals(
        crawling.advance_cursors(
            paging.get_first_responses(inputs["product_pages"]), path
        )
    )
    categories = crawling.read_categories(spark, path)
    return categories.join(totals, "category_id", "left").fillna(
        0, ["total_pages", "n_fetched"]
    )


def crawl_to_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat crawl runs, retrying failures, until every pending category is complete or has no responses left."""
    inputs = Inputs(spark, data_dir)
    return crawling.catch_up_cursors(inputs["product_pages"], inputs.copy_categories())


def fetch_products(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    n_categories: int = crawling.CATEGORIES_PER_RUN,
) -> DataFrame:
    """Run the daily fetch for ``run_date`` (default today) and read the products back from its landing directory."""
    inputs = Inputs(spark, data_dir)
    run_date = run_date or date.today()
    landing = inputs.landing()
    crawling.fetch_products(
        inputs["product_pages"],
        inputs.copy_categories(),
        landing,
        run_date,
        n_categories,
    )
    return landing.fetched(run_date).selectExpr(
        "categoryId AS category_id",
        "pageOffset + itemPos AS list_position",
        "categoryName AS category_name",
        "id AS product_id",
        "name",
    )


def page_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all recorded pages to one row per listed product."""
    return paging.parse_listed_products(Inputs(spark, data_dir)["product_pages"])


def land_pages_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the landing area from all recorded pages and count its records and products by day and category."""
    inputs = Inputs(spark, data_dir)
    landing = inputs.landing()
    crawling.land_pages(inputs["product_pages"], landing)
    return (
        landing.fetched()
        .groupBy("folder_date", F.col("categoryId").alias("category_id"))
        .agg(
            F.count("*").alias("n_records"), F.count_distinct("id").alias("n_products")
        )
    )
