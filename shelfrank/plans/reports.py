"""Reporting queries for the crawl, prices and the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import catalogue, crawl_reports, prices
from shelfrank.plans.inputs import Inputs


def crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise crawl progress per category across the fetch, landing and load stages."""
    inputs = Inputs(spark, data_dir)
    return crawl_reports.summarize_crawl_progress(
        inputs["categories"],
        inputs["product_pages"],
        inputs["landed_products"],
        inputs["products"],
    )


def unlanded_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that were fetched but never landed, with the category and page offset to refetch."""
    inputs = Inputs(spark, data_dir)
    return crawl_reports.find_unlanded_products(
        inputs["product_pages"],
        inputs["landed_files"],
        inputs["landed_products"],
        inputs["products"],
    )


def stale_store_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored prices that differ from the latest landed price, since regular loads are insert-only."""
    inputs = Inputs(spark, data_dir)
    return prices.find_stale_prices(inputs["products"], inputs["landed_products"])


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each product's daily landed records into periods of constant price (SCD Type 2)."""
    return prices.build_price_periods(Inputs(spark, data_dir)["landed_products"])


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect all categories for each product, since the store keeps only one."""
    inputs = Inputs(spark, data_dir)
    return catalogue.collect_product_categories(
        inputs["landed_products"], inputs["products"]
    )


def overlapping_category_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group categories that share products, to identify duplicate fetches in the crawl."""
    return catalogue.group_overlapping_categories(
        Inputs(spark, data_dir)["landed_products"]
    )


def catalogue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the store by category and brand."""
    inputs = Inputs(spark, data_dir)
    return catalogue.catalogue_summary(inputs["products"], inputs["categories"])


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per category, for use as price filter ranges."""
    return prices.estimate_price_quantiles(Inputs(spark, data_dir)["products"])


def approx_distinct_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct product counts, to detect when the crawl stops finding new products."""
    return crawl_reports.estimate_distinct_products_by_day(
        Inputs(spark, data_dir)["landed_products"]
    )
