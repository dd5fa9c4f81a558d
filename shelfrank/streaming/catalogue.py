"""Streaming jobs that update the category table, the product store and the API health report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfrank.jobs.crawling import apply_trees
from shelfrank.jobs.loading import apply_landed
from shelfrank.operators.cleaning import parse_file_records
from shelfrank.operators.crawl_reports import summarize_hourly_health
from shelfrank.operators.paging import response_outcomes
from shelfrank.sources.counters import CounterTable
from shelfrank.sources.table_set import TableSet
from shelfrank.streaming.repeats import deduplicate_stream
from shelfrank.streaming.sink import start_table_sink

_PAGE_HEALTH = CounterTable("page_health", keys=("fetch_date", "fetch_hour"))


def sync_categories(
    trees: DataFrame, crawl_path: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert categories from incoming trees. Each row records its source tree, so arrival order does not matter."""
    return start_table_sink(trees, crawl_path, "category_sync", apply_trees, interval)


def load_files(
    files: DataFrame, store_path: str, interval: str | None = None
) -> StreamingQuery:
    """Insert new products from incoming files into the store and quarantine invalid input."""
    return start_table_sink(
        parse_file_records(files), store_path, "load_files", apply_landed, interval
    )


def watch_page_health(
    pages: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of product API responses. Late responses count towards the hour they were fetched in."""

    def update_counts(tables: TableSet, outcomes: DataFrame) -> None:
        _PAGE_HEALTH.add(tables, summarize_hourly_health(outcomes))

    return start_table_sink(
        deduplicate_stream(response_outcomes(pages), "response_id"),
        path,
        "page_health",
        update_counts,
        interval,
    )


def read_page_health(spark: SparkSession, path: str) -> DataFrame:
    """Read the hourly counts accumulated by ``watch_page_health``."""
    return _PAGE_HEALTH.read(TableSet(spark, path))
