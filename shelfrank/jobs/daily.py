"""Scheduled jobs. Each runs several stages in sequence and skips completed stages on restart."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs import crawling, embedding, indexing, loading
from shelfrank.operators import lexical
from shelfrank.operators.analysis import Analyzer
from shelfrank.sources.landing import LandingArea
from shelfrank.sources.layout import Layout
from shelfrank.sources.table_set import TableSet

logger = logging.getLogger(__name__)


def ingest(
    run_date: date, pages: DataFrame, layout: Layout, n_categories: int | None = None
) -> None:
    """Fetch pending categories (all by default) into the landing area and load their products into the store.

    Fetch completion is recorded in the same commit as the cursors. A restart after that commit skips to the load,
    which reads the day's landing directory and is idempotent. Days that earlier runs left unloaded are loaded first.
    """
    spark = pages.sparkSession
    landing = LandingArea(spark, layout.landing)
    if crawling.is_fetch_complete(spark, layout.crawl, run_date):
        logger.info("The fetch of %s is already done", run_date)
    else:
        crawling.fetch_products(pages, layout.crawl, landing, run_date, n_categories)
    loading.load_missed_days(landing, layout.store, before=run_date)
    loading.load_day(landing, run_date, layout.store)


def update_search(spark: SparkSession, layout: Layout) -> None:
    """Propagate the store's new and renamed products to the index and the vectors, if they exist."""
    products = loading.read_products(spark, layout.store)
    if TableSet(spark, layout.index).exists:
        indexing.rename_products(products, layout.index)
        indexing.add_products(products, layout.index)
    if TableSet(spark, layout.vectors).exists:
        embedding.rename_products(products, layout.vectors)
        embedding.add_products(products, layout.vectors)


def remove_orphaned_products(spark: SparkSession, layout: Layout) -> None:
    """Remove products that are no longer in the store from the index and the vectors, if they exist."""
    products = loading.read_products(spark, layout.store)
    if TableSet(spark, layout.index).exists:
        indexing.keep_only(products, layout.index)
    if TableSet(spark, layout.vectors).exists:
        embedding.retain_products(products, layout.vectors)


def compact(spark: SparkSession, layout: Layout) -> None:
    """Compact small files in the store, the index and the vectors."""
    loading.compact_store(spark, layout.store)
    compact_search(spark, layout)


def compact_search(spark: SparkSession, layout: Layout) -> None:
    """Compact the index and the vectors, if they exist, merging small files and purging deleted rows."""
    if TableSet(spark, layout.index).exists:
        indexing.compact_index(spark, layout.index)
    if TableSet(spark, layout.vectors).exists:
        embedding.compact_vectors(spark, layout.vectors)


def load_index_and_search(
    run_name: str,
    records: DataFrame,
    queries: DataFrame,
    analyzer: Analyzer,
    layout: Layout,
) -> DataFrame:
    """Load landed records, rebuild the index from the store, then run the queries and save and return their hits.

    Completed stages are checkpointed in the results directory. A different ``run_name`` starts from the first stage.
    """
    spark = records.sparkSession
    results = TableSet(spark, layout.results)
    stages = {
        "load": lambda: loading.load_records(records, layout.store),
        "index": lambda: indexing.build_index(
            loading.read_products(spark, layout.store), analyzer, layout.index
        ),
        "search": lambda: results.replace(
            "hits", lexical.search(indexing.load_index(spark, layout.index), queries)
        ),
    }
    if results.notes.get("run") != run_name:
        results.notes.update(run=run_name, finished=[])
    for name, stage in stages.items():
        if name in results.notes["finished"]:
            logger.info("Stage '%s' of '%s' is already done", name, run_name)
            continue
        stage()
        results.notes["finished"].append(name)
        results.commit()
    return results.read("hits")
