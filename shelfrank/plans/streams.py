"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs import crawling, embedding, indexing, loading
from shelfrank.operators.index import POSTING_COLUMNS
from shelfrank.plans.inputs import Inputs
from shelfrank.streaming import catalogue, search


def stream_category_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the category table from a stream of category tree responses, including late arrivals."""
    inputs = Inputs(spark, data_dir)
    path = inputs.copy_categories()
    catalogue.sync_categories(inputs.stream("category_trees"), path).awaitTermination()
    return crawling.read_categories(spark, path)


def stream_load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new products into the store from a stream of landed files."""
    inputs = Inputs(spark, data_dir)
    path = inputs.copy_store()
    catalogue.load_files(inputs.ordered_stream("landed_files"), path).awaitTermination()
    return loading.read_products(spark, path)


def stream_page_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the product API with hourly counts of responses, failures, throttled requests and products returned."""
    inputs = Inputs(spark, data_dir)
    catalogue.watch_page_health(
        inputs.stream("product_pages"), inputs.layout.results
    ).awaitTermination()
    return catalogue.read_page_health(spark, inputs.layout.results)


def stream_index_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the inverted index from a stream of landed records, and return its postings."""
    inputs = Inputs(spark, data_dir)
    path = inputs.save_index()
    search.update_index(
        inputs.ordered_stream("landed_products"), path
    ).awaitTermination()
    return indexing.load_index(spark, path).postings.select(*POSTING_COLUMNS)


def stream_embedding_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the product embeddings from a stream of landed records, and return the embeddings."""
    inputs = Inputs(spark, data_dir)
    inputs.save_vectors()
    search.update_vectors(
        inputs.ordered_stream("landed_products"), inputs.layout.vectors
    ).awaitTermination()
    return embedding.read_vectors(spark, inputs.layout.vectors).select(
        "product_id", "n_known", "embedding"
    )


def stream_bm25_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a stream of lexical search requests against the saved index."""
    inputs = Inputs(spark, data_dir)
    path = inputs.layout.results
    search.answer_requests(
        inputs.stream("search_requests"), inputs.save_index(), path
    ).awaitTermination()
    return search.read_hits(spark, path).drop("name")


def stream_term_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily request counts per search term, along with each term's document frequency."""
    inputs = Inputs(spark, data_dir)
    search.track_term_demand(
        inputs.stream("search_requests"), inputs.layout.results
    ).awaitTermination()
    return search.read_term_demand(spark, inputs.layout.results, inputs.terms())
