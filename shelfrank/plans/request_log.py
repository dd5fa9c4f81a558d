"""Queries that replay and analyse the search request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.scoring import DEFAULT_TOP_K
from shelfrank.jobs.searching import answer_requests, build_completions
from shelfrank.operators import requests, spelling
from shelfrank.operators.bulk_search import search_texts
from shelfrank.plans.inputs import Inputs
from shelfrank.session import run_concurrently


def search_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each search request to its specified model, and return the requested number of hits."""
    inputs = Inputs(spark, data_dir)
    index, vectors = run_concurrently(spark, inputs.index, inputs.vectors)
    return answer_requests(
        inputs["search_requests"], index, vectors, inputs.layout.results
    ).drop("name")


def query_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's term frequencies and their BM25 weights using the index statistics."""
    inputs = Inputs(spark, data_dir)
    return requests.compute_request_term_weights(
        inputs["search_requests"], inputs.index()
    )


def zero_hit_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find query texts with no lexical hits, which indicate gaps in the catalogue or text analysis."""
    inputs = Inputs(spark, data_dir)
    return requests.find_zero_hit_texts(inputs["search_requests"], inputs.terms())


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest spelling corrections for query words that match no product name, to reduce zero-hit searches."""
    inputs = Inputs(spark, data_dir)
    return spelling.suggest_corrections(
        inputs["search_requests"], inputs.names(), inputs.analyzer()
    )


def query_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the autocomplete table from the most frequent queries that return hits."""
    inputs = Inputs(spark, data_dir)
    return build_completions(
        inputs["search_requests"], inputs.terms(), inputs.layout.results
    )


def product_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lexical requests and count impressions per product, including products with none."""
    inputs = Inputs(spark, data_dir)
    return requests.compute_product_exposure(inputs["search_requests"], inputs.index())


def approx_bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the top 10 hits per distinct query text, without scoring every match of frequent terms.

    Only candidates that provably cannot reach the top 10 are pruned, so the results are exact.
    """
    inputs = Inputs(spark, data_dir)
    query_texts = inputs["search_requests"].select("query_text").distinct()
    return search_texts(
        inputs.index(),
        query_texts.withColumn("depth", F.lit(DEFAULT_TOP_K)),
        DEFAULT_TOP_K,
    )
