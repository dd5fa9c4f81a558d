"""Search entry points for text queries by model type, batches of requests, and autocomplete."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.scoring import DEFAULT_TOP_K
from shelfrank.jobs.embedding import load_vectors
from shelfrank.jobs.indexing import load_index
from shelfrank.operators import dense, lexical
from shelfrank.operators.completions import completions
from shelfrank.operators.index import SearchIndex
from shelfrank.operators.requests import (
    DENSE_MODEL,
    LEXICAL_MODEL,
    answer_dense,
    answer_lexical,
    filter_valid_requests,
    find_unknown_model_requests,
)
from shelfrank.session import run_concurrently
from shelfrank.sources.layout import Layout
from shelfrank.sources.table_set import TableSet, changing, save_table


def create_query_batch(spark: SparkSession, texts: Sequence[str]) -> DataFrame:
    """Create a query DataFrame from ``texts``, with query ids starting at 0."""
    query_ids = pa.array(range(len(texts)), pa.int64())
    return spark.createDataFrame(
        pa.table({"query_id": query_ids, "query_text": pa.array(texts, pa.string())})
    )


def search(
    layout: Layout,
    queries: DataFrame,
    model_type: str = LEXICAL_MODEL,
    n: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Search a shop's saved index or vectors, returning query_id, rank, product_id, name and score."""
    if model_type == LEXICAL_MODEL:
        return lexical.search(
            load_index(queries.sparkSession, layout.index), queries, n
        )
    if model_type == DENSE_MODEL:
        return dense.search(
            load_vectors(queries.sparkSession, layout.vectors), queries, n
        )
    raise ValueError(
        f"unknown model type {model_type!r}; use {LEXICAL_MODEL!r} or {DENSE_MODEL!r}"
    )


def answer_requests(
    requests: DataFrame,
    index: SearchIndex,
    product_vectors: dense.ProductVectors,
    path: str,
) -> DataFrame:
    """Run each search request with the model and the number of hits that it specifies.

    Saves and returns the ``hits`` with their product names. Requests for an unknown model do not fail the job; they
    are saved alongside the hits as ``unknown_models``.
    """
    with changing(requests.sparkSession, path) as results:
        lexical_hits, dense_hits, _ = run_concurrently(
            results.spark,
            lambda: answer_lexical(
                filter_valid_requests(requests, LEXICAL_MODEL), index
            ),
            lambda: answer_dense(
                filter_valid_requests(requests, DENSE_MODEL), product_vectors
            ),
            lambda: results.replace(
                "unknown_models", find_unknown_model_requests(requests)
            ),
        )
        return results.replace("hits", lexical_hits.unionByName(dense_hits))


def build_completions(
    requests: DataFrame, index_terms: DataFrame, path: str
) -> DataFrame:
    """Save and return the autocomplete table, sorted within each file so that lookups can skip most of the data."""
    return save_table(
        completions(requests, index_terms).sortWithinPartitions("typed", "rank"),
        path,
        "completions",
    )


def complete(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Return the saved phrases that start with ``prefix``, in rank order."""
    matches = (
        TableSet(spark, path)
        .read("completions")
        .where(F.col("typed") == prefix.lower())
    )
    return [row.phrase for row in sorted(matches.collect())]
