"""Queries that run and evaluate lexical (BM25) product search."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.scoring import DEFAULT_TOP_K
from shelfrank.jobs import daily, exchange, indexing
from shelfrank.operators import evaluation, lexical
from shelfrank.operators.index import SearchIndex
from shelfrank.plans.inputs import Inputs


def bm25_search(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_K
) -> DataFrame:
    """Save the index, then search it for the top ``n`` products per query."""
    inputs = Inputs(spark, data_dir)
    return lexical.search(
        indexing.load_index(spark, inputs.save_index()), inputs.queries(), n
    )


def bm25_symmetric_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search with the same analysis for queries and product names, so punctuation and stop words are ignored."""
    inputs = Inputs(spark, data_dir)
    return lexical.search(inputs.index(), inputs.queries(), symmetric=True)


def bm25_document_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank long documents for long queries, indexing each document as a product with its text as the name."""
    inputs = Inputs(spark, data_dir)
    index = SearchIndex.of(
        inputs["documents"].toDF("product_id", "name"),
        inputs.analyzer(),
        keep_names=False,
    )
    hits = lexical.search_long_texts(
        index, inputs["benchmark"].toDF("query_id", "query_text")
    )
    return hits.withColumnsRenamed({"query_id": "item_id", "product_id": "doc_id"})


def imported_index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the index as JSON, reimport it, and run the query batch using only the imported index."""
    inputs = Inputs(spark, data_dir)
    exchange.export_json(inputs.index(), inputs.layout.results)
    exchange.import_json(spark, inputs.layout.results, inputs.layout.index)
    return lexical.search(
        indexing.load_index(spark, inputs.layout.index), inputs.queries()
    )


def landing_to_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed records into the store, rebuild the index, and run the query batch."""
    inputs = Inputs(spark, data_dir)
    inputs.copy_store()
    return daily.load_index_and_search(
        "all landed records",
        inputs["landed_products"],
        inputs.queries(),
        inputs.analyzer(),
        inputs.layout,
    )


def filtered_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank only the products that pass each query's colour and price filters."""
    inputs = Inputs(spark, data_dir)
    return lexical.filtered_search(
        inputs.index(), inputs["search_queries"], inputs["products"]
    )


def search_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each query's matches by brand and by colour, for faceted search."""
    inputs = Inputs(spark, data_dir)
    return lexical.count_facets(inputs.index(), inputs.queries(), inputs["products"])


def bm25_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each top hit's BM25 score as per-term contributions."""
    inputs = Inputs(spark, data_dir)
    return lexical.explain_hits(inputs.index(), inputs.queries())


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute DCG@10 and NDCG@10 for each query's lexical ranking from the relevance labels."""
    inputs = Inputs(spark, data_dir)
    graded_pairs = evaluation.get_graded_pairs(
        inputs["relevance_labels"], inputs.queries()
    )
    return evaluation.compute_ndcg(
        evaluation.with_lexical_score(graded_pairs, inputs.query_batch())
    )


def bm25_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare nine combinations of ``k`` and ``b`` by the mean relevance grade of their hits."""
    inputs = Inputs(spark, data_dir)
    graded_pairs = evaluation.get_graded_pairs(
        inputs["relevance_labels"], inputs.queries()
    )
    return evaluation.sweep_parameters(inputs.query_batch(), graded_pairs)
