"""Queries that analyse product names and build, update and inspect the inverted index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.scoring import idf
from shelfrank.jobs import exchange, indexing
from shelfrank.operators import analysis, cleaning
from shelfrank.operators.index import (
    POSTING_COLUMNS,
    summarize_corpus,
    weighted_postings,
)
from shelfrank.operators.term_maps import merge_term_map_parts
from shelfrank.plans.inputs import Inputs
from shelfrank.sources.table_set import save_table


def analyze_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product name's tokens after tokenization, stop word removal and stemming."""
    inputs = Inputs(spark, data_dir)
    return inputs.analyzer().trace(inputs.names())


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the word-to-stem dictionary from product names."""
    inputs = Inputs(spark, data_dir)
    return analysis.build_stem_dictionary(inputs.names(), inputs.analyzer())


def document_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document length and distinct term count for each product."""
    inputs = Inputs(spark, data_dir)
    return (
        inputs.analyzer()
        .documents(inputs.names())
        .select("product_id", "doc_len", "n_unique")
    )


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index size and the corpus statistics used for ranking."""
    inputs = Inputs(spark, data_dir)
    return summarize_corpus(inputs.analyzer().documents(inputs.names()))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate stop words: terms that appear in at least 2% of product names."""
    inputs = Inputs(spark, data_dir)
    return analysis.find_frequent_terms(inputs.names(), inputs.analyzer())


def term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's document frequency, total occurrences and inverse document frequency."""
    inputs = Inputs(spark, data_dir)
    return inputs.terms().withColumn(
        "idf", idf(F.col("df"), inputs["products"].count())
    )


def posting_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the BM25 weight of every posting for use by a search serving system."""
    inputs = Inputs(spark, data_dir)
    return save_table(
        weighted_postings(inputs.index()), inputs.layout.results, "weighted_postings"
    )


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the inverted index, and return the saved postings."""
    return indexing.load_index(
        spark, Inputs(spark, data_dir).save_index()
    ).postings.select(*POSTING_COLUMNS)


def export_index_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the index as JSON, read it back, and return the merged postings map for each term."""
    inputs = Inputs(spark, data_dir)
    exchange.export_json(inputs.index(), inputs.layout.results)
    return merge_term_map_parts(
        exchange.read_term_map_parts(spark, inputs.layout.results)
    )


def incremental_index_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add newly landed products to a saved index, and return term statistics before and after the update."""
    inputs = Inputs(spark, data_dir)
    path = inputs.save_index()
    previous_terms = indexing.load_index(spark, path).terms.select(
        "term", F.col("df").alias("df_before")
    )
    indexing.add_products(cleaning.get_first_versions(inputs["landed_products"]), path)
    index = indexing.load_index(spark, path)
    terms = index.terms.join(previous_terms, "term", "left").fillna(0, ["df_before"])
    return terms.select("term", "df_before", "df", "total_tf", index.idf().alias("idf"))


def reindex_renamed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a saved index with the latest landed product names, and return the changed postings."""
    inputs = Inputs(spark, data_dir)
    return indexing.rename_products(
        cleaning.get_latest_versions(inputs["landed_products"]), inputs.save_index()
    )
