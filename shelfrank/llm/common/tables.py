"""Schemas and reader for the input tables of the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.tables import table_path

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic bigint",
    "benchmark": "item_id bigint, text string, answer string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Extra columns are ignored and missing columns are null."""
    return spark.read.schema(CORPUS_TABLES[name]).parquet(table_path(data_dir, name))
