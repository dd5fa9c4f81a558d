"""Export and import the index as five folders of JSON Lines, for systems that do not read Parquet.

* ``term_maps``: per term, a map from product id to the term frequency in that product's name;
* ``lengths``, ``distinct_terms`` and ``names``: one value per product id;
* ``stop_words``: the words excluded from the index, needed for queries and updates.

Product ids are written as strings, because they serve as JSON keys.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.jobs.indexing import save_index
from shelfrank.operators.analysis import Analyzer
from shelfrank.operators.index import SearchIndex
from shelfrank.operators.term_maps import build_term_map_parts
from shelfrank.session import run_concurrently

_TERM_MAP_SCHEMA = "term string, part bigint, n_parts bigint, documents map<string, bigint>, is_whole boolean"
# Outputs keyed by product id, mapped to the name and type of their value column.
_PRODUCT_MAP_COLUMNS = {
    "names": ("name", "string"),
    "lengths": ("doc_len", "int"),
    "distinct_terms": ("n_unique", "int"),
}


def export_json(index: SearchIndex, path: str) -> None:
    """Write the index to a new folder. A frequent term's map is split across lines, so no task holds all of it."""
    spark = index.documents.sparkSession
    writers = {
        "term_maps": build_term_map_parts(index).write.partitionBy("is_whole"),
        "stop_words": spark.createDataFrame(
            pa.table({"word": pa.array(index.analyzer.stop_words, pa.string())})
        ).write,
    }
    for folder, (column, _) in _PRODUCT_MAP_COLUMNS.items():
        writers[folder] = index.documents.select(
            F.col("product_id").cast("string"), column
        ).write
    run_concurrently(
        spark,
        *(
            partial(writer.json, f"{path}/{folder}")
            for folder, writer in writers.items()
        ),
    )


def read_term_map_parts(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported term maps, one row per part. Fails on malformed lines."""
    return spark.read.json(f"{path}/term_maps", _TERM_MAP_SCHEMA, mode="FAILFAST")


def import_json(spark: SparkSession, path: str, index_path: str) -> None:
    """Import a JSON export as a searchable index, without re-analysing the product names."""
    analyzer = Analyzer.from_table(
        spark.read.json(f"{path}/stop_words", "word string", mode="FAILFAST")
    )
    term_counts = (
        read_term_map_parts(spark, path)
        .select("term", F.explode("documents").alias("product_id", "tf"))
        .groupBy("product_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("term", F.col("tf").cast("int")))
            ).alias("term_counts")
        )
    )
    names, lengths, distinct_terms = (
        spark.read.json(
            f"{path}/{folder}",
            f"product_id string, {column} {data_type}",
            mode="FAILFAST",
        )
        for folder, (column, data_type) in _PRODUCT_MAP_COLUMNS.items()
    )
    documents = (
        names.join(lengths, "product_id")
        .join(distinct_terms, "product_id")
        .join(term_counts, "product_id", "left")
        .withColumn("product_id", F.col("product_id").cast("bigint"))
        .withColumn("term_counts", F.coalesce("term_counts", F.create_map()))
    )
    save_index(documents, analyzer, index_path)
