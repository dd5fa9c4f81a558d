"""Export format for postings: a map from product id to term frequency for each term."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.index import SearchIndex
from shelfrank.operators.lookup import Lookup

POSTINGS_PER_MAP = 100_000


def build_term_map_parts(
    index: SearchIndex, postings_per_map: int = POSTINGS_PER_MAP
) -> DataFrame:
    """Map string product ids to term frequencies, splitting each term's map into ``n_parts`` to bound its size."""
    n_parts = F.ceil(F.col("df") / postings_per_map).alias("n_parts")
    postings = index.join_on_term(
        index.postings, Lookup(index.terms.select("term", n_parts), "term")
    )
    entry = F.struct(F.col("product_id").cast("string"), "tf")
    part = F.pmod(F.xxhash64("product_id"), "n_parts").alias("part")
    parts = postings.groupBy("term", part, "n_parts").agg(
        F.map_from_entries(F.collect_list(entry)).alias("documents")
    )
    return parts.withColumn("is_whole", F.col("n_parts") == 1)


def merge_term_map_parts(parts: DataFrame) -> DataFrame:
    """Merge each term's partial maps, for consumers that need all of its postings in a single value.

    Row size grows with the term's document frequency; ranking never uses this format.
    """
    merged_map = F.map_from_entries(
        F.flatten(F.collect_list(F.map_entries("documents")))
    )
    multipart_terms = (
        parts.where("NOT is_whole").groupBy("term").agg(merged_map.alias("documents"))
    )
    term_maps = (
        parts.where("is_whole").select("term", "documents").union(multipart_terms)
    )
    return term_maps.withColumn("df", F.size("documents").cast("bigint"))
