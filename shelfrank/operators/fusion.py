"""Fusion, reranking and comparison of lexical and dense search results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scoring import DEFAULT_TOP_K, ranking_order
from shelfrank.functions.vectors import dot
from shelfrank.operators.dense import encode_queries
from shelfrank.operators.encoders import Encoder
from shelfrank.operators.grouping import top_n_per_key
from shelfrank.operators.lookup import Lookup

# The damping constant of reciprocal rank fusion (Cormack, Clarke and Buettcher, 2009).
RRF_RANK_CONSTANT = 60


def fuse_rankings(
    lexical_hits: DataFrame, dense_hits: DataFrame, n: int = DEFAULT_TOP_K
) -> DataFrame:
    """Merge two rankings with reciprocal rank fusion (RRF), which does not require comparable scores."""
    columns = ["query_id", "product_id", "rank"]
    all_hits = lexical_hits.select(*columns).union(dense_hits.select(*columns))
    fused = all_hits.groupBy("query_id", "product_id").agg(
        F.sum(1 / (RRF_RANK_CONSTANT + F.col("rank") + 1)).alias("fused")
    )
    return top_n_per_key(fused, ["query_id"], ranking_order("fused"), n).select(
        "query_id", "rank", "product_id", "fused"
    )


def with_cosine(pairs: DataFrame, queries: DataFrame, encoder: Encoder) -> DataFrame:
    """Add ``cosine`` similarity to rows with ``query_id``, ``product_id`` and ``name``, treating null text as empty."""
    query_vectors = encode_queries(queries.fillna("", ["query_text"]), encoder)
    query_lookup = Lookup(
        query_vectors.select("query_id", F.col("embedding").alias("asked")), "query_id"
    )
    joined = query_lookup.join(
        encoder.encode(pairs.fillna("", ["name"]), "name"), "product_id"
    )
    return joined.select(
        *pairs.columns, dot(F.col("asked"), F.col("embedding")).alias("cosine")
    )


def rerank(
    candidates: DataFrame, queries: DataFrame, encoder: Encoder, n: int = DEFAULT_TOP_K
) -> DataFrame:
    """Rerank lexical hits by cosine similarity. Only the candidates' names are encoded, not the whole catalogue."""
    scored_candidates = with_cosine(
        candidates.select("product_id", "query_id", "name", "score"), queries, encoder
    )
    top_hits = top_n_per_key(
        scored_candidates, ["query_id"], ranking_order("cosine"), n
    )
    return top_hits.select("query_id", "rank", "product_id", "score", "cosine")


def compute_ranking_overlap(
    queries: DataFrame, lexical_hits: DataFrame, dense_hits: DataFrame
) -> DataFrame:
    """Count lexical hits, dense hits and their overlap for each query with non-null text."""
    join_keys = ["query_id", "product_id"]
    lexical = lexical_hits.select(*join_keys, F.lit(True).alias("lexical"))
    all_hits = lexical.join(
        dense_hits.select(*join_keys, F.lit(True).alias("dense")), join_keys, "full"
    )
    conditions = {
        "n_lexical": F.col("lexical"),
        "n_dense": F.col("dense"),
        "n_common": F.col("lexical") & F.col("dense"),
    }
    return (
        queries.where(F.col("query_text").isNotNull())
        .select("query_id")
        .unionByName(all_hits, allowMissingColumns=True)
        .groupBy("query_id")
        .agg(
            *(
                F.count_if(condition).cast("int").alias(name)
                for name, condition in conditions.items()
            )
        )
    )
