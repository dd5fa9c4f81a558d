"""Ranking evaluation against graded relevance judgments."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scoring import DEFAULT_TOP_K, ranking_order
from shelfrank.operators.encoders import Encoder
from shelfrank.operators.fusion import with_cosine
from shelfrank.operators.grouping import top_n_per_key
from shelfrank.operators.pair_scoring import pair_score, with_shared_terms
from shelfrank.operators.query_batch import QueryBatch
from shelfrank.sources.workspace import materialize

K_GRID = (0.6, 1.2, 2.0)
B_GRID = (0.25, 0.75, 1.0)


def get_graded_pairs(labels: DataFrame, queries: DataFrame) -> DataFrame:
    """Return the ``mean_grade`` of each graded query-product pair for the given queries."""
    labels_by_pair = labels.where(F.col("grade").isNotNull()).groupBy(
        "product_id", "query_id"
    )
    return labels_by_pair.agg(F.avg("grade").alias("mean_grade")).join(
        queries, "query_id", "left_semi"
    )


def with_lexical_score(graded_pairs: DataFrame, batch: QueryBatch) -> DataFrame:
    """Add the lexical ``score`` to the graded pairs whose product is indexed."""
    return with_shared_terms(batch, graded_pairs).select(
        *graded_pairs.columns, pair_score(batch.index.corpus).alias("score")
    )


def with_dense_score(
    graded_pairs: DataFrame, products: DataFrame, queries: DataFrame, encoder: Encoder
) -> DataFrame:
    """Add cosine similarity as ``score`` to the graded pairs whose product is in ``products``."""
    pairs_with_names = graded_pairs.join(
        products.select("product_id", "name"), "product_id"
    )
    return with_cosine(pairs_with_names, queries, encoder).select(
        *graded_pairs.columns, F.col("cosine").alias("score")
    )


def compute_ndcg(scored_pairs: DataFrame, n: int = DEFAULT_TOP_K) -> DataFrame:
    """Compute DCG and NDCG at cutoff ``n`` for each query, ranking its graded products by score."""
    scored_pairs = materialize(scored_pairs)

    def compute_dcg(order_by: Sequence[Column], alias: str) -> DataFrame:
        dcg = F.sum(F.col("mean_grade") / F.log2(F.col("rank") + 2))
        return (
            top_n_per_key(scored_pairs, ["query_id"], order_by, n)
            .groupBy("query_id")
            .agg(dcg.alias(alias))
        )

    return (
        scored_pairs.groupBy("query_id")
        .agg(F.count("*").alias("n_judged"))
        .join(compute_dcg(ranking_order(), "dcg"), "query_id")
        .join(compute_dcg([F.desc("mean_grade")], "ideal"), "query_id")
        .select(
            "query_id", "n_judged", "dcg", F.try_divide("dcg", "ideal").alias("ndcg")
        )
    )


def sweep_parameters(
    batch: QueryBatch,
    graded_pairs: DataFrame,
    ks: Sequence[float] = K_GRID,
    bs: Sequence[float] = B_GRID,
    n: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Run a grid search over ``k`` and ``b``, reporting the mean grade across all queries' top ``n`` graded matches.

    Terms are matched once; only the scores are recomputed for each combination.
    """
    param_grid = F.inline(
        F.array(
            *(
                F.struct(F.lit(k).alias("k"), F.lit(b).alias("b"))
                for k, b in product(ks, bs)
            )
        )
    )
    matched_pairs = materialize(
        with_shared_terms(batch, graded_pairs).drop("name")
    ).where(F.size("shared") > 0)
    score = pair_score(batch.index.corpus, F.col("k"), F.col("b")).alias("score")
    scored_pairs = matched_pairs.select("*", param_grid).select(
        "k", "b", *graded_pairs.columns, score
    )
    hits = top_n_per_key(scored_pairs, ["query_id", "k", "b"], ranking_order(), n)
    all_combinations = graded_pairs.sparkSession.range(1, numPartitions=1).select(
        param_grid
    )
    return (
        hits.unionByName(all_combinations, allowMissingColumns=True)
        .groupBy(
            *(
                F.col(parameter).cast("decimal(3,2)").alias(parameter)
                for parameter in ("k", "b")
            )
        )
        .agg(
            F.count("product_id").alias("n_hits"),
            F.avg("mean_grade").alias("mean_grade"),
        )
    )
