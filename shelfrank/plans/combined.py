"""Queries that combine lexical and dense retrieval."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.scoring import DEFAULT_TOP_K
from shelfrank.jobs.training import train_ranker
from shelfrank.operators import dense, fusion, lexical
from shelfrank.operators.evaluation import get_graded_pairs
from shelfrank.operators.ranker import with_pair_features
from shelfrank.plans.inputs import Inputs
from shelfrank.session import run_concurrently

FUSED_LIST_LENGTH = 50
RERANKED_CANDIDATES = 100


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each query's top 50 lexical and top 50 dense hits into a top 10 using reciprocal rank fusion."""
    return fusion.fuse_rankings(
        *_run_lexical_and_dense(Inputs(spark, data_dir), FUSED_LIST_LENGTH, skip=0)
    )


def ranker_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between the default lexical and dense hits for each query."""
    inputs = Inputs(spark, data_dir)
    return fusion.compute_ranking_overlap(
        inputs.queries(),
        *_run_lexical_and_dense(inputs, DEFAULT_TOP_K, dense.SKIPPED_HITS)
    )


def bm25_dense_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each query's top 100 lexical candidates by cosine similarity and return the top 10."""
    inputs = Inputs(spark, data_dir)
    index, encoder = run_concurrently(spark, inputs.index, inputs.encoder)
    return fusion.rerank(
        lexical.search(index, inputs.queries(), RERANKED_CANDIDATES),
        inputs.queries(),
        encoder,
    )


def learned_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ranker to predict relevance grades from lexical and dense features, holding out every fifth query."""
    inputs = Inputs(spark, data_dir)
    batch, encoder = run_concurrently(spark, inputs.query_batch, inputs.encoder)
    graded_pairs = get_graded_pairs(inputs["relevance_labels"], inputs.queries())
    predictions = train_ranker(
        with_pair_features(batch, graded_pairs, inputs.queries(), encoder),
        inputs.layout.results,
    )
    return predictions.select(
        "query_id", "product_id", "held_out", "mean_grade", "predicted"
    )


def _run_lexical_and_dense(inputs: Inputs, n: int, skip: int) -> list[DataFrame]:
    return run_concurrently(
        inputs.spark,
        lambda: lexical.get_top_hits(inputs.query_batch(), n),
        lambda: dense.search(inputs.vectors(), inputs.queries(), n, skip),
    )
