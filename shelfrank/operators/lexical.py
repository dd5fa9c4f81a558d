"""Batch lexical search: join query terms to the postings, sum scores per product and keep the top hits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scoring import DEFAULT_TOP_K, SCORE_DECIMALS, ranking_order
from shelfrank.functions.values import normalize_label
from shelfrank.operators.grouping import repartition_by_key, top_n_per_key
from shelfrank.operators.index import SearchIndex
from shelfrank.operators.lookup import Lookup
from shelfrank.operators.max_score import PrunedSearch
from shelfrank.operators.pair_scoring import term_weights, with_shared_terms
from shelfrank.operators.query_batch import QueryBatch

# Long texts have low relative term frequencies, so their scores are small and are compared at higher precision.
LONG_TEXT_SCORE_DECIMALS = 9
# Pruning takes extra passes over the postings, which do not pay off for a smaller index.
MIN_POSTINGS_TO_PRUNE = 5_000_000


def search(
    index: SearchIndex,
    queries: DataFrame,
    n: int = DEFAULT_TOP_K,
    symmetric: bool = False,
) -> DataFrame:
    """Return the top ``n`` products, with their names, for each query (``query_id``, ``query_text``)."""
    batch = QueryBatch.of(
        index, queries.select("query_id", "query_text"), symmetric=symmetric
    )
    hits = Lookup(get_top_hits(batch, n), "product_id", batch.max_hits(n))
    hits_with_names = index.documents.join(hits.hinted(), "product_id")
    return hits_with_names.select("query_id", "rank", "product_id", "name", "score")


def search_long_texts(
    index: SearchIndex, queries: DataFrame, n: int = DEFAULT_TOP_K
) -> DataFrame:
    """Search an index of long texts. The hits do not include the document text."""
    return get_top_hits(
        QueryBatch.of(index, queries.select("query_id", "query_text")),
        n,
        LONG_TEXT_SCORE_DECIMALS,
    )


def filtered_search(
    index: SearchIndex, queries: DataFrame, products: DataFrame, n: int = DEFAULT_TOP_K
) -> DataFrame:
    """Rank only the products that match a query's ``colour`` and ``max_price`` filters. Null filters are ignored."""
    colour = normalize_label(F.col("colour"))
    batch = QueryBatch.of(
        index,
        queries.select("query_id", "query_text", colour.alias("wanted"), "max_price"),
    )
    matches = _join_postings(
        batch, products.select("product_id", colour.alias("colour"), "price")
    )
    filtered = matches.where("wanted IS NULL OR colour = wanted").where(
        "max_price IS NULL OR price <= max_price"
    )
    return _best_of(batch, filtered, n)


def count_facets(
    index: SearchIndex, queries: DataFrame, products: DataFrame
) -> DataFrame:
    """Count all matching products for each query by brand and by colour."""
    facets = {"brand": "brand_name", "colour": "colour"}
    labels = (
        normalize_label(F.col(column)).alias(facet) for facet, column in facets.items()
    )
    return (
        _join_postings(QueryBatch.of(index, queries.select("query_id", "query_text")))
        .select("product_id", "query_id")
        .distinct()
        .join(products.select("product_id", "is_selling_fast", *labels), "product_id")
        .unpivot(["query_id", "is_selling_fast"], list(facets), "facet", "facet_value")
        .where("facet_value != ''")
        .groupBy("query_id", "facet", "facet_value")
        .agg(
            F.count("*").alias("n_products"),
            F.count_if("is_selling_fast").alias("n_selling_fast"),
        )
    )


def explain_hits(
    index: SearchIndex, queries: DataFrame, n: int = DEFAULT_TOP_K
) -> DataFrame:
    """Break down the scores of each query's top ``n`` products into per-term contributions."""
    batch = QueryBatch.of(index, queries.select("query_id", "query_text"))
    hits = Lookup(get_top_hits(batch, n), "product_id", batch.max_hits(n))
    terms = with_shared_terms(batch, hits.hinted()).withColumn(
        "shared", F.explode_outer("shared")
    )
    query_weight, name_weight = term_weights(F.col("shared"), index.corpus)
    return terms.select(
        "query_id",
        "product_id",
        "shared.term",
        "rank",
        query_weight.alias("query_weight"),
        name_weight.alias("name_weight"),
        (query_weight * name_weight).alias("contribution"),
    )


def get_top_hits(
    batch: QueryBatch, n: int = DEFAULT_TOP_K, decimals: int = SCORE_DECIMALS
) -> DataFrame:
    """Return the exact top ``n`` products for each query. ``rank`` is zero-based."""
    if batch.index.corpus.n_postings < MIN_POSTINGS_TO_PRUNE:
        return _best_of(batch, _join_postings(batch), n, decimals)
    return PrunedSearch(batch, n, decimals).hits()


def _join_postings(batch: QueryBatch, attributes: DataFrame | None = None) -> DataFrame:
    """Return one row per query, product and shared term, with optional product ``attributes``.

    When the query term lookup is small, postings are repartitioned by product before the join fans out, so that
    grouping the matches by query and product needs no further shuffle.
    """
    weights = batch.lookup(batch.weighted_terms(), "term")
    postings = batch.index.postings
    if weights.is_small:
        postings = repartition_by_key(postings, "product_id")
    if attributes is not None:
        postings = postings.join(attributes, "product_id")
    return batch.index.join_on_term(postings, weights)


def _best_of(
    batch: QueryBatch,
    matches: DataFrame,
    n: int = DEFAULT_TOP_K,
    decimals: int = SCORE_DECIMALS,
) -> DataFrame:
    """Aggregate term matches into scores and keep the top ``n`` products for each query."""
    score = F.sum(F.col("weight") * batch.index.posting_impact()).alias("score")
    return _rank_hits(
        batch, matches.groupBy(batch.key, "product_id").agg(score), n, decimals
    )


def _rank_hits(
    batch: QueryBatch, scores: DataFrame, n: int, decimals: int
) -> DataFrame:
    top_hits = top_n_per_key(scores, [batch.key], ranking_order(decimals=decimals), n)
    return top_hits.select(batch.key, "rank", "product_id", "score")
