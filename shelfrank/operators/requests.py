"""Batch search and analytics over a search request log.

A few query texts account for most requests, so each distinct text is searched once and its hits are joined back
to the matching requests.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scoring import DEFAULT_TOP_K
from shelfrank.operators.analysis import Analyzer
from shelfrank.operators.bulk_search import search_texts
from shelfrank.operators.dense import SKIPPED_HITS, ProductVectors, skip_top_hits
from shelfrank.operators.grouping import fingerprint
from shelfrank.operators.index import SearchIndex, with_document_frequency
from shelfrank.operators.lookup import Lookup
from shelfrank.operators.nearest import nearest
from shelfrank.sources.workspace import materialize

# Supported values of a request's model_type (case-sensitive).
LEXICAL_MODEL = "bm25"
DENSE_MODEL = "BERT"


@dataclass(frozen=True)
class _Demand:
    """The distinct query ``texts`` in a set of requests, each with its maximum requested hit count as ``depth``."""

    texts: DataFrame
    max_depth: int

    @classmethod
    def of(cls, requests: DataFrame) -> "_Demand":
        texts = materialize(
            requests.groupBy("query_text").agg(
                F.max("top_n").cast("bigint").alias("depth")
            )
        )
        return cls(texts, texts.agg(F.max("depth")).first()[0] or 1)


def _join_hits_to_requests(
    hits: DataFrame, product_names: DataFrame, requests: DataFrame
) -> DataFrame:
    """Add product names to the hits and return the first ``top_n`` hits for each distinct request."""
    columns = ["rank", "product_id", "name", "score"]
    named_hits = hits.join(product_names.select("product_id", "name"), "product_id")
    hits_lookup = Lookup(named_hits.select("query_text", *columns), "query_text")
    return (
        hits_lookup.join(requests.distinct(), "request_id")
        .where("rank < top_n")
        .select("request_id", *columns)
    )


def filter_valid_requests(requests: DataFrame, model_type: str) -> DataFrame:
    """Return the requests for ``model_type`` that have a non-null query text and ask for at least one hit."""
    filtered = requests.where(
        (F.col("model_type") == model_type) & F.isnotnull("query_text")
    )
    return (
        filtered.select("request_id", "query_text", "top_n")
        .fillna(DEFAULT_TOP_K, ["top_n"])
        .where("top_n >= 1")
    )


def find_unknown_model_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct requests whose model type is null or unsupported."""
    return requests.where(
        F.isnull("model_type") | ~F.col("model_type").isin(LEXICAL_MODEL, DENSE_MODEL)
    ).distinct()


def answer_lexical(requests: DataFrame, index: SearchIndex) -> DataFrame:
    """Return lexical hits with product names for requests from ``filter_valid_requests``."""
    demand = _Demand.of(requests)
    return _join_hits_to_requests(
        search_texts(index, demand.texts, demand.max_depth), index.documents, requests
    )


def answer_dense(requests: DataFrame, products: ProductVectors) -> DataFrame:
    """Return dense hits with product names for requests from ``filter_valid_requests``.

    Texts with identical embeddings are searched only once.
    """
    demand = _Demand.of(requests)
    encoded = products.encoder.encode(demand.texts, "query_text")
    fingerprinted = materialize(
        encoded.withColumn("query_id", fingerprint(F.col("embedding")))
    )
    queries = fingerprinted.groupBy("query_id", "embedding").agg(
        (F.max("depth") + SKIPPED_HITS).alias("depth")
    )
    hits = skip_top_hits(
        nearest(queries, products.vectors, demand.max_depth + SKIPPED_HITS)
    )
    hits_by_text = Lookup(hits, "query_id").join(
        fingerprinted.drop("embedding"), "query_text"
    )
    return _join_hits_to_requests(
        hits_by_text.where("rank < depth"), products.vectors, requests
    )


def compute_product_exposure(requests: DataFrame, index: SearchIndex) -> DataFrame:
    """Compute each indexed product's impression count and best rank across lexical requests."""
    valid_requests = filter_valid_requests(requests, LEXICAL_MODEL)
    demand = _Demand.of(valid_requests)
    impressions = (
        search_texts(index, demand.texts, demand.max_depth)
        .join(
            valid_requests.distinct().groupBy("query_text", "top_n").count(),
            "query_text",
        )
        .where("rank < top_n")
        .groupBy("product_id")
        .agg(F.sum("count").alias("n_shown"), F.min("rank").alias("best_rank"))
    )
    return (
        index.documents.select("product_id")
        .join(impressions, "product_id", "left")
        .fillna(0, ["n_shown"])
    )


def compute_request_term_weights(requests: DataFrame, index: SearchIndex) -> DataFrame:
    """Return one row per distinct request and query term, with the term's ``df`` and query ``weight``."""
    terms = index.analyzer.query_terms(
        requests.select("request_id", "query_text").distinct()
    ).drop("query_text")
    term_stats = with_document_frequency(materialize(terms), index.terms, "request_id")
    weight = (index.idf() * index.query_impact()).alias("weight")
    return term_stats.select(
        "request_id", "term", "occurrences", "query_len", "df", weight
    )


def find_zero_hit_texts(requests: DataFrame, index_terms: DataFrame) -> DataFrame:
    """Return the query texts with no indexed terms, with their request count and first and last request dates."""
    dated_requests = requests.where("query_text IS NOT NULL").withColumn(
        "day", F.to_date("requested_at")
    )
    texts = dated_requests.groupBy("query_text").agg(
        F.count_distinct("request_id").alias("n_requests"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )
    # Every text yields at least one term, which may be the empty string.
    terms = with_document_frequency(
        materialize(Analyzer().query_terms(texts)), index_terms, "query_text"
    )
    return (
        terms.groupBy(*texts.columns)
        .agg(F.max("df").alias("df"))
        .where("df = 0")
        .drop("df")
    )


def count_daily_term_demand(requests: DataFrame) -> DataFrame:
    """Count the requests containing each non-empty term per day. The requests must already be deduplicated."""
    terms = (
        Analyzer()
        .query_terms(requests.select("requested_at", "query_text"))
        .where("term != ''")
    )
    return terms.groupBy(F.to_date("requested_at").alias("request_date"), "term").agg(
        F.count("*").alias("n_requests")
    )
