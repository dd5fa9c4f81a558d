"""Dense search: ranking by cosine similarity between query and product name embeddings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scoring import DEFAULT_TOP_K
from shelfrank.functions.values import is_finite
from shelfrank.functions.vectors import add_scaled, l2_normalize
from shelfrank.operators.encoders import Encoder
from shelfrank.operators.nearest import nearest

# By default the top hit is assumed to be a self-match, as when a product's name is used to find similar products.
SKIPPED_HITS = 1
FEEDBACK_WEIGHT = 0.75


@dataclass(frozen=True)
class ProductVectors:
    """Product name ``vectors`` (product_id, name, embedding) and the ``encoder`` that produced them."""

    vectors: DataFrame
    encoder: Encoder

    @classmethod
    def of(cls, products: DataFrame, encoder: Encoder) -> "ProductVectors":
        """Encode product names on the fly, for one-off use."""
        return cls(encode_products(products, encoder), encoder)


def encode_products(
    products: DataFrame, encoder: Encoder, keep_nameless: bool = False
) -> DataFrame:
    """Return the id, name and embedding of each named product. ``keep_nameless`` includes the rest, with nulls."""
    names = products.select("product_id", "name")
    if not keep_nameless:
        return encoder.encode(names, "name")
    # Encoders drop null text, so pass null names as empty strings to avoid a second scan of the products.
    encoded = encoder.encode(
        names.withColumn("text", F.coalesce("name", F.lit(""))), "text"
    ).drop("text")
    encoder_columns = encoded.drop(*names.columns).columns
    return encoded.withColumns(
        {
            column: F.when(F.isnotnull("name"), F.col(column))
            for column in encoder_columns
        }
    )


def encode_queries(queries: DataFrame, encoder: Encoder) -> DataFrame:
    """Return the id, text and embedding of each query with non-null text."""
    return encoder.encode(queries.select("query_id", "query_text"), "query_text")


def search(
    products: ProductVectors,
    queries: DataFrame,
    n: int = DEFAULT_TOP_K,
    skip: int = SKIPPED_HITS,
) -> DataFrame:
    """Return the top ``n`` products per query after dropping the first ``skip`` hits. ``rank`` is zero-based."""
    hits = nearest(
        encode_queries(queries, products.encoder),
        products.vectors,
        n + skip,
        carry=["name"],
    )
    return skip_top_hits(hits, skip).select(
        "query_id", "rank", "product_id", "name", "score"
    )


def skip_top_hits(hits: DataFrame, skip: int = SKIPPED_HITS) -> DataFrame:
    """Drop each query's top ``skip`` hits and renumber the remaining ranks from 0."""
    return hits.where(F.col("rank") >= skip).withColumn("rank", F.col("rank") - skip)


def feedback_search(
    vectors: DataFrame,
    query_vectors: DataFrame,
    n: int = DEFAULT_TOP_K,
    iterations: int = 2,
    weight: float = FEEDBACK_WEIGHT,
) -> DataFrame:
    """Search with Rocchio feedback: each iteration adds the weighted mean hit embedding to the original query."""
    refined_embedding = F.aggregate(
        "found",
        "embedding",
        lambda acc, hit: add_scaled(acc, hit, weight / F.size("found")),
    )
    current_queries = query_vectors
    for _ in range(iterations):
        current_queries = (
            nearest(current_queries, vectors, n, carry=["embedding"])
            .groupBy("query_id")
            .agg(F.collect_list("embedding").alias("found"))
            .join(query_vectors, "query_id")
            .withColumn("moved", refined_embedding)
            .select("query_id", l2_normalize(F.col("moved")).alias("embedding"))
        )
    return nearest(current_queries, vectors, n).select(
        "query_id", "rank", "product_id", "score"
    )


def drop_zero_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows whose embedding has at least one non-zero element."""
    return vectors.where("array_max(embedding) > 0 OR array_min(embedding) < 0")


def normalize_valid_vectors(vectors: DataFrame) -> DataFrame:
    """L2-normalize vectors from an external encoder, dropping null, empty and non-finite ones."""
    all_finite = F.forall("embedding", lambda x: x.isNotNull() & is_finite(x))
    valid_vectors = vectors.where((F.size("embedding") > 0) & all_finite)
    return valid_vectors.withColumn(
        "embedding", l2_normalize(F.col("embedding").cast("array<double>"))
    )
