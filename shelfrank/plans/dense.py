"""Dense retrieval queries that embed product names and search queries and rank by cosine similarity."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.scoring import DEFAULT_TOP_K
from shelfrank.jobs import embedding
from shelfrank.operators import cleaning, dense, evaluation
from shelfrank.operators.encoders import Encoder
from shelfrank.operators.nearest import nearest, neighbours
from shelfrank.operators.vector_index import find_similar_products
from shelfrank.plans.inputs import Inputs
from shelfrank.sources.tables import table_path
from shelfrank.sources.workspace import materialize, new_folder_path

logger = logging.getLogger(__name__)

SENTENCE_MODEL_SETTING = "spark.shelfrank.sentenceModel"
HIT_COLUMNS = ["query_id", "rank", "product_id", "score"]


def embed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each product name once as a unit vector, save the embeddings and return the saved rows."""
    return (
        Inputs(spark, data_dir)
        .save_vectors()
        .vectors.select("product_id", "n_known", "embedding")
    )


def incremental_embedding_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save embeddings for existing products, then encode and append only the newly landed products."""
    inputs = Inputs(spark, data_dir)
    inputs.save_vectors()
    new_products = cleaning.find_new_products(
        inputs["landed_products"], inputs["products"]
    )
    embedding.add_products(new_products, inputs.layout.vectors)
    vectors = embedding.read_vectors(spark, inputs.layout.vectors)
    return vectors.select(
        "product_id", (F.col("generation") > 0).alias("is_new"), "embedding"
    )


def reembed_renamed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-embed renamed products from their latest landed names so that dense search uses no stale embeddings."""
    inputs = Inputs(spark, data_dir)
    inputs.save_vectors()
    embedding.rename_products(
        cleaning.get_latest_versions(inputs["landed_products"]), inputs.layout.vectors
    )
    vectors = embedding.read_vectors(spark, inputs.layout.vectors)
    return vectors.select(
        "product_id", (F.col("generation") > 0).alias("is_renamed"), "embedding"
    )


def dense_search(
    spark: SparkSession,
    data_dir: str,
    n: int = DEFAULT_TOP_K,
    skip: int = dense.SKIPPED_HITS,
) -> DataFrame:
    """Save the product embeddings, then return the top ``n`` hits per query after skipping the first ``skip``."""
    inputs = Inputs(spark, data_dir)
    return dense.search(inputs.save_vectors(), inputs.queries(), n, skip)


def pretrained_sentence_search(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Do the dense search with the caller's sentence model: a folder with ``model.onnx`` and ``tokenizer.json``.

    The folder is given here or in the setting ``spark.shelfrank.sentenceModel``. Without either, the pretrained word
    vectors of the data folder are the model, and a warning says so.
    """
    inputs = Inputs(spark, data_dir)
    if not (model_path := model_path or spark.conf.get(SENTENCE_MODEL_SETTING, None)):
        model_path = table_path(data_dir, "token_vectors")
        logger.warning(
            "%s is not set, so the word vectors at %s encode the texts",
            SENTENCE_MODEL_SETTING,
            model_path,
        )
    products = embedding.build_vectors(
        inputs.names(), model_path, inputs.layout.vectors
    )
    return dense.search(products, inputs.queries())


def dense_feedback_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run dense search with two rounds of pseudo-relevance feedback and return the final ranking."""
    inputs = Inputs(spark, data_dir)
    encoder = inputs.encoder()
    return dense.feedback_search(
        _encode_nonzero_products(inputs, encoder),
        _encode_nonzero_queries(inputs, encoder),
    )


def dense_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-query NDCG of the dense ranking from relevance labels, for comparison with the lexical ranking."""
    inputs = Inputs(spark, data_dir)
    graded_pairs = evaluation.get_graded_pairs(
        inputs["relevance_labels"], inputs.queries()
    )
    scored_pairs = evaluation.with_dense_score(
        graded_pairs, inputs["products"], inputs.queries(), inputs.encoder()
    )
    return evaluation.compute_ndcg(scored_pairs)


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 exact nearest neighbours of each externally generated embedding, excluding self-matches."""
    vectors = dense.normalize_valid_vectors(
        Inputs(spark, data_dir)["embeddings"]
    ).withColumnRenamed("vec_id", "product_id")
    return neighbours(vectors, DEFAULT_TOP_K).withColumnRenamed("product_id", "vec_id")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the product name embeddings into 32 cells, and save the centroids and the vectors by cell."""
    inputs = Inputs(spark, data_dir)
    assignments = embedding.build_clusters(
        _encode_nonzero_products(inputs, inputs.encoder()), inputs.layout.vectors
    )
    return assignments.select("product_id", "cell", "distance")


def approx_dense_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a vector index, then run approximate search by probing each query's nearest cells."""
    inputs = Inputs(spark, data_dir)
    encoder = inputs.encoder()
    embedding.build_vector_index(
        _encode_nonzero_products(inputs, encoder), inputs.layout.vectors
    )
    index = embedding.load_vector_index(spark, inputs.layout.vectors)
    return index.search(_encode_nonzero_queries(inputs, encoder), DEFAULT_TOP_K).select(
        *HIT_COLUMNS
    )


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbours per product by name embedding, without comparing all pairs."""
    inputs = Inputs(spark, data_dir)
    similar_products = find_similar_products(
        _encode_nonzero_products(inputs, inputs.encoder()), DEFAULT_TOP_K
    )
    return similar_products.withColumnRenamed("neighbour_id", "similar_id")


def train_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train word vectors on product names alone and save them as an encoder that needs no pretrained weights."""
    inputs = Inputs(spark, data_dir)
    word_vectors = embedding.train_encoder(
        inputs.names(), inputs.analyzer(), new_folder_path(spark, "encoder")
    )
    return word_vectors.withColumnRenamed("token", "word")


def learned_dense_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an encoder on the catalogue and run dense search on the names and queries with an in-vocabulary word."""
    inputs = Inputs(spark, data_dir)
    encoder_path = new_folder_path(spark, "encoder")
    embedding.train_encoder(inputs.names(), inputs.analyzer(), encoder_path)
    products = embedding.build_vectors(
        inputs.names(), encoder_path, inputs.layout.vectors
    )
    queries = materialize(dense.encode_queries(inputs.queries(), products.encoder))
    return nearest(
        queries.where("n_known > 0"),
        products.vectors.where("n_known > 0"),
        DEFAULT_TOP_K,
    ).select(*HIT_COLUMNS)


def _encode_nonzero_products(inputs: Inputs, encoder: Encoder) -> DataFrame:
    """Encode the product names, materialize the embeddings for reuse and drop zero vectors."""
    vectors = dense.encode_products(inputs.names(), encoder)
    return dense.drop_zero_vectors(
        materialize(vectors.select("product_id", "embedding"))
    )


def _encode_nonzero_queries(inputs: Inputs, encoder: Encoder) -> DataFrame:
    """Encode the query batch, materialize the embeddings for reuse and drop zero vectors."""
    vectors = dense.encode_queries(inputs.queries(), encoder)
    return dense.drop_zero_vectors(materialize(vectors.select("query_id", "embedding")))
