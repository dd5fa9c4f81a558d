"""Jobs that save product vectors, trained encoders, clusters and the approximate vector index.

An encoder is identified by its path, which contains either

* a pretrained sentence model, as the two files ``model.onnx`` and ``tokenizer.json``; or
* word vectors, as a Parquet table of ``token`` and ``embedding``, pretrained or from ``train_encoder``.

That path is saved with the vectors, so updates and queries always use the same encoder as the products. Unnamed
products are stored as rows without a vector, so that updates can distinguish them from new products.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.sentence_model import SentenceModel
from shelfrank.operators.analysis import Analyzer
from shelfrank.operators.clustering import DEFAULT_N_CELLS, cluster
from shelfrank.operators.dense import ProductVectors, encode_products
from shelfrank.operators.encoders import (
    DIMENSIONS,
    Encoder,
    ModelEncoder,
    WordVectorEncoder,
)
from shelfrank.operators.lookup import find_unmatched_rows
from shelfrank.operators.vector_index import VectorIndex
from shelfrank.operators.word_vectors import learn_word_vectors
from shelfrank.session import run_concurrently
from shelfrank.sources import generations
from shelfrank.sources.files import Folder
from shelfrank.sources.table_set import TableSet, changing
from shelfrank.sources.workspace import materialize

MODEL_FILES = ("model.onnx", "tokenizer.json")
MAX_MODEL_BYTES = 1024**3


def load_encoder(spark: SparkSession, path: str) -> Encoder:
    """Load the sentence model or the word vectors at ``path``."""
    folder = Folder(spark, path)
    if not folder.has(MODEL_FILES[0]):
        return WordVectorEncoder(spark.read.parquet(path))
    if (
        sum(Folder(spark, f"{path}/{name}").size_in_bytes() for name in MODEL_FILES)
        > MAX_MODEL_BYTES
    ):
        raise ValueError(
            f"{path} is too large to broadcast; give ModelEncoder a function that loads it on the workers"
        )
    broadcast_files = spark.sparkContext.broadcast(
        [folder.read_bytes(name) for name in MODEL_FILES]
    )
    return ModelEncoder(lambda: SentenceModel.load(*broadcast_files.value))


def train_encoder(
    products: DataFrame, analyzer: Analyzer, path: str, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Train word vectors on the product names, write them to a new ``path``, and return the saved table."""
    word_vectors = learn_word_vectors(products, analyzer, dimensions)
    word_vectors.write.parquet(path)
    return products.sparkSession.read.schema(word_vectors.schema).parquet(path)


def build_vectors(products: DataFrame, encoder_path: str, path: str) -> ProductVectors:
    """Encode all named products. Existing vectors at ``path`` stay in use until the new ones are committed.

    The ``generation`` column is 0 for these vectors and is incremented by each later update.
    """
    encoder = load_encoder(products.sparkSession, encoder_path)
    with changing(products.sparkSession, path) as tables:
        tables.replace(
            "vectors", generations.first(tables, _build_vector_rows(products, encoder))
        )
        tables.notes["encoder"] = encoder_path
    return ProductVectors(_read_named_vectors(tables), encoder)


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read the saved vectors: product_id, name, embedding, generation, and any encoder-specific columns."""
    return _read_named_vectors(TableSet(spark, path))


def load_vectors(spark: SparkSession, path: str) -> ProductVectors:
    """Load the saved vectors and their encoder for searching."""
    tables = TableSet(spark, path)
    return ProductVectors(_read_named_vectors(tables), _load_saved_encoder(tables))


def apply_additions(tables: TableSet, products: DataFrame) -> None:
    """Encode and append the products that are not stored yet, without committing. Expects one row per product."""
    new_products = find_unmatched_rows(
        products.select("product_id", "name"),
        generations.read_active_rows(tables, "vectors"),
        "product_id",
    )
    tables.append(
        "vectors",
        generations.with_next_generation(
            tables, _build_vector_rows(new_products, _load_saved_encoder(tables))
        ),
    )


def add_products(products: DataFrame, path: str) -> None:
    """Add products to the saved vectors. Existing products, named or not, are skipped, so this is idempotent."""
    with changing(products.sparkSession, path) as tables:
        apply_additions(tables, products)


def rename_products(names: DataFrame, path: str) -> None:
    """Re-encode the saved products whose name has changed. Adding or removing a name adds or removes the vector."""
    with changing(names.sparkSession, path) as tables:
        renamed = generations.find_renamed_products(tables, "vectors", names)
        renamed = materialize(renamed.select("product_id", "name", "old.generation"))
        if not renamed.isEmpty():
            generations.write_tombstones(tables, renamed)
            tables.append(
                "vectors",
                generations.with_next_generation(
                    tables, _build_vector_rows(renamed, _load_saved_encoder(tables))
                ),
            )


def retain_products(products: DataFrame, path: str) -> None:
    """Remove the saved vectors of all products that are not in ``products``."""
    with changing(products.sparkSession, path) as tables:
        to_remove = materialize(
            generations.read_excluding_products(tables, "vectors", products).select(
                "product_id", "generation"
            )
        )
        if not to_remove.isEmpty():
            generations.write_tombstones(tables, to_remove)


def compact_vectors(spark: SparkSession, path: str) -> None:
    """Rewrite the vectors to merge small files and drop tombstoned rows left by updates."""
    with changing(spark, path) as tables:
        vectors = generations.read_active_rows(tables, "vectors").hint("rebalance")
        tables.replace("vectors", generations.first(tables, vectors))


def build_clusters(
    vectors: DataFrame, path: str, n_cells: int = DEFAULT_N_CELLS
) -> DataFrame:
    """Cluster saved vectors, write ``centres`` and ``members`` (partitioned by cell), and return ``members``."""
    centroids, members = cluster(vectors, n_cells)
    with changing(vectors.sparkSession, path) as tables:
        run_concurrently(
            tables.spark,
            lambda: tables.replace(
                "members", members.hint("rebalance", "cell"), partition_by="cell"
            ),
            lambda: tables.replace("centres", centroids),
        )
    return tables.read("members")


def build_vector_index(vectors: DataFrame, path: str) -> None:
    """Build the approximate index of saved unit vectors, overwriting any existing index at ``path``."""
    level_ids = count()
    with changing(vectors.sparkSession, path) as tables:
        index = VectorIndex.build(
            vectors,
            lambda level: tables.replace(
                f"level_{next(level_ids)}", _cluster_by_cell(level)
            ),
        )
        tables.notes["levels"] = len(index.levels)


def load_vector_index(spark: SparkSession, path: str) -> VectorIndex:
    """Load the approximate index saved by ``build_vector_index``."""
    tables = TableSet(spark, path)
    return VectorIndex(
        [
            tables.read(f"level_{level_id}")
            for level_id in range(tables.notes.get("levels", 1))
        ]
    )


def _build_vector_rows(products: DataFrame, encoder: Encoder) -> DataFrame:
    return encode_products(products, encoder, keep_nameless=True)


def _read_named_vectors(tables: TableSet) -> DataFrame:
    return generations.read_active_rows(tables, "vectors").where("name IS NOT NULL")


def _load_saved_encoder(tables: TableSet) -> Encoder:
    return load_encoder(tables.spark, tables.notes["encoder"])


def _cluster_by_cell(level: DataFrame) -> DataFrame:
    """Co-locate the rows of each cell, so that a search can skip the Parquet pages of all other cells."""
    return (
        level.hint("rebalance", "cell").sortWithinPartitions("cell")
        if "cell" in level.columns
        else level
    )
