"""Text encoders that add an ``embedding`` column: an array of doubles that is L2-normalized or all zeros."""

from collections.abc import Callable, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from shelfrank.functions.matrices import to_list_array, to_matrix, normalize_rows
from shelfrank.functions.text import plain_words
from shelfrank.functions.vectors import l2_normalize, vector_sum
from shelfrank.operators.grouping import fingerprint
from shelfrank.operators.lookup import Lookup
from shelfrank.sources.workspace import collect_if_small

DIMENSIONS = 32
# Word vectors with up to this many elements in total are broadcast; larger vocabularies use a join.
MAX_BROADCAST_NUMBERS = 8_000_000

# A model takes a batch of texts and returns a matrix with one embedding per text.
Model = Callable[[Sequence[str]], np.ndarray]


class Encoder(Protocol):
    """Text encoder interface used by dense search."""

    def encode(self, df: DataFrame, text: str) -> DataFrame:
        """Add an ``embedding`` of the ``text`` column, dropping rows where the text is null."""


class WordVectorEncoder:
    """Encodes text as the L2-normalized mean of its word vectors and counts in-vocabulary words in ``n_known``.

    ``word_vectors`` has the columns ``token`` and ``embedding``.
    """

    def __init__(self, word_vectors: DataFrame):
        word_vectors = word_vectors.select("token", "embedding")
        first_row = word_vectors.first()
        self.dimensions = len(first_row.embedding) if first_row else DIMENSIONS
        self._lookup = self._shared = None
        vocabulary = collect_if_small(
            word_vectors, MAX_BROADCAST_NUMBERS // self.dimensions
        )
        if vocabulary is None:
            self._lookup = Lookup(word_vectors, "token")
        else:
            vectors = (
                to_matrix(vocabulary["embedding"])
                if first_row
                else np.empty((0, self.dimensions))
            )
            self._shared = word_vectors.sparkSession.sparkContext.broadcast(
                (vocabulary["token"], vectors)
            )

    def encode(self, df: DataFrame, text: str) -> DataFrame:
        df = df.where(F.isnotnull(text))
        return (
            self._encode_in_place(df, text)
            if self._lookup is None
            else self._encode_by_join(df, text)
        )

    def _encode_in_place(self, df: DataFrame, text: str) -> DataFrame:
        broadcast_vocabulary = self._shared

        @F.arrow_udf("n_known int, embedding array<double>")
        def pool(words: pa.Array) -> pa.Array:
            return _pool_words(words, *broadcast_vocabulary.value)

        return df.withColumn("pooled", pool(plain_words(F.col(text)))).select(
            *df.columns, "pooled.*"
        )

    def _encode_by_join(self, df: DataFrame, text: str) -> DataFrame:
        """Encode each distinct text once and join the embeddings back to the input rows."""
        fingerprinted = df.withColumn("_text", fingerprint(F.col(text)))
        distinct_texts = fingerprinted.select("_text", text).distinct()
        words = distinct_texts.select(
            "_text", F.explode_outer(plain_words(F.col(text))).alias("token")
        )
        pooled = (
            self._lookup.join(words, "_text", "left")
            .groupBy("_text")
            .agg(
                F.count("embedding").cast("int").alias("n_known"),
                vector_sum("embedding", self.dimensions).alias("embedding"),
            )
        )
        vectors = Lookup(
            pooled.withColumn("embedding", l2_normalize(F.col("embedding"))), "_text"
        )
        return vectors.join(fingerprinted, df.columns[0]).drop("_text")


class ModelEncoder:
    """Encodes whole texts with a pretrained model that each Python worker loads once, by calling ``load_model``."""

    def __init__(self, load_model: Callable[[], Model], batch_size: int = 1_024):
        def make_predict_fn() -> Callable[[np.ndarray], np.ndarray]:
            model = load_model()
            return lambda texts: normalize_rows(
                np.asarray(model(texts.ravel().tolist()), np.float64)
            )

        self._embed = predict_batch_udf(
            make_predict_fn, return_type=ArrayType(DoubleType()), batch_size=batch_size
        )

    def encode(self, df: DataFrame, text: str) -> DataFrame:
        return df.where(F.isnotnull(text)).withColumn("embedding", self._embed(text))


def _pool_words(
    words: pa.Array, tokens: pa.ChunkedArray, vectors: np.ndarray
) -> pa.Array:
    """Pool each row's word vectors, summing in vocabulary order so the result is bit-identical for any word order."""
    token_ids = pc.index_in(words.flatten(), tokens).fill_null(-1).to_numpy()
    row_ids = np.repeat(np.arange(len(words)), pc.list_value_length(words).to_numpy())
    vocab_size = max(len(tokens), 1)
    row_ids, token_ids = np.divmod(
        np.sort((row_ids * vocab_size + token_ids)[token_ids >= 0]), vocab_size
    )
    n_known = np.bincount(row_ids, minlength=len(words)).astype(np.int32)
    sums = np.array(
        [
            np.bincount(row_ids, column[token_ids], minlength=len(words))
            for column in vectors.T
        ],
        np.float64,
    )
    return pa.StructArray.from_arrays(
        [n_known, to_list_array(normalize_rows(sums.T))], ["n_known", "embedding"]
    )
