"""Count-based word embeddings trained on product names.

Each word is represented by its positive pointwise mutual information (PPMI) with its context words, reduced to a
low-dimensional vector. Levy and Goldberg (2014) show that skip-gram training approximates this. Unlike skip-gram,
it needs only aggregations and joins, so it uses every core and never holds the vocabulary on a single machine.

Dimensionality reduction uses subspace iteration on the long-format table of word pairs. Each matrix multiplication
is a join and a sum, and only a Gram matrix of a few dozen rows is collected to the driver.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.matrices import to_list_array, to_matrix
from shelfrank.functions.text import plain_words
from shelfrank.functions.vectors import length, l2_normalize, vector_sum
from shelfrank.operators.analysis import Analyzer
from shelfrank.operators.encoders import DIMENSIONS
from shelfrank.operators.lookup import Lookup
from shelfrank.sources.workspace import materialize

MIN_OCCURRENCES = 5
CONTEXT_WINDOW = 5
CONTEXT_SMOOTHING = 0.75
POWER_ITERATIONS = 2
# Oversampling by a few dimensions speeds up convergence of the leading components.
_OVERSAMPLING_DIMENSIONS = 8


def learn_word_vectors(
    products: DataFrame,
    analyzer: Analyzer,
    dimensions: int = DIMENSIONS,
    min_occurrences: int = MIN_OCCURRENCES,
    iterations: int = POWER_ITERATIONS,
) -> DataFrame:
    """Return ``token``, ``n_occurrences`` and a unit ``embedding`` per word seen at least ``min_occurrences`` times.

    Words with no co-occurrences cannot be learned and fall back to a pseudorandom vector derived from their hash.
    """
    sentences = materialize(
        analyzer.split(products, "name", plain_words).select("kept")
    )
    tokens = sentences.select(F.explode("kept").alias("token"))
    token_counts = materialize(
        tokens.groupBy("token").agg(F.count("*").alias("n_occurrences"))
    )
    vocabulary = token_counts.where(F.col("n_occurrences") >= min_occurrences)
    ppmi_matrix = materialize(_compute_ppmi(sentences, token_counts, vocabulary))

    subspace_dim = dimensions + _OVERSAMPLING_DIMENSIONS
    vectors = vocabulary.select(
        "token", _pseudorandom_vector(subspace_dim).alias("vector")
    )
    for step in range(iterations):
        context_vectors = Lookup(
            _multiply_matrices(
                ppmi_matrix, Lookup(vectors, "token"), "context", subspace_dim
            ),
            "context",
        )
        vectors = materialize(
            _multiply_matrices(ppmi_matrix, context_vectors, "token", subspace_dim)
        )
        vectors = _whiten_vectors(
            vectors,
            subspace_dim,
            dimensions if step == iterations - 1 else subspace_dim,
        )
    vector_or_fallback = F.when(length(F.col("vector")) > 0, F.col("vector")).otherwise(
        _pseudorandom_vector(dimensions)
    )
    word_vectors = vocabulary.join(vectors, "token", "left").withColumn(
        "vector", vector_or_fallback
    )
    return word_vectors.select(
        "token", "n_occurrences", l2_normalize(F.col("vector")).alias("embedding")
    )


def _pseudorandom_vector(dimensions: int) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.lit(dimensions)),
        lambda i: F.xxhash64("token", i) / 2.0**63,
    )


def _compute_ppmi(
    sentences: DataFrame, token_counts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Compute ``ppmi`` for each vocabulary ``token`` and each ``context`` in its window, L2-normalized per token."""
    position = F.col("position")
    left_context = F.slice(
        "kept",
        F.greatest(position - CONTEXT_WINDOW, F.lit(0)) + 1,
        F.least(position, F.lit(CONTEXT_WINDOW)),
    )
    right_context = F.slice("kept", position + 2, CONTEXT_WINDOW)
    cooccurrences = materialize(
        sentences.select("kept", F.posexplode("kept").alias("position", "token"))
        .select(
            "token", F.explode(F.concat(left_context, right_context)).alias("context")
        )
        .groupBy("token", "context")
        .count()
    )
    smoothed_count = F.col("n_occurrences") ** CONTEXT_SMOOTHING
    prior = smoothed_count / F.lit(token_counts.agg(F.sum(smoothed_count)).first()[0])
    priors = Lookup(
        token_counts.select(F.col("token").alias("context"), prior.alias("prior")),
        "context",
    )
    totals = (
        cooccurrences.groupBy("token")
        .agg(F.sum("count").alias("total"))
        .join(vocabulary, "token", "left_semi")
    )

    pmi = F.log(F.col("count") / F.col("total") / F.col("prior"))
    pair_stats = priors.join(
        Lookup(totals, "token").join(cooccurrences, "context"), "token"
    )
    positive_pairs = pair_stats.select("token", "context", pmi.alias("ppmi")).where(
        "ppmi > 0"
    )
    norms = Lookup(
        positive_pairs.groupBy("token").agg(
            F.sqrt(F.sum(F.col("ppmi") ** 2)).alias("length")
        ),
        "token",
    )
    return norms.join(positive_pairs, "context").selectExpr(
        "token", "context", "ppmi / length AS ppmi"
    )


def _multiply_matrices(
    ppmi_matrix: DataFrame, vectors: Lookup, group_key: str, dimensions: int
) -> DataFrame:
    """Multiply the sparse PPMI matrix by ``vectors``, as a PPMI-weighted vector sum per ``group_key``."""
    weighted_sum = vector_sum("vector", dimensions, weight="ppmi").alias("vector")
    return vectors.join(ppmi_matrix, group_key).groupBy(group_key).agg(weighted_sum)


def _whiten_vectors(
    vectors: DataFrame, dimensions: int, n_components: int
) -> DataFrame:
    """Project the vectors onto their top ``n_components`` principal axes and give each axis the same scale."""

    def compute_gram_matrices(batches):
        for batch in batches:
            matrix = to_matrix(batch["vector"])
            yield pa.record_batch(
                {
                    "place": np.arange(dimensions * dimensions),
                    "product": (matrix.T @ matrix).ravel(),
                }
            )

    sums = (
        vectors.mapInArrow(compute_gram_matrices, "place bigint, product double")
        .groupBy("place")
        .sum("product")
        .toArrow()
    )
    gram = np.bincount(
        sums[0].to_numpy(), sums[1].to_numpy(), dimensions * dimensions
    ).reshape(dimensions, dimensions)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    scales = (
        np.where(eigenvalues > 1e-12 * eigenvalues[-1], eigenvalues, np.inf) ** -0.5
    )
    whitening_matrix = (eigenvectors * np.copysign(scales, eigenvectors.sum(axis=0)))[
        :, -n_components:
    ]

    @F.arrow_udf("array<double>")
    def whiten(batch: pa.Array) -> pa.Array:
        return to_list_array(to_matrix(batch) @ whitening_matrix)

    return vectors.withColumn("vector", whiten("vector"))
