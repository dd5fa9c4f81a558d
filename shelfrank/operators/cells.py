"""Partition product vectors into cells with an exact upper bound on any member's cosine similarity to a query.

A cell contains the products nearest to its centroid, and its radius is the largest angle from the centroid to a
member. By the spherical triangle inequality, a query's angle to any member is at least its angle to the centroid
minus that radius.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.matrices import to_matrix
from shelfrank.functions.scoring import SCORE_DECIMALS
from shelfrank.sources.workspace import materialize

# Limits the size of the centroid broadcast. More products make larger cells, which are then searched in tiles.
MAX_CENTROIDS = 2_048
_SAMPLES_PER_CENTROID = 8
_SCORE_MARGIN = 2 * 10.0**-SCORE_DECIMALS


@dataclass(frozen=True)
class Cells:
    """Cell centroids and radii. Row ``i`` of ``leaders`` is the centroid of cell ``i``.

    Zero vectors, and vectors whose dimension differs from the centroids', go in cell ``-dimension``, which has no
    similarity bound.
    """

    leaders: np.ndarray
    radii: np.ndarray

    def homes(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's assigned ``cell`` and its ``angle`` to that cell's centroid."""
        cells = -vectors.value_lengths().to_numpy()
        angles = np.zeros(len(vectors))
        rows, centroid_angles = self._angles(vectors)
        if len(rows):
            cells[rows], angles[rows] = centroid_angles.argmin(
                axis=1
            ), centroid_angles.min(axis=1)
        return pa.StructArray.from_arrays(
            [cells.astype(np.int32), angles], ["cell", "angle"]
        )

    def within_reach(self, vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
        """Return, for each query, the cells that may contain a product meeting its score threshold."""
        dims = vectors.value_lengths().to_numpy()
        thresholds = thresholds.to_numpy() - _SCORE_MARGIN
        same_dim = dims == self.leaders.shape[1]
        is_candidate = np.column_stack(
            [
                np.tile(same_dim[:, None], len(self.leaders)),
                ~same_dim | (thresholds <= 0),
            ]
        )
        rows, centroid_angles = self._angles(vectors)
        is_candidate[rows, :-1] = (
            np.cos(np.maximum(centroid_angles - self.radii, 0))
            >= thresholds[rows, None]
        )
        queries, cells = np.nonzero(is_candidate)
        cells = np.where(cells == len(self.leaders), -dims[queries], cells).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(queries, np.arange(len(vectors) + 1)).astype(np.int32),
            cells,
        )

    def _angles(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of nonzero vectors with the centroids' dimension, and their angles to each centroid."""
        rows = np.flatnonzero(
            vectors.value_lengths().to_numpy() == self.leaders.shape[1]
        )
        matrix = to_matrix(vectors.take(rows)) if len(rows) else self.leaders[:0]
        is_nonzero = matrix.any(axis=1)
        return rows[is_nonzero], np.arccos(
            (matrix[is_nonzero] @ self.leaders.T).clip(-1, 1)
        )


def partition_into_cells(products: DataFrame, n_cells: int) -> tuple[DataFrame, Cells]:
    """Materialize the products with their ``cell``, choosing centroids by farthest-first traversal of a sample."""
    n_cells = min(n_cells, MAX_CENTROIDS)
    nonzero = products.where(F.exists("embedding", lambda x: x != 0))
    sample = (
        nonzero.orderBy(F.xxhash64("product_id"))
        .limit(_SAMPLES_PER_CENTROID * n_cells)
        .select("embedding")
    )
    centroids = _select_farthest_first(
        sample.toArrow()["embedding"].combine_chunks(), n_cells
    )
    cells = Cells(centroids, np.zeros(len(centroids)))

    members = materialize(products.withColumn("home", assign_cell(products, cells)))
    radii = np.zeros(len(centroids))
    for cell, radius in (
        members.where("home.cell >= 0")
        .groupBy("home.cell")
        .agg(F.max("home.angle"))
        .collect()
    ):
        radii[cell] = radius
    return members.withColumn("cell", F.col("home.cell")).drop("home"), replace(
        cells, radii=radii
    )


def assign_cell(vectors: DataFrame, cells: Cells) -> Column:
    broadcast_cells = vectors.sparkSession.sparkContext.broadcast(cells)

    @F.arrow_udf("cell int, angle double")
    def assign_cell_udf(embeddings: pa.Array) -> pa.Array:
        return broadcast_cells.value.homes(embeddings)

    return assign_cell_udf("embedding")


def find_candidate_cells(queries: DataFrame, cells: Cells) -> Column:
    """Return the cells to search for each query, given its ``embedding`` and score threshold (``bar``)."""
    broadcast_cells = queries.sparkSession.sparkContext.broadcast(cells)

    @F.arrow_udf("array<int>")
    def find_candidate_cells_udf(
        embeddings: pa.Array, thresholds: pa.Array
    ) -> pa.Array:
        return broadcast_cells.value.within_reach(embeddings, thresholds)

    return find_candidate_cells_udf("embedding", "bar")


def _select_farthest_first(sample: pa.Array, n: int) -> np.ndarray:
    if not len(sample):
        return np.zeros((0, 0))
    dims = sample.value_lengths().to_numpy()
    vectors = to_matrix(sample.filter(dims == np.bincount(dims).argmax()))
    selected = []
    max_similarity = np.full(len(vectors), -np.inf)
    for _ in range(min(n, len(vectors))):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, vectors @ vectors[selected[-1]])
    return vectors[selected]
