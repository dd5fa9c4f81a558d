"""Approximate nearest neighbour search using cluster pruning.

Based on Chierichetti et al., "Finding near neighbors through cluster pruning" (2007). Products are sampled as
centroids (*leaders* in the paper), each product is assigned to the cell of its nearest centroid, and a query probes
only the cells of its nearest centroids. When there are too many centroids to broadcast, they are indexed
recursively, so the cost per query is logarithmic in the catalogue size.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.matrices import find_top_k_matches, to_list_array, to_matrix
from shelfrank.operators.lookup import Lookup
from shelfrank.operators.nearest import nearest, nearest_in_cells, neighbours
from shelfrank.sources.workspace import materialize

MAX_TOP_LEADERS = 8_192
MAX_MEAN_CELL_SIZE = 1_024
# Short queries are further from products than products are from each other, so they probe more cells.
QUERY_PROBES = 16
PRODUCT_PROBES = 4


@dataclass(frozen=True)
class VectorIndex:
    """Hierarchical index of ``product_id`` and ``embedding``, from the top-level centroids down to all products.

    Below the top level, ``cell`` is the id of the row's nearest centroid in the parent level.
    """

    levels: list[DataFrame]

    @classmethod
    def build(
        cls, products: DataFrame, save: Callable[[DataFrame], DataFrame] = materialize
    ) -> "VectorIndex":
        """Build an index from materialized unit vectors. ``save`` is called for each level, from the top down."""
        products = products.select("product_id", "embedding")
        n_products = products.count()
        cell_size = min(2 * math.isqrt(n_products) + 1, MAX_MEAN_CELL_SIZE)
        # Deterministic sampling key in [0, 1]. Hashing the row count too makes each level's sample independent.
        sample_key = F.xxhash64("product_id", F.lit(n_products)) / 2.0**64 + 0.5
        if n_products <= MAX_TOP_LEADERS * cell_size:
            parent_index = cls(
                [
                    save(
                        _deduplicate_vectors(
                            products.orderBy(sample_key).limit(
                                math.ceil(n_products / cell_size)
                            )
                        )
                    )
                ]
            )
        else:
            parent_index = cls.build(
                materialize(
                    _deduplicate_vectors(products.where(sample_key < 1 / cell_size))
                ),
                save,
            )
        assignments = parent_index._visits(
            products.withColumnRenamed("product_id", "query_id"), 1, PRODUCT_PROBES
        )
        members = assignments.select(
            F.col("cells")[0].alias("cell"),
            F.col("query_id").alias("product_id"),
            "embedding",
        )
        return cls([*parent_index.levels, save(members)])

    def search(
        self, queries: DataFrame, n: int, n_probes: int = QUERY_PROBES
    ) -> DataFrame:
        """Return the top ``n`` products by exact cosine similarity from each query's ``n_probes`` nearest cells.

        Falls back to exact search for queries whose probed cells contain fewer than ``n`` products.
        """
        products = self.levels[-1]
        routed_queries = materialize(
            VectorIndex(self.levels[:-1])._visits(queries, n_probes, n_probes)
        )
        underfilled_ids = _find_underfilled_queries(routed_queries, products, n)
        query_cells = routed_queries.withColumn("cell", F.explode("cells"))
        if underfilled_ids.isEmpty():
            return nearest_in_cells(query_cells, products, n)
        hits = nearest_in_cells(
            query_cells.join(underfilled_ids, "query_id", "left_anti"), products, n
        )
        return hits.unionByName(
            nearest(routed_queries.join(underfilled_ids, "query_id"), products, n)
        )

    def _visits(self, queries: DataFrame, n: int, n_probes: int) -> DataFrame:
        """Add a ``cells`` column with the ids of each query's ``n`` nearest rows in the last level."""
        queries = queries.select("query_id", "embedding")
        if len(self.levels) == 1:
            return queries.withColumn(
                "cells", _nearest_top_centroids(self.levels[0], n)
            )
        cells = (
            self.search(queries, n, n_probes)
            .groupBy("query_id")
            .agg(F.collect_list("product_id").alias("cells"))
        )
        return queries.join(cells, "query_id")


def find_similar_products(
    products: DataFrame, n: int, n_probes: int = PRODUCT_PROBES
) -> DataFrame:
    """Find ``n`` approximate nearest neighbours for each materialized unit vector by probing nearby cells."""
    return neighbours(
        products,
        n,
        lambda queries, candidates, k: VectorIndex.build(candidates).search(
            queries, k, n_probes
        ),
    )


def _find_underfilled_queries(
    routed_queries: DataFrame, products: DataFrame, n: int
) -> DataFrame:
    """Return the ids of queries whose ``cells`` contain fewer than ``n`` products in total."""
    cell_sizes = Lookup(products.groupBy("cell").count(), "cell")
    probed_cells = cell_sizes.join(
        routed_queries.select("query_id", F.explode("cells").alias("cell")),
        "query_id",
        "left",
    )
    candidate_counts = probed_cells.groupBy("query_id").agg(
        F.sum("count").alias("candidates")
    )
    return candidate_counts.where(F.coalesce("candidates", F.lit(0)) < n).select(
        "query_id"
    )


def _deduplicate_vectors(products: DataFrame) -> DataFrame:
    return products.groupBy("embedding").agg(F.min("product_id").alias("product_id"))


def _nearest_top_centroids(centroids: DataFrame, n: int) -> Column:
    """Return the ``n`` nearest centroid ids, broadcasting the top level (at most ``MAX_TOP_LEADERS`` rows)."""
    centroids_bc = centroids.sparkSession.sparkContext.broadcast(centroids.toArrow())

    @F.arrow_udf("array<bigint>")
    def find_nearest_centroids(vectors: pa.Array) -> pa.Array:
        ids = centroids_bc.value["product_id"].to_numpy()
        if not len(ids):
            return pa.array([[]] * len(vectors), pa.list_(pa.int64()))
        k_per_query = np.full(len(vectors), n)
        _, indices, _ = find_top_k_matches(
            to_matrix(vectors),
            k_per_query,
            to_matrix(centroids_bc.value["embedding"]),
            ids,
        )
        return to_list_array(ids[indices].reshape(len(vectors), -1))

    return find_nearest_centroids("embedding")
