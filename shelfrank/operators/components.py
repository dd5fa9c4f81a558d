"""Connected components using union-find within bounded partitions and star contractions across them.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a minimum per node
and a skew-resistant join, so adjacency lists are never collected, and long chains shrink geometrically.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.lookup import Lookup
from shelfrank.sources.workspace import materialize, materialize_with_stats

EDGES_PER_TASK = 1_000_000


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes get no row of their own.

    ``edge_list`` has two columns: the integer endpoints of an undirected edge.
    """
    edges = edge_list.toDF("a", "b").where("a != b")
    while True:
        edges, n_edges, _ = materialize_with_stats(edges)
        n_partitions = max(1, math.ceil(n_edges / EDGES_PER_TASK))
        star_edges = edges.repartition(n_partitions).mapInArrow(
            _union_find_partition, "high bigint, low bigint"
        )
        edges = materialize(star_edges if n_partitions == 1 else star_edges.distinct())
        if n_partitions == 1 or _is_star_forest(edges):
            return edges.toDF("node", "root")
        edges = _small_star(_large_star(edges))


def _union_find_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition, linking each node directly to the smallest node in its local component."""
    if edges := [np.array(batch.columns, np.int64) for batch in batches]:
        nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        parent = np.arange(len(nodes))
        while (parent[endpoints[0]] != parent[endpoints[1]]).any():
            np.minimum.at(
                parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        yield pa.record_batch({"high": nodes, "low": nodes[parent]}).filter(
            nodes != nodes[parent]
        )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = Lookup(
        _get_min_neighbours(edges).withColumnRenamed("high", "low"), "low"
    )
    return min_neighbours.join(edges, "high", "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    with_min_neighbour = Lookup(_get_min_neighbours(edges), "high").join(edges, "low")
    return with_min_neighbour.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.where((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()
