"""Approximate nearest neighbour search by cosine similarity, using a kd-tree over a few random projections.

Based on Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional Euclidean Space with a
Tiny Index" (2014). Under ``m`` Gaussian (2-stable) projections, the squared projected distance of two unit
vectors is their squared distance times a chi-square variable with ``m`` degrees of freedom. A search verifies
candidates in order of projected distance. It terminates early once any point as close as the current k-th best would
have been visited with the requested probability.

Vectors are hash-partitioned by id into shards of bounded size, each with its own tree, and queries run against every
shard in blocks. Vectors that are null, empty or zero, contain a null or non-finite component, or have no id are
dropped. Rows are deduplicated by id, and vectors of different dimensions are never neighbours.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.common import arrays
from shelfrank.llm.common.documents import deduplicate_by_id
from shelfrank.operators.grouping import top_n_per_key
from shelfrank.operators.lookup import Lookup
from shelfrank.sources.workspace import materialize

NUMBERS_PER_SHARD = 1 << 19
QUERIES_PER_BLOCK = 256
_LEAF_SIZE = 64
# The search runs in single precision with this tolerance; the shortlist is then rescored in double precision.
_ROUNDING_TOLERANCE = 1e-4
# When viewed as int64, candidates sort by distance.
_CANDIDATE_DTYPE = np.dtype([("row", "<i4"), ("distance", "<f4")])
_SHARD_SCHEMA = """
    dimension int, shard bigint, n_shards bigint, ids array<bigint>, vectors array<double>,
    points array<float>, lows array<float>, highs array<float>"""


@dataclass(frozen=True)
class KdTree:
    """A complete kd-tree in heap order: ``lows`` and ``highs`` bound each node, and the leaves partition ``points``."""

    points: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> tuple[Self, np.ndarray]:
        """Build the tree by median splits along each node's widest axis. Also return the permutation of the points."""
        order, boxes = np.arange(len(points)), []
        for depth in range(((len(points) - 1) // _LEAF_SIZE).bit_length() + 1):
            for start, end in pairwise(np.arange(2**depth + 1) * len(points) >> depth):
                subset = points[order[start:end]]
                boxes.append((subset.min(axis=0), subset.max(axis=0)))
                order[start:end] = order[start:end][
                    np.argsort(
                        subset[:, np.ptp(subset, axis=0).argmax()], kind="stable"
                    )
                ]
        return cls(points[order], *map(np.array, zip(*boxes))), order

    def nearest_first(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Traverse best-first, yielding batches of rows, their squared distances, and a lower bound for the rest."""
        gaps = np.maximum(np.maximum(self.lows - query, query - self.highs), 0)
        box_distances = np.einsum("ij,ij->i", gaps, gaps).tolist()
        n_leaves = (len(box_distances) + 1) // 2
        heap = [(box_distances[0], 0)]
        leaf_bounds = np.arange(n_leaves + 1) * len(self.points) // n_leaves

        def iter_leaves() -> Iterator[int]:
            while heap:
                if (node := heapq.heappop(heap)[1]) >= n_leaves - 1:
                    yield node - (n_leaves - 1)
                else:
                    for child in (2 * node + 1, 2 * node + 2):
                        heapq.heappush(heap, (box_distances[child], child))

        pending = np.empty(0, _CANDIDATE_DTYPE)
        batch_size = 4
        while heap:
            leaves = np.fromiter(islice(iter_leaves(), batch_size), np.int64)
            rows = arrays.concat_ranges(
                leaf_bounds[leaves], leaf_bounds[leaves + 1] - leaf_bounds[leaves]
            )
            offsets = self.points.take(rows, axis=0) - query
            candidates = np.empty(len(rows), _CANDIDATE_DTYPE)
            candidates["row"], candidates["distance"] = rows, np.einsum(
                "ij,ij->i", offsets, offsets
            )
            pending = np.sort(
                np.append(pending.view(np.int64), candidates.view(np.int64))
            ).view(_CANDIDATE_DTYPE)
            lower_bound = heap[0][0] if heap else math.inf
            batch, pending = np.split(
                pending, [np.count_nonzero(pending["distance"] <= lower_bound)]
            )
            yield batch["row"].astype(np.intp), batch["distance"].astype(
                float
            ), lower_bound
            batch_size *= 6


@dataclass(frozen=True)
class ProjectedIndex:
    """A sharded index and its projection parameters. ``shards`` has one row per shard and can be saved as a table."""

    shards: DataFrame
    n_projections: int
    seed: int

    @classmethod
    def build(cls, vectors: DataFrame, n_projections: int = 16, seed: int = 0) -> Self:
        """Build an index over rows of ``vec_id`` and ``embedding``. No training is required."""

        def build_shard(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("vec_id")
            unit_vectors = _normalize_rows(
                arrays.from_list_array(rows["embedding"])[0].reshape(len(rows), -1)
            )
            tree, order = KdTree.build(
                unit_vectors.astype(np.float32)
                @ _random_projections(unit_vectors.shape[1], n_projections, seed)
            )
            parts = {
                "ids": rows["vec_id"].to_numpy()[order],
                "vectors": unit_vectors[order],
                **vars(tree),
            }
            lists = {
                name: arrays.to_list_array(part.ravel(), np.array([0, part.size]))
                for name, part in parts.items()
            }
            return pa.table(
                {name: rows[name][:1] for name in ("dimension", "shard", "n_shards")}
                | lists
            )

        shard_size = F.greatest(
            NUMBERS_PER_SHARD / (F.col("dimension") + n_projections), F.lit(1)
        )
        sharded = _assign_groups(
            _filter_valid_vectors(vectors), shard_size
        ).withColumnsRenamed({"group": "shard", "n_groups": "n_shards"})
        return cls(
            materialize(
                sharded.groupBy("dimension", "shard").applyInArrow(
                    build_shard, _SHARD_SCHEMA
                )
            ),
            n_projections,
            seed,
        )

    def search(
        self, queries: DataFrame, k: int = 5, confidence: float = 0.98
    ) -> DataFrame:
        """Find ``k`` approximate nearest neighbours of each query (``vec_id``, ``embedding``), excluding its own id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact cosine similarity as ``score``; ties go to
        the smaller id. Each true neighbour is found with a probability of at least ``confidence``.
        """
        n_projections = self.n_projections
        seed = self.seed
        quantile = chi_square_quantile(confidence, self.n_projections)

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tile in (tile for batch in batches for tile in batch.to_struct_array()):
                yield _search_tile(
                    tile,
                    _random_projections(tile["dimension"].as_py(), n_projections, seed),
                    k,
                    quantile,
                )

        query_list = F.collect_list(F.struct("vec_id", "embedding")).alias("queries")
        blocks = (
            _assign_groups(_filter_valid_vectors(queries), F.lit(QUERIES_PER_BLOCK))
            .groupBy("dimension", "group")
            .agg(query_list)
        )
        shard_counts = Lookup(
            self.shards.select("dimension", "n_shards").distinct(), "dimension"
        )
        block_shard_pairs = shard_counts.join(blocks, "group").withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))
        )
        n_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        shards = (
            self.shards.drop("n_shards")
            .repartition(n_partitions, "dimension", "shard")
            .hint("merge")
        )
        hits = block_shard_pairs.join(shards, ["dimension", "shard"]).mapInArrow(
            search_tiles, "query_id long, vec_id long, score double"
        )
        top_k = top_n_per_key(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
        return top_k.select(
            "query_id", (F.col("rank") + 1).alias("rank"), "vec_id", "score"
        )


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Invert the chi-square CDF by bisection, evaluating it as a power series."""

    def cdf(x: float) -> float:
        shapes = (degrees / 2 + n for n in range(int(x) + 100))
        return sum(
            math.exp(shape * math.log(x / 2) - x / 2 - math.lgamma(shape + 1))
            for shape in shapes
        )

    if probability >= 1:
        return math.inf
    low, high = 0.0, 10.0 * degrees + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def verify_candidates(
    tree: KdTree,
    unit_vectors: np.ndarray,
    query: np.ndarray,
    projected_query: np.ndarray,
    k: int,
    quantile: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate rows visited by a search and their cosine similarities to the query.

    Continues while the next squared projected distance is at most ``quantile`` times the k-th best squared distance.
    """
    seen = np.empty(0, np.int64)
    cosines = np.empty(0)
    limit = math.inf
    for rows, distances, lower_bound in tree.nearest_first(projected_query):
        while step := min(
            np.searchsorted(distances, limit, "right"), max(3 * len(seen), _LEAF_SIZE)
        ):
            seen = np.append(seen, rows[:step])
            cosines = np.append(cosines, unit_vectors.take(rows[:step], axis=0) @ query)
            rows, distances = rows[step:], distances[step:]
            if len(seen) >= k:
                limit = quantile * (
                    2 - 2 * np.partition(cosines, -k)[-k] + _ROUNDING_TOLERANCE
                )
        if lower_bound > limit:
            break
    return seen, cosines


def _search_tile(
    tile: pa.StructScalar, projections: np.ndarray, k: int, quantile: float
) -> pa.RecordBatch:
    """Run one block of queries against one shard."""
    dimension, n_projections = projections.shape
    ids = tile["ids"].values.to_numpy()
    unit_vectors = tile["vectors"].values.to_numpy().reshape(-1, dimension)
    tree = KdTree(
        *(
            tile[name].values.to_numpy().reshape(-1, n_projections)
            for name in ("points", "lows", "highs")
        )
    )
    query_ids, embeddings = tile["queries"].values.flatten()
    queries = _normalize_rows(
        arrays.from_list_array(embeddings)[0].reshape(-1, dimension)
    )
    unit_vectors_f32 = unit_vectors.astype(np.float32)
    hits = []
    for query_id, query, is_indexed in zip(
        query_ids.to_numpy(), queries, np.isin(query_ids, ids)
    ):
        search_k = k + int(is_indexed)
        query_f32 = query.astype(np.float32)
        rows, cosines = verify_candidates(
            tree,
            unit_vectors_f32,
            query_f32,
            query_f32 @ projections,
            search_k,
            quantile,
        )
        rows = rows[
            (cosines >= np.sort(cosines)[-search_k:][0] - _ROUNDING_TOLERANCE)
            & (ids[rows] != query_id)
        ]
        # Unlike a matrix product, row-wise sums give identical vectors identical scores regardless of position.
        scores = np.clip((unit_vectors[rows] * query).sum(axis=1), -1, 1)
        top_k = np.lexsort([ids[rows], -scores])[:k]
        hits.append((np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k]))
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*hits)],
        ["query_id", "vec_id", "score"],
    )


def _random_projections(dimension: int, n_projections: int, seed: int) -> np.ndarray:
    return (
        np.random.RandomState(seed)
        .standard_normal((dimension, n_projections))
        .astype(np.float32)
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    valid = typed.where(is_finite & F.exists("embedding", lambda x: x != 0))
    return deduplicate_by_id(valid, "vec_id", "embedding").withColumn(
        "dimension", F.size("embedding")
    )


def _assign_groups(vectors: DataFrame, group_size) -> DataFrame:
    """Hash the vectors of each dimension by id into ``n_groups`` groups of about ``group_size`` rows."""
    group_counts = vectors.groupBy("dimension").agg(
        F.ceil(F.count("*") / group_size).alias("n_groups")
    )
    with_counts = Lookup(group_counts, "dimension").join(vectors, "vec_id")
    return with_counts.withColumn("group", F.pmod(F.xxhash64("vec_id"), "n_groups"))
