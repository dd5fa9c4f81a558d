"""Cluster similar texts by their LSH band keys without enumerating all pairs in a bucket.

Two texts have an edge if they share a band key and the Jaccard similarity of their full shingle sets meets the
threshold. Clusters are the connected components of that graph, computed in stages that progressively prune the work:

1. Deduplicate texts with identical shingle sets to one representative.
2. Verify each bucket member against the bucket's first member. This resolves buckets of two, and almost all
   buckets of near-duplicates regardless of size, in linear time.
3. In buckets that still span multiple components, prune texts that share too few shingles with other components.
   This resolves buckets of texts that only share a passage, also in linear time.
4. Compare the remaining texts outside a bucket's largest component with the whole bucket, in tiles of bounded size
   that emit only edges that merge components.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.common import arrays
from shelfrank.llm.common.parcels import Batches, find_duplicate_key_rows
from shelfrank.operators.components import find_connected_components
from shelfrank.operators.lookup import Lookup
from shelfrank.sources.workspace import materialize, materialize_with_stats

SHINGLES_PER_TILE_SIDE = 250_000


def assign_components(
    sketches: DataFrame,
    get_shingle_sets: Callable[[DataFrame], DataFrame],
    similarity: float,
) -> DataFrame:
    """Add a ``component`` column with the minimum ``id`` in each sketch's connected component.

    ``sketches`` has a unique ``id`` and the columns of ``shingles.SKETCH_SCHEMA``. ``get_shingle_sets`` takes a subset
    of its rows and returns their ``id`` and ``shingles``. Empty shingle sets never match.
    """
    threshold = Fraction(str(similarity))
    sketches, _, n_bytes = materialize_with_stats(sketches)
    by_fingerprint = sketches.where("n_shingles > 0").groupBy("fingerprint")
    duplicate_groups = (
        by_fingerprint.agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    texts = Lookup(duplicate_groups, "fingerprint").join(sketches, "id", "left")
    texts = texts.withColumn("first", F.coalesce("first", "id"))

    representatives = texts.where("id = first AND n_shingles > 0").select("id", "bands")
    members = materialize(
        find_duplicate_key_rows(
            representatives, _explode_bands, "key bigint, id bigint", 2 * n_bytes
        )
    )
    sets = Lookup.large(
        get_shingle_sets(
            sketches.drop("bands").join(members.select("id").distinct(), "id")
        ),
        "id",
    )
    roots = find_connected_components(_edges_to_first_member(members, sets, threshold))

    unresolved, n_unresolved, _ = materialize_with_stats(
        _unresolved_bucket_members(_with_component(members, "id", roots))
    )
    if n_unresolved:
        unresolved_sets = materialize(
            sets.rows.join(unresolved.select("id", "component").distinct(), "id")
        )
        candidates, n_candidates, _ = materialize_with_stats(
            unresolved.join(_filter_candidate_sets(unresolved_sets, threshold), "id")
        )
        if n_candidates:
            roots = find_connected_components(
                roots.union(
                    _find_edges_by_tile(
                        candidates, unresolved_sets.drop("component"), threshold
                    )
                )
            )
    return _with_component(texts, "first", roots).drop("first", "fingerprint", "bands")


def _explode_bands(batches: Batches) -> Batches:
    for batch in batches:
        keys, bounds = arrays.from_list_array(batch["bands"])
        yield pa.record_batch(
            {"key": keys, "id": np.repeat(batch["id"].to_numpy(), np.diff(bounds))}
        )


def _meets_jaccard_threshold(intersection_size, total_size, threshold: Fraction):
    """Check the threshold in integer arithmetic, on columns or arrays. ``total_size`` is the sum of both set sizes."""
    return (
        intersection_size * threshold.denominator
        >= (total_size - intersection_size) * threshold.numerator
    )


def _with_component(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF(node_col, "component"), node_col, "left")
    return joined.withColumn("component", F.coalesce("component", node_col))


def _edges_to_first_member(
    members: DataFrame, sets: Lookup, threshold: Fraction
) -> DataFrame:
    first_members = Lookup(
        members.groupBy("key").agg(F.min("id").alias("first")), "key"
    )
    pairs = (
        first_members.join(members, "id")
        .where("id != first")
        .select("id", "first")
        .distinct()
    )
    member_sets = pairs.join(sets.rows, "id").selectExpr(
        "id AS member", "first AS id", "shingles AS own"
    )
    paired_sets = sets.join(
        member_sets, "member", sizes=pairs.groupBy(F.col("first").alias("id")).count()
    )
    intersection_size = F.size(F.array_intersect("own", "shingles")).cast("bigint")
    return paired_sets.where(
        _meets_jaccard_threshold(
            intersection_size, F.size("own") + F.size("shingles"), threshold
        )
    ).select("member", "id")


def _unresolved_bucket_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that may still contain an edge between components.

    Buckets with the same first member mostly overlap, so they are merged, using that member's id as ``key``.
    """
    is_unresolved = (F.count("*") > 2) & (F.min("component") < F.max("component"))
    buckets = (
        members.groupBy("key")
        .agg(F.min("id").alias("first"), is_unresolved.alias("open"))
        .where("open")
    )
    return (
        Lookup(buckets, "key")
        .join(members, "id")
        .selectExpr("first AS key", "id", "component")
        .distinct()
    )


def _filter_candidate_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``id`` and ``size`` of sets that share enough shingles with other components to possibly match."""
    size = F.size("shingles").cast("bigint").alias("size")
    shingles = sets.select(
        "id", "component", size, F.explode("shingles").alias("shingle")
    )
    is_shared = (F.min("component") < F.max("component")).alias("shared")
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("count"), is_shared
    )
    shared_shingles = Lookup.large(
        shingle_stats.where("shared").drop("shared"), "shingle"
    )
    shared_counts = (
        shared_shingles.join(shingles, "id", sizes=shared_shingles.rows)
        .groupBy("id", "size")
        .count()
    )
    is_candidate = (
        F.col("count") * threshold.denominator >= F.col("size") * threshold.numerator
    )
    return shared_counts.where(is_candidate).drop("count")


def _find_edges_by_tile(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find edges between components by splitting each bucket's comparisons into a grid of tiles.

    Members outside the largest component (the probe side) are hash-partitioned across the rows, and all members
    (the build side) across the columns.
    """
    components = members.groupBy("key", "component").agg(F.sum("size").alias("size"))
    grids = components.groupBy("key").agg(
        F.max_by("component", "size").alias("largest"),
        F.ceil((F.sum("size") - F.max("size")) / SHINGLES_PER_TILE_SIDE).alias(
            "n_rows"
        ),
        F.ceil(F.sum("size") / SHINGLES_PER_TILE_SIDE).alias("n_columns"),
    )

    def assign_tiles(
        count_col: str, coordinates: Callable[[Column], tuple], is_probe: bool
    ) -> Column:
        assignments = F.transform(
            F.sequence(F.lit(0), F.col(count_col) - 1),
            lambda i: F.struct(*coordinates(i), F.lit(is_probe)),
        )
        return assignments.cast(
            "array<struct<row bigint, column bigint, asks boolean>>"
        )

    id_hash = F.xxhash64("id")
    probe_tiles = assign_tiles(
        "n_columns", lambda column: (F.pmod(id_hash, "n_rows"), column), True
    )
    build_tiles = assign_tiles(
        "n_rows", lambda row: (row, F.pmod(id_hash, "n_columns")), False
    )
    assignments = F.when(F.col("component") == F.col("largest"), build_tiles).otherwise(
        F.concat(build_tiles, probe_tiles)
    )
    member_sets = (
        Lookup(grids.where("n_rows > 0"), "key").join(members, "id").join(sets, "id")
    )
    tiles = member_sets.select(
        "key", "component", "shingles", F.inline(assignments)
    ).groupBy("key", "row", "column")
    return tiles.applyInArrow(
        lambda tile: _find_spanning_edges(tile, threshold), "a bigint, b bigint"
    )


def _find_spanning_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the edges that merge components within a tile, counting exact overlaps with an inverted index."""
    is_probe = tile["asks"].to_numpy()
    components = tile["component"].to_numpy().copy()
    shingles, bounds = arrays.from_list_array(tile["shingles"])
    sizes = np.diff(bounds)
    row_idx = arrays.owners(bounds)
    build_idx = np.flatnonzero(~is_probe[row_idx])
    build_idx = build_idx[np.argsort(shingles[build_idx])]
    index_keys = shingles[build_idx]
    postings = row_idx[build_idx]
    edges = []
    for probe in np.flatnonzero(is_probe):
        if (components == components[probe]).all():
            break
        probe_shingles = shingles[bounds[probe] : bounds[probe + 1]]
        starts = np.searchsorted(index_keys, probe_shingles)
        ends = np.searchsorted(index_keys, probe_shingles, "right")
        intersection_sizes = np.bincount(
            postings[arrays.concat_ranges(starts, ends - starts)], minlength=len(sizes)
        )
        for other in set(
            components[
                _meets_jaccard_threshold(
                    intersection_sizes, sizes + sizes[probe], threshold
                )
            ]
        ) - {components[probe]}:
            edges.append((components[probe], other))
            components[components == other] = components[probe]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])
