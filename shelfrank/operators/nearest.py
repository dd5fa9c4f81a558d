"""Exact nearest neighbour search by cosine similarity, for unit or zero vectors.

The cross join is never materialized. Each task multiplies a bounded block of queries by a bounded block of products
and emits only the top hits per query, which Spark then merges. A small query batch is broadcast to avoid shuffling
the products. For a large batch, the products are partitioned into cells. Each query searches its assigned cell
first, then only the cells that could contain a better hit.

Queries have a ``query_id`` of any type and an ``embedding``; an optional ``depth`` limits a query to fewer than
``n`` hits. Products have a ``product_id`` and an ``embedding``.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.matrices import find_top_k_matches, to_matrix
from shelfrank.functions.scoring import SCORE_DECIMALS, ranking_order
from shelfrank.operators.cells import (
    find_candidate_cells,
    partition_into_cells,
    assign_cell,
)
from shelfrank.operators.grouping import fingerprint, top_n_per_key
from shelfrank.operators.lookup import Lookup
from shelfrank.sources.workspace import (
    collect_if_small,
    materialize,
    materialize_with_stats,
)

MAX_BROADCAST_QUERIES = 8_000
# Approximate maximum number of queries, and of products, that a task holds in memory.
ROWS_PER_TILE = 30_000

Search = Callable[[DataFrame, DataFrame, int], DataFrame]


def nearest(
    queries: DataFrame, products: DataFrame, n: int, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` products per query, with ``rank``, ``score`` and the product columns in ``carry``.

    Each query is compared with all products of the same embedding dimension.
    """
    cell = F.size("embedding")
    queries, products = _select_search_columns(
        queries.withColumn("cell", cell), products.withColumn("cell", cell), n, carry
    )
    schema = _hit_schema(queries, products, carry)
    local_queries = collect_if_small(queries, MAX_BROADCAST_QUERIES)
    if local_queries is not None:
        return _merge_top_hits(
            _broadcast_search(local_queries, products, carry, schema), n
        )
    # Ties are broken by id, so among products with identical vectors only the lowest n ids can be hits.
    fingerprinted = products.withColumn("vector", fingerprint(F.col("embedding")))
    candidates = top_n_per_key(fingerprinted, ["vector"], ["product_id"], n).select(
        products.columns
    )
    products, n_products, _ = materialize_with_stats(candidates)
    if n_products > ROWS_PER_TILE:
        return _merge_top_hits(
            _pruned_search(
                queries,
                products,
                n,
                math.ceil(2 * n_products / ROWS_PER_TILE),
                carry,
                schema,
            ),
            n,
        )
    splits_for_parallelism = math.ceil(
        math.sqrt(3 * queries.sparkSession.sparkContext.defaultParallelism)
    )
    return _merge_top_hits(
        _tiled_search(
            materialize(queries), products, carry, schema, splits_for_parallelism
        ),
        n,
    )


def nearest_in_cells(queries: DataFrame, products: DataFrame, n: int) -> DataFrame:
    """Compare materialized queries only with products in the same ``cell``. A query may have rows for several cells.

    For a small batch, only the probed cells are read.
    """
    queries, products = _select_search_columns(queries, products, n, carry=())
    schema = _hit_schema(queries, products, carry=())
    local_queries = collect_if_small(queries, MAX_BROADCAST_QUERIES)
    if local_queries is None:
        return _merge_top_hits(
            _tiled_search(queries, products, (), schema, min_pieces=1), n
        )
    cell_ids = ", ".join(map(str, local_queries["cell"].unique().to_pylist())) or "NULL"
    return _merge_top_hits(
        _broadcast_search(
            local_queries, products.where(f"cell IN ({cell_ids})"), (), schema
        ),
        n,
    )


def neighbours(products: DataFrame, n: int, search: Search = nearest) -> DataFrame:
    """Use ``search`` to find each product's ``n`` nearest neighbours, excluding itself, as ``neighbour_id``.

    Duplicate vectors are searched once, and only their lowest ids can be neighbours, so even a very large
    group of duplicates costs no more than ``n + 1`` products.
    """
    fingerprinted = products.select(
        "product_id", "embedding", fingerprint(F.col("embedding")).alias("query_id")
    )
    candidates = materialize(
        top_n_per_key(fingerprinted, ["query_id"], ["product_id"], n + 1, rank="copy")
    )
    distinct_vectors = candidates.where("copy = 0").select("query_id", "embedding")
    hits = search(distinct_vectors, candidates.select("product_id", "embedding"), n + 1)
    ranked_hits = F.sort_array(
        F.collect_list(
            F.struct("rank", F.col("product_id").alias("neighbour_id"), "score")
        )
    )
    hits_lookup = Lookup(
        hits.groupBy("query_id").agg(ranked_hits.alias("hits")), "query_id"
    )
    non_self_hits = F.slice(
        F.filter("hits", lambda hit: hit.neighbour_id != F.col("product_id")), 1, n
    )
    return (
        hits_lookup.join(fingerprinted.select("product_id", "query_id"), "product_id")
        .select("product_id", F.posexplode(non_self_hits).alias("rank", "hit"))
        .select("product_id", "rank", "hit.neighbour_id", "hit.score")
    )


def _select_search_columns(
    queries: DataFrame, products: DataFrame, n: int, carry: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Select only the query and product columns that the search tasks need."""
    depth = "depth" if "depth" in queries.columns else F.lit(n).alias("depth")
    product_columns = dict.fromkeys(["cell", "product_id", "embedding", *carry])
    return queries.select("cell", "query_id", depth, "embedding").where(
        "depth > 0"
    ), products.select(*product_columns)


def _hit_schema(queries: DataFrame, products: DataFrame, carry: Sequence[str]) -> str:
    types = dict(queries.dtypes) | dict(products.dtypes) | {"score": "double"}
    return ", ".join(
        f"{name} {types[name]}"
        for name in ("query_id", "depth", "product_id", *carry, "score")
    )


def _broadcast_search(
    queries: pa.Table, products: DataFrame, carry: Sequence[str], schema: str
) -> DataFrame:
    """Score broadcast queries against each product partition. Each task emits a query's top hits only once."""
    broadcast_queries = products.sparkSession.sparkContext.broadcast(
        _group_by_cell(queries)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_hits = []
        for batch in batches:
            tiles = (
                (broadcast_queries.value.get(cell), shard)
                for cell, shard in _group_by_cell(pa.table(batch)).items()
            )
            top_hits += [
                _top_hits_in_tile(block, shard, carry)
                for block, shard in tiles
                if block
            ]
            if len(top_hits) > 1:
                top_hits = [_keep_top_hits(pa.concat_tables(top_hits))]
        for hits in top_hits:
            yield from hits.to_batches()

    return products.mapInArrow(search_partition, schema)


def _keep_top_hits(hits: pa.Table) -> pa.Table:
    quantized_scores = np.floor(hits["score"].to_numpy() * 10.0**SCORE_DECIMALS + 0.5)
    query_codes = (
        hits["query_id"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
    )
    order = np.lexsort([hits["product_id"].to_numpy(), -quantized_scores, query_codes])
    ranks = np.arange(len(order)) - np.searchsorted(
        query_codes[order], query_codes[order]
    )
    return hits.take(order[ranks < hits["depth"].to_numpy()[order]])


def _pruned_search(
    queries: DataFrame,
    products: DataFrame,
    n: int,
    n_cells: int,
    carry: Sequence[str],
    schema: str,
) -> DataFrame:
    """Search each query's assigned cell to set a score threshold, then probe the other cells that could reach it."""
    products, cells = partition_into_cells(products, n_cells)
    queries = materialize(
        queries.withColumn("cell", assign_cell(queries, cells)["cell"])
    )
    initial_hits = materialize(
        _merge_top_hits(
            _tiled_search(queries, products, carry, schema, 1), n, keep_depth=True
        )
    )
    thresholds = initial_hits.where("rank = depth - 1").selectExpr(
        "query_id", "score AS bar"
    )
    with_threshold = (
        queries.withColumnRenamed("cell", "home")
        .join(thresholds, "query_id", "left")
        .fillna(-1.0, ["bar"])
    )
    routed_queries = materialize(
        with_threshold.withColumn("cells", find_candidate_cells(with_threshold, cells))
    )
    probes = (
        routed_queries.withColumn("cell", F.explode("cells"))
        .where("cell != home")
        .select(queries.columns)
    )
    return initial_hits.drop("rank").unionByName(
        _tiled_search(probes, products, carry, schema, 1)
    )


def _tiled_search(
    queries: DataFrame,
    products: DataFrame,
    carry: Sequence[str],
    schema: str,
    min_pieces: int,
) -> DataFrame:
    """Split each cell into query blocks and product shards based on row counts, and search every block-shard pair.

    Each pair is a separate group, so memory use per task is bounded regardless of cell size.
    """

    def count_splits(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.greatest(F.ceil(F.count("*") / ROWS_PER_TILE), F.lit(min_pieces)).alias(
                name
            )
        )

    def assign_split(id_col: str, count_col: str) -> Column:
        return F.pmod(F.xxhash64(id_col), count_col)

    def explode_splits(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    split_counts = Lookup(
        count_splits(queries, "blocks").join(count_splits(products, "shards"), "cell"),
        "cell",
    )
    blocks = split_counts.join(queries, "query_id").select(
        *queries.columns,
        assign_split("query_id", "blocks").alias("block"),
        explode_splits("shards").alias("shard"),
    )
    shards = split_counts.join(products, "product_id").select(
        *products.columns,
        explode_splits("blocks").alias("block"),
        assign_split("product_id", "shards").alias("shard"),
    )
    tile_key = ["cell", "block", "shard"]
    # Both sides may derive from the same table; re-aliasing with toDF avoids ambiguous column references.
    tiles = blocks.groupBy(*tile_key).cogroup(
        shards.toDF(*shards.columns).groupBy(*tile_key)
    )
    candidates = tiles.applyInArrow(
        lambda block, shard: _top_hits_in_tile(block, shard, carry), schema
    )
    # A task rarely holds two tiles for the same query, so ranking again before the shuffle would remove few rows.
    return candidates.repartition("query_id")


def _merge_top_hits(
    candidates: DataFrame, n: int, keep_depth: bool = False
) -> DataFrame:
    hits = top_n_per_key(candidates, ["query_id"], ranking_order(), n).where(
        "rank < depth"
    )
    return hits if keep_depth else hits.drop("depth")


def _group_by_cell(table: pa.Table) -> dict[int, pa.Table]:
    cells = table["cell"].to_numpy()
    order = np.argsort(cells, kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return {
        cell: table.take(indices)
        for cell, indices in zip(unique_cells.tolist(), np.split(order, starts[1:]))
    }


def _top_hits_in_tile(
    queries: pa.Table, products: pa.Table, carry: Sequence[str]
) -> pa.Table:
    query_indices, product_indices, scores = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0),
    )
    if queries.num_rows and products.num_rows:
        query_indices, product_indices, scores = find_top_k_matches(
            to_matrix(queries["embedding"]),
            queries["depth"].to_numpy(),
            to_matrix(products["embedding"]),
            products["product_id"].to_numpy(),
        )
    query_columns = {
        name: queries[name].take(query_indices) for name in ("query_id", "depth")
    }
    product_columns = {
        name: products[name].take(product_indices) for name in ("product_id", *carry)
    }
    return pa.table({**query_columns, **product_columns, "score": scores})
