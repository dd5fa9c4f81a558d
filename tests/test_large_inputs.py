"""Tests for the code paths used when inputs are too large to broadcast, forced on small data by lowering size limits."""

import random
from zlib import crc32

import pytest

from shelfrank.jobs import embedding, searching
from shelfrank.operators import vector_index
from shelfrank.operators.components import find_connected_components
from shelfrank.operators.dense import drop_zero_vectors
from shelfrank.operators.index import build_postings
from shelfrank.operators.nearest import nearest
from shelfrank.operators.term_maps import build_term_map_parts, merge_term_map_parts
from shelfrank.plans import (
    combined,
    crawl,
    dense,
    index,
    index_sql,
    lexical,
    reports,
    request_log,
    store,
)
from shelfrank.plans.inputs import Inputs
from tests.comparison import assert_equals_sql, assert_same_rows
from tests.test_queries_against_sql import REFERENCE_SQL

LOWERED_LIMITS = {
    "jobs.crawling.MAX_PUSHED_CATEGORIES": 0,
    "operators.components.EDGES_PER_TASK": 30,
    "operators.encoders.MAX_BROADCAST_NUMBERS": 0,
    "operators.lexical.MIN_POSTINGS_TO_PRUNE": 0,
    "operators.lookup.MAX_BROADCAST_BYTES": 0,
    "operators.lookup.MAX_BROADCAST_ROWS": 0,
    "operators.lookup.ROWS_PER_SLICE": 4,
    "operators.nearest.MAX_BROADCAST_QUERIES": 0,
    "operators.nearest.ROWS_PER_TILE": 5,
    "operators.query_batch.MAX_PUSHED_TERMS": 0,
}
CONSTRAINED_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


@pytest.fixture
def nothing_fits(spark, monkeypatch):
    for limit, value in LOWERED_LIMITS.items():
        monkeypatch.setattr(f"shelfrank.{limit}", value)
    for conf_key, value in CONSTRAINED_SPARK_CONF.items():
        spark.conf.set(conf_key, value)
    yield
    for conf_key in CONSTRAINED_SPARK_CONF:
        spark.conf.unset(conf_key)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.usefixtures("nothing_fits")
@pytest.mark.parametrize(
    "query",
    [
        crawl.fetch_products,
        crawl.crawl_to_completion,
        store.load_landed_day,
        reports.overlapping_category_groups,
        index.posting_weights,
        index.incremental_index_update,
        lexical.bm25_search,
        lexical.bm25_document_search,
        lexical.filtered_search,
        lexical.search_facet_counts,
        lexical.bm25_explain,
        request_log.search_dispatch,
        request_log.query_term_weights,
        dense.embed_products,
        dense.vector_neighbours,
        combined.bm25_dense_rerank,
    ],
    ids=lambda query: query.__name__,
)
def test_salted_joins_and_tiling_match_reference_sql(spark, odd_dir, query):
    assert_equals_sql(query(spark, odd_dir), odd_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize(
    "query",
    [lexical.bm25_search, lexical.bm25_document_search, combined.hybrid_search],
    ids=lambda query: query.__name__,
)
def test_pruned_search_matches_reference_sql(spark, data_dir, monkeypatch, query):
    monkeypatch.setattr("shelfrank.operators.lexical.MIN_POSTINGS_TO_PRUNE", 0)
    assert_equals_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


@pytest.mark.usefixtures("nothing_fits")
def test_connected_components_merges_long_chains_across_batches(spark):
    nodes = random.Random(1).sample(range(1_000), 120)
    chains = nodes[:90], nodes[90:]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [
        (5_000, 5_000),
        (5_001, None),
    ]
    roots = find_connected_components(
        spark.createDataFrame(sorted(edges), "a bigint, b bigint")
    )
    assert dict(roots.collect()) == {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }


def test_encoding_preserves_duplicates_with_and_without_broadcast(spark, odd, request):
    texts = spark.createDataFrame(
        [(1, "red boots"), (1, "red boots"), (2, "red boots"), (3, ""), (4, None)],
        "id int, text string",
    )
    broadcast_result = odd.encoder().encode(texts, "text").collect()
    request.getfixturevalue("nothing_fits")
    assert_same_rows(odd.encoder().encode(texts, "text"), broadcast_result)
    assert sorted(row.n_known for row in broadcast_result) == [0, 2, 2, 2]


def test_dense_search_merges_top_k_across_arrow_batches(spark, odd_dir):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert_equals_sql(
            dense.dense_search(spark, odd_dir),
            odd_dir,
            REFERENCE_SQL[dense.dense_search],
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_frequent_term_map_is_exported_in_parts(odd):
    parts = build_term_map_parts(odd.index(), postings_per_map=3)
    assert parts.where("term = 'black'").count() > 1
    assert_equals_sql(merge_term_map_parts(parts), odd.data_dir, index_sql.TERM_MAPS)


def test_multilevel_vector_index_finds_exact_matches_and_has_high_recall(
    spark, small_data_dir, monkeypatch
):
    monkeypatch.setattr(vector_index, "MAX_TOP_LEADERS", 4)
    inputs = Inputs(spark, small_data_dir)
    vectors = drop_zero_vectors(inputs.save_vectors().vectors)
    embedding.build_vector_index(vectors, inputs.layout.results)
    loaded_index = embedding.load_vector_index(spark, inputs.layout.results)
    assert len(loaded_index.levels) > 2
    queries = vectors.withColumnRenamed("product_id", "query_id")
    hits = loaded_index.search(queries, 10).toPandas()
    exact_hits = nearest(queries, vectors, 10).toPandas()
    assert hits[hits["rank"] == 0].score.tolist() == pytest.approx(
        [1] * vectors.count()
    )
    assert len(hits) == len(exact_hits)
    assert (
        hits.score
        >= hits.query_id.map(exact_hits.groupby("query_id").score.min()) - 1e-6
    ).mean() >= 0.9


def test_build_postings_avoids_shuffle_and_prunes_columns(odd, plan_of):
    plan = plan_of(build_postings(odd.analyzer().documents(odd["products"])))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan
    assert "ReadSchema: struct<product_id:bigint,name:string>" in plan


def test_search_pushes_down_term_filter_and_ranks_before_final_shuffle(
    spark, odd, plan_of
):
    odd.save_index()
    plan = plan_of(
        searching.search(odd.layout, searching.create_query_batch(spark, ["red boots"]))
    )
    assert f"In(term_hash, [{crc32(b'boot')},{crc32(b'red')}])" in plan
    assert "row_number(), 10, Partial" in plan
