"""Tests that query plans avoid unnecessary scans, shuffles, broadcasts and comparisons."""

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from shelfrank.functions.matrices import to_list_array, normalize_rows
from shelfrank.jobs import embedding, indexing, loading, retiring
from shelfrank.operators import cells, lexical, paging, requests
from shelfrank.operators.analysis import Analyzer
from shelfrank.operators.categories import get_pending_cursors
from shelfrank.operators.index import Corpus, SearchIndex
from shelfrank.operators.lookup import Lookup
from shelfrank.operators.max_score import PrunedSearch
from shelfrank.operators.nearest import nearest
from shelfrank.operators.query_batch import QueryBatch
from shelfrank.plans.inputs import Inputs
from shelfrank.sources.schemas import TABLE_SCHEMAS
from shelfrank.sources.table_set import TableSet
from shelfrank.sources.workspace import materialize
from tests.comparison import assert_same_rows
from tests.odd_catalogue import at, page

PRODUCT_NAMES_SCHEMA = "product_id bigint, name string"


@pytest.fixture
def written_plans(spark, monkeypatch, capsys):
    """Capture the plan of every Parquet write, with automatic broadcast joins disabled to simulate large inputs."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        plans.append(capsys.readouterr().out)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield plans
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_shuffled_columns(plans: list[str]) -> list[set[str]]:
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "\n".join(plans))
    assert exchange_inputs
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_large_compressible_table_is_not_broadcast(spark):
    df = spark.range(50_000).withColumn("name", F.repeat(F.lit("same "), 200))
    assert not Lookup(df, "id").is_small
    assert not Lookup(df, "id", max_rows=50_000).is_small
    assert Lookup(df.drop("name"), "id").is_small


def test_all_hot_keys_are_salted_when_too_many_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr("shelfrank.operators.lookup.MAX_BROADCAST_ROWS", 5)
    monkeypatch.setattr("shelfrank.operators.lookup.ROWS_PER_SLICE", 10)
    skewed_df = spark.range(4_000).withColumn(
        "key", F.least(F.col("id") % 40, F.lit(30))
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = (
            Lookup(spark.range(40).toDF("key"), "key")
            .join(skewed_df, "id")
            .withColumn("task", F.spark_partition_id())
        )
        result = joined_df.toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(result.id) == list(range(4_000))
    assert result.groupby("key").task.nunique().min() > 1


def test_bloom_filter_prunes_rows_without_false_negatives(spark, monkeypatch):
    monkeypatch.setattr("shelfrank.operators.lookup.MAX_BROADCAST_ROWS", 0)
    candidate_ids = {
        row.id
        for row in Lookup(spark.range(0, 20_000, 20), "id")
        .narrow(spark.range(20_000))
        .collect()
    }
    assert candidate_ids >= set(range(0, 20_000, 20))
    assert len(candidate_ids) < 2_000


def test_lexical_requests_push_down_term_filter_to_postings_scan(
    spark, odd, written_plans
):
    index = indexing.load_index(spark, odd.save_index())
    written_plans.clear()
    requests_df = spark.createDataFrame(
        [(1, "red boots", 3)], "request_id bigint, query_text string, top_n int"
    )
    assert requests.answer_lexical(requests_df, index).count() == 3
    pushed_filters = re.findall(
        r"PushedFilters: (.*)\nReadSchema: struct<term:string,(?:product_id|tf)",
        "\n".join(written_plans),
    )
    assert pushed_filters and all(
        f"In(term_hash, [{crc32(b'boot')},{crc32(b'red')}])" in filters
        for filters in pushed_filters
    )
    large_column_shuffles = [
        columns
        for columns in get_shuffled_columns(written_plans)
        if columns & {"term_counts", "name"}
    ]
    assert all(
        columns <= {"product_id", "term_counts", "name"}
        for columns in large_column_shuffles
    )


def test_long_queries_prune_most_matching_documents(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    index = SearchIndex.of(
        inputs["documents"].toDF("product_id", "name"),
        inputs.analyzer(),
        keep_names=False,
    )
    queries = inputs["benchmark"].toDF("query_id", "query_text")
    batch = QueryBatch.of(index, queries)
    matches = (
        batch.index.postings.join(batch.terms, "term")
        .select("query_id", "product_id")
        .distinct()
    )
    assert (
        PrunedSearch(batch, 10, lexical.LONG_TEXT_SCORE_DECIMALS).candidates().count()
        < 0.2 * matches.count()
    )


def test_pruned_search_scans_analysed_documents_four_times(
    odd, written_plans, monkeypatch
):
    monkeypatch.setattr(lexical, "MIN_POSTINGS_TO_PRUNE", 0)
    materialize(lexical.search_long_texts(odd.index(), odd.queries()))
    assert len(re.findall(r"ReadSchema: .*term_counts", "\n".join(written_plans))) == 4


def test_indexing_writes_documents_and_computes_corpus_stats_in_one_job(spark):
    names = spark.createDataFrame(
        [(1, "red red boots"), (1, "boots"), (None, ""), (2, None)],
        PRODUCT_NAMES_SCHEMA,
    )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "indexing")
    try:
        index = SearchIndex.of(names, Analyzer())
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("indexing")) == 1
    assert index.corpus == Corpus.of(index.documents) == Corpus(4, 2, 4, 3)
    assert SearchIndex.of(names.limit(0), Analyzer()).corpus == Corpus(0, 0, 0, 0)


def test_pruning_preserves_top_k_with_ties_duplicate_ids_and_missing_text(spark):
    rows = [
        (i, "red " * (i % 3) + "boots " * (i % 2) + "plain " * (i % 7))
        for i in range(90)
    ]
    rows += [(1, "red boots plain"), (2, "red"), (90, None), (91, ""), (92, "rare")]
    index = SearchIndex.of(
        spark.createDataFrame(rows, PRODUCT_NAMES_SCHEMA), Analyzer()
    )
    texts = ["red boots", "boots", "rare plain", "rare", "unknown", "", None]
    batch = QueryBatch.of(
        index,
        spark.createDataFrame(
            list(enumerate(texts)), "query_id bigint, query_text string"
        ),
    )
    all_hits = PrunedSearch(batch, len(rows), 9).hits()
    assert_same_rows(PrunedSearch(batch, 5, 9).hits(), all_hits.where("rank < 5"))


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_retire_unlisted_scans_records_once_and_distinguishes_product_and_category_ids(
    spark, odd, written_plans, monkeypatch, broadcast_rows
):
    def create_table(name: str, id_pairs: list[tuple]):
        rows = [
            {"product_id": product_id, "category_id": category_id}
            for product_id, category_id in id_pairs
        ]
        return materialize(
            spark.createDataFrame(rows, TABLE_SCHEMAS[name]),
            f"{odd.layout.landing}/{name}",
        )

    monkeypatch.setattr("shelfrank.operators.lookup.MAX_BROADCAST_ROWS", broadcast_rows)
    records = create_table(
        "landed_products", [(3, 1), (3, 1), (None, 2), (5, None), (9, 4)]
    )
    retained = [(3, 1), (5, 1), (6, 3), (7, None), (8, 4)]
    unlisted = [(1, 1), (2, 2), (2, 2)]
    loading.create_store(
        create_table("products", [*retained, *unlisted, (None, 1)]), odd.layout.store
    )
    crawl_states = [(1, True), (1, True), (2, True), (3, True), (4, None), (None, True)]
    categories = spark.createDataFrame(
        crawl_states, "category_id bigint, complete boolean"
    )
    retiring.retire_unlisted(
        categories, records, odd["landed_files"].limit(0), odd.layout
    )

    store = TableSet(spark, odd.layout.store)
    for name, expected in {"products": retained, "retired_products": unlisted}.items():
        assert_same_rows(
            store.read(name).select("product_id", "category_id"), [*expected, (None, 1)]
        )
    assert (
        len(re.findall(r"Location: .*/landed_products", "\n".join(written_plans))) == 1
    )


def test_vectors_are_built_in_one_scan_and_deleted_without_reading_embeddings(
    spark, odd, written_plans
):
    odd.save_vectors()
    assert (
        len(re.findall(r"Location: .*/products.parquet", "\n".join(written_plans))) == 1
    )
    null_name_df = (
        TableSet(spark, odd.layout.vectors).read("vectors").where("name IS NULL")
    )
    assert_same_rows(null_name_df, [(7, None, None, None, 0)])
    written_plans.clear()
    embedding.retain_products(
        odd["products"].where("product_id = 1"), odd.layout.vectors
    )
    assert not re.search(r"ReadSchema: .*embedding", "\n".join(written_plans))
    assert_same_rows(
        embedding.read_vectors(spark, odd.layout.vectors).select("product_id"), [(1,)]
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_crawl_does_not_shuffle_page_bodies(
    odd, written_plans, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("shelfrank.operators.lookup.MAX_BROADCAST_ROWS", broadcast_rows)
    paging.crawl_pages(get_pending_cursors(odd["categories"]), odd["product_pages"])
    assert not any("body" in columns for columns in get_shuffled_columns(written_plans))


def test_crawl_skips_offsets_covered_by_oversized_page(spark):
    page_sizes = {0: 400, **dict.fromkeys(range(48, 400, 48), 48), 400: 7}
    rows = [
        (offset, 1, offset, at(0), 200, page(1, size))
        for offset, size in page_sizes.items()
    ]
    cursors = spark.createDataFrame([(1, 0)], "category_id bigint, next_offset bigint")
    crawled = paging.crawl_pages(
        cursors,
        materialize(spark.createDataFrame(rows, TABLE_SCHEMAS["product_pages"])),
    ).first()
    assert (crawled.next_offset, crawled.complete) == (407, True)


def test_dense_search_prunes_distant_cells_and_returns_exact_results(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    vectors = normalize_rows(
        np.tile(rng.normal(size=(8, 16)), (40, 1)) + rng.normal(size=(320, 16)) / 10
    )
    vectors[:3], vectors[100:110] = 0, vectors[99]
    products = spark.createDataFrame(
        pa.table({"product_id": np.arange(320), "embedding": to_list_array(vectors)})
    )
    queries = products.withColumnRenamed("product_id", "query_id")

    similarities = vectors @ vectors.T
    probed_cells = cells.partition_into_cells(products, 8)[1].within_reach(
        to_list_array(vectors), pa.array(np.sort(similarities)[:, -5])
    )
    assert probed_cells.value_lengths().to_pylist() == [9] * 3 + [1] * 317

    monkeypatch.setattr("shelfrank.operators.nearest.MAX_BROADCAST_QUERIES", 0)
    monkeypatch.setattr("shelfrank.operators.nearest.ROWS_PER_TILE", 50)
    hits = nearest(queries, products, 5).orderBy("query_id", "rank").toPandas()
    assert (
        hits.product_id.tolist()
        == np.argsort(-similarities.round(6), kind="stable")[:, :5].ravel().tolist()
    )
