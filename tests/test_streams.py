"""Streaming jobs must produce the same tables regardless of micro-batch boundaries, restarts and batch replays."""

import json
import os
from functools import partial
from itertools import batched
from operator import itemgetter
from pathlib import Path

import pytest

from shelfrank.jobs import crawling, embedding, indexing, loading
from shelfrank.operators import cleaning, encoders
from shelfrank.operators.dense import encode_products
from shelfrank.plans import crawl_sql, streams_sql
from shelfrank.sources.table_set import TableSet
from shelfrank.sources.tables import stream_table
from shelfrank.streaming import catalogue, search
from tests.comparison import assert_equals_sql, assert_same_index, assert_same_rows
from tests.odd_catalogue import (
    make_edge_case_tables,
    product,
    make_landed_record,
    write_table,
)
from tests.stops import stopped_at_commit


@pytest.fixture
def run_roughly(spark, tmp_path):
    """Return a runner that streams a table through a job in three micro-batches with injected failures.

    The job is interrupted and restarted twice: before the second batch commits and after the third batch commits.
    """

    def run(name: str, path: str, start_query, sort_rows=list) -> None:
        rows = sort_rows(make_edge_case_tables()[name])
        source_dir = tmp_path / f"{name}.parquet"
        source_dir.mkdir()
        for batch_number, batch in enumerate(
            batched(rows, len(rows) // 3 + 1), start=1
        ):
            write_table(source_dir / f"{batch_number}.parquet", name, batch)
            os.utime(
                source_dir / f"{batch_number}.parquet", (batch_number, batch_number)
            )
        stream = stream_table(spark, str(tmp_path), name, files_per_batch=1)
        with stopped_at_commit(path, number=2):
            start_query(stream, path).awaitTermination()
        with stopped_at_commit(path, number=2, after=True):
            start_query(stream, path).awaitTermination()
        start_query(stream, path).awaitTermination()

    return run


def test_category_sync_handles_out_of_order_trees(spark, odd, run_roughly):
    path = odd.copy_categories()
    run_roughly(
        "category_trees",
        path,
        catalogue.sync_categories,
        partial(sorted, key=itemgetter(1), reverse=True),
    )
    assert_equals_sql(
        crawling.read_categories(spark, path), odd.data_dir, crawl_sql.SYNCED_CATEGORIES
    )


def test_load_files_recovers_from_interruptions(spark, odd, run_roughly):
    path = odd.copy_store()
    run_roughly("landed_files", path, catalogue.load_files)
    assert_equals_sql(
        loading.read_products(spark, path),
        odd.data_dir,
        streams_sql.STORE_AFTER_ALL_FILES,
    )
    rejected = cleaning.get_rejected_file_records(
        cleaning.parse_file_records(odd["landed_files"])
    )
    assert_same_rows(TableSet(spark, path).read("rejected_json"), rejected)


def test_page_health_recovers_from_interruptions(spark, odd, run_roughly):
    path = odd.layout.results
    run_roughly("product_pages", path, catalogue.watch_page_health)
    assert_equals_sql(
        catalogue.read_page_health(spark, path),
        odd.data_dir,
        streams_sql.HOURLY_PAGE_HEALTH,
    )


def test_update_index_recovers_from_interruptions(spark, odd, run_roughly):
    path = odd.save_index()
    run_roughly(
        "landed_products", path, search.update_index, partial(sorted, key=itemgetter(0))
    )
    new_products = cleaning.find_new_products(
        odd["landed_products"], odd["products"]
    ).select(*cleaning.STORE_COLUMNS)
    assert_same_index(
        indexing.load_index(spark, path), odd["products"].union(new_products)
    )


def test_update_vectors_ignores_later_names_when_first_record_has_null_name(
    spark, odd, tmp_path
):
    encoder = odd.save_vectors().encoder
    source_dir = tmp_path / "landed_products.parquet"
    source_dir.mkdir()
    first_batch = [
        make_landed_record(1, 1, 900, None, "5"),
        make_landed_record(2, 1, 7, "named too late", "5"),
    ]
    for batch_number, batch in enumerate(
        [
            first_batch,
            [
                make_landed_record(3, 2, 900, "red boots", "5"),
                make_landed_record(4, 2, 901, "red", "5"),
            ],
        ]
    ):
        write_table(source_dir / f"{batch_number}.parquet", "landed_products", batch)
        search.update_vectors(
            stream_table(spark, str(tmp_path), "landed_products"), odd.layout.vectors
        ).awaitTermination()
    expected_names = odd.names().union(
        spark.createDataFrame([(901, "red")], odd.names().schema)
    )
    assert_same_rows(
        embedding.read_vectors(spark, odd.layout.vectors).drop("generation"),
        encode_products(expected_names, encoder),
    )


def test_update_vectors_with_vocabulary_too_large_to_broadcast(
    spark, odd, run_roughly, monkeypatch
):
    monkeypatch.setattr(encoders, "MAX_BROADCAST_NUMBERS", 0)
    odd.save_vectors()
    path = odd.layout.vectors
    run_roughly(
        "landed_products",
        path,
        search.update_vectors,
        partial(sorted, key=itemgetter(0)),
    )
    vectors = embedding.read_vectors(spark, path).select(
        "product_id", "n_known", "embedding"
    )
    assert_equals_sql(vectors, odd.data_dir, streams_sql.STREAMED_VECTORS)


def test_answer_requests_recovers_from_interruptions(spark, odd, run_roughly):
    index_path = odd.save_index()
    path = odd.layout.results
    run_roughly(
        "search_requests",
        path,
        lambda requests, _: search.answer_requests(requests, index_path, path),
    )
    assert_equals_sql(
        search.read_hits(spark, path).drop("name"),
        odd.data_dir,
        streams_sql.LEXICAL_REQUEST_HITS,
    )


def test_term_demand_recovers_from_interruptions(spark, odd, run_roughly):
    path = odd.layout.results
    run_roughly("search_requests", path, search.track_term_demand)
    assert_equals_sql(
        search.read_term_demand(spark, path, odd.terms()),
        odd.data_dir,
        streams_sql.DAILY_TERM_DEMAND,
    )


def test_stream_ingests_new_landing_files(spark, odd):
    products_by_day = {
        "2024-03-02": [product(1, "first")],
        "2024-03-01": [product(1, "late"), product(2, "late")],
    }
    store_path = odd.layout.store
    for day, products in products_by_day.items():
        Path(odd.layout.landing, day).mkdir(parents=True)
        Path(odd.layout.landing, day, "products.json").write_text(
            json.dumps(products, indent=2)
        )
        catalogue.load_files(
            odd.landing().stream_files(), store_path
        ).awaitTermination()
    assert_same_rows(
        loading.read_products(spark, store_path).select("product_id", "name"),
        [(1, "first"), (2, "late")],
    )
