"""Batch jobs must be idempotent: interrupted, restarted or repeated runs must match a single run."""

import json
from datetime import date
from pathlib import Path

from shelfrank.jobs import (
    crawling,
    daily,
    embedding,
    indexing,
    loading,
    retiring,
    searching,
)
from shelfrank.operators import cleaning
from shelfrank.operators.dense import encode_products
from shelfrank.plans import lexical_sql, store_sql
from shelfrank.sources.table_set import TableSet
from tests.comparison import assert_equals_sql, assert_same_index, assert_same_rows
from tests.odd_catalogue import product
from tests.stops import stopped_at_commit

DAY = date(2024, 3, 2)


def counts(spark, path, table, column) -> dict:
    return dict(TableSet(spark, path).read(table).groupBy(column).count().collect())


def test_resyncing_same_category_trees_preserves_crawl_cursors(spark, odd):
    path = odd.copy_categories()
    crawling.sync_categories(odd["category_trees"], path)
    crawling.fetch_products(odd["product_pages"], path, odd.landing(), DAY)
    crawled_categories = crawling.read_categories(spark, path)
    crawling.sync_categories(odd["category_trees"], path)
    assert_same_rows(crawling.read_categories(spark, path), crawled_categories)
    assert counts(spark, path, "skipped", "status") == {
        "bad_body": 8,
        "no_link": 3,
        "bad_id": 6,
        "bad_url": 2,
    }


def test_fetch_advances_only_crawled_cursors_and_reports_failures(spark, odd):
    path = odd.copy_categories()
    crawling.fetch_products(
        odd["product_pages"], path, odd.landing(), DAY, n_categories=3
    )
    updated_categories = crawling.read_categories(spark, path).subtract(
        odd["categories"]
    )
    cursors = updated_categories.select("category_id", "next_offset", "complete")
    assert_same_rows(cursors, [(1, 106, True), (2, 50, False), (3, 240, False)])
    assert counts(spark, path, "failed_requests", "category_id") == {2: 1}
    assert odd.landing().fetched(DAY).count() == 106 + 50 + 240

    crawling.fetch_products(
        odd["product_pages"], path, odd.landing(), DAY, n_categories=3
    )
    assert odd.landing().fetched(DAY).count() == 106 + 50 + 480


def test_daily_ingest_recovers_from_interruption_in_each_stage(spark, odd):
    for path in (odd.copy_categories(), odd.copy_store()):
        with stopped_at_commit(path):
            daily.ingest(DAY, odd["product_pages"], odd.layout)
        assert_same_rows(
            loading.read_products(spark, odd.layout.store), odd["products"]
        )
    daily.ingest(DAY, odd["product_pages"], odd.layout)
    assert_equals_sql(
        loading.read_products(spark, odd.layout.store),
        odd.data_dir,
        store_sql.STORE_AFTER_DAILY_RUN,
    )
    assert odd.landing().fetched(DAY).count() == 106 + 50 + 240 + 7


def test_next_daily_ingest_loads_records_fetched_by_interrupted_run(spark, odd):
    odd.copy_categories()
    with stopped_at_commit(odd.copy_store()):
        daily.ingest(DAY, odd["product_pages"], odd.layout)
    daily.ingest(date(2024, 3, 3), odd["product_pages"].limit(0), odd.layout)
    assert_equals_sql(
        loading.read_products(spark, odd.layout.store),
        odd.data_dir,
        store_sql.STORE_AFTER_DAILY_RUN,
    )


def test_load_missed_days_resumes_with_pending_folders(spark, odd):
    path, landing = odd.copy_store(), odd.landing()
    landing.add_files(odd["landed_files"])
    for file in odd["landed_files"].collect():
        assert (
            Path(
                landing.path, str(file.folder_date), f"file={file.file_id}.json"
            ).read_bytes()
            == file.content.encode()
        )
    with stopped_at_commit(path, number=2):
        loading.load_missed_days(landing, path)
    assert loading.load_missed_days(landing, path) == [DAY]
    assert loading.load_missed_days(landing, path) == []
    loaded_products = loading.read_products(spark, path, with_origin=True).where(
        "product_id IN (500, 520)"
    )
    expected = [("in an older folder", date(2024, 3, 1)), ("first", DAY)]
    assert_same_rows(loaded_products.select("name", "loaded_from"), expected)


def test_interrupted_retirement_completes_on_restart(spark, odd):
    def run_retirement() -> None:
        categories = spark.createDataFrame(
            [(1, True), (77, True)], "category_id bigint, complete boolean"
        )
        retiring.retire_unlisted(
            categories, odd["landed_products"], odd["landed_files"], odd.layout
        )

    store_path = odd.copy_store()
    index_path = odd.save_index()
    encoder = odd.save_vectors().encoder
    other_run_dir = Path(index_path, "data", "postings-0")
    other_run_dir.mkdir()
    with stopped_at_commit(index_path):
        run_retirement()
    assert_equals_sql(
        searching.search(odd.layout, odd.queries()),
        odd.data_dir,
        lexical_sql.LEXICAL_HITS,
    )
    run_retirement()

    remaining_filter = "category_id = 77 OR product_id IN (1, 2, 4, 7)"
    remaining = odd["products"].where(remaining_filter)
    assert_same_rows(loading.read_products(spark, store_path), remaining)
    retired = (
        TableSet(spark, store_path).read("retired_products").select(remaining.columns)
    )
    assert_same_rows(retired, odd["products"].where(f"NOT ({remaining_filter})"))
    assert_same_index(indexing.load_index(spark, index_path), remaining)
    assert_same_rows(
        embedding.read_vectors(spark, odd.layout.vectors).drop("generation"),
        encode_products(remaining, encoder),
    )
    assert [
        TableSet(spark, path).unused_folders() for path in (store_path, index_path)
    ] == [[], [str(other_run_dir)]]


def test_land_pages_is_idempotent(odd):
    landed_counts = []
    for _ in range(2):
        crawling.land_pages(odd["product_pages"], odd.landing())
        landed_counts.append(odd.landing().fetched().count())
    assert landed_counts[0] == landed_counts[1] > 0


def test_reloading_day_ingests_late_files_without_duplicates(spark, odd):
    def write_landing_file(day: date, name: str, content: str) -> None:
        file = Path(odd.layout.landing, str(day), name)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(content)

    # The truncated file is synthetic test data.
    write_landing_file(
        DAY,
        "a.json",
        json.dumps(
            [product(1, "first"), product(2, value="N/A"), product(None)], indent=2
        ),
    )
    write_landing_file(DAY, "b.json", json.dumps([product(3)])[:-5])
    write_landing_file(date(2024, 3, 1), "a.json", json.dumps([product(4)]))
    loading.load_day(odd.landing(), DAY, odd.layout.store)
    write_landing_file(
        DAY, "0.json", json.dumps([product(1, "second"), product(5, "late")])
    )
    loading.load_day(odd.landing(), DAY, odd.layout.store)

    store_path = odd.layout.store
    assert_same_rows(
        loading.read_products(spark, store_path).select("product_id", "name"),
        [(1, "first"), (5, "late")],
    )
    assert counts(spark, store_path, "rejected_json", "reason") == {
        "corrupt_file": 1,
        "bad_price": 1,
        "missing_id": 1,
    }


def test_backfill_resumes_with_pending_days(spark, odd):
    path = odd.copy_store()
    records = odd["landed_products"]
    with stopped_at_commit(path, number=2):
        loading.backfill(records, path, days_per_commit=2)
    assert TableSet(spark, path).read("loaded_days").count() == 2
    ledger = loading.backfill(records, path, days_per_commit=3)
    assert_equals_sql(ledger, odd.data_dir, store_sql.BACKFILL_LEDGER)
    ledger_rows = sorted(ledger.collect())
    assert loading.read_products(spark, path).count() == ledger_rows[-1].store_size
    rejected_counts = {
        row.folder_date: row.n_rejected for row in ledger_rows if row.n_rejected
    }
    assert counts(spark, path, "rejected_records", "folder_date") == rejected_counts


def test_refresh_is_idempotent(spark, odd):
    path = odd.copy_store()
    for _ in range(2):
        loading.refresh(odd["landed_products"], path)
    assert_equals_sql(
        loading.read_products(spark, path), odd.data_dir, store_sql.REFRESHED_STORE
    )


def test_restarted_run_skips_completed_stages(spark, odd):
    def run_job():
        return daily.load_index_and_search(
            "monday", odd["landed_products"], odd.queries(), odd.analyzer(), odd.layout
        )

    store_path = odd.copy_store()
    with stopped_at_commit(odd.layout.index):
        run_job()
    folders_before_restart = TableSet(spark, store_path).folders("products")
    assert_equals_sql(run_job(), odd.data_dir, lexical_sql.HITS_AFTER_LOAD)
    assert TableSet(spark, store_path).folders("products") == folders_before_restart


def test_interrupted_rebuild_keeps_previous_index_active(odd):
    path = odd.save_index()
    with stopped_at_commit(path):
        indexing.build_index(
            odd["products"].where("product_id = 1"), odd.analyzer(), path
        )
    assert_equals_sql(
        searching.search(odd.layout, odd.queries()),
        odd.data_dir,
        lexical_sql.LEXICAL_HITS,
    )


def test_index_matches_full_rebuild_after_add_rename_and_compaction(spark, odd):
    path = odd.save_index()
    records = odd["landed_products"]
    with stopped_at_commit(path):
        indexing.add_products(cleaning.get_first_versions(records), path)
    for _ in range(2):
        indexing.add_products(cleaning.get_first_versions(records), path)
    indexing.rename_products(cleaning.get_latest_versions(records), path)
    refreshed = cleaning.upsert_products(
        odd["products"], cleaning.get_latest_versions(records)
    )
    assert_same_index(indexing.load_index(spark, path), refreshed)
    indexing.compact_index(spark, path)
    assert_same_index(indexing.load_index(spark, path), refreshed)


def test_reverting_renames_restores_index_without_rewriting_postings(spark, odd):
    path = odd.save_index()
    original_folders = TableSet(spark, path).folders("postings")
    for products in (
        cleaning.get_latest_versions(odd["landed_products"]),
        odd["products"],
    ):
        indexing.rename_products(products, path)
    assert TableSet(spark, path).folders("postings")[:1] == original_folders
    assert_same_index(indexing.load_index(spark, path), odd["products"])
    assert_equals_sql(
        searching.search(odd.layout, odd.queries()),
        odd.data_dir,
        lexical_sql.LEXICAL_HITS,
    )


def test_vectors_match_full_rebuild_after_repeated_updates_and_compaction(spark, odd):
    encoder = odd.save_vectors().encoder
    loading.refresh(odd["landed_products"], odd.copy_store())
    rebuilt_vectors = encode_products(
        loading.read_products(spark, odd.layout.store), encoder
    ).collect()
    for job in (daily.update_search, daily.update_search, daily.compact):
        job(spark, odd.layout)
        assert_same_rows(
            embedding.read_vectors(spark, odd.layout.vectors).drop("generation"),
            rebuilt_vectors,
        )


def test_vector_is_added_when_name_is_set_and_removed_when_name_is_null(spark, odd):
    encoder = odd.save_vectors().encoder
    latest = cleaning.get_latest_versions(odd["landed_products"])
    assert [
        row.product_id
        for row in odd["products"]
        .where("product_id IN (4, 7) AND name IS NULL")
        .collect()
    ] == [7]
    embedding.rename_products(latest, odd.layout.vectors)
    vectors = embedding.read_vectors(spark, odd.layout.vectors).drop("generation")
    assert_same_rows(
        vectors.where("product_id IN (4, 7)").select("product_id", "name"),
        [(7, "Named at last")],
    )
    renamed = cleaning.upsert_products(
        odd["products"], latest.join(odd["products"], "product_id", "left_semi")
    )
    assert_same_rows(vectors, encode_products(renamed, encoder))
