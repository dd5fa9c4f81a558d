"""Jobs that load products from the landing area into the store.

A store folder contains the table ``products``, the backfill ledger ``loaded_days``, and the quarantine tables:
``rejected_json`` (corrupt files and invalid elements from the landing area) and ``rejected_records`` (invalid rows
from record tables). Quarantined data is stored in full, with a ``reason``. The ``loaded_from`` column records each
product's source date folder, and the store's metadata tracks which landing folders have been loaded.
"""

from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.operators import cleaning
from shelfrank.operators.cleaning import STORE_COLUMNS
from shelfrank.operators.lookup import Lookup
from shelfrank.session import run_concurrently
from shelfrank.sources.landing import LandingArea
from shelfrank.sources.table_set import TableSet, changing, save_table
from shelfrank.sources.workspace import materialize

DAYS_PER_COMMIT = 31


def create_store(products: DataFrame, path: str) -> None:
    """Save existing products as a store."""
    save_table(
        products.select(*STORE_COLUMNS, F.lit(None).cast("date").alias("loaded_from")),
        path,
        "products",
    )


def read_products(
    spark: SparkSession, path: str, with_origin: bool = False
) -> DataFrame:
    """Read the stored products as of the latest commit. Set ``with_origin`` to include ``loaded_from``."""
    products = TableSet(spark, path).read("products")
    return products if with_origin else products.drop("loaded_from")


def apply_landed(
    store: TableSet, records: DataFrame, quarantine_part: str | None = None
) -> None:
    """Insert new products from landed records and quarantine invalid records, without committing."""
    landed = Lookup(records, "product_id")
    new_products = cleaning.find_new_products(
        landed.rows, landed.narrow(_read_stored_ids(store)), cleaning.LANDING_ORDER
    )
    run_concurrently(
        store.spark,
        lambda: _insert_products(store, new_products),
        lambda: store.append(
            "rejected_json",
            cleaning.get_rejected_file_records(landed.rows),
            part=quarantine_part,
        ),
    )


def load_day(landing: LandingArea, day: date, path: str) -> None:
    """Load one date folder. Rerunning picks up late-arriving files without creating duplicates."""
    records = cleaning.parse_file_records(landing.files(day))
    fetched = cleaning.extract_fetched_records(landing.fetched(day))
    with changing(landing.spark, path) as store:
        apply_landed(
            store,
            records.unionByName(fetched, allowMissingColumns=True),
            quarantine_part=str(day),
        )
        store.notes["loaded_folders"] = sorted(
            {*store.notes.get("loaded_folders", []), str(day)}
        )


def load_missed_days(
    landing: LandingArea, path: str, before: date = date.max
) -> list[date]:
    """Load the date folders that have not been loaded yet, oldest first, and return their dates.

    Each folder is marked as loaded in the commit that inserts its products, so a restart resumes at the next one.
    """
    loaded_folders = set(TableSet(landing.spark, path).notes.get("loaded_folders", []))
    missed_days = [
        day for day in landing.days() if day < before and str(day) not in loaded_folders
    ]
    for day in missed_days:
        load_day(landing, day, path)
    return missed_days


def load_records(records: DataFrame, path: str) -> None:
    """Load a table of landed records, keeping the first valid record to arrive for each new product."""
    with changing(records.sparkSession, path) as store:
        new_products = cleaning.find_new_products(records, _read_stored_ids(store))
        run_concurrently(
            store.spark,
            lambda: _insert_products(store, new_products),
            lambda: _quarantine_records(store, records),
        )


def backfill(
    records: DataFrame, path: str, days_per_commit: int = DAYS_PER_COMMIT
) -> DataFrame:
    """Load the days missing from the store's ledger, in date order, and return the ledger.

    A product is inserted on the first day that has a valid record for it, so loading days in batches gives the same
    result as loading them one by one. A batch's products, quarantined records and ledger rows are committed together.
    """
    spark = records.sparkSession
    snapshot = TableSet(spark, path)
    days = records.select("folder_date").distinct()
    if snapshot.has("loaded_days"):
        days = days.join(snapshot.read("loaded_days"), "folder_date", "left_anti")
    date_batches = list(
        batched(sorted(row.folder_date for row in days.collect()), days_per_commit)
    )
    if not date_batches and not snapshot.has("loaded_days"):
        return _build_ledger(records, inserted=records, size_before=0)
    for dates in date_batches:
        with changing(spark, path) as store:
            _load_days(store, records.where(F.col("folder_date").isin(*dates)))
    return TableSet(spark, path).read("loaded_days")


def refresh(records: DataFrame, path: str) -> None:
    """Upsert the latest valid landed version of every product."""
    with changing(records.sparkSession, path) as store:
        latest = cleaning.get_latest_versions(records).withColumnRenamed(
            "folder_date", "loaded_from"
        )
        store.replace(
            "products", cleaning.upsert_products(store.read("products"), latest)
        )


def compact_store(spark: SparkSession, path: str) -> None:
    """Compact the products table into evenly sized files, since every load adds a few small ones."""
    with changing(spark, path) as store:
        store.replace("products", store.read("products").hint("rebalance"))


def _load_days(store: TableSet, records: DataFrame) -> None:
    stored_ids = _read_stored_ids(store)
    new_products = cleaning.find_new_products(
        records, stored_ids, cleaning.CALENDAR_ORDER
    )
    size_before, inserted, _ = run_concurrently(
        store.spark,
        stored_ids.count,
        lambda: materialize(new_products.select("folder_date", *STORE_COLUMNS)),
        lambda: _quarantine_records(store, records),
    )
    run_concurrently(
        store.spark,
        lambda: _insert_products(store, inserted),
        lambda: store.append(
            "loaded_days", _build_ledger(records, inserted, size_before)
        ),
    )


def _build_ledger(
    records: DataFrame, inserted: DataFrame, size_before: int
) -> DataFrame:
    """Reconcile record counts per day. The running total's window covers only one row per day in the batch."""
    record_statuses = records.select(
        "folder_date",
        "record_id",
        cleaning.rejection_reason().isNotNull().alias("rejected"),
    )
    record_counts = (
        record_statuses.distinct()
        .groupBy("folder_date")
        .agg(
            F.count("*").alias("n_records"), F.count_if("rejected").alias("n_rejected")
        )
    )
    insert_counts = inserted.groupBy("folder_date").agg(
        F.count("*").alias("n_inserted")
    )
    derived_columns = {
        "n_skipped": F.col("n_records") - F.col("n_rejected") - F.col("n_inserted"),
        "store_size": size_before
        + F.sum("n_inserted").over(Window.orderBy("folder_date")),
    }
    return (
        record_counts.join(insert_counts, "folder_date", "left")
        .fillna(0)
        .withColumns(derived_columns)
    )


def _insert_products(store: TableSet, products: DataFrame) -> None:
    store.append(
        "products",
        products.select(*STORE_COLUMNS, F.col("folder_date").alias("loaded_from")),
    )


def _quarantine_records(store: TableSet, records: DataFrame) -> None:
    rejected = cleaning.rejected_records(records)
    if store.has("rejected_records"):
        rejected = rejected.join(
            store.read("rejected_records"), "record_id", "left_anti"
        )
    store.append(
        "rejected_records",
        rejected.hint("rebalance", "folder_date"),
        partition_by="folder_date",
    )


def _read_stored_ids(store: TableSet) -> DataFrame:
    if store.has("products"):
        return store.read("products").select("product_id")
    return store.spark.range(0).toDF("product_id")
