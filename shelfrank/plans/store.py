"""Queries that clean landed products and load them into the store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.jobs import daily, indexing, loading, retiring
from shelfrank.operators import cleaning
from shelfrank.operators.cleaning import STORE_COLUMNS
from shelfrank.operators.lookup import Lookup
from shelfrank.plans.inputs import Inputs
from shelfrank.session import run_concurrently
from shelfrank.sources.table_set import save_table
from shelfrank.sources.workspace import materialize


def scan_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed file, and quarantine corrupt files with their raw content."""
    inputs = Inputs(spark, data_dir)
    validation_results = materialize(cleaning.validate_files(inputs["landed_files"]))
    save_table(
        validation_results.where("status = 'corrupt'"),
        inputs.layout.results,
        "corrupt_files",
    )
    return validation_results.drop("file_name", "corrupt_content")


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid landed records to the store schema and deduplicate them."""
    records = Inputs(spark, data_dir)["landed_products"]
    return (
        cleaning.get_valid_records(records)
        .select("record_id", *STORE_COLUMNS)
        .distinct()
    )


def rejected_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid landed records, and return them with their rejection reasons."""
    inputs = Inputs(spark, data_dir)
    rejected = cleaning.rejected_records(inputs["landed_products"])
    return save_table(rejected, inputs.layout.results, "rejected_records").select(
        "record_id",
        "folder_date",
        "file_name",
        "product_id",
        F.col(cleaning.RAW_PRICE).alias("raw_price"),
        "reason",
    )


def new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first landed version of each product not yet in the store, with its duplicate count."""
    inputs = Inputs(spark, data_dir)
    records = inputs["landed_products"]
    new_records = cleaning.find_new_products(records, inputs["products"]).select(
        *STORE_COLUMNS
    )
    return new_records.join(cleaning.count_duplicates(records), "product_id")


def load_landed_day(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Write the landed files to date partitions, load one ``day`` (default: latest), and return the store."""
    inputs = Inputs(spark, data_dir)
    return loading.read_products(spark, _land_files_and_load(inputs, day))


def load_missed_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest date partition, backfill the rest, and return the store with each product's source partition."""
    inputs = Inputs(spark, data_dir)
    path = _land_files_and_load(inputs)
    loading.load_missed_days(inputs.landing(), path)
    return loading.read_products(spark, path, with_origin=True)


def daily_ingest(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Fetch all pending categories, land their products under ``run_date``, load them, and return the store."""
    inputs = Inputs(spark, data_dir)
    run_concurrently(spark, inputs.copy_categories, inputs.copy_store)
    daily.ingest(run_date or date.today(), inputs["product_pages"], inputs.layout)
    return loading.read_products(spark, inputs.layout.store)


def backfill_landed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all landed days in date order, and return daily counts of inserted, skipped and rejected records."""
    inputs = Inputs(spark, data_dir)
    return loading.backfill(inputs["landed_products"], inputs.copy_store())


def refresh_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest landed version of every product into the store, and return the store."""
    inputs = Inputs(spark, data_dir)
    path = inputs.copy_store()
    loading.refresh(inputs["landed_products"], path)
    return loading.read_products(spark, path)


def retire_unlisted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete products missing from a completed crawl from the store, index and embeddings, and return the postings."""
    inputs = Inputs(spark, data_dir)
    run_concurrently(spark, inputs.copy_store, inputs.save_index, inputs.save_vectors)
    retiring.retire_unlisted(
        inputs["categories"],
        inputs["landed_products"],
        inputs["landed_files"],
        inputs.layout,
    )
    index = indexing.load_index(spark, inputs.layout.index)
    postings = index.join_on_term(index.postings, Lookup(index.terms, "term"))
    return postings.select("term", "product_id", "tf", "df", index.idf().alias("idf"))


def _land_files_and_load(inputs: Inputs, day: date | None = None) -> str:
    """Land all files, load one ``day`` (default: latest) into a copy of the store, and return its path."""
    files = inputs["landed_files"]
    landing = inputs.landing()
    path, _ = run_concurrently(
        inputs.spark, inputs.copy_store, lambda: landing.add_files(files)
    )
    if day := day or max(landing.days(), default=None):
        loading.load_day(landing, day, path)
    return path
