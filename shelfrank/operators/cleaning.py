"""Parse, validate and deduplicate raw landed products into product store rows.

A *record* is one landed product with the schema of the ``landed_products`` table, where the price is still a nested
string. Any additional columns are lineage metadata and are passed through.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.payloads import parse_product_array
from shelfrank.functions.values import is_price
from shelfrank.operators.grouping import first_per_key
from shelfrank.sources.schemas import PRICED_PRODUCT_JSON, PRODUCT_JSON

STORE_COLUMNS = [
    "product_id",
    "name",
    "price",
    "colour",
    "brand_name",
    "category_id",
    "is_selling_fast",
    "facet_groups",
]
# Maps the fields of the API's product JSON to record columns.
RECORD_COLUMN_OF_FIELD = {
    "id": "product_id",
    "name": "name",
    "price": "price",
    "colour": "colour",
    "brandName": "brand_name",
    "categoryId": "category_id",
    "isSellingFast": "is_selling_fast",
    "facetGroupings": "facet_groupings",
}
RAW_PRICE = "price.current.value"

ARRIVAL_ORDER = ("arrived_at", "record_id")
# Sort by folder date first, so a late-arriving file never overrides a record from a later date.
CALENDAR_ORDER = ("folder_date", *ARRIVAL_ORDER)
# Fetched products have a null file_id and so sort first, in category listing order.
LANDING_ORDER = ("file_id", "folder_date", "file_name", "page", "item_pos")


def parse_file_records(files: DataFrame) -> DataFrame:
    """Parse each file into one record per array element. A corrupt file yields a single ``corrupt_content`` record."""
    elements = _parse_files(files, PRODUCT_JSON).select(
        "*", F.posexplode_outer("products").alias("item_pos", "product")
    )
    lineage_columns = [
        "folder_date",
        "file_id",
        "file_name",
        "CAST(NULL AS array<bigint>) AS page",
        "item_pos",
    ]
    records = elements.where("item_pos IS NOT NULL OR corrupt_content IS NOT NULL")
    return records.selectExpr(
        *lineage_columns, "corrupt_content", *_record_columns("product.")
    )


def extract_fetched_records(fetched: DataFrame) -> DataFrame:
    """Return one record per product landed by the fetch job."""
    page_expr = "array(categoryId, pageOffset, responseId) AS page"
    return fetched.selectExpr(
        "folder_date", page_expr, "itemPos AS item_pos", *_record_columns("")
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Add each file's status and its counts of records, valid records and distinct products, without a shuffle."""

    def count_elements(array: Column | str) -> Column:
        return F.coalesce(F.array_size(array), F.lit(0)).cast("bigint")

    valid = F.filter(
        "products",
        lambda product: product.id.isNotNull() & is_price(product.price.current.value),
    )
    validation_columns = {
        "status": F.when(F.isnull("products"), "corrupt")
        .when(F.size("products") == 0, "empty")
        .otherwise("ok"),
        "n_records": count_elements("products"),
        "n_valid": count_elements("valid_ids"),
        "n_products": count_elements(F.array_distinct("valid_ids")),
    }
    parsed = _parse_files(files, PRICED_PRODUCT_JSON).withColumn("valid_ids", valid.id)
    return parsed.withColumns(validation_columns).drop("products", "valid_ids")


def rejection_reason() -> Column:
    """Return the reason a record fails validation, or null if it is valid."""
    return (
        F.when(F.isnull("product_id"), "missing_id")
        .when(F.isnull(RAW_PRICE), "missing_price")
        .when(~is_price(F.col(RAW_PRICE)), "bad_price")
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the invalid records with all their columns and a ``reason``. Redelivered records are deduplicated."""
    return (
        records.withColumn("reason", rejection_reason())
        .where("reason IS NOT NULL")
        .distinct()
    )


def get_rejected_file_records(records: DataFrame) -> DataFrame:
    """Return the corrupt files and invalid records from ``parse_file_records``, with all columns and a ``reason``."""
    reason = F.when(F.isnotnull("corrupt_content"), "corrupt_file").otherwise(
        rejection_reason()
    )
    return records.withColumn("reason", reason).where("reason IS NOT NULL")


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the records with an id and a valid price, converted to the store's column names and types."""
    valid = records.where(F.isnotnull("product_id") & is_price(F.col(RAW_PRICE)))
    with_price = valid.withColumn("price", F.col(RAW_PRICE).try_cast("double"))
    return with_price.withColumnRenamed("facet_groupings", "facet_groups")


def get_first_versions(
    records: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the first valid record for each product, ignoring any earlier invalid records."""
    return first_per_key(get_valid_records(records), ["product_id"], order_by)


def find_new_products(
    records: DataFrame, existing: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the first valid record for each product whose id is not in ``existing``.

    Records are deduplicated before the anti join, so a product with many records cannot cause skew.
    """
    return get_first_versions(records, order_by).join(
        existing.select("product_id"), "product_id", "left_anti"
    )


def count_duplicates(records: DataFrame) -> DataFrame:
    """Count each product's distinct valid records, excluding the first."""
    return (
        get_valid_records(records)
        .groupBy("product_id")
        .agg((F.count_distinct("record_id") - 1).alias("n_duplicates"))
    )


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return the latest valid record for each product."""
    return first_per_key(
        get_valid_records(records),
        ["product_id"],
        [F.desc(column) for column in CALENDAR_ORDER],
    )


def upsert_products(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert whole rows by ``product_id``. ``updates`` must contain at most one row per product."""
    value_columns = products.drop("product_id").columns
    stored = products.select("product_id", F.struct(*value_columns).alias("stored"))
    landed = updates.select("product_id", F.struct(*value_columns).alias("landed"))
    merged = stored.join(landed, "product_id", "full").withColumn(
        "row", F.coalesce("landed", "stored")
    )
    return merged.select("product_id", "row.*")


def _parse_files(files: DataFrame, product_schema: str) -> DataFrame:
    """Replace each file's ``content`` with its parsed ``products``, or with ``corrupt_content`` if parsing fails."""
    parsed = files.withColumn(
        "products", parse_product_array(F.col("content"), product_schema)
    )
    return parsed.withColumn(
        "corrupt_content", F.when(F.isnull("products"), F.col("content"))
    ).drop("content")


def _record_columns(prefix: str) -> list[str]:
    return [
        f"{prefix}{field} AS {column}"
        for field, column in RECORD_COLUMN_OF_FIELD.items()
    ]
