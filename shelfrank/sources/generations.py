"""Merge-on-read updates that replace individual products without rewriting entire tables.

Every row records the ``generation`` in which it was written. To replace a product, a tombstone for its old
generation is written to the ``retired`` table and its new rows are appended. Readers filter out tombstoned rows
until compaction rewrites the tables without them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.sources.table_set import TableSet

_TOMBSTONE_TABLE = "retired"
_ROW_KEY = ["product_id", "generation"]


def first(tables: TableSet, df: DataFrame) -> DataFrame:
    """Clear the tombstones, reset the generation counter and tag rows as generation 0 for a full rewrite."""
    tables.drop(_TOMBSTONE_TABLE)
    tables.notes["generation"] = 0
    return df.withColumn("generation", F.lit(0))


def with_next_generation(tables: TableSet, df: DataFrame) -> DataFrame:
    """Increment the generation counter and tag the rows to be appended with the new generation."""
    tables.notes["generation"] += 1
    return df.withColumn("generation", F.lit(tables.notes["generation"]))


def write_tombstones(tables: TableSet, df: DataFrame) -> None:
    """Soft-delete the rows in all tables that match ``df`` on product ID and generation."""
    tables.append(_TOMBSTONE_TABLE, df.select(*_ROW_KEY))


def read_active_rows(tables: TableSet, table: str) -> DataFrame:
    """Read a table, excluding tombstoned rows."""
    df = tables.read(table)
    if not tables.has(_TOMBSTONE_TABLE):
        return df
    return df.join(tables.read(_TOMBSTONE_TABLE), _ROW_KEY, "left_anti").select(
        *df.columns
    )


def find_renamed_products(
    tables: TableSet, table: str, products: DataFrame
) -> DataFrame:
    """Return the ``product_id`` and ``name`` of products whose name changed, with the stored row as ``old``."""
    existing = read_active_rows(tables, table).select(
        "product_id", F.struct("*").alias("old")
    )
    return (
        products.select("product_id", "name")
        .join(existing, "product_id")
        .where("NOT name <=> old.name")
    )


def read_excluding_products(
    tables: TableSet, table: str, products: DataFrame
) -> DataFrame:
    """Read a table's active rows, excluding the given products."""
    return read_active_rows(tables, table).join(
        products.select("product_id"), "product_id", "left_anti"
    )
