"""Document normalization helpers for the operators that compare or join documents by id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.grouping import first_per_key


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row with the greatest ``content_column`` value.

    If the ids are already unique, as expected, only the id column is scanned to verify that.
    """
    df = df.where(F.col(key).isNotNull())
    if df.groupBy(key).count().where("count > 1").isEmpty():
        return df
    packed = df.select(key, F.struct("*").alias("row"))
    order = [F.col("row")[content_column].desc_nulls_last(), F.to_json("row").desc()]
    return first_per_key(packed, [key], order).select("row.*")


def encode_documents(documents: DataFrame) -> DataFrame:
    """Return one row per document with ``doc_id`` and ``text`` as UTF-8 bytes. Null text becomes empty bytes."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return deduplicate_by_id(
        documents.select(F.col("doc_id").cast("bigint"), text.alias("text"))
    )


def total_bytes(documents: DataFrame) -> int:
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def in_fold(n_folds: int, fold: int) -> Column:
    """Return a predicate for documents in ``fold``. Each is assigned to one of ``n_folds`` by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
