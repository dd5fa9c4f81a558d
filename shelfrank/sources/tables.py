"""Batch and streaming readers for the input tables, which are stored in one folder as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.files import Folder
from shelfrank.sources.schemas import TABLE_SCHEMAS

# Tables whose rows contain entire JSON bodies or documents: expensive to parse relative to their size on disk.
_TEXT_HEAVY_TABLES = {"category_trees", "product_pages", "landed_files", "documents"}
_MIN_REPARTITION_BYTES = 128 * 1024
_BYTES_PER_SPLIT = 4 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    If it has so few file splits that most cores would be idle, it is repartitioned by its ID column. This applies
    to text-heavy tables, and to others when the caller sets ``spread`` to indicate expensive per-row processing.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    if spread or name in _TEXT_HEAVY_TABLES:
        cores = spark.sparkContext.defaultParallelism
        if (
            _MIN_REPARTITION_BYTES
            < Folder(spark, path).size_in_bytes()
            < cores // 2 * _BYTES_PER_SPLIT
        ):
            return df.repartition(cores, df.columns[0])
    return df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its files, oldest first."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single-file table only if the path is a glob.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
