"""The landing area: raw product JSON partitioned by date.

A date partition ``folder_date=YYYY-MM-DD`` may contain

* ``*.json``: externally delivered files, each containing one JSON array of products;
* ``kind=fetched/``: the output of the fetch job, one tagged product per JSON line.

Delivered files are also read from folders named just ``YYYY-MM-DD``. A file named ``file=N.json`` has the
ID ``N``, which determines load order. Zero-byte files are ignored.
"""

import uuid
from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.sources.files import Folder, resolve_file_system
from shelfrank.sources.schemas import FETCHED_PRODUCT_JSON, TABLE_SCHEMAS

_DATE_FOLDER_GLOB = "{,folder_date=}[0-9][0-9][0-9][0-9]-[01][0-9]-[0-3][0-9]"
_FILE_ID_PATTERN = r"^file=(-?\d+)\.json$"
_FOLDER_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})/[^/]*$"


class LandingArea:
    """Reads from and appends to a landing area. Landed data is immutable."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._root = Folder(spark, path)

    def add_fetched(self, products: DataFrame) -> None:
        """Append fetched products, given as rows of ``folder_date`` and ``json`` (one tagged product each)."""
        lines = products.select("folder_date", F.lit("fetched").alias("kind"), "json")
        lines.write.mode("append").partitionBy("folder_date", "kind").text(self.path)

    def add_files(self, files: DataFrame) -> None:
        """Write each row of ``folder_date``, ``file_id`` and ``content`` as one file, byte for byte."""
        location = self.path

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, root = resolve_file_system(location)
            for batch in batches:
                for day in batch["folder_date"].unique():
                    file_system.create_dir(f"{root}/{day}")
                for day, file_id, content in zip(*batch.columns):
                    with file_system.open_output_stream(
                        temp_path := f"{root}/{day}/_draft-{uuid.uuid4().hex}"
                    ) as file:
                        file.write(content.as_buffer())
                    file_system.move(temp_path, f"{root}/{day}/file={file_id}.json")
                yield batch.select(["file_id"])

        written_ids = files.select("folder_date", "file_id", "content").mapInArrow(
            write_files, "file_id bigint"
        )
        written_ids.write.format("noop").mode("append").save()

    def days(self) -> list[date]:
        """Return the partition dates, oldest first."""
        return sorted(
            {
                date.fromisoformat(name[-10:])
                for name in self._root.names(_DATE_FOLDER_GLOB)
            }
        )

    def fetched(self, day: date | None = None) -> DataFrame:
        """Read the fetched products for one day, or for all days, with their ``folder_date``."""
        pattern = f"folder_date={day or '*'}/kind=fetched"
        schema = f"{FETCHED_PRODUCT_JSON}, folder_date date"
        if not self._root.has(pattern):
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.option("basePath", self.path)
            .json(f"{self.path}/{pattern}", schema)
            .drop("kind")
        )

    def files(self, day: date) -> DataFrame:
        """Read one day's delivered files as raw text."""
        paths = [
            f"{self.path}/{glob}"
            for glob in (str(day), f"folder_date={day}/*.json")
            if self._root.has(glob)
        ]
        if not paths:
            return self.spark.createDataFrame([], TABLE_SCHEMAS["landed_files"]).limit(
                0
            )
        return _with_file_metadata(
            self.spark.read.text(
                paths, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
            )
        )

    def stream_files(self) -> DataFrame:
        """Stream the delivered files for all days as raw text."""
        return _with_file_metadata(
            self.spark.readStream.text(f"{self.path}/*/*.json", wholetext=True)
        )


def _with_file_metadata(raw_files: DataFrame) -> DataFrame:
    return raw_files.select(
        F.regexp_extract("_metadata.file_name", _FILE_ID_PATTERN, 1)
        .try_cast("bigint")
        .alias("file_id"),
        F.regexp_extract("_metadata.file_path", _FOLDER_DATE_PATTERN, 1)
        .try_cast("date")
        .alias("folder_date"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("content"),
    )
