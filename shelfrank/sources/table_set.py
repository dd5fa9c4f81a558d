"""Parquet tables with atomic multi-table commits."""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank.sources.files import Folder

logger = logging.getLogger(__name__)

MAX_UNMERGED_PARTS = 30
_written_by_this_process: set[str] = set()


class TableSet:
    """A snapshot of the tables under one folder, as of their latest commit.

    Spark writes every change to a new subfolder, and ``commit`` publishes a manifest that lists the subfolders
    of each table. A job that stops before committing therefore leaves the previous version readable, and a table
    can be replaced by a query that reads from it. Files are never overwritten.

    ``notes`` holds small metadata values, such as a stream's last batch ID, that are committed with the data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._commits = Folder(spark, f"{path}/commits")
        self._version = self._latest_version()
        manifest = (
            json.loads(self._commits.read_bytes(f"{self._version}.json"))
            if self._version
            else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict = manifest.get("notes", {})

    @property
    def exists(self) -> bool:
        """Whether at least one version has been committed."""
        return self._version > 0

    def has(self, table: str) -> bool:
        return table in self._tables

    def read(self, table: str) -> DataFrame:
        """Read a table, including this instance's uncommitted changes."""
        if not self.has(table):
            raise FileNotFoundError(f"no table '{table}' is saved under {self.path}")
        return self._read(table, self.folders(table))

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the rows read back from storage."""
        folder = self._write(table, df, partition_by)
        self._tables[table] = _build_table_metadata(df, partition_by, {folder: folder})
        return self.read(table)

    def append(
        self,
        table: str,
        df: DataFrame,
        part: str | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Append ``df``, replacing any ``part`` of the same name, and return the new rows read back from storage."""
        folder = self._write(table, df, partition_by)
        self._tables.setdefault(table, _build_table_metadata(df, partition_by, {}))[
            "parts"
        ][part or folder] = folder
        return self._read(table, [f"{self.path}/{folder}"])

    def merge_small_parts(self, table: str) -> None:
        """Compact the smaller half of a table's parts into one if it has more than ``MAX_UNMERGED_PARTS``."""
        parts = self._tables[table]["parts"]
        if len(parts) > MAX_UNMERGED_PARTS:
            by_size = sorted(
                parts,
                key=lambda part: Folder(
                    self.spark, f"{self.path}/{parts[part]}"
                ).size_in_bytes(),
            )
            paths_to_compact = [
                f"{self.path}/{parts.pop(part)}"
                for part in by_size[: len(by_size) // 2 + 1]
            ]
            compacted = self._read(table, paths_to_compact).hint("rebalance")
            self.append(
                table, compacted, partition_by=self._tables[table]["partition_by"]
            )

    def drop(self, table: str) -> None:
        """Remove a table from the manifest, if present. Its files are retained for readers of older versions."""
        self._tables.pop(table, None)

    def commit(self) -> None:
        """Publish all pending changes atomically. Fails if a concurrent writer committed first."""
        manifest = json.dumps({"tables": self._tables, "notes": self.notes})
        self._commits.publish(f"{self._version + 1}.json", manifest.encode())
        self._version += 1
        logger.info("Committed version %d of %s", self._version, self.path)

    def folders(self, table: str) -> list[str]:
        """Return a table's Parquet folders, or an empty list if it does not exist."""
        parts = self._tables[table]["parts"] if self.has(table) else {}
        return [f"{self.path}/{folder}" for folder in parts.values()]

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and aborted jobs. They can be expired once no running job uses them."""
        data_folders = {
            f"{self.path}/data/{name}"
            for name in Folder(self.spark, self.path).names("data/*")
        }
        return sorted(data_folders.difference(*map(self.folders, self._tables)))

    def delete_own_unused_folders(self) -> None:
        """Delete unused folders written by this process. Those from other runs may still have readers and are kept."""
        for folder in _written_by_this_process.intersection(self.unused_folders()):
            Folder(self.spark, folder).delete()
            _written_by_this_process.remove(folder)

    def _write(self, table: str, df: DataFrame, partition_by: str | None) -> str:
        folder = f"data/{table}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}", partitionBy=partition_by)
        _written_by_this_process.add(f"{self.path}/{folder}")
        return folder

    def _read(self, table: str, paths: list[str]) -> DataFrame:
        metadata = self._tables[table]
        schema = StructType.fromJson(metadata["schema"])
        if not metadata["partition_by"]:
            return self.spark.read.schema(schema).parquet(*paths)
        parts = (self.spark.read.schema(schema).parquet(path) for path in paths)
        return reduce(DataFrame.unionByName, parts).select(*schema.names)

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous from 1, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self._commits.has(f"{version + step}.json"):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


@contextmanager
def changing(spark: SparkSession, path: str) -> Iterator[TableSet]:
    """Open a transaction on the tables at ``path`` and commit on exit. Nothing is committed if the block raises."""
    tables = TableSet(spark, path)
    yield tables
    tables.commit()


def save_table(df: DataFrame, path: str, table: str) -> DataFrame:
    """Replace a single table, commit, and return the rows read back from storage."""
    with changing(df.sparkSession, path) as tables:
        return tables.replace(table, df)


def _build_table_metadata(
    df: DataFrame, partition_by: str | None, parts: dict[str, str]
) -> dict:
    return {
        "schema": df.schema.jsonValue(),
        "partition_by": partition_by,
        "parts": parts,
    }
