"""Scratch folders and staging tables on storage shared by all executors."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.sizes import estimate_row_bytes
from shelfrank.sources.files import Folder

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this library's part of the folder named by ``spark.checkpoint.dir``.

    Where that is unset, a single-machine session gets a temporary folder that lasts until the process ends.
    A cluster gets an error, because its executors could not see such a folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="shelfrank-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/shelfrank"


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{_scratch_folder.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the staging tables created inside the block on exit. Results must be saved before the block ends."""
    with Folder(spark, get_shared_folder(spark)).temporary_subfolder() as path:
        token = _scratch_folder.set(path)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def materialize(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to a staging table in the shared folder and read it back, so it is computed only once.

    The table survives executor loss, allows column pruning downstream, and gives Spark an accurate size
    for deciding whether to broadcast it.
    """
    spark = frame.sparkSession
    path = path or new_folder_path(spark, "stage")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_with_stats(frame: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize a DataFrame and return it with its row count and estimated in-memory size in bytes."""
    stats = Observation()
    staged = materialize(
        frame.observe(
            stats,
            F.count("*").alias("rows"),
            F.sum(estimate_row_bytes(frame.schema)).alias("bytes"),
        )
    )
    return staged, stats.get["rows"], stats.get["bytes"] or 0


def collect_if_small(frame: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect all rows if there are at most ``max_rows``; otherwise return None so that the caller can fall back."""
    rows = frame.limit(max_rows + 1).toArrow()
    return rows if rows.num_rows <= max_rows else None
