"""Shuffle billions of narrow rows, such as hashes and n-grams, by packing many into each Spark row.

A packed batch (``parcel``) holds one batch's rows for one target partition, as compressed Arrow columns. Spark
shuffles and retries packed batches like any other rows, at a fraction of the cost of handling each row individually.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm.common import arrays

PACKED_BATCH_SCHEMA = "part int, parcel binary"
# Target sizes of the batch that a task packs at a time and of the shuffle partition that a task receives.
BATCH_BYTES = 16 << 20
PART_BYTES = 32 << 20

Batches = Iterator[pa.RecordBatch]


def estimate_partition_count(spark: SparkSession, n_bytes: float) -> int:
    """Return a partition count that keeps the partition size bounded for ``n_bytes`` of data."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(n_bytes / PART_BYTES),
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int | None = None
) -> Batches:
    """Concatenate small batches into batches of about ``n_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= (n_bytes or BATCH_BYTES):
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def serialized(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(_transpose_bytes(rows, back=False))
    return sink.getvalue().to_pybytes()


def opened(parcel: pa.Scalar) -> pa.RecordBatch:
    reader = pa.ipc.open_stream(
        parcel.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    )
    return _transpose_bytes(reader.read_next_batch(), back=True)


def _transpose_bytes(rows: pa.RecordBatch, back: bool) -> pa.RecordBatch:
    """Apply byte stream split encoding to integer columns for better compression, or reverse it if ``back`` is set."""
    columns = rows.columns
    for i, column in enumerate(columns):
        if pa.types.is_integer(column.type):
            values = column.to_numpy()
            shape = (values.itemsize, -1) if back else (-1, values.itemsize)
            transposed = pa.py_buffer(values.view(np.uint8).reshape(shape).T.copy())
            columns[i] = pa.Array.from_buffers(
                column.type, len(column), [None, transposed]
            )
    return pa.record_batch(columns, schema=rows.schema)


def argsort_by_partition(partition_ids: np.ndarray) -> np.ndarray:
    return np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )


def pack_by_partition(
    rows: pa.RecordBatch, partition_ids: np.ndarray
) -> pa.RecordBatch:
    """Serialize the rows into one packed batch per partition id, preserving row order within each."""
    order = argsort_by_partition(partition_ids)
    rows, partition_ids = rows.take(order), partition_ids[order]
    bounds = arrays.run_bounds(partition_ids)
    payloads = [serialized(rows[start:end]) for start, end in pairwise(bounds)]
    return pa.record_batch(
        {
            "part": partition_ids[bounds[:-1]].astype(np.int32),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def unpack_batches(batches: Batches) -> pa.RecordBatch | None:
    """Deserialize and concatenate all packed batches, or return None if there are none."""
    unpacked = [opened(payload) for batch in batches for payload in batch["parcel"]]
    return pa.concat_batches(unpacked) if unpacked else None


def apply_per_partition(
    packed_df: DataFrame,
    n_partitions: int,
    func: Callable[[pa.RecordBatch], Batches],
    schema: str,
) -> DataFrame:
    """Shuffle packed batches to their target partitions, and call ``func`` once on all the rows of each partition."""

    def process_partition(batches: Batches) -> Batches:
        if rows := unpack_batches(batches):
            yield from func(rows)

    return packed_df.repartitionById(n_partitions, "part").mapInArrow(
        process_partition, schema
    )


def find_duplicate_key_rows(
    df: DataFrame,
    derive_rows: Callable[[Batches], Batches],
    schema: str,
    n_bytes: float,
    but_first: bool = False,
) -> DataFrame:
    """Apply ``derive_rows`` to ``df`` and return the resulting numeric rows whose hash ``key`` is duplicated.

    The first column of ``df`` must be unique. With ``but_first``, the smallest row per key is excluded. ``n_bytes``
    estimates the size of all derived rows. Each batch sends only one row per key to that key's partition. The rest
    are known duplicates and are distributed evenly, so frequent keys cannot cause skew.
    """
    n_partitions = estimate_partition_count(df.sparkSession, n_bytes)

    def partition_rows(batches: Batches) -> Batches:
        for rows in coalesce_batches(derive_rows(batches)):
            is_duplicate, is_non_first = _duplicate_masks(rows)
            partition_ids = (
                rows["key"].to_numpy() + is_non_first * np.arange(len(rows))
            ) % n_partitions
            yield pack_by_partition(
                rows.append_column(
                    "known", pa.array(is_non_first if but_first else is_duplicate)
                ),
                partition_ids,
            )

    def select_duplicates(rows: pa.RecordBatch) -> Batches:
        is_known_duplicate = rows["known"].to_numpy(zero_copy_only=False)
        rows = rows.drop_columns("known")
        is_duplicate, is_non_first = _duplicate_masks(rows)
        yield rows.filter(
            is_known_duplicate | (is_non_first if but_first else is_duplicate)
        )

    # A row's target partition depends on its batch, so a retried task must read its input in the same order.
    return apply_per_partition(
        df.sortWithinPartitions(df.columns[0]).mapInArrow(
            partition_rows, PACKED_BATCH_SCHEMA
        ),
        n_partitions,
        select_duplicates,
        schema,
    )


def _duplicate_masks(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all rows with a duplicated key, and the same rows excluding the smallest per key."""
    keys = rows["key"].to_numpy()
    is_duplicate = pd.Index(keys).duplicated(keep=False)
    duplicate_indices = np.flatnonzero(is_duplicate)
    value_columns = [
        column.to_numpy()[duplicate_indices]
        for column in rows.drop_columns("key").columns
    ]
    duplicate_indices = duplicate_indices[
        np.lexsort([*reversed(value_columns), keys[duplicate_indices]])
    ]
    is_non_first = np.zeros(len(rows), bool)
    is_non_first[duplicate_indices] = ~arrays.run_start_mask(keys[duplicate_indices])
    return is_duplicate, is_non_first
