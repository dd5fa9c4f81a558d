"""The ``warc`` data source for ``spark.read`` and ``DataFrame.write``.

Reading
    ``load`` takes a file or a directory, which is searched recursively for ``*.warc`` and ``*.warc.gz``. Files are
    bin-packed into partitions and never split. Filters on ``file`` prune files; filters on other header columns are
    evaluated before a record's block is read. Blocks are skipped if the schema contains none of ``BLOCK_COLUMNS``.
    Options: ``partitionBytes``, ``minPartitions``, and ``ignoreCorruptFiles`` to keep the records before a corrupt
    one instead of failing.

Writing
    Accepts any subset of the same columns; nulls are omitted, and ``headers`` adds extra fields. Tasks write hidden
    temporary files that are renamed on commit, so a failed or retried task adds no partial or duplicate records.
    Only append mode is supported.
    Options: ``compression`` (``gzip`` or ``none``), and ``fileBytes``, the size at which a task starts a new file.
"""

import heapq
import io
import math
import operator
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import responses

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.llm.warc import records
from shelfrank.sources.files import resolve_file_system

# Maps column names to the ISO 28500 header fields they expose.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
HEADER_COLUMNS = {
    "file": "string",
    "offset": "bigint",
    **dict.fromkeys(FIELDS, "string"),
    "content_length": "bigint",
}
BLOCK_COLUMNS = {
    "http_status": "int",
    "http_headers": "map<string,string>",
    "payload": "binary",
}
WARC_COLUMNS = {**HEADER_COLUMNS, "headers": "map<string,string>", **BLOCK_COLUMNS}

_BATCH_BYTES = 8 << 20
_HEADER_BYTES = 1 << 10
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def register(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession, path: str, columns: list[str] | None = None, **options
) -> DataFrame:
    """Read the WARC records under a path. Python data sources get no column pruning, so pass the ``columns`` needed.

    Call this again for each set of filters: Spark may retain pushed-down filters on the returned DataFrame.
    """
    register(spark)
    options = {"minPartitions": spark.sparkContext.defaultParallelism, **options}
    return (
        spark.read.format("warc")
        .schema(_schema(columns or list(WARC_COLUMNS)))
        .options(**options)
        .load(path)
    )


def write_warc(df: DataFrame, path: str, **options) -> None:
    register(df.sparkSession)
    df.write.format("warc").options(**options).mode("append").save(path)


class WarcSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _schema(list(WARC_COLUMNS))

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or write to a new folder"
            )
        return WarcWriter(self.options)


class WarcReader(ds.DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        if unknown := set(schema.names) - set(WARC_COLUMNS):
            raise ValueError(f"a WARC record has no columns {sorted(unknown)}")
        self._schema = schema
        self._path = options["path"]
        self._partition_bytes = int(options.get("partitionBytes", 128 << 20))
        self._min_partitions = int(options.get("minPartitions", 1))
        self._ignore_corrupt = (
            options.get("ignoreCorruptFiles", "false").lower() == "true"
        )
        self._conditions: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        self._conditions = [
            predicate
            for predicate in filters
            if _get_filter_column(predicate) in HEADER_COLUMNS
        ]
        return [
            predicate
            for predicate in filters
            if _get_filter_column(predicate) not in HEADER_COLUMNS
        ]

    def partitions(self) -> list[ds.InputPartition]:
        """Balance partitions by assigning each file, largest first, to the partition with the fewest bytes."""
        files = [
            file for file in self._archives() if self._accepts({"file": file.path})
        ]
        n_partitions = max(
            self._min_partitions,
            math.ceil(sum(file.size for file in files) / self._partition_bytes),
        )
        partition_heap = [
            (0, partition_id, [])
            for partition_id in range(max(1, min(n_partitions, len(files))))
        ]
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            size, partition_id, paths = partition_heap[0]
            paths.append(file.path)
            heapq.heapreplace(partition_heap, (size + file.size, partition_id, paths))
        return [ds.InputPartition(paths) for _, _, paths in partition_heap]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for row in (row for path in partition.value for row in self._rows(path)):
            rows.append(row)
            batch_bytes += _HEADER_BYTES + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _archives(self) -> list[fs.FileInfo]:
        filesystem, path = resolve_file_system(self._path)
        if (file_info := filesystem.get_file_info(path)).is_file:
            return [file_info]
        entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        return [
            file
            for file in entries
            if file.is_file and file.base_name.endswith((".warc", ".warc.gz"))
        ]

    def _accepts(self, row: dict) -> bool:
        return all(
            _evaluate_filter(predicate, row)
            for predicate in self._conditions
            if _get_filter_column(predicate) in row
        )

    def _rows(self, path: str) -> Iterator[dict]:
        needs_block = not BLOCK_COLUMNS.keys().isdisjoint(self._schema.names)
        with resolve_file_system(self._path)[0].open_input_file(path) as file:
            try:
                for record in records.read_records(
                    io.BufferedReader(file, 1 << 18), file.size()
                ):
                    row = {
                        column: record.headers.get(field.lower())
                        for column, field in FIELDS.items()
                    }
                    row.update(
                        file=path,
                        offset=record.offset,
                        content_length=record.length,
                        headers=record.headers,
                    )
                    if self._accepts(row):
                        yield (
                            row | _parse_block(record.block(), row["content_type"])
                            if needs_block
                            else row
                        )
            except records.CorruptArchiveError as error:
                if not self._ignore_corrupt:
                    raise records.CorruptArchiveError(f"{path}: {error}") from error


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]):
        self._path = options["path"]
        self._file_bytes = int(options.get("fileBytes", 128 << 20))
        self._suffix = {"gzip": ".warc.gz", "none": ".warc"}[
            options.get("compression", "gzip")
        ]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, folder = resolve_file_system(self._path)
        filesystem.create_dir(folder)
        rows = (
            row
            for batch in iterator
            for i in range(0, len(batch), 256)
            for row in batch[i : i + 256].to_pylist()
        )
        serialized_records = map(_serialize_record, rows)
        if self._suffix.endswith(".gz"):
            serialized_records = map(records.gzip_member, serialized_records)
        names = []
        for record in serialized_records:
            names.append(f"part-{uuid.uuid4().hex}{self._suffix}")
            with filesystem.open_output_stream(
                _temp_file_path(folder, names[-1]),
                compression=None,
                buffer_size=1 << 20,
            ) as file:
                bytes_written = file.write(record)
                while bytes_written < self._file_bytes and (
                    record := next(serialized_records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(names)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, folder = resolve_file_system(self._path)
        filesystem.create_dir(folder)
        for name in (name for message in messages if message for name in message.names):
            filesystem.move(_temp_file_path(folder, name), posixpath.join(folder, name))

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, folder = resolve_file_system(self._path)
        for name in (name for message in messages if message for name in message.names):
            filesystem.delete_file(_temp_file_path(folder, name))


def _schema(columns: list[str]) -> str:
    return ", ".join(f"`{column}` {WARC_COLUMNS[column]}" for column in columns)


def _temp_file_path(folder: str, name: str) -> str:
    return posixpath.join(folder, f".{name}.draft")


def _get_filter_column(predicate: ds.Filter) -> str:
    return (
        _get_filter_column(predicate.child)
        if isinstance(predicate, ds.Not)
        else ".".join(predicate.attribute)
    )


def _evaluate_filter(predicate: ds.Filter, row: dict) -> bool | None:
    """Evaluate a pushed-down filter using SQL three-valued logic, where None means unknown."""
    value = row[_get_filter_column(predicate)]
    match predicate:
        case ds.Not():
            child_result = _evaluate_filter(predicate.child, row)
            return None if child_result is None else not child_result
        case ds.IsNull():
            return value is None
        case ds.IsNotNull():
            return value is not None
        case ds.EqualNullSafe():
            return value == predicate.value
        case _ if value is None or predicate.value is None:
            return None
        case ds.In():
            return value in predicate.value or (
                None if None in predicate.value else False
            )
    return _COMPARISONS[type(predicate)](value, predicate.value)


def _parse_block(block: bytes, content_type: str | None) -> dict:
    """Parse a record's block. The payload is the raw body for an HTTP message, and the whole block otherwise."""
    if not (content_type or "").lower().startswith("application/http"):
        return {"payload": block}
    head, _, payload = block.partition(b"\r\n\r\n")
    code = head.partition(b" ")[2][:3]
    status = int(code) if head.startswith(b"HTTP/") and code.isdigit() else None
    return {
        "http_status": status,
        "http_headers": records.parse_header_fields(head),
        "payload": payload,
    }


def _serialize_record(row: dict) -> bytes:
    headers = {
        field: row[column]
        for column, field in FIELDS.items()
        if row.get(column) is not None
    }
    block = row.get("payload") or b""
    status = row.get("http_status")
    if status is not None:
        fields = (
            " ".join(f"{name}: {value}".splitlines())
            for name, value in row.get("http_headers") or []
        )
        block = (
            "\r\n".join(
                [f"HTTP/1.1 {status} {responses.get(status, '')}", *fields, "", ""]
            ).encode()
            + block
        )
        headers.setdefault("Content-Type", "application/http; msgtype=response")
    required_headers = {
        "WARC-Type": "resource" if status is None else "response",
        "WARC-Record-ID": row.get("record_id") or f"<{uuid.uuid4().urn}>",
        "WARC-Date": row.get("date") or f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
    }
    headers = required_headers | headers
    reserved = {"content-length", *map(str.lower, headers)}
    extra_headers = {
        name: value
        for name, value in row.get("headers") or []
        if value is not None and name.lower() not in reserved
    }
    return records.encoded(headers | extra_headers, block)
