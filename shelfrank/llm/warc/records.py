"""Serialize and parse WARC records, either uncompressed or with one gzip member per record.

The reader parses a record's headers first and can skip its block. It seeks past the block in an uncompressed file,
and also in a compressed one if the member stores its length in the extra field ``sl``, as those written by this
module and by wget do. Other members are decompressed and discarded in small chunks.
"""

import struct
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with the FEXTRA flag and one eight-byte subfield, "sl", holding the member size and the record size.
_SKIPPABLE_HEADER = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_CHUNK_BYTES = 1 << 10
_BLOCK_CHUNK_BYTES = 1 << 16
_MAX_HEADER_BYTES = 1 << 24


class CorruptArchiveError(ValueError):
    """Raised when a WARC record is malformed or truncated."""


def encoded(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record. Line breaks in headers are percent-encoded to prevent header injection."""
    fields = (
        f"{name}: {value}"
        for name, value in {**headers, "Content-Length": len(block)}.items()
    )
    lines = [
        "WARC/1.1",
        *(field.replace("\r", "%0D").replace("\n", "%0A") for field in fields),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def gzip_member(record: bytes) -> bytes:
    deflated = zlib.compress(record, level=3, wbits=-15)
    sizes = struct.pack(
        "<II", len(_SKIPPABLE_HEADER) + 8 + len(deflated) + 8, len(record)
    )
    return b"".join(
        [
            _SKIPPABLE_HEADER,
            sizes,
            deflated,
            struct.pack("<II", zlib.crc32(record), len(record)),
        ]
    )


def parse_header_fields(raw_header: bytes) -> dict[str, str]:
    """Parse WARC or HTTP header fields after the first line, keyed by lower-case name. Repeated fields are joined."""
    fields, name = {}, None
    for line in raw_header.decode(errors="replace").split("\r\n")[1:]:
        if line.startswith((" ", "\t")) and name:
            fields[name] += " " + line.strip(" \t")
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


class _PlainRecord:
    def __init__(self, file: BinaryIO, offset: int):
        self._file, self._offset = file, offset

    def read(self, n_bytes: int) -> bytes:
        return self._file.read(n_bytes)

    def end(self, record_bytes: int) -> int:
        return self._offset + record_bytes


class _GzipRecord:
    def __init__(self, file: BinaryIO, offset: int, start: bytes):
        self._file = file
        self._inflater = zlib.decompressobj(wbits=31)
        has_length = (
            len(start) == 24 and start[3] & 4 and start[12:16] == _SKIPPABLE_HEADER[12:]
        )
        length = int.from_bytes(start[16:20], "little") if has_length else 0
        self._stated_end = offset + length if length else None

    def read(self, n_bytes: int) -> bytes:
        """Read up to ``n_bytes`` of decompressed data. Returns empty bytes only at the end of the record."""
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                max(n_bytes // 2, _HEADER_CHUNK_BYTES)
            )
            try:
                if inflated := self._inflater.decompress(compressed, n_bytes):
                    return inflated
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            if not compressed:
                raise CorruptArchiveError("the file ends inside a gzip member")
        return b""

    def end(self, record_bytes: int) -> int:
        if self._stated_end:
            return self._stated_end
        while self.read(_BLOCK_CHUNK_BYTES):
            pass
        end = self._file.tell() - len(self._inflater.unused_data)
        self._file.seek(end - 4)
        if int.from_bytes(self._file.read(4), "little") > record_bytes + len(
            _BLANK_LINE
        ):
            raise CorruptArchiveError("a gzip member holds more than one record")
        return end


@dataclass(frozen=True)
class WarcRecord:
    """A record with parsed headers. Its block can be read only once, before advancing to the next record."""

    offset: int
    headers: dict[str, str]
    length: int
    _source: _PlainRecord | _GzipRecord
    _read_ahead: bytes

    def block(self) -> bytes:
        block = bytearray(self._read_ahead[: self.length])
        while remaining := self.length - len(block):
            if not (chunk := self._source.read(min(remaining, _BLOCK_CHUNK_BYTES))):
                raise CorruptArchiveError("a record is shorter than its Content-Length")
            block += chunk
        return bytes(block)


def read_records(file: BinaryIO, size: int) -> Iterator[WarcRecord]:
    """Yield the records of a seekable file of ``size`` bytes."""
    offset = 0
    while offset < size:
        file.seek(offset)
        prefix = file.read(24)
        if padding := len(prefix) - len(prefix.lstrip(b"\r\n")):
            offset += padding
            continue
        file.seek(offset)
        source = (
            _GzipRecord(file, offset, prefix)
            if prefix.startswith(_GZIP_MAGIC)
            else _PlainRecord(file, offset)
        )
        raw_header, read_ahead = _read_header(source)
        headers = parse_header_fields(raw_header)
        if (
            not raw_header.startswith(b"WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise CorruptArchiveError(f"no record starts at byte {offset}")
        length = int(headers["content-length"])
        yield WarcRecord(offset, headers, length, source, read_ahead)
        offset = source.end(len(raw_header) + length + 2 * len(_BLANK_LINE))
        if offset > size:
            raise CorruptArchiveError("the file ends inside a record")


def _read_header(source: _PlainRecord | _GzipRecord) -> tuple[bytes, bytes]:
    buffer = b""
    while _BLANK_LINE not in buffer:
        chunk = source.read(max(_HEADER_CHUNK_BYTES, len(buffer)))
        if not chunk or len(buffer) > _MAX_HEADER_BYTES:
            raise CorruptArchiveError("a record's headers do not end")
        buffer += chunk
    raw_header, _, read_ahead = buffer.partition(_BLANK_LINE)
    return raw_header, read_ahead
