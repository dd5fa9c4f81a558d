import gzip
import hashlib

import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.types import BinaryType, StringType, StructType

from shelfrank.llm.warc import records
from shelfrank.llm.warc.pages import archive_pages, read_pages
from shelfrank.llm.warc.source import WarcReader, WarcSource, read_warc
from tests.llm.corpora import generate_text, table


def make_warc_record(record_id: int, record_type: str, block: bytes) -> bytes:
    return records.encoded(
        {"WARC-Type": record_type, "WARC-Record-ID": f"<urn:{record_id}>"}, block
    )


# Synthetic records. The content block of the second one looks like another WARC record.
RECORDS = [
    make_warc_record(0, "warcinfo", b"software: none"),
    make_warc_record(
        1, "resource", b"\r\n\r\n" + make_warc_record(9, "resource", b"inner")
    ),
    make_warc_record(2, "metadata", generate_text(0, 40_000).encode()),
    make_warc_record(3, "resource", b""),
]
ENCODINGS = {
    "plain.warc": bytes,
    "foreign.warc.gz": gzip.compress,
    "own.warc.gz": records.gzip_member,
}


def read(path, *filters, payload=True, **options) -> list[dict]:
    schema = StructType().add("record_id", StringType())
    reader = WarcReader(
        schema.add("payload", BinaryType()) if payload else schema,
        {"path": str(path), **options},
    )
    assert not reader.pushFilters(list(filters))
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize("name", ENCODINGS)
def test_reads_content_blocks_only_for_matching_records(tmp_path, monkeypatch, name):
    (tmp_path / name).write_bytes(b"".join(map(ENCODINGS[name], RECORDS)))
    read_offsets = []
    original_block = records.WarcRecord.block
    monkeypatch.setattr(
        records.WarcRecord,
        "block",
        lambda self: read_offsets.append(self.offset) or original_block(self),
    )

    assert len(read(tmp_path, payload=False)) == 4 and not read_offsets
    rows = read(
        tmp_path,
        ds.EqualTo(("record_type",), "resource"),
        ds.Not(ds.In(("record_id",), ("<urn:3>",))),
    )
    assert rows == [
        {
            "record_id": "<urn:1>",
            "payload": b"\r\n\r\n" + make_warc_record(9, "resource", b"inner"),
        }
    ]
    assert len(read_offsets) == 1
    assert not read(tmp_path, ds.Not(ds.StringStartsWith(("target_uri",), "http")))


@pytest.mark.parametrize("name", ENCODINGS)
def test_truncated_file_raises_unless_corrupt_files_are_ignored(tmp_path, name):
    (tmp_path / name).write_bytes(b"".join(map(ENCODINGS[name], RECORDS))[:-5_000])
    with pytest.raises(records.CorruptArchiveError, match=name):
        read(tmp_path)
    assert len(read(tmp_path, ignoreCorruptFiles="true")) == 2


def test_files_are_pruned_and_packed_into_balanced_partitions(tmp_path):
    for name, size in {
        "a.warc": 90,
        "b.warc": 50,
        "c.warc.gz": 40,
        "old.warc": 500,
        ".d.warc.draft": 9,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    reader = WarcReader(StructType(), {"path": str(tmp_path), "partitionBytes": "100"})
    payload_filter = ds.IsNotNull(("payload",))
    assert reader.pushFilters(
        [ds.Not(ds.StringEndsWith(("file",), "old.warc")), payload_filter]
    ) == [payload_filter]
    assert [len(partition.value) for partition in reader.partitions()] == [1, 2]


def test_writer_rejects_overwrite_mode(tmp_path):
    with pytest.raises(ValueError):
        WarcSource({"path": str(tmp_path)}).writer(StructType(), overwrite=True)


def test_round_trip_preserves_pages(spark, tmp_path):
    at_limit = "é" * 500
    below_limit = "e" * 999
    long_text = generate_text(1, 300_000)
    htmls = [
        at_limit,
        at_limit,
        at_limit,
        below_limit,
        below_limit,
        None,
        "",
        long_text,
        "a\r\n\r\nWARC/1.1\r\n",
    ]
    # Synthetic URL that attempts CRLF header injection.
    url = "http://example.org/a\r\nWARC-Type: x"
    rows = [
        (page_id, url if page_id else None, html) for page_id, html in enumerate(htmls)
    ]
    pages = table(
        spark,
        [*rows, rows[0], (None, None, "no id")],
        "page_id bigint, url string, html string",
    )
    archive_pages(pages, str(tmp_path), fileBytes=2_000)

    restored = sorted(
        read_pages(spark, str(tmp_path)).collect(), key=lambda row: row.page_id
    )
    assert [bytes(row.payload).decode() for row in restored] == [
        html or "" for html in htmls
    ]
    assert [(row.record_type, row.refers_to) for row in restored] == [
        ("revisit", 2)
    ] * 2 + [("response", None)] * 7
    assert [row.url for row in restored[:2]] == [
        None,
        "http://example.org/a%0D%0AWARC-Type: x",
    ]

    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert archive_bytes.count(at_limit.encode()) == 1
    assert (
        archive_bytes.count(hashlib.sha1(at_limit.encode()).hexdigest().encode()) == 3
    )


def test_filters_are_pushed_down_and_empty_input_yields_no_records(
    spark, tmp_path, capsys
):
    archive_pages(
        table(spark, [], "page_id bigint, url string, html string"), str(tmp_path)
    )
    revisits = read_warc(spark, str(tmp_path)).where("record_type = 'revisit'")
    revisits.where("http_status = 200").explain()
    (post_scan_filter,) = (
        line for line in capsys.readouterr().out.splitlines() if " Filter " in line
    )
    assert "http_status" in post_scan_filter and "record_type" not in post_scan_filter
    assert revisits.collect() == []
