"""Write crawled pages to WARC with payload deduplication, and read them back."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.common.documents import deduplicate_by_id
from shelfrank.llm.common.staging import working_space
from shelfrank.llm.warc.source import read_warc, write_warc
from shelfrank.operators.lookup import Lookup

PAGE_ID_FIELD = "Page-ID"
# The profile that WARC 1.1 prescribes for a revisit of an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame, path: str, min_revisit_bytes: int = 1000, **options
) -> None:
    """Write one WARC record per page (``page_id``, ``url``, ``html``), with the UTF-8 HTML as its payload.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest id is a response
    and the others are revisits of it. Null HTML gives an empty payload, and a null URL omits the target URI. Rows
    without an id are dropped, and the rest are deduplicated by id. ``options`` are passed to the ``warc`` format.
    """
    payload = (
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload")
    )
    pages = deduplicate_by_id(
        pages.select("page_id", F.col("url").cast("string"), payload),
        "page_id",
        "payload",
    )
    # Records store a SHA-1 digest, but SHA-1 has known collisions, so deduplicate on SHA-256.
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    with working_space(pages.sparkSession):
        candidates = Lookup(
            pages.where(F.length("payload") >= min_revisit_bytes).select(
                "page_id", "content"
            ),
            "content",
        )
        counts = candidates.rows.groupBy("content").agg(
            F.max("page_id").alias("original"), F.count("*").alias("copies")
        )
        originals = Lookup(counts.where("copies > 1").drop("copies"), "content")
        revisits = (
            originals.join(candidates.rows, "page_id")
            .where("page_id != original")
            .drop("content")
        )
        with_originals = pages.join(
            Lookup(revisits, "page_id").hinted(), "page_id", "left"
        )
        write_warc(with_originals.select(_record_columns(path)), path, **options)


def read_pages(spark: SparkSession, path: str, **payload_exprs: Column) -> DataFrame:
    """Read one row per archived page: ``page_id``, ``url``, ``record_type``, ``refers_to`` and the full ``payload``.

    A revisit gets the payload of the response that it refers to, and that response's page id as ``refers_to``.
    Named expressions in ``payload_exprs`` replace the ``payload`` column, keeping full payloads out of the join.
    """
    payload_exprs = payload_exprs or {"payload": F.col("payload")}

    def read_by_type(record_type: str, *columns: str) -> DataFrame:
        records = read_warc(
            spark, path, ["record_type", "target_uri", "headers", *columns]
        )
        page_id = (
            F.col("headers")[PAGE_ID_FIELD.lower()].cast("bigint").alias("page_id")
        )
        filtered = records.where(F.col("record_type") == record_type)
        return filtered.select(
            page_id, F.col("target_uri").alias("url"), "record_type", *columns
        )

    page_cols = ["page_id", "url", "record_type"]
    payload_cols = [
        expression.alias(name) for name, expression in payload_exprs.items()
    ]
    responses = Lookup(
        read_by_type("response", "record_id", "payload").select(
            *page_cols, "record_id", *payload_cols
        ),
        "record_id",
    )
    revisits = Lookup(
        read_by_type("revisit", "refers_to").withColumnRenamed(
            "refers_to", "record_id"
        ),
        "record_id",
    )
    originals = revisits.narrow(responses.rows).select(
        "record_id", F.col("page_id").alias("refers_to"), *payload_exprs
    )
    resolved = Lookup(originals, "record_id").join(revisits.rows, "page_id", "left")
    return resolved.unionByName(responses.rows, allowMissingColumns=True).select(
        *page_cols, "refers_to", *payload_exprs
    )


def _record_columns(path: str) -> list[Column]:
    is_revisit = F.col("original").isNotNull()
    warc_headers = {
        PAGE_ID_FIELD: F.col("page_id"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
    }
    http_headers = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    return [
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(path, "page_id").alias("record_id"),
        F.when(is_revisit, _record_id(path, "original")).alias("refers_to"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha1:"), F.sha1("payload")).alias("payload_digest"),
        _to_map_column(warc_headers).alias("headers"),
        F.lit(200).alias("http_status"),
        _to_map_column(http_headers).alias("http_headers"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    ]


def _to_map_column(fields: dict[str, Column]) -> Column:
    return F.create_map(
        *(
            part
            for name, value in fields.items()
            for part in (F.lit(name), value.cast("string"))
        )
    )


def _record_id(path: str, id_col: str) -> Column:
    """Build a deterministic, name-based UUID, so that a revisit can reference its response without a lookup."""
    digest = F.md5(F.concat_ws("#", F.lit(path), id_col))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
