"""Streaming jobs that update the index and vectors, answer search requests, and track search term demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfrank.jobs import embedding, indexing
from shelfrank.operators.cleaning import ARRIVAL_ORDER, get_first_versions
from shelfrank.operators.index import with_document_frequency
from shelfrank.operators.requests import (
    LEXICAL_MODEL,
    answer_lexical,
    filter_valid_requests,
    count_daily_term_demand,
)
from shelfrank.sources.counters import CounterTable
from shelfrank.sources.table_set import TableSet
from shelfrank.streaming.repeats import deduplicate_stream
from shelfrank.streaming.sink import start_table_sink

_TERM_DEMAND = CounterTable("term_demand", keys=("request_date", "term"))
_PRODUCT_NAME_COLUMNS = ["product_id", "name", "price", *ARRIVAL_ORDER]


def update_index(
    records: DataFrame, index_path: str, interval: str | None = None
) -> StreamingQuery:
    """Add each product to the persisted index when its first valid record arrives."""

    def index_batch(tables: TableSet, batch: DataFrame) -> None:
        indexing.apply_additions(tables, get_first_versions(batch))

    return start_table_sink(
        records.select(*_PRODUCT_NAME_COLUMNS),
        index_path,
        "index_update",
        index_batch,
        interval,
    )


def update_vectors(
    records: DataFrame, vectors_path: str, interval: str | None = None
) -> StreamingQuery:
    """Add each product to the persisted vectors when its first valid record arrives, even if it has no name."""

    def embed_batch(tables: TableSet, batch: DataFrame) -> None:
        embedding.apply_additions(tables, get_first_versions(batch))

    return start_table_sink(
        records.select(*_PRODUCT_NAME_COLUMNS),
        vectors_path,
        "vector_update",
        embed_batch,
        interval,
    )


def answer_requests(
    requests: DataFrame, index_path: str, path: str, interval: str | None = None
) -> StreamingQuery:
    """Answer each lexical request once from the current index, appending to the ``requests`` and ``hits`` tables."""

    def answer_batch(tables: TableSet, batch: DataFrame) -> None:
        saved_requests = tables.append("requests", batch)
        tables.append(
            "hits",
            answer_lexical(
                saved_requests, indexing.load_index(tables.spark, index_path)
            ),
        )
        for table in ("requests", "hits"):
            tables.merge_small_parts(table)

    unique_requests = deduplicate_stream(
        filter_valid_requests(requests, LEXICAL_MODEL), "request_id"
    )
    return start_table_sink(unique_requests, path, "requests", answer_batch, interval)


def read_hits(spark: SparkSession, path: str) -> DataFrame:
    """Read the hits, with product names, for all requests answered so far."""
    return TableSet(spark, path).read("hits")


def track_term_demand(
    requests: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily counts of the requests containing each term, including arbitrarily late requests."""

    def update_counts(tables: TableSet, batch: DataFrame) -> None:
        _TERM_DEMAND.add(tables, count_daily_term_demand(batch))

    unique_requests = deduplicate_stream(
        requests.select("request_id", "requested_at", "query_text"), "request_id"
    )
    return start_table_sink(
        unique_requests, path, "term_demand", update_counts, interval
    )


def read_term_demand(
    spark: SparkSession, path: str, index_terms: DataFrame
) -> DataFrame:
    """Read each term's tracked demand with ``df``, its current document frequency across products."""
    demand = _TERM_DEMAND.read(TableSet(spark, path))
    return with_document_frequency(demand, index_terms, "request_date").select(
        *demand.columns, "df"
    )
