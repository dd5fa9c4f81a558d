"""A streaming sink that applies micro-batches to persisted tables exactly once."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfrank.sources.table_set import TableSet
from shelfrank.sources.workspace import scratch_space

# Rows may arrive arbitrarily late, so deduplication state never expires. RocksDB keeps it off the heap, and
# changelog checkpointing lets each batch upload only the IDs that it adds.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_table_sink(
    stream: DataFrame,
    path: str,
    name: str,
    apply: Callable[[TableSet, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``apply`` on each micro-batch to update the tables at ``path``.

    The batch ID is committed with the changes, so a batch that is replayed after a restart is skipped.
    The checkpoint is stored alongside the tables, under ``name``. Without a trigger ``interval`` such as
    "1 minute", the query processes all available input and then stops.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        tables = TableSet(spark, path)
        last_batch_ids = tables.notes.setdefault("last_batches", {})
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if batch_id <= last_batch_ids.get(query_id, -1):
            # Stateful operators commit their state only when the batch is consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_space(spark):
            apply(tables, batch)
        last_batch_ids[query_id] = batch_id
        tables.commit()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    with _apply_default_settings(spark, _STATE_DEFAULTS):
        return writer.option("checkpointLocation", f"{path}/streams/{name}").start()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings. A streaming query copies them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
