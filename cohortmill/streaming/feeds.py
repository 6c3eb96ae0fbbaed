"""Schemas of the incoming feeds and shared helpers for starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortmill.extract import ROW_SEQ, TABLES

FEED_SCHEMAS = {
    "arrival_notices": "notice_id bigint, delivery_id bigint, object_key string, sent_at timestamp_ntz",
    **{
        name: ", ".join(
            [f"{ROW_SEQ} bigint", *(f"{column} string" for column in spec.required)]
        )
        for name, spec in TABLES.items()
    },
}

_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_feed(
    spark: SparkSession, folder: str, feed: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in `folder`. The jobs also accept any other stream with the same schema."""
    reader = spark.readStream.schema(FEED_SCHEMAS[feed]).option(
        "recursiveFileLookup", True
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    root: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch. A batch may be replayed after a restart.

    With a `trigger_interval` such as "5 minutes", the query runs until it is stopped. Otherwise it processes the
    available data and terminates.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{root}/stream_checkpoint"
    )
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.foreachBatch(process_batch).start()


@contextmanager
def state_off_heap(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless the session already sets a provider.

    Spark's default provider keeps all state on the executor heap, which does not scale to one entry per record.
    """
    if spark.conf.get(_STATE_STORE_CONF, None):
        yield
        return
    spark.conf.set(_STATE_STORE_CONF, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_CONF)
