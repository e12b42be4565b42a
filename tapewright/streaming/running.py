"""Helpers for starting streaming queries and awaiting their termination."""

import math
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapewright.session import is_local_mode

_STREAM_SETTINGS = {
    # Rows of any age can be updated, so state would outgrow the heap. Store it on disk instead.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No job waits for a watermark to emit rows, so an empty micro-batch has nothing to write.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query with `every` as its trigger interval, e.g. '5 seconds'.

    Without `every`, the query processes all available data and then terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _apply_stream_settings(spark):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def start_append_stream(
    df: DataFrame,
    folder: str,
    name: str,
    every: str | None,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Append each row of a stream exactly once to the Parquet table `name` in `folder`."""
    writer = df.writeStream.format("parquet").option("path", f"{folder}/{name}")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return start(df.sparkSession, writer, f"{folder}/checkpoints/{name}", every)


def run(*queries: StreamingQuery, seconds: float | None = None) -> None:
    """Wait for the queries to terminate, or stop them after `seconds`. A failure stops them all."""
    deadline = math.inf if seconds is None else time.monotonic() + seconds
    all_terminated = False
    try:
        while not all_terminated and time.monotonic() < deadline:
            all_terminated = all([query.awaitTermination(1) for query in queries])
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _apply_stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults without overriding existing settings.

    A query copies the session config on start, so the defaults can be unset afterwards.
    """
    defaults = dict(_STREAM_SETTINGS)
    if is_local_mode(spark):
        # Streams do not coalesce small partitions, and each partition has a state store to commit.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
