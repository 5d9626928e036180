"""Shared startup logic for streaming queries."""

import os
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterline.session import (
    PARQUET_SETTINGS,
    default_settings,
    get_shuffle_settings,
    temporary_settings,
)
from meterline.storage.delivery import Delivery
from meterline.storage.paths import PathLike, StoragePath

BatchHandler = Callable[[DataFrame, Delivery], None]

BATCH_INTERVAL = "3 seconds"

# Keep state in RocksDB instead of on the JVM heap, and merge session windows before the shuffle.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint and trigger settings for a streaming job.

    A job triggers a micro-batch every ``interval`` until stopped. With ``drain`` it processes all available
    data and exits, which suits scheduled runs. Restarting with the same ``checkpoint`` resumes the job.
    ``state_partitions`` is fixed on the first run; see ``get_shuffle_settings`` for its default.
    """

    checkpoint: PathLike
    interval: str = BATCH_INTERVAL
    drain: bool = False
    state_partitions: int | None = None


def start_stream(
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``batch_handler`` with a label that is stable across retries."""
    spark = stream_df.sparkSession
    uncommitted_ids = _find_uncommitted_batches(StoragePath(spark, options.checkpoint))
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_retry = batch_id in uncommitted_ids
        if is_retry:
            # Force evaluation: a sink that already has the batch skips it, but state is only committed after a full read.
            batch_df.write.save(format="noop", mode="append")
        batch_handler(
            batch_df, Delivery(f"{query_id.result()}-{batch_id:010d}", is_retry)
        )

    trigger = (
        {"availableNow": True}
        if options.drain
        else {"processingTime": options.interval}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # A streaming query captures the session config when it starts.
    shuffle_settings = get_shuffle_settings(spark, options.state_partitions)
    with default_settings(
        spark, _STATE_STORE_SETTINGS | PARQUET_SETTINGS
    ), temporary_settings(spark, shuffle_settings):
        query = writer.start(checkpointLocation=os.fspath(options.checkpoint))
    query_id.set_result(query.id)
    return query


def _find_uncommitted_batches(checkpoint: StoragePath) -> set[int]:
    """Return the IDs of any batches that an earlier run started but did not commit."""
    started_ids, committed_ids = (
        {int(name) for name in (checkpoint / log_name).names() if name.isdigit()}
        for log_name in ("offsets", "commits")
    )
    return started_ids - committed_ids
