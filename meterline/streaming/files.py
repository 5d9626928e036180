"""Streaming jobs that monitor a bucket and ingest each raw file once, even across restarts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from meterline.operators.trips import classify_lines, with_ingest_ts_from_clock
from meterline.sinks.log_table import LogTable
from meterline.sinks.trip_table import TripTable
from meterline.sources.bucket import Bucket
from meterline.sources.topics import Topic
from meterline.storage.delivery import Delivery
from meterline.streaming.runner import BatchHandler, StreamOptions, start_stream
from meterline.streaming.trip_etl import TripSinks, prepare_for_sinks


def start_publisher(
    bucket: Bucket,
    topic: Topic,
    options: StreamOptions,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Publish every line of every file to the input topic, unmodified and without a key."""
    values_df = bucket.stream_lines(max_files_per_batch).select(
        col("line_text").alias("msg_value")
    )
    return start_stream(values_df, _with_bucket_check(bucket, topic.send), options)


def start_file_loader(
    bucket: Bucket,
    table: TripTable,
    quarantine: LogTable,
    options: StreamOptions,
    max_files_per_batch: int | None = None,
    *,
    zone: str = "UTC",
    lenient: bool = False,
) -> StreamingQuery:
    """Append the trips from each new file to the table, tagged with the file's ``object_key``."""
    classified_df = classify_lines(
        bucket.stream_lines(max_files_per_batch),
        "line_text",
        zone=zone,
        lenient=lenient,
    )
    sinks = TripSinks(quarantine, table=table)
    output_df = prepare_for_sinks(
        with_ingest_ts_from_clock(classified_df), "line_text", "files"
    )
    return start_stream(output_df, _with_bucket_check(bucket, sinks.deliver), options)


def _with_bucket_check(bucket: Bucket, batch_handler: BatchHandler) -> BatchHandler:
    def process_batch(batch_df: DataFrame, delivery: Delivery) -> None:
        bucket.recheck()
        batch_handler(batch_df, delivery)

    return process_batch
