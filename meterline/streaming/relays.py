"""Streaming jobs that forward messages or documents without enrichment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2, struct, unhex
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.clock import SECONDS_PER_DAY, period_start
from meterline.operators.documents import incomplete_updates
from meterline.operators.trips import classify_lines, is_trip
from meterline.schemas import MESSAGE_SCHEMA, make_schema
from meterline.session import cached
from meterline.sinks.document_index import DocumentIndex
from meterline.sinks.keyed_table import KeyedTable, day_partition
from meterline.sinks.log_table import LogTable
from meterline.sources.topics import StartingOffsets, Topic
from meterline.storage.delivery import Delivery
from meterline.storage.paths import PathLike, StoragePath
from meterline.streaming.runner import StreamOptions, start_stream


def start_value_forwarder(
    source: Topic,
    target: Topic,
    options: StreamOptions,
    starting_offsets: StartingOffsets = "latest",
) -> StreamingQuery:
    """Forward message values from ``starting_offsets`` onwards, dropping their keys."""
    return start_stream(
        source.subscribe(options.checkpoint, starting_offsets).drop("msg_key"),
        target.send,
        options,
    )


def open_dedup_state(spark: SparkSession, checkpoint: PathLike) -> KeyedTable:
    """Open the deduplication state table, which holds the SHA-256 of every forwarded line by arrival date."""
    key_schema = make_schema(arrival_day="timestamp", digest="binary")
    return KeyedTable(
        spark,
        StoragePath(spark, checkpoint) / "seen",
        key_schema,
        make_schema(),
        day_partition("arrival_day"),
    )


def start_deduplicator(
    source: Topic, target: Topic, options: StreamOptions
) -> StreamingQuery:
    """Forward trip lines deduplicated per arrival date, however often or late producers resend them.

    Each batch is deduplicated map-side before any shuffle, then anti-joined with the ``open_dedup_state`` table
    for its own dates only. State is updated after sending, so a failure in between cannot lose a line.
    """
    trip_lines_df = classify_lines(source.subscribe(options.checkpoint)).filter(
        is_trip()
    )
    dedup_state = open_dedup_state(trip_lines_df.sparkSession, options.checkpoint)

    def process_batch(batch_df: DataFrame, delivery: Delivery) -> None:
        deduped_df = batch_df.groupBy(*dedup_state.keys).agg(
            F.min(struct(*MESSAGE_SCHEMA.names)).alias("message")
        )
        with cached(deduped_df), cached(
            deduped_df.join(
                dedup_state.read(among=deduped_df), dedup_state.keys, "left_anti"
            )
        ) as new_df:
            target.send(new_df.select("message.*"), delivery)
            dedup_state.upsert(new_df, delivery)

    arrival_day = period_start("arrived_at", SECONDS_PER_DAY).alias("arrival_day")
    digest = unhex(sha2("msg_value", 256)).alias("digest")
    return start_stream(
        trip_lines_df.select(*MESSAGE_SCHEMA.names, arrival_day, digest),
        process_batch,
        options,
    )


def start_document_upserts(
    updates_df: DataFrame,
    index: DocumentIndex,
    quarantine: LogTable,
    options: StreamOptions,
) -> StreamingQuery:
    """Upsert a stream of ``schemas.DOCUMENT`` updates into the indexes. Updates may arrive in any order."""

    def process_batch(batch_df: DataFrame, delivery: Delivery) -> None:
        with cached(batch_df):
            index.merge(batch_df, delivery, text_breaks_ties=True)
            incomplete_df = incomplete_updates(batch_df)
            if not incomplete_df.isEmpty():
                quarantine.append(incomplete_df, delivery)

    return start_stream(updates_df, process_batch, options)
