"""Streaming job that archives the output topic to CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    now,
)
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.records import unarchivable_reason
from meterline.operators.messages import (
    committed_positions,
    end_positions,
    messages_before,
)
from meterline.schemas import POSITION_SCHEMA
from meterline.session import cached
from meterline.sinks.archive import CsvArchive
from meterline.sinks.log_table import LogTable
from meterline.sources.topics import StartingOffsets, Topic
from meterline.storage.delivery import Delivery
from meterline.storage.scratch import write_scratch_table
from meterline.streaming.runner import StreamOptions, start_stream


class OffsetCommitter:
    """Logs a consumer's offset for each partition in a batch as ``schemas.COMMIT_SCHEMA`` rows.

    A file-based topic may deliver offsets out of order, so the maximum per partition is tracked across batches.
    The commit log is read only once, at startup.
    """

    def __init__(self, commit_log: LogTable):
        self.log = commit_log
        self._positions = write_scratch_table(
            committed_positions(commit_log.read()), "positions"
        )

    def commit(self, messages_df: DataFrame, delivery: Delivery) -> None:
        previous_offsets = self._positions
        batch_offsets_df = end_positions(messages_df).select(
            "partition_id", col("next_offset").try_cast("long"), lit(True)
        )
        all_offsets_df = batch_offsets_df.union(
            previous_offsets.rows.select("partition_id", "next_offset", lit(False))
        )
        max_offsets_df = (
            all_offsets_df.toDF("partition_id", "next_offset", "in_batch")
            .groupBy("partition_id")
            .agg(
                F.max("next_offset").alias("next_offset"),
                bool_or("in_batch").alias("in_batch"),
            )
        )
        self._positions = write_scratch_table(max_offsets_df, "positions")
        previous_offsets.release()
        self.log.append(
            self._positions.rows.filter("in_batch").withColumn("committed_at", now()),
            delivery,
        )


def start_archiver(
    topic: Topic,
    archive: CsvArchive,
    quarantine: LogTable,
    options: StreamOptions,
    start: StartingOffsets = "earliest",
    *,
    commits: LogTable | None = None,
    stop: DataFrame | None = None,
) -> StreamingQuery:
    """Archive each message once, quarantining those whose value cannot be written as a row.

    Offsets are appended to ``commits`` after each batch is archived, which exposes the archiver's consumer lag.
    To resume from this or any other consumer's commit log, pass its ``committed_positions`` as ``start``.
    If ``stop`` is set, only messages before those offsets are processed, leaving the rest for the next consumer.
    """
    committer = commits and OffsetCommitter(commits)

    def process_batch(batch_df: DataFrame, delivery: Delivery) -> None:
        with cached(batch_df) as messages_df:
            valid_count, invalid_count = messages_df.agg(
                count_if(isnull("reason")), count("reason")
            ).first()
            if valid_count:
                archive.append(messages_df.filter(isnull("reason")), delivery)
            if invalid_count:
                quarantine.append(messages_df.filter(isnotnull("reason")), delivery)
            if committer and valid_count + invalid_count:
                committer.commit(messages_df, delivery)

    stream_df = topic.subscribe(options.checkpoint, start)
    in_range_df = stream_df if stop is None else messages_before(stream_df, stop)
    reason = unarchivable_reason(col("msg_value")).alias("reason")
    return start_stream(
        in_range_df.select(*POSITION_SCHEMA.names, "msg_value", reason),
        process_batch,
        options,
    )
