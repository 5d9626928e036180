"""Plans that read or write topics: the main ETL job, the producers and the archiver."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterline.functions.documents import DOCUMENT_KEYS
from meterline.jobs.resending import repair_topic
from meterline.operators.messages import (
    KEYED_HEADERS_SCHEMA,
    committed_positions,
    consumer_backlog,
    end_positions,
    keyed_messages,
    output_messages,
)
from meterline.operators.reconciliation import TRIP_KEY
from meterline.operators.trips import parse_trips
from meterline.schemas import (
    COMMIT_SCHEMA,
    POSITION_SCHEMA,
    REJECTED_MESSAGE,
    TRIP_SCHEMA,
)
from meterline.session import PARQUET_SETTINGS, default_settings
from meterline.sinks.archive import RECORDS_PER_HEADER, CsvArchive
from meterline.sinks.catalog_table import PositionalTable
from meterline.sinks.log_table import LogTable
from meterline.sources.datasets import read_table, open_table_as_topic
from meterline.sources.topics import FolderTopic
from meterline.storage.scratch import materialize, create_scratch_dir
from meterline.streaming.archiver import start_archiver
from meterline.streaming.relays import start_value_forwarder
from meterline.streaming.runner import StreamOptions
from meterline.streaming.trip_etl import TripSinks, start_trip_etl

SUBSCRIPTION_TIME = datetime(2024, 3, 11, tzinfo=UTC)
HANDOVER_TIME = datetime(2024, 3, 1, tzinfo=UTC)
RETENTION_START = int(datetime(2024, 2, 26, tzinfo=UTC).timestamp())
KEYED_PARTITIONS = 12


def trip_etl_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire input topic to the ETL job's three sinks and return the trip table."""
    work_dir = create_scratch_dir(spark, "trip-etl")
    sinks = TripSinks.in_folder(spark, work_dir)
    options = StreamOptions(work_dir / "checkpoint", drain=True)
    start_trip_etl(
        open_table_as_topic(spark, data_dir, "trip_messages"), sinks, options
    ).awaitTermination()
    return sinks.table.read().select(*POSITION_SCHEMA.names, *TRIP_SCHEMA.names)


def append_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a table that has custom column names with the stored trips, stream new trips into it and return it."""
    work_dir = create_scratch_dir(spark, "by-position")
    table_name = f"own_trips_{uuid.uuid4().hex}"
    stored_trips = read_table(spark, data_dir, "stored_trips").withColumnsRenamed(
        DOCUMENT_KEYS
    )
    with default_settings(spark, PARQUET_SETTINGS):
        stored_trips.write.saveAsTable(
            table_name, "parquet", path=(work_dir / "table").qualified
        )
    table = PositionalTable(spark, table_name)
    sinks = TripSinks(
        LogTable(spark, work_dir / "quarantine", REJECTED_MESSAGE), table=table
    )
    options = StreamOptions(work_dir / "checkpoint", drain=True)
    start_trip_etl(
        open_table_as_topic(spark, data_dir, "trip_messages"), sinks, options
    ).awaitTermination()
    return table.read()


def read_topic_from_latest(
    spark: SparkSession, data_dir: str, moment: datetime = SUBSCRIPTION_TIME
) -> DataFrame:
    """Return the values consumed from the input topic, starting at its latest offsets as of ``moment``."""
    work_dir = create_scratch_dir(spark, "from-latest")
    source = open_table_as_topic(spark, data_dir, "trip_messages")
    target = FolderTopic(spark, work_dir / "received").create()
    options = StreamOptions(work_dir / "checkpoint", drain=True)
    start_value_forwarder(
        source, target, options, end_positions(source.read(), moment)
    ).awaitTermination()
    return target.read().select(*POSITION_SCHEMA.names, "msg_value")


def trip_output_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every trip as an unkeyed record and return the output topic's messages."""
    topic = FolderTopic(spark, create_scratch_dir(spark, "output-topic"))
    topic.send(
        output_messages(parse_trips(read_table(spark, data_dir, "trip_messages")))
    )
    return (
        topic.read()
        .drop("arrived_at")
        .withColumnsRenamed({"msg_key": "out_key", "msg_value": "out_value"})
    )


def publish_keyed_trips(
    spark: SparkSession, data_dir: str, partitions: int = KEYED_PARTITIONS
) -> DataFrame:
    """Publish raw trip lines keyed by pickup location and return them with their source partition and offset."""
    topic = FolderTopic(
        spark, create_scratch_dir(spark, "keyed-topic"), KEYED_HEADERS_SCHEMA
    )
    topic.send_in_order(
        keyed_messages(
            parse_trips(read_table(spark, data_dir, "trip_messages")), partitions
        )
    )
    return topic.read().select(
        col("source_partition").alias("partition_id"),
        col("source_offset").alias("msg_offset"),
        col("msg_key").alias("out_key"),
        col("msg_value").alias("out_value"),
        col("partition_id").cast("int").alias("out_partition"),
        "key_sequence",
    )


def archive_output_topic(
    spark: SparkSession, data_dir: str, records_per_header: int = RECORDS_PER_HEADER
) -> DataFrame:
    """Archive the entire output topic as CSV and return the archived records."""
    work_dir = create_scratch_dir(spark, "archive")
    archive = CsvArchive(spark, work_dir / "archive", records_per_header).create()
    quarantine = LogTable(spark, work_dir / "quarantine", REJECTED_MESSAGE)
    options = StreamOptions(work_dir / "checkpoint", drain=True)
    start_archiver(
        open_table_as_topic(spark, data_dir, "output_messages"),
        archive,
        quarantine,
        options,
    ).awaitTermination()
    return archive.read()


def archive_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archiver's consumer lag for each partition of the output topic."""
    messages = read_table(spark, data_dir, "output_messages")
    commits = read_table(spark, data_dir, "committed_offsets")
    return consumer_backlog(messages, commits)


def archive_commit_log(
    spark: SparkSession, data_dir: str, handover: datetime = HANDOVER_TIME
) -> DataFrame:
    """Return each partition's committed offset and lag after one archiver stops and after another resumes from its log."""
    work_dir = create_scratch_dir(spark, "commit-log")
    topic = open_table_as_topic(spark, data_dir, "output_messages")
    archive = CsvArchive(spark, work_dir / "archive").create()
    commits = LogTable(spark, work_dir / "commits", COMMIT_SCHEMA)
    quarantine = LogTable(spark, work_dir / "quarantine", REJECTED_MESSAGE)

    def run_archiver(run_name: str, **offset_bounds: DataFrame) -> DataFrame:
        options = StreamOptions(work_dir / f"{run_name}-checkpoint", drain=True)
        start_archiver(
            topic, archive, quarantine, options, commits=commits, **offset_bounds
        ).awaitTermination()
        progress = consumer_backlog(topic.read(), commits.read()).select(
            "partition_id", "committed_offset", "backlog"
        )
        return progress.toDF(
            "partition_id", f"{run_name}_offset", f"{run_name}_backlog"
        )

    stop_progress = run_archiver(
        "stop", stop=materialize(end_positions(topic.read(), handover), "handover")
    )
    combined_progress = stop_progress.join(
        run_archiver("final", start=committed_positions(commits.read())), "partition_id"
    )
    record_count = lit(archive.read().count()).cast("long").alias("archive_records")
    return combined_progress.select(
        "partition_id",
        "stop_offset",
        "final_offset",
        "stop_backlog",
        "final_backlog",
        record_count,
    )


def repair_output_topic(
    spark: SparkSession, data_dir: str, retained_from: int = RETENTION_START
) -> DataFrame:
    """Republish stored trips missing from a copy of the output topic and return them with their output records."""
    topic = FolderTopic(spark, create_scratch_dir(spark, "repaired-topic"))
    topic.send(read_table(spark, data_dir, "output_messages"))
    republished_trips = repair_topic(
        read_table(spark, data_dir, "stored_trips"), topic, retained_from
    )
    return republished_trips.select(
        *TRIP_KEY, "ingest_ts", col("msg_value").alias("out_value")
    )
