"""Command declaration helpers, shared CLI options, and factories for the sources and sinks they configure."""

import json
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable, Iterable
from datetime import date
from pathlib import Path
from typing import NamedTuple
from zoneinfo import available_timezones

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterline.forecasting.lines import FORECAST_HOUR
from meterline.functions.documents import DOCUMENT_TYPE, INDEX_PREFIX
from meterline.schemas import COMMIT_SCHEMA
from meterline.sinks.bulk_client import BulkClient
from meterline.sinks.document_index import DocumentIndex, DocumentSink
from meterline.sinks.log_table import LogTable
from meterline.sinks.search_cluster import RECEIPT, SearchCluster
from meterline.sinks.trip_table import TripTable
from meterline.sources.bucket import Bucket
from meterline.sources.topics import FolderTopic, Topic, open_topic
from meterline.storage.paths import StoragePath
from meterline.streaming.runner import BATCH_INTERVAL, StreamOptions

# The CLI awaits a StreamingQuery, shows or writes a DataFrame, and prints a string.
CommandResult = StreamingQuery | DataFrame | str | None


class Option(NamedTuple):
    name: str
    settings: dict


class Command(NamedTuple):
    """A subcommand whose name and help text come from its handler's name and docstring."""

    run: Callable[[SparkSession, Namespace], CommandResult]
    options: tuple[Option, ...]


def option(name: str, description: str, **settings) -> Option:
    default_suffix = " (default: %(default)s)" if settings.get("default") else ""
    return Option(name, {"help": description + default_suffix, **settings})


def choice_option(name: str, choices: Iterable[str]) -> Option:
    return option(name, "one of: %(choices)s", choices=choices, metavar=name)


def date_option(name: str, description: str, **settings) -> Option:
    return option(
        name, description, type=date.fromisoformat, metavar="YYYY-MM-DD", **settings
    )


def command(*options: Option) -> Callable[[Callable], Command]:
    return lambda handler: Command(handler, options)


def key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not key or not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def positive(text: str) -> int:
    if int(text) < 1:
        raise ArgumentTypeError(f"must be at least 1, got {text}")
    return int(text)


def zone_name(text: str) -> str:
    if text != "UTC" and text not in available_timezones():
        raise ArgumentTypeError(f"expected a zone like America/New_York, got {text!r}")
    return text


TOPIC_FORMAT_HELP = "kafka://host:port/name or a folder"

BUCKET_OPTIONS = (
    option("bucket", "folder or file of raw trip lines, such as s3a://bucket/prefix"),
    option(
        "--ignore",
        "names that are not objects, such as '.*.part'",
        action="append",
        default=[],
        metavar="PATTERN",
    ),
)
SOURCE_OPTION = option("source", f"topic to read: {TOPIC_FORMAT_HELP}")
TARGET_OPTION = option("target", f"topic to write: {TOPIC_FORMAT_HELP}")
TABLE_NAME_OPTION = option("--table-name", "the trip table's name in the catalog")
TABLE_OPTIONS = (option("table", "folder of the trip table"), TABLE_NAME_OPTION)
QUARANTINE_OPTION = option(
    "--quarantine",
    "folder for the rows that are set aside, each with a reason",
    required=True,
)
CLOCK_OPTION = option(
    "--clock",
    "ingestion time to record, in epoch seconds, instead of the current time",
    type=int,
)
HOUR_OPTION = option(
    "--hour", "hour of day to forecast", type=int, default=FORECAST_HOUR
)
OUTPUT_OPTION = option(
    "--output",
    "new folder to write the whole result to as Parquet, instead of showing its start",
)
INDEX_PREFIX_OPTION = option(
    "--index-prefix", "what index names start with", default=INDEX_PREFIX
)
KAFKA_OPTION = option(
    "--kafka-option",
    "option of Spark's Kafka connector",
    type=key_value,
    action="append",
    metavar="K=V",
)
ZONE_OPTION = option(
    "--zone", "time zone of the meters' clocks", type=zone_name, default="UTC"
)
PARSING_OPTIONS = (
    ZONE_OPTION,
    option(
        "--lenient", "also accept unpadded and overflowing times", action="store_true"
    ),
)
STREAM_OPTIONS = (
    option("--checkpoint", "folder in which the job saves its progress", required=True),
    option("--interval", "time between batches", default=BATCH_INTERVAL),
    option("--drain", "work off what is waiting, then end", action="store_true"),
    option(
        "--batch-limit", "most files, or Kafka messages, in one batch", type=positive
    ),
    option(
        "--state-partitions",
        "tasks that share the job's state; fixed at its first start",
        type=positive,
    ),
    KAFKA_OPTION,
)
SEARCH_OPTIONS = (
    option("--receipts", "folder for a search cluster's answers; required with one"),
    option(
        "--search-headers",
        "JSON file of HTTP headers for the search cluster, such as Authorization",
        type=Path,
    ),
    option(
        "--no-document-type",
        "leave out the type, for clusters from version 8 on",
        action="store_true",
    ),
)


def parsing_options(args: Namespace) -> dict:
    return {"zone": args.zone, "lenient": args.lenient}


def stream_options(args: Namespace) -> StreamOptions:
    return StreamOptions(
        args.checkpoint, args.interval, args.drain, args.state_partitions
    )


def bucket(spark: SparkSession, args: Namespace) -> Bucket:
    return Bucket(spark, args.bucket, ignore=args.ignore)


def read_commit_log(spark: SparkSession, path: str) -> DataFrame:
    return LogTable(spark, require_existing_path(spark, path), COMMIT_SCHEMA).read()


def open_source_topic(spark: SparkSession, args: Namespace, address: str) -> Topic:
    return open_topic(
        spark,
        address,
        getattr(args, "batch_limit", None),
        dict(args.kafka_option or []),
    )


def open_target_topic(spark: SparkSession, args: Namespace, address: str) -> Topic:
    topic = open_source_topic(spark, args, address)
    return topic.create() if isinstance(topic, FolderTopic) else topic


def open_target_table(spark: SparkSession, args: Namespace) -> TripTable:
    return TripTable.at(spark, args.table, args.table_name)


def open_existing_table(spark: SparkSession, args: Namespace) -> TripTable:
    return TripTable.at(
        spark, require_existing_path(spark, args.table), args.table_name
    )


def require_existing_path(spark: SparkSession, path: str) -> StoragePath:
    """Return ``path`` as a ``StoragePath``, raising if it is missing so a typo is not read as an empty table."""
    if not StoragePath(spark, path).exists():
        raise FileNotFoundError(f"{path} does not exist")
    return StoragePath(spark, path)


def build_document_sink(spark: SparkSession, args: Namespace) -> DocumentSink:
    if not args.index.startswith(("http://", "https://")):
        return DocumentIndex(spark, args.index)
    if not args.receipts:
        raise ValueError("a search cluster needs --receipts")
    headers = json.loads(args.search_headers.read_text()) if args.search_headers else {}
    document_type = None if args.no_document_type else DOCUMENT_TYPE
    return SearchCluster(
        BulkClient(args.index, headers),
        LogTable(spark, args.receipts, RECEIPT),
        document_type,
    )
