"""Commands that move raw lines and trips between the bucket, topics, sinks and archive."""

from argparse import Namespace

from pyspark.sql import SparkSession

from meterline.cli import options as opt
from meterline.cli.options import CommandResult, command, option
from meterline.jobs import resending
from meterline.operators.messages import (
    KEYED_HEADERS_SCHEMA,
    committed_positions,
    keyed_messages,
)
from meterline.operators.trips import parse_trips
from meterline.schemas import COMMIT_SCHEMA, REJECTED_MESSAGE, TRIP_SCHEMA
from meterline.sinks.archive import RECORDS_PER_HEADER, CsvArchive
from meterline.sinks.catalog_table import PositionalTable
from meterline.sinks.log_table import LogTable
from meterline.sources.topics import open_topic
from meterline.storage.paths import PathLike, StoragePath
from meterline.streaming.archiver import start_archiver
from meterline.streaming.chain import StreamingPipeline
from meterline.streaming.files import start_publisher
from meterline.streaming.relays import start_deduplicator, start_value_forwarder
from meterline.streaming.trip_etl import TripSinks, start_trip_etl

_TABLE_AND_INDEX_OPTIONS = (
    option("--table", "folder of the trip table"),
    opt.TABLE_NAME_OPTION,
    option(
        "--index",
        "document indexes: the http(s) address of a search cluster, or a folder",
    ),
    opt.INDEX_PREFIX_OPTION,
    *opt.SEARCH_OPTIONS,
)
_RECORDS_PER_HEADER_OPTION = option(
    "--records-per-header",
    "records after which the header is repeated",
    type=opt.positive,
    default=RECORDS_PER_HEADER,
)


def _start_option(default: str) -> opt.Option:
    return option(
        "--start",
        "where to begin without saved progress",
        choices=("earliest", "latest"),
        default=default,
    )


@command(*opt.BUCKET_OPTIONS, opt.OUTPUT_OPTION)
def list_objects(spark: SparkSession, args: Namespace) -> CommandResult:
    """List the key and size of every object in a bucket."""
    return opt.bucket(spark, args).objects()


@command(*opt.BUCKET_OPTIONS, opt.TARGET_OPTION, *opt.STREAM_OPTIONS)
def publish(spark: SparkSession, args: Namespace) -> CommandResult:
    """Publish every line of a bucket's files to the input topic."""
    target = opt.open_target_topic(spark, args, args.target)
    return start_publisher(
        opt.bucket(spark, args), target, opt.stream_options(args), args.batch_limit
    )


@command(
    opt.SOURCE_OPTION,
    option("--topic", f"output topic: {opt.TOPIC_FORMAT_HELP}"),
    *_TABLE_AND_INDEX_OPTIONS,
    opt.QUARANTINE_OPTION,
    _start_option("earliest"),
    option(
        "--wall-clock",
        "record the time of the batch instead of that of the message",
        action="store_true",
    ),
    *opt.PARSING_OPTIONS,
    *opt.STREAM_OPTIONS,
)
def etl(spark: SparkSession, args: Namespace) -> CommandResult:
    """Clean and enrich trips from the input topic and write them to a topic, a table and an index."""
    if not (args.topic or args.table or args.index):
        raise ValueError("give at least one of --topic, --table and --index")
    source = opt.open_source_topic(spark, args, args.source)
    sinks = _build_trip_sinks(spark, args, args.quarantine)
    etl_options = {
        "start": args.start,
        "wall_clock": args.wall_clock,
        **opt.parsing_options(args),
    }
    return start_trip_etl(source, sinks, opt.stream_options(args), **etl_options)


@command(
    opt.SOURCE_OPTION,
    option("name", "name of an existing table in the catalog"),
    option(
        "--columns",
        "the trip's columns that go into the table's, in order",
        nargs="+",
        default=TRIP_SCHEMA.names,
    ),
    opt.QUARANTINE_OPTION,
    _start_option("earliest"),
    *opt.PARSING_OPTIONS,
    *opt.STREAM_OPTIONS,
)
def append_to(spark: SparkSession, args: Namespace) -> CommandResult:
    """Stream trips from the input topic into an existing catalog table, matching columns by position."""
    table = PositionalTable(spark, args.name, args.columns)
    sinks = TripSinks(LogTable(spark, args.quarantine, REJECTED_MESSAGE), table=table)
    source = opt.open_source_topic(spark, args, args.source)
    return start_trip_etl(
        source,
        sinks,
        opt.stream_options(args),
        start=args.start,
        **opt.parsing_options(args),
    )


@command(
    opt.SOURCE_OPTION,
    option("archive", "folder of the CSV archive"),
    opt.QUARANTINE_OPTION,
    option("--commits", "folder for the log of this archiver's commits"),
    option(
        "--resume-from",
        "Parquet log of another consumer's commits, to continue where it stopped",
    ),
    _RECORDS_PER_HEADER_OPTION,
    *opt.STREAM_OPTIONS,
)
def archive(spark: SparkSession, args: Namespace) -> CommandResult:
    """Archive the output topic as CSV files."""
    starting_offsets = (
        committed_positions(opt.read_commit_log(spark, args.resume_from))
        if args.resume_from
        else "earliest"
    )
    return start_archiver(
        opt.open_source_topic(spark, args, args.source),
        CsvArchive(spark, args.archive, args.records_per_header),
        LogTable(spark, args.quarantine, REJECTED_MESSAGE),
        opt.stream_options(args),
        starting_offsets,
        commits=LogTable(spark, args.commits, COMMIT_SCHEMA) if args.commits else None,
    )


@command(
    *opt.TABLE_OPTIONS,
    option("topic", f"output topic: {opt.TOPIC_FORMAT_HELP}"),
    option(
        "--retained-from",
        "epoch second of the oldest ingestion that the topic keeps",
        type=int,
        required=True,
    ),
    opt.KAFKA_OPTION,
    opt.OUTPUT_OPTION,
)
def repair_topic(spark: SparkSession, args: Namespace) -> CommandResult:
    """Publish and list the stored trips that are missing from the output topic."""
    topic = opt.open_source_topic(spark, args, args.topic)
    return resending.repair_topic(
        opt.open_existing_table(spark, args).read(), topic, args.retained_from
    )


@command(
    *opt.BUCKET_OPTIONS,
    option(
        "--input-topic", f"topic of raw lines: {opt.TOPIC_FORMAT_HELP}", required=True
    ),
    option("--topic", f"output topic: {opt.TOPIC_FORMAT_HELP}", required=True),
    option("--archive", "folder of the CSV archive", required=True),
    *_TABLE_AND_INDEX_OPTIONS,
    opt.QUARANTINE_OPTION,
    _RECORDS_PER_HEADER_OPTION,
    *opt.STREAM_OPTIONS,
)
def run_all(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run publish, etl and archive concurrently, restarting each on failure."""
    quarantine_path = StoragePath(spark, args.quarantine)
    pipeline = StreamingPipeline(
        opt.bucket(spark, args),
        opt.open_target_topic(spark, args, args.input_topic),
        _build_trip_sinks(spark, args, quarantine_path / "lines"),
        CsvArchive(spark, args.archive, args.records_per_header),
        LogTable(spark, quarantine_path / "records", REJECTED_MESSAGE),
        args.batch_limit,
    )
    pipeline.run(opt.stream_options(args))


@command(
    opt.SOURCE_OPTION,
    opt.TARGET_OPTION,
    option(
        "--partitions",
        "number of partitions of the target",
        type=opt.positive,
        default=12,
    ),
    opt.KAFKA_OPTION,
)
def republish(spark: SparkSession, args: Namespace) -> CommandResult:
    """Copy a topic's trips to an empty topic, keyed by pickup location and ordered within each key."""
    trips_df = parse_trips(opt.open_source_topic(spark, args, args.source).read())
    target = open_topic(
        spark,
        args.target,
        kafka_options=dict(args.kafka_option or []),
        headers=KEYED_HEADERS_SCHEMA,
    )
    target.send_in_order(keyed_messages(trips_df, args.partitions))


@command(
    opt.SOURCE_OPTION, opt.TARGET_OPTION, _start_option("latest"), *opt.STREAM_OPTIONS
)
def relay(spark: SparkSession, args: Namespace) -> CommandResult:
    """Subscribe to a topic and forward new message values to another topic."""
    source = opt.open_source_topic(spark, args, args.source)
    target = opt.open_target_topic(spark, args, args.target)
    return start_value_forwarder(source, target, opt.stream_options(args), args.start)


@command(opt.SOURCE_OPTION, opt.TARGET_OPTION, *opt.STREAM_OPTIONS)
def drop_resends(spark: SparkSession, args: Namespace) -> CommandResult:
    """Deduplicate trip lines within each arrival date and forward them to the target topic."""
    source = opt.open_source_topic(spark, args, args.source)
    target = opt.open_target_topic(spark, args, args.target)
    return start_deduplicator(source, target, opt.stream_options(args))


def _build_trip_sinks(
    spark: SparkSession, args: Namespace, quarantine: PathLike
) -> TripSinks:
    return TripSinks(
        LogTable(spark, quarantine, REJECTED_MESSAGE),
        opt.open_target_topic(spark, args, args.topic) if args.topic else None,
        opt.open_target_table(spark, args) if args.table else None,
        opt.build_document_sink(spark, args) if args.index else None,
        args.index_prefix,
    )
