"""Commands that load and maintain the trip table."""

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from meterline.cli import options as opt
from meterline.cli.options import CommandResult, command, option
from meterline.jobs import loading, maintenance
from meterline.schemas import REJECTED_LINE, REJECTED_MESSAGE
from meterline.sinks.archive import CsvArchive
from meterline.sinks.exports import CODEC_FORMATS, CompressedExport
from meterline.sinks.log_table import LogTable
from meterline.sinks.trip_table import PARTITION_COLUMN
from meterline.streaming.files import start_file_loader

_LOAD_OPTIONS = (
    *opt.BUCKET_OPTIONS,
    *opt.TABLE_OPTIONS,
    opt.CLOCK_OPTION,
    *opt.PARSING_OPTIONS,
)


@command(*_LOAD_OPTIONS, opt.QUARANTINE_OPTION)
def load(spark: SparkSession, args: Namespace) -> CommandResult:
    """Append trips from raw files to the trip table as a batch job."""
    lines_df = opt.bucket(spark, args).lines()
    quarantine = LogTable(spark, args.quarantine, REJECTED_LINE)
    loading.load_lines(
        lines_df,
        opt.open_target_table(spark, args),
        quarantine,
        args.clock,
        **opt.parsing_options(args),
    )


@command(
    *_LOAD_OPTIONS,
    option("--refusals", "folder for the record of refused files", required=True),
    opt.OUTPUT_OPTION,
)
def load_strict(spark: SparkSession, args: Namespace) -> CommandResult:
    """Load only files with no invalid lines and report the status of every file."""
    lines_df = opt.bucket(spark, args).numbered_lines()
    rejection_log = LogTable(spark, args.refusals, loading.REJECTED_FILE)
    return loading.load_clean_files(
        lines_df,
        opt.open_target_table(spark, args),
        rejection_log,
        args.clock,
        **opt.parsing_options(args),
    )


@command(
    *opt.BUCKET_OPTIONS,
    *opt.TABLE_OPTIONS,
    opt.QUARANTINE_OPTION,
    *opt.PARSING_OPTIONS,
    *opt.STREAM_OPTIONS,
)
def load_new(spark: SparkSession, args: Namespace) -> CommandResult:
    """Load each raw file once, as it lands in the bucket."""
    bucket = opt.bucket(spark, args)
    quarantine = LogTable(spark, args.quarantine, REJECTED_LINE)
    table = opt.open_target_table(spark, args)
    options = opt.stream_options(args)
    return start_file_loader(
        bucket,
        table,
        quarantine,
        options,
        args.batch_limit,
        **opt.parsing_options(args),
    )


@command(*_LOAD_OPTIONS)
def backfill(spark: SparkSession, args: Namespace) -> CommandResult:
    """Backfill missing trips into the table from raw files."""
    loading.backfill(
        opt.bucket(spark, args).lines(),
        opt.open_existing_table(spark, args),
        args.clock,
        **opt.parsing_options(args),
    )


@command(*_LOAD_OPTIONS)
def reload(spark: SparkSession, args: Namespace) -> CommandResult:
    """Reload trips from raw files, overwriting the pickup date partitions they cover."""
    lines_df = opt.bucket(spark, args).lines()
    loading.reload_dates(
        lines_df,
        opt.open_existing_table(spark, args),
        args.clock,
        **opt.parsing_options(args),
    )


@command(
    option("rejects", "the quarantine folder of etl"),
    *opt.TABLE_OPTIONS,
    opt.CLOCK_OPTION,
    opt.ZONE_OPTION,
)
def recover(spark: SparkSession, args: Namespace) -> CommandResult:
    """Insert quarantined trips that are valid under lenient timestamp parsing."""
    rejected_df = LogTable(
        spark, opt.require_existing_path(spark, args.rejects), REJECTED_MESSAGE
    ).read()
    loading.load_recovered(
        rejected_df, opt.open_existing_table(spark, args), args.clock, args.zone
    )


@command(
    option("archive", "folder of the CSV archive"),
    *opt.TABLE_OPTIONS,
    opt.QUARANTINE_OPTION,
    opt.CLOCK_OPTION,
)
def restore(spark: SparkSession, args: Namespace) -> CommandResult:
    """Restore a trip table from the CSV archive."""
    archive = CsvArchive(spark, opt.require_existing_path(spark, args.archive))
    quarantine = LogTable(spark, args.quarantine, loading.REJECTED_RECORD)
    loading.restore_from_archive(
        archive, opt.open_target_table(spark, args), quarantine, args.clock
    )


@command(
    *opt.TABLE_OPTIONS,
    option(
        "--rows-per-file",
        "rows that a file should hold",
        type=opt.positive,
        default=maintenance.ROWS_PER_FILE,
    ),
    opt.date_option("--before", "compact only earlier pickup dates"),
)
def compact(spark: SparkSession, args: Namespace) -> CommandResult:
    """Compact the table's small files into fewer, larger files."""
    partition_filter = col(PARTITION_COLUMN) < args.before if args.before else None
    maintenance.compact(
        opt.open_existing_table(spark, args), args.rows_per_file, partition_filter
    )


@command(*opt.TABLE_OPTIONS)
def list_superseded(spark: SparkSession, args: Namespace) -> CommandResult:
    """List the directories superseded by reload and compact so a cleanup job can delete them."""
    return "\n".join(opt.open_existing_table(spark, args).superseded_folders()) or None


@command(*opt.TABLE_OPTIONS, option("cleaned", "folder of the cleaned table"))
def dedupe(spark: SparkSession, args: Namespace) -> CommandResult:
    """Deduplicate replayed trips into a separate table, keeping each trip's earliest ingestion."""
    maintenance.deduplicate(opt.open_existing_table(spark, args).read(), args.cleaned)


@command(
    *opt.TABLE_OPTIONS,
    option("copy", "new folder for the copy"),
    option(
        "--codec",
        "snappy gives Parquet and lzo gives ORC",
        choices=CODEC_FORMATS,
        default="snappy",
    ),
)
def export(spark: SparkSession, args: Namespace) -> CommandResult:
    """Write a compressed copy of the table and verify it."""
    export_sink = CompressedExport(spark, args.copy, args.codec)
    maintenance.export_verified_copy(
        opt.open_existing_table(spark, args).read(), export_sink
    )
    return f"{export_sink.size_bytes()} bytes written and verified"
