"""Commands that build and maintain the document indexes."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from meterline.cli import options as opt
from meterline.cli.options import CommandResult, command, option
from meterline.jobs import indexing
from meterline.operators.reconciliation import compare_sinks
from meterline.schemas import DOCUMENT, REJECTED_DOCUMENT
from meterline.sinks.bulk_requests import DOCUMENTS_PER_REQUEST, BulkRequestFileSink
from meterline.sinks.document_index import DocumentIndex
from meterline.sinks.log_table import LogTable
from meterline.streaming.relays import start_document_upserts

_UPDATES_OPTION = option(
    "updates", "Parquet files with index_name, doc_id, doc_version and doc"
)
_DOCUMENTS_OPTION = option(
    "documents", "folder of document indexes, or a Parquet export of a search cluster's"
)
_INDEX_OPTION = option(
    "index", "document indexes: the http(s) address of a search cluster, or a folder"
)
_BULK_REQUEST_OPTIONS = (
    option("requests", "new folder for the bulk request files"),
    option(
        "--per-request",
        "most documents in one request",
        type=opt.positive,
        default=DOCUMENTS_PER_REQUEST,
    ),
    opt.INDEX_PREFIX_OPTION,
)


@command(*opt.TABLE_OPTIONS, *_BULK_REQUEST_OPTIONS)
def rebuild_index(spark: SparkSession, args: Namespace) -> CommandResult:
    """Write bulk requests that index the whole trip table."""
    bulk_sink = BulkRequestFileSink(spark, args.requests, args.per_request)
    return f"{indexing.rebuild_indexes(opt.open_existing_table(spark, args).read(), bulk_sink, args.index_prefix)} documents written"


@command(
    *opt.TABLE_OPTIONS, _DOCUMENTS_OPTION, *_BULK_REQUEST_OPTIONS, opt.OUTPUT_OPTION
)
def repair_index(spark: SparkSession, args: Namespace) -> CommandResult:
    """Write bulk requests for stored trips that are missing from the indexes."""
    bulk_sink = BulkRequestFileSink(spark, args.requests, args.per_request)
    return indexing.repair_indexes(
        opt.open_existing_table(spark, args).read(),
        _read_documents(spark, args),
        bulk_sink,
        args.index_prefix,
    )


@command(
    option("requests", "folder of bulk request files"),
    _INDEX_OPTION,
    *opt.SEARCH_OPTIONS,
)
def post_requests(spark: SparkSession, args: Namespace) -> CommandResult:
    """Submit the bulk requests written by rebuild-index or repair-index, checking every response."""
    indexing.post_requests(
        BulkRequestFileSink(spark, args.requests), opt.build_document_sink(spark, args)
    )


@command(_UPDATES_OPTION, _INDEX_OPTION, opt.QUARANTINE_OPTION, *opt.SEARCH_OPTIONS)
def upsert(spark: SparkSession, args: Namespace) -> CommandResult:
    """Upsert documents by ID, keeping the highest version."""
    updates_df = LogTable(
        spark, opt.require_existing_path(spark, args.updates), DOCUMENT
    ).read()
    indexing.upsert(
        updates_df,
        opt.build_document_sink(spark, args),
        LogTable(spark, args.quarantine, REJECTED_DOCUMENT),
    )


@command(
    _UPDATES_OPTION,
    option("index", "folder of the document indexes"),
    opt.QUARANTINE_OPTION,
    *opt.STREAM_OPTIONS,
)
def upsert_new(spark: SparkSession, args: Namespace) -> CommandResult:
    """Upsert documents from update files as they arrive, handling out-of-order updates."""
    updates_df = LogTable(spark, args.updates, DOCUMENT).read_stream(args.batch_limit)
    quarantine = LogTable(spark, args.quarantine, REJECTED_DOCUMENT)
    return start_document_upserts(
        updates_df,
        DocumentIndex(spark, args.index),
        quarantine,
        opt.stream_options(args),
    )


@command(_DOCUMENTS_OPTION, _INDEX_OPTION, opt.INDEX_PREFIX_OPTION, *opt.SEARCH_OPTIONS)
def reindex(spark: SparkSession, args: Namespace) -> CommandResult:
    """Reindex documents into empty daily indexes by trip date."""
    indexing.reindex(
        _read_documents(spark, args),
        opt.build_document_sink(spark, args),
        args.index_prefix,
    )


@command(
    option("index", "folder of the document indexes"),
    option("cold", "folder of the table that takes the expired documents"),
    opt.date_option("--keep-from", "first day whose index stays", required=True),
    opt.INDEX_PREFIX_OPTION,
    opt.OUTPUT_OPTION,
)
def expire_indexes(spark: SparkSession, args: Namespace) -> CommandResult:
    """Move expired documents to a cold storage table, drop their indexes and list the files safe to delete."""
    index = DocumentIndex(spark, opt.require_existing_path(spark, args.index))
    indexing.expire(
        index, LogTable(spark, args.cold, DOCUMENT), args.keep_from, args.index_prefix
    )
    return index.dropped_files()


@command(
    *opt.TABLE_OPTIONS,
    option("topic", f"output topic: {opt.TOPIC_FORMAT_HELP}"),
    _DOCUMENTS_OPTION,
    opt.KAFKA_OPTION,
    opt.OUTPUT_OPTION,
)
def reconcile(spark: SparkSession, args: Namespace) -> CommandResult:
    """Report missing and duplicate trips per day across the table, output topic and indexes."""
    messages_df = opt.open_source_topic(spark, args, args.topic).read()
    return compare_sinks(
        opt.open_existing_table(spark, args).read(),
        messages_df,
        _read_documents(spark, args),
    )


def _read_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        DocumentIndex(spark, opt.require_existing_path(spark, args.documents))
        .read()
        .select(*DOCUMENT.names)
    )
