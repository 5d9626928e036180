"""Batch jobs that load trips into the trip table, using the same rules as the streaming job.

``clock`` is the run's ``ingest_ts`` in epoch seconds and defaults to the write time.
``parsing_options`` are the ``zone`` and ``lenient`` options of ``classify_lines``.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit

from meterline.operators.columns import partition_pruning_filter
from meterline.operators.groups import join_groups
from meterline.operators.messages import decode_records
from meterline.operators.quality import summarize_files
from meterline.operators.reconciliation import unmatched_trips
from meterline.operators.trips import (
    METERED_COLUMNS,
    accepted_trips,
    classify_lines,
    enrich_messages,
    parse_trips,
    reparse_rejects_leniently,
    rejected_lines,
    with_ingest_ts_from_clock,
    with_measures,
)
from meterline.schemas import POSITION_SCHEMA, make_schema
from meterline.session import run_concurrently
from meterline.sinks.archive import CsvArchive
from meterline.sinks.log_table import LogTable
from meterline.sinks.trip_table import PARTITION_COLUMN, TripTable, with_pickup_date
from meterline.storage.scratch import materialize

REJECTED_FILE = make_schema(
    object_key="string", bad_lines="long", first_bad_line="long"
)
REJECTED_RECORD = make_schema(archive_line="string", reason="string")


def load_messages(messages: DataFrame, table: TripTable) -> None:
    """Enrich topic messages and append the resulting trips, as the main job does."""
    table.append(enrich_messages(messages).withColumn("loaded_by", lit("stream")))


def load_lines(
    lines: DataFrame,
    table: TripTable,
    quarantine: LogTable,
    clock: int | None = None,
    **parsing_options
) -> None:
    """Append valid trips from raw files and quarantine invalid lines.

    The files are scanned once for each of the two outputs, which is cheaper than caching the full input.
    """
    classified = classify_lines(lines, "line_text", **parsing_options)
    rejects = rejected_lines(classified)
    trips = _with_ingestion_metadata(accepted_trips(classified), "files", clock)
    run_concurrently(
        table.spark, [partial(quarantine.append, rejects), partial(table.append, trips)]
    )


def load_clean_files(
    lines: DataFrame,
    table: TripTable,
    refusals: LogTable,
    clock: int | None = None,
    **parsing_options
) -> DataFrame:
    """Load only files with no invalid lines, and return a summary of every file.

    ``lines`` must include ``line_no`` so that ``refusals`` can record each rejected file's first invalid line.
    """
    file_summaries = materialize(
        summarize_files(classify_lines(lines, "line_text", **parsing_options)),
        "file-accounts",
    )
    rejected_files = file_summaries.filter(col("bad_lines") > 0)
    refusals.append(rejected_files)
    clean_lines = join_groups(
        lines, rejected_files.select("object_key"), ["object_key"], "left_anti"
    )
    table.append(
        _with_ingestion_metadata(
            parse_trips(clean_lines, "line_text", **parsing_options), "files", clock
        )
    )
    return file_summaries


def backfill(
    lines: DataFrame, table: TripTable, clock: int | None = None, **parsing_options
) -> None:
    """Insert missing trips from raw files, deduplicated. Only the table's matching date partitions are read."""
    parsed_trips = parse_trips(lines, "line_text", **parsing_options).select(
        *METERED_COLUMNS
    )
    candidates = materialize(with_pickup_date(parsed_trips), "backfill")
    existing_trips = table.read().filter(
        partition_pruning_filter(candidates, PARTITION_COLUMN)
    )
    table.append(
        _with_ingestion_metadata(
            with_measures(unmatched_trips(candidates, existing_trips)),
            "backfill",
            clock,
        )
    )


def load_recovered(
    rejects: DataFrame, table: TripTable, clock: int | None = None, zone: str = "UTC"
) -> None:
    """Reparse quarantined messages leniently and insert the recovered trips not already in the table."""
    recovered_trips = materialize(
        with_pickup_date(reparse_rejects_leniently(rejects, zone=zone)), "recovered"
    )
    existing_trips = table.read().filter(
        partition_pruning_filter(recovered_trips, PARTITION_COLUMN)
    )
    table.append(
        _with_ingestion_metadata(
            recovered_trips.join(existing_trips, POSITION_SCHEMA.names, "left_anti"),
            "recovery",
            clock,
        )
    )


def reload_dates(
    lines: DataFrame, table: TripTable, clock: int | None = None, **parsing_options
) -> None:
    """Load trips from raw files, overwriting every date partition they belong to."""
    table.replace_dates(
        _with_ingestion_metadata(
            parse_trips(lines, "line_text", **parsing_options), "reload", clock
        )
    )


def restore_from_archive(
    archive: CsvArchive,
    table: TripTable,
    quarantine: LogTable,
    clock: int | None = None,
) -> None:
    """Append valid archive records without recomputing any values, and quarantine invalid ones."""
    records = decode_records(archive.read(), "archive_line")
    rejects = records.filter(isnotnull("reason"))
    trips = _with_ingestion_metadata(records.filter(isnull("reason")), "restore", clock)
    run_concurrently(
        table.spark, [partial(quarantine.append, rejects), partial(table.append, trips)]
    )


def _with_ingestion_metadata(
    trips: DataFrame, loaded_by: str, clock: int | None
) -> DataFrame:
    return with_ingest_ts_from_clock(trips, clock).withColumn(
        "loaded_by", lit(loaded_by)
    )
