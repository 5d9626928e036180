"""Plans that load, repair, export and audit the trip table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from meterline.functions.records import encode_record
from meterline.jobs.loading import backfill, load_messages, reload_dates
from meterline.jobs.maintenance import deduplicate, export_verified_copy
from meterline.operators.groups import join_groups
from meterline.operators.quality import ingest_delays, wrong_measures
from meterline.operators.reconciliation import compare_sinks
from meterline.operators.trips import METERED_COLUMNS
from meterline.sinks.exports import CODEC_FORMATS, CompressedExport
from meterline.sinks.trip_table import PARTITION_COLUMN, TripTable
from meterline.sources.datasets import read_table
from meterline.storage.scratch import materialize, create_scratch_dir


def append_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the input topic's trips to the stored trips and return before and after row counts per date."""
    table = TripTable.at(spark, create_scratch_dir(spark, "append"))
    table.append(read_table(spark, data_dir, "stored_trips"))
    counts_before = _count_rows_by_date(table)
    load_messages(read_table(spark, data_dir, "trip_messages"), table)
    return _changes_by_date(table, counts_before).drop("reloaded")


def backfill_missing_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed trips plus missing trips backfilled from the raw files. The backfill is idempotent."""
    table = TripTable.at(spark, create_scratch_dir(spark, "backfill"))
    load_messages(read_table(spark, data_dir, "trip_messages"), table)
    for _ in range(2):
        backfill(read_table(spark, data_dir, "trip_file_lines"), table)
    return table.read().select(*METERED_COLUMNS, "loaded_by")


def reload_trip_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite streamed partitions for the dates in the raw files and return before and after row counts per date."""
    table = TripTable.at(spark, create_scratch_dir(spark, "reload"))
    load_messages(read_table(spark, data_dir, "trip_messages"), table)
    counts_before = _count_rows_by_date(table)
    reload_dates(read_table(spark, data_dir, "trip_file_lines"), table)
    return _changes_by_date(table, counts_before)


def dedupe_stored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trip table, keeping each trip's earliest ingested record and its occurrence count."""
    deduplicated_table = deduplicate(
        read_table(spark, data_dir, "stored_trips"), create_scratch_dir(spark, "dedupe")
    )
    return deduplicated_table.read().drop(PARTITION_COLUMN)


def export_compressed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a verified export of the trip table with each codec and return per-vendor totals and export sizes."""
    scratch_dir = create_scratch_dir(spark, "export")

    def export_and_summarize(codec: str) -> DataFrame:
        export = CompressedExport(spark, scratch_dir / codec, codec)
        export_verified_copy(read_table(spark, data_dir, "stored_trips"), export)
        return (
            export.read()
            .groupBy(lit(codec).alias("codec"), "vendor_id")
            .agg(
                count("*").alias("trips"),
                F.sum("trip_minutes").alias("total_minutes"),
                F.min("pickup_ts").alias("first_pickup"),
                F.max("pickup_ts").alias("last_pickup"),
                lit(export.size_bytes()).cast("long").alias("copy_bytes"),
            )
        )

    return reduce(DataFrame.unionByName, map(export_and_summarize, CODEC_FORMATS))


def encode_trip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored trip to a CSV output record for repopulating an output topic or archive."""
    return read_table(spark, data_dir, "stored_trips").select(
        encode_record().alias("msg_value")
    )


def audit_stored_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored trips with an incorrect duration or speed, alongside the expected values."""
    return wrong_measures(read_table(spark, data_dir, "stored_trips"))


def ingest_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingestion latency by ingest date and vendor."""
    return ingest_delays(read_table(spark, data_dir, "stored_trips"))


def reconcile_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and duplicate trips per day across the trip table, the output topic and the indexes."""
    return compare_sinks(
        read_table(spark, data_dir, "stored_trips"),
        read_table(spark, data_dir, "output_messages"),
        read_table(spark, data_dir, "index_documents"),
    )


def _count_rows_by_date(table: TripTable) -> DataFrame:
    return materialize(
        table.read().groupBy(PARTITION_COLUMN).agg(count("*").alias("rows_before")),
        "rows-before",
    )


def _changes_by_date(table: TripTable, before: DataFrame) -> DataFrame:
    after = (
        table.read()
        .groupBy(PARTITION_COLUMN)
        .agg(
            bool_or(col("loaded_by").eqNullSafe("reload")).alias("reloaded"),
            count("*").alias("rows_after"),
            F.sum("trip_minutes").alias("total_minutes"),
        )
    )
    changes = join_groups(after, before, [PARTITION_COLUMN]).fillna(0, ["rows_before"])
    return changes.select(
        PARTITION_COLUMN, "reloaded", "rows_before", "rows_after", "total_minutes"
    )
