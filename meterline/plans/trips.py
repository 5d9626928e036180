"""Plans that read raw lines: the enrichment steps and their data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from meterline.jobs.loading import REJECTED_FILE, load_clean_files
from meterline.operators import trips
from meterline.operators.quality import profile_fields, reject_rates
from meterline.schemas import POSITION_SCHEMA, REJECTED_MESSAGE, TRIP_SCHEMA
from meterline.sinks.log_table import LogTable
from meterline.sinks.trip_table import TripTable
from meterline.sources.datasets import read_table
from meterline.storage.scratch import create_scratch_dir

CITY_ZONE = "America/New_York"


def project_trip_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the six trip fields from every message as strings."""
    fields = trips.project_trip_fields(read_table(spark, data_dir, "trip_messages"))
    return fields.select(*POSITION_SCHEMA.names, *trips.TRIP_FIELD_POSITIONS)


def drop_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-header messages, including invalid ones."""
    return trips.drop_headers(read_table(spark, data_dir, "trip_messages")).select(
        *POSITION_SCHEMA.names, "msg_value"
    )


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid messages into typed trips with duration, speed and ingestion time."""
    return trips.enrich_messages(read_table(spark, data_dir, "trip_messages")).select(
        *POSITION_SCHEMA.names, *TRIP_SCHEMA.names
    )


def enrich_local_time(
    spark: SparkSession, data_dir: str, zone: str = CITY_ZONE
) -> DataFrame:
    """Parse trips recorded in local time, keeping durations correct across DST transitions."""
    enriched = trips.parse_trips(
        read_table(spark, data_dir, "trip_messages"), zone=zone
    )
    return enriched.select(
        *POSITION_SCHEMA.names, "pickup_ts", "dropoff_ts", "trip_minutes", "avg_speed"
    )


def trip_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the input topic's invalid messages and return each with its first validation error."""
    quarantine = LogTable(spark, create_scratch_dir(spark, "rejects"), REJECTED_MESSAGE)
    quarantine.append(_read_rejects(spark, data_dir))
    return quarantine.read()


def daily_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily reject rates by reason. A spike indicates that a producer has changed."""
    return reject_rates(
        trips.classify_lines(read_table(spark, data_dir, "trip_messages"))
    )


def recover_lenient_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover trips from rejected messages by parsing their timestamps leniently."""
    recovered = trips.reparse_rejects_leniently(_read_rejects(spark, data_dir))
    return recovered.select(
        *POSITION_SCHEMA.names, "pickup_ts", "dropoff_ts", "trip_minutes"
    )


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each of the 18 fields in the raw files."""
    return profile_fields(read_table(spark, data_dir, "trip_file_lines"))


def load_files_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only files with no invalid lines, and return line counts and loaded row counts for every file."""
    work_dir = create_scratch_dir(spark, "strict-load")
    table = TripTable.at(spark, work_dir / "trips")
    rejected_files = LogTable(spark, work_dir / "refusals", REJECTED_FILE)
    file_stats = load_clean_files(
        read_table(spark, data_dir, "trip_file_lines"), table, rejected_files
    )
    loaded_counts = (
        table.read().groupBy("object_key").agg(count("*").alias("loaded_trips"))
    )
    return file_stats.join(loaded_counts, "object_key", "left").fillna(
        0, ["loaded_trips"]
    )


def _read_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.rejected_lines(
        trips.classify_lines(read_table(spark, data_dir, "trip_messages"))
    )
