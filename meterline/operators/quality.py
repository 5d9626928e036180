"""Data quality checks for raw files and the trip table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    isnotnull,
    length,
    lit,
    posexplode,
    split,
    try_subtract,
    unix_seconds,
    when,
)

from meterline.functions.clock import SECONDS_PER_HOUR, epoch_seconds_to_date, utc_date
from meterline.functions.measures import average_speed, elapsed_minutes
from meterline.functions.parsing import finite_or_null, parse_number
from meterline.operators.columns import with_columns_once
from meterline.operators.groups import nearest_rank, running_total
from meterline.operators.trips import (
    HEADER_WORD,
    RAW_FIELD_COUNT,
    is_reject,
    verdict_counts,
)
from meterline.schemas import MEASURED_TRIP_SCHEMA


def profile_fields(lines: DataFrame, line_col: str = "line_text") -> DataFrame:
    """Profile each field position in the raw lines, excluding headers, to help detect shifted columns."""
    fields = lines.filter(~col(line_col).contains(HEADER_WORD)).select(
        split(line_col, ",", RAW_FIELD_COUNT + 1).alias("fields")
    )
    padded = array(*(get("fields", position) for position in range(RAW_FIELD_COUNT)))
    values = fields.select(posexplode(padded).alias("field_position", "value"))
    value, number = col("value"), col("number")
    count_conditions = {
        "missing_values": value.isNull(),
        "empty_values": value == "",
        "number_values": number.isNotNull(),
        "other_values": (value != "") & number.isNull(),
    }
    profile = (
        with_columns_once(values, {"number": parse_number(value, "double")})
        .groupBy("field_position")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
            F.max(length(value)).alias("max_length"),
        )
    )
    positions = lines.sparkSession.range(RAW_FIELD_COUNT).select(
        col("id").cast("int").alias("field_position")
    )
    return positions.join(profile, "field_position", "left").fillna(
        0, list(count_conditions)
    )


def summarize_files(classified: DataFrame) -> DataFrame:
    """Count headers, trips and rejected lines per file, and report the first rejected line number."""
    return (
        classified.groupBy("object_key")
        .agg(
            F.count("*").alias("line_count"),
            *verdict_counts(),
            F.min(when(is_reject(), col("line_no"))).alias("first_bad_line"),
        )
        .select(
            "object_key",
            "line_count",
            "headers",
            "trips",
            col("rejects").alias("bad_lines"),
            "first_bad_line",
        )
    )


def reject_rates(classified_messages: DataFrame) -> DataFrame:
    """Count ``rejects`` per arrival date and reason, with their ``share`` of that date's messages."""
    counts = classified_messages.groupBy(
        utc_date("arrived_at").alias("arrival_date"), "verdict"
    ).count()
    share = col("count") / F.sum("count").over(Window.partitionBy("arrival_date"))
    return (
        counts.withColumn("share", share)
        .filter(is_reject())
        .toDF("arrival_date", "reason", "rejects", "share")
    )


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate replayed trips, returning each trip's earliest ``ingest_ts`` and number of ``copies``."""
    return trips.groupBy(*MEASURED_TRIP_SCHEMA.names).agg(
        F.min("ingest_ts").alias("ingest_ts"), F.count("*").alias("copies")
    )


def wrong_measures(trips: DataFrame) -> DataFrame:
    """Return trips whose duration or speed contradicts their timestamps and distance, with expected values."""
    has_inputs = (
        isnotnull("pickup_ts")
        & isnotnull("dropoff_ts")
        & finite_or_null(col("distance")).isNotNull()
    )
    return (
        trips.filter(has_inputs)
        .withColumn("expected_minutes", elapsed_minutes("pickup_ts", "dropoff_ts"))
        .withColumn(
            "expected_speed", average_speed(col("distance"), col("expected_minutes"))
        )
        .withColumn(
            "minutes_wrong",
            coalesce(col("trip_minutes") != col("expected_minutes"), lit(True)),
        )
        .withColumn(
            "speed_wrong",
            coalesce(col("avg_speed") != col("expected_speed"), lit(True)),
        )
        .filter(col("minutes_wrong") | col("speed_wrong"))
    )


def ingest_delays(
    trips: DataFrame, late_after_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Summarize the latency from drop-off to ingestion, in seconds, per ingestion date and vendor.

    Exact percentiles are computed from a histogram of delays, so trips are pre-aggregated before any shuffle.
    """
    keys = ["ingest_date", "vendor_id"]
    delay, count = col("delay"), col("count")
    histogram = (
        trips.filter(isnotnull("dropoff_ts"))
        .groupBy(
            epoch_seconds_to_date(col("ingest_ts")).alias("ingest_date"),
            "vendor_id",
            try_subtract("ingest_ts", unix_seconds("dropoff_ts")).alias("delay"),
        )
        .count()
    )
    return (
        running_total(histogram, keys, "delay", "count")
        .groupBy(*keys)
        .agg(
            F.sum(count).alias("trips"),
            nearest_rank("delay", 50).alias("median_delay"),
            nearest_rank("delay", 99).alias("p99_delay"),
            F.max(delay).alias("max_delay"),
            F.sum(when(delay > late_after_seconds, count).otherwise(0)).alias(
                "late_trips"
            ),
            F.sum(when(delay < 0, count).otherwise(0)).alias("future_trips"),
        )
    )
