"""Parsing, validation and enrichment of raw meter lines into trips.

All transformations run in the JVM without a shuffle and support both batch and streaming DataFrames.
"""

from collections.abc import Mapping
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    get,
    isnotnull,
    isnull,
    lit,
    split,
    unix_seconds,
    when,
)

from meterline.functions.measures import average_speed, elapsed_minutes
from meterline.functions.parsing import (
    parse_loose_meter_time,
    parse_meter_time,
    parse_number,
)
from meterline.operators.columns import with_columns_once

# Raw line layout: the field count, the positions of the six trip fields,
# and the token that identifies a header.
RAW_FIELD_COUNT = 18
TRIP_FIELD_POSITIONS = {
    "vendor_id": 0,
    "pickup_text": 1,
    "dropoff_text": 2,
    "distance_text": 4,
    "pickup_location_id": 7,
    "dropoff_location_id": 8,
}
HEADER_WORD = "VendorID"

# Values of the verdict column for non-rejected lines. Any other value is a rejection reason.
TRIP = "trip"
HEADER = "header"

METERED_COLUMNS = (
    "vendor_id",
    "pickup_ts",
    "dropoff_ts",
    "distance",
    "pickup_location_id",
    "dropoff_location_id",
)


def project_trip_fields(rows: DataFrame, line_col: str = "msg_value") -> DataFrame:
    """Add the six trip fields as strings, splitting on every comma, even in quotes. Missing fields are null."""
    fields = split(line_col, ",", max(TRIP_FIELD_POSITIONS.values()) + 2)
    trip_fields = {
        name: get("raw_fields", position)
        for name, position in TRIP_FIELD_POSITIONS.items()
    }
    return (
        rows.withColumn("raw_fields", fields)
        .withColumns(trip_fields)
        .drop("raw_fields")
    )


def drop_headers(rows: DataFrame, line_col: str = "msg_value") -> DataFrame:
    """Drop header lines using the same rule as ``classify_lines``, without parsing field values."""
    flagged = with_columns_once(
        project_trip_fields(rows, line_col), {"is_header": _is_header_line()}
    )
    return flagged.filter(~col("is_header")).select(*rows.columns)


def classify_lines(
    rows: DataFrame,
    line_col: str = "msg_value",
    *,
    zone: str = "UTC",
    lenient: bool = False
) -> DataFrame:
    """Parse each line into typed ``METERED_COLUMNS`` and classify it in a ``verdict`` column.

    The verdict is ``trip``, ``header`` or the first validation failure. Timestamps are parsed as local
    time in ``zone``; ``lenient`` also accepts loosely formatted timestamps.
    """
    typed = project_trip_fields(rows, line_col).withColumns(
        _typed_fields(zone, lenient)
    )
    output_cols = {name: col(name) for name in METERED_COLUMNS} | {
        "verdict": _verdict()
    }
    return with_columns_once(typed, output_cols).drop(
        "pickup_text", "dropoff_text", "distance_text"
    )


def is_trip() -> Column:
    return col("verdict") == TRIP


def is_header() -> Column:
    return col("verdict") == HEADER


def is_reject() -> Column:
    return ~col("verdict").isin(TRIP, HEADER)


def verdict_counts() -> list[Column]:
    """Return the ``headers``, ``rejects`` and ``trips`` count aggregates, which sum to the line count."""
    return [
        count_if(is_header()).alias("headers"),
        count_if(is_reject()).alias("rejects"),
        count_if(is_trip()).alias("trips"),
    ]


def with_measures(trips: DataFrame) -> DataFrame:
    """Add ``trip_minutes`` and ``avg_speed``. Negative values and outliers are not filtered or clamped."""
    return trips.withColumns(_measures())


def accepted_trips(classified: DataFrame) -> DataFrame:
    """Filter classified lines to valid trips and add their duration and speed."""
    return with_measures(classified.filter(is_trip()).drop("verdict"))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the raw lines that are neither trips nor headers, with a rejection ``reason``."""
    return (
        classified.filter(is_reject())
        .drop(*METERED_COLUMNS)
        .withColumnRenamed("verdict", "reason")
    )


def parse_trips(
    rows: DataFrame,
    line_col: str = "msg_value",
    *,
    zone: str = "UTC",
    lenient: bool = False
) -> DataFrame:
    """Parse raw lines into trips, discarding headers and rejected lines."""
    return accepted_trips(classify_lines(rows, line_col, zone=zone, lenient=lenient))


def with_ingest_ts_from_arrival(messages: DataFrame) -> DataFrame:
    """Derive ``ingest_ts`` from each message's arrival timestamp, so replays are deterministic."""
    return messages.withColumn("ingest_ts", unix_seconds("arrived_at"))


def with_ingest_ts_from_clock(
    rows: DataFrame, epoch_seconds: int | None = None
) -> DataFrame:
    """Set ``ingest_ts`` on all rows to ``epoch_seconds``, defaulting to the query or micro-batch timestamp."""
    ingest_ts = (
        unix_seconds(current_timestamp())
        if epoch_seconds is None
        else lit(epoch_seconds).cast("long")
    )
    return rows.withColumn("ingest_ts", ingest_ts)


def enrich_messages(messages: DataFrame, *, zone: str = "UTC") -> DataFrame:
    """Parse topic messages into enriched trips, keeping the original message columns."""
    return with_ingest_ts_from_arrival(parse_trips(messages, zone=zone))


def reparse_rejects_leniently(
    rejects: DataFrame, line_col: str = "msg_value", *, zone: str = "UTC"
) -> DataFrame:
    """Recover trips from lines that were rejected only for a loosely formatted timestamp."""
    candidates = rejects.filter(col("reason").isin("bad_pickup", "bad_dropoff")).drop(
        "reason"
    )
    return parse_trips(candidates, line_col, zone=zone, lenient=True)


@cache
def _typed_fields(zone: str, lenient: bool) -> Mapping[str, Column]:
    parse_time = parse_loose_meter_time if lenient else parse_meter_time
    return {
        "pickup_ts": parse_time(col("pickup_text"), zone),
        "dropoff_ts": parse_time(col("dropoff_text"), zone),
        "distance": parse_number(col("distance_text")),
    }


def _is_header_line() -> Column:
    has_header_token = reduce(
        or_, (col(name).contains(HEADER_WORD) for name in TRIP_FIELD_POSITIONS)
    )
    return isnotnull("dropoff_location_id") & has_header_token


@cache
def _verdict() -> Column:
    return (
        when(isnull("dropoff_location_id"), "short_line")
        .when(_is_header_line(), HEADER)
        .when(isnull("pickup_ts"), "bad_pickup")
        .when(isnull("dropoff_ts"), "bad_dropoff")
        .when(isnull("distance"), "bad_distance")
        .when(col("dropoff_location_id") == "", "no_dropoff_location")
        .otherwise(TRIP)
    )


@cache
def _measures() -> Mapping[str, Column]:
    minutes = elapsed_minutes("pickup_ts", "dropoff_ts")
    return {
        "trip_minutes": minutes,
        "avg_speed": average_speed(col("distance"), minutes),
    }
