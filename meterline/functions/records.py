"""Encode and decode output records: one trip per line, as eight unquoted, comma-separated fields.

This format is used for both output topic message values and CSV archive rows.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    format_string,
    get,
    regexp_replace,
    split,
    when,
)

from meterline.functions.clock import format_utc
from meterline.functions.parsing import parse_integer, parse_number, parse_record_time

# The header and the time format that consumers of the topic and the archive expect.
RECORD_HEADER = "vendorID,pickup_datetime,dropoff_datetime,trip_time,distance,average_speed,PULocationID,DOLocationID"
RECORD_TIME_FORMAT = "EEE MMM dd HH:mm:ss 'UTC' yyyy"
RECORD_FIELD_COUNT = 8

# Before version 19, Java prints extra digits for some floats outside this range of magnitudes.
_PRINTED_SHORTEST_FROM = 1e-7
_PRINTED_SHORTEST_TO = 1e7
_ALL_PRECISIONS_FORMAT = " ".join(
    f"%1$.{precision}e %2$.{precision}e" for precision in range(1, 9)
)
# The rounding interval of a power of two is wider above it than below. This factor gives the interval's midpoint.
_MIDPOINT_FACTOR = 1 + 2**-26


def format_float(number: Column) -> Column:
    """Format a 32-bit float as the shortest string that round-trips: ``12.0``, ``2.5E-5``, ``1.0E7``.

    Very small and very large values are formatted at every precision in one call. A branch per precision
    would push the generated code past the JVM's compilation limit and slow down every row.
    """
    magnitude = F.abs(number)
    in_safe_range = (magnitude == 0) | magnitude.between(
        _PRINTED_SHORTEST_FROM, _PRINTED_SHORTEST_TO
    )
    candidates = split(
        format_string(_ALL_PRECISIONS_FORMAT, number, number * _MIDPOINT_FACTOR), " "
    )
    match_position = array_position(candidates.try_cast("array<float>"), number)
    shortest = regexp_replace(
        get(candidates, (match_position - 1).cast("int")), r"e\+?(-?)0?", "E$1"
    )
    return when(in_safe_range, number.cast("string")).otherwise(shortest)


@cache
def encode_record() -> Column:
    """Serialize the trip columns as an output record. Nulls become empty fields."""
    fields = [
        col("vendor_id"),
        format_utc("pickup_ts", RECORD_TIME_FORMAT),
        format_utc("dropoff_ts", RECORD_TIME_FORMAT),
        col("trip_minutes").cast("string"),
        format_float(col("distance")),
        format_float(col("avg_speed")),
        col("pickup_location_id"),
        col("dropoff_location_id"),
    ]
    return array_join(array(*fields), ",", null_replacement="")


def split_record(line: Column) -> Column:
    """Split a line into fields. Anything after the eighth field is left unsplit in a ninth element."""
    return split(line, ",", RECORD_FIELD_COUNT + 1)


@cache
def decode_record(fields: str) -> Mapping[str, Column]:
    """Parse the split record in column ``fields`` into trip columns. Malformed fields become null."""
    return {
        "vendor_id": get(fields, 0),
        "pickup_ts": parse_record_time(get(fields, 1)),
        "dropoff_ts": parse_record_time(get(fields, 2)),
        "trip_minutes": parse_integer(get(fields, 3), "int"),
        "distance": parse_number(get(fields, 4)),
        "avg_speed": parse_number(get(fields, 5)),
        "pickup_location_id": get(fields, 6),
        "dropoff_location_id": get(fields, 7),
    }


def unarchivable_reason(value: Column) -> Column:
    """Return the reason a message value cannot be archived as a single row, or null if it can."""
    return (
        when(value.isNull(), "null_value")
        .when(value == "", "empty_value")
        .when(value == RECORD_HEADER, "header_value")
        .when(value.contains("\r") | value.contains("\n"), "line_break")
    )
