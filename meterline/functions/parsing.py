"""Strict parsers for numbers and timestamps. Malformed input returns null instead of raising an error.

Spark's casts accept more than the feeds allow (``1f``, ``NaN``, a date without a time), so each
parser validates the format with a regex and leaves range and calendar checks to the cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    concat_ws,
    convert_timezone,
    date_add,
    lit,
    make_date,
    regexp_substr,
    replace,
    split,
    timestamp_seconds,
    to_unix_timestamp,
    transform,
    when,
)

from meterline.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
)

# English abbreviations used in output record timestamps.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_YEAR_PATTERN = r"(?!0000)\d{4}"
_NUMBER_PATTERN = r" *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *"
_INTEGER_PATTERN = r" *[+-]?\d+ *"
_METER_TIME_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d \d\d:\d\d:\d\d"
_LENIENT_METER_TIME_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?(?!\d)"
_DOCUMENT_TIME_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\dT\d\d:\d\d:\d\dZ"
_RECORD_TIME_PATTERN = rf"(?:{'|'.join(WEEKDAYS)}) (?:{'|'.join(MONTHS)}) \d\d \d\d:\d\d:\d\d UTC {_YEAR_PATTERN}"
_HOURLY_TIME_PATTERN = rf"{_YEAR_PATTERN}/\d\d?/\d\d? \d\d?:\d\d?"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def parse_number(text: Column, data_type: str = "float") -> Column:
    """Parse a finite decimal number with optional sign, decimal point, exponent and surrounding spaces."""
    return finite_or_null(
        _null_unless_matches(text, _NUMBER_PATTERN).try_cast(data_type)
    )


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer that fits ``data_type``, ignoring surrounding spaces."""
    return _null_unless_matches(text, _INTEGER_PATTERN).try_cast(data_type)


def parse_volume(text: Column) -> Column:
    """Parse a count with thousands separators: ``2,286`` becomes 2286."""
    return parse_integer(replace(text, lit(",")))


def parse_meter_time(text: Column, zone: str = "UTC") -> Column:
    """The instant of ``2024-03-05 07:04:09`` on the wall clocks of ``zone``.

    A time that a clock change skips moves forward by the gap; one that occurs twice is the earlier.
    """
    return _wall_time_to_instant(
        _null_unless_matches(text, _METER_TIME_PATTERN).try_cast("timestamp_ntz"), zone
    )


def parse_loose_meter_time(text: Column, zone: str = "UTC") -> Column:
    """Parse a meter timestamp leniently, allowing unpadded or out-of-range fields and trailing text.

    Out-of-range fields roll over: 30 February 2024 is 1 March, and day 0 is the last day of the previous month.
    """
    numbers = split(
        regexp_substr(text, lit(_LENIENT_METER_TIME_PATTERN)), "[- :]"
    ).cast("array<int>")
    # Passing the numbers as a lambda argument evaluates the extraction once instead of on every reference.
    return _wall_time_to_instant(
        transform(array(numbers), _make_lenient_timestamp)[0], zone
    )


def parse_document_time(text: Column) -> Column:
    """The instant of ``2024-03-05T07:04:09Z``."""
    return _null_unless_matches(text, _DOCUMENT_TIME_PATTERN).try_cast("timestamp_ltz")


def parse_record_time(text: Column) -> Column:
    """Parse a timestamp like ``Tue Mar 05 07:04:09 UTC 2024``. The weekday need not match the date."""
    month = array_position(lit(list(MONTHS)), text.substr(5, 3)).cast("string")
    normalized = concat_ws("-", text.substr(25, 4), month, text.substr(9, 11))
    return _wall_time_to_instant(
        when(_matches(text, _RECORD_TIME_PATTERN), normalized).try_cast("timestamp_ntz")
    )


def parse_hourly_time(text: Column) -> Column:
    """The instant of ``2024/2/7 9:00`` in UTC; zero padding is optional."""
    return _wall_time_to_instant(
        replace(
            _null_unless_matches(text, _HOURLY_TIME_PATTERN), lit("/"), lit("-")
        ).try_cast("timestamp_ntz")
    )


def _make_lenient_timestamp(numbers: Column) -> Column:
    year, month, day, hour, minute, second = (numbers[i] for i in range(6))
    date = date_add(add_months(make_date(year, lit(1), lit(1)), month - 1), day - 1)
    seconds = hour * SECONDS_PER_HOUR + minute * SECONDS_PER_MINUTE + second
    final_year = F.year(date_add(date, (seconds / SECONDS_PER_DAY).cast("int")))
    return when(
        final_year.between(1, 9999),
        date.cast("timestamp_ntz") + seconds.cast("interval second"),
    )


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(_matches(text, pattern), text)


def _wall_time_to_instant(wall_time: Column, zone: str = "UTC") -> Column:
    if zone != "UTC":
        wall_time = convert_timezone(lit(zone), lit("UTC"), wall_time)
    return timestamp_seconds(to_unix_timestamp(wall_time))
