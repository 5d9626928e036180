"""UTC date and time expressions.

Values are derived from epoch time, so partitions, index names and hourly counts do not depend on
the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    isnotnull,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    to_csv,
    unix_micros,
    weekday,
    when,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
HOURS_PER_DAY = 24


def truncated_quotient(value: Column, divisor: int) -> Column:
    """Return the exact integer quotient, rounded toward zero."""
    return call_function("div", value, lit(divisor))


def floored_quotient(value: Column, divisor: int) -> Column:
    """Return the exact integer quotient, rounded toward negative infinity."""
    return truncated_quotient(value - pmod(value, lit(divisor)), divisor)


def periods_since_epoch(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return floored_quotient(unix_micros(timestamp), period_seconds * MICROS_PER_SECOND)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    return timestamp_seconds(
        periods_since_epoch(timestamp, period_seconds) * period_seconds
    )


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its hour."""
    return period_start(timestamp, SECONDS_PER_HOUR)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return pmod(
        periods_since_epoch(timestamp, SECONDS_PER_HOUR), lit(HOURS_PER_DAY)
    ).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        periods_since_epoch(timestamp, SECONDS_PER_DAY).cast("int")
    )


def epoch_seconds_to_date(epoch_seconds: Column) -> Column:
    return date_from_unix_date(floor(epoch_seconds / SECONDS_PER_DAY).try_cast("int"))


def day_of_week(timestamp: Column | str) -> Column:
    """Return the ISO weekday in UTC, from 1 (Monday) to 7 (Sunday)."""
    return weekday(utc_date(timestamp)) + 1


def format_utc(timestamp: Column | str, pattern: str) -> Column:
    """Format like ``date_format``, but in UTC. Uses ``to_csv`` because it accepts an explicit time zone."""
    formatted = to_csv(
        struct(timestamp), {"timestampFormat": pattern, "timeZone": "UTC"}
    )
    return when(isnotnull(timestamp), formatted)
