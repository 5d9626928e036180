"""Trip metrics added during enrichment: duration and average speed."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    shiftleft,
    shiftright,
    try_divide,
    try_subtract,
    unix_micros,
    when,
)

from meterline.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    truncated_quotient,
)

MINUTES_PER_HOUR = 60


def elapsed_minutes(pickup: Column | str, dropoff: Column | str) -> Column:
    """Return the whole minutes between two timestamps, truncated toward zero: 288 s is 4 and -90 s is -1.

    The result is a 32-bit integer, and wraps around for a span of more than 4,083 years.
    """
    micros = try_subtract(unix_micros(dropoff), unix_micros(pickup))
    minutes = truncated_quotient(micros, SECONDS_PER_MINUTE * MICROS_PER_SECOND)
    return shiftright(shiftleft(minutes, 32), 32).cast("int")


def average_speed(distance: Column, minutes: Column) -> Column:
    """Return the average speed in miles per hour, or 0 for a zero-minute trip.

    Stored speeds use 32-bit arithmetic. Spark divides in 64 bits, so the quotient is cast to float before
    the multiplication; casting only at the end changes the result for about one trip in four. The
    minutes are multiplied by one because the optimizer would drop a bare cast to float.
    """
    zero, one, sixty = (
        lit(number).cast("float") for number in (0, 1, MINUTES_PER_HOUR)
    )
    miles_per_minute = (distance / (minutes.cast("float") * one)).cast("float")
    return when(minutes == 0, zero).otherwise(miles_per_minute * sixty)


def overall_speed(
    distance: Column | str = "distance", minutes: Column | str = "trip_minutes"
) -> Column:
    """Return an aggregate expression for total distance over total duration, in miles per hour."""
    return try_divide(F.sum(distance) * MINUTES_PER_HOUR, F.sum(minutes))
