"""Reports on durations, distances and speeds."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    isnotnull,
    lit,
    percentile_approx,
    when,
    window,
)

from meterline.functions.clock import day_of_week, hour_of_day, utc_date
from meterline.functions.measures import overall_speed
from meterline.functions.parsing import finite_or_null


@dataclass(frozen=True)
class TripLimits:
    """Duration and distance bounds used to exclude outliers from travel time statistics."""

    min_minutes: int = 1
    max_minutes: int = 180
    above_miles: float = 0.0
    max_miles: float = 100.0


DEFAULT_LIMITS = TripLimits()


def filter_plausible_trips(
    trips: DataFrame, limits: TripLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return trips within ``limits``, excluding null and NaN readings."""
    minutes = col("trip_minutes")
    distance = col("distance")
    return trips.filter(
        minutes.between(limits.min_minutes, limits.max_minutes)
        & (distance > limits.above_miles)
        & (distance <= limits.max_miles)
    )


def weekly_speed_profile(
    trips: DataFrame, limits: TripLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute average duration and speed by pickup day of week and hour."""
    return (
        filter_plausible_trips(trips, limits)
        .filter(isnotnull("pickup_ts"))
        .groupBy(
            day_of_week("pickup_ts").alias("day_of_week"),
            hour_of_day("pickup_ts").alias("hour_of_day"),
        )
        .agg(
            count("*").alias("trips"),
            avg("trip_minutes").alias("mean_minutes"),
            avg(finite_or_null(col("avg_speed"))).alias("mean_speed"),
            overall_speed().alias("overall_speed"),
        )
    )


def sliding_window_speed(
    trips: DataFrame,
    window_duration: str = "15 minutes",
    slide: str = "5 minutes",
    limits: TripLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute citywide speed over sliding windows of drop-off time. Supports batch and streaming."""
    return (
        filter_plausible_trips(trips, limits)
        .groupBy(window("dropoff_ts", window_duration, slide))
        .agg(count("*").alias("trips"), overall_speed().alias("overall_speed"))
        .select(col("window.start").alias("window_start"), "trips", "overall_speed")
    )


def speed_percentiles(trips: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate p10, p50 and p90 speed per pickup location, within a relative rank error of ``1 / accuracy``."""
    percentiles = (10, 50, 90)
    estimates = percentile_approx(
        "speed", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        trips.filter(isnotnull("pickup_location_id") & (col("trip_minutes") > 0))
        .withColumn("speed", finite_or_null(col("avg_speed")).cast("double"))
        .filter(isnotnull("speed"))
        .groupBy("pickup_location_id")
        .agg(
            count("*").alias("trips"),
            *(
                estimates[index].alias(f"p{percentile}_speed")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def vendor_totals(trips: DataFrame, too_fast_mph: float = 100.0) -> DataFrame:
    """Aggregate trips, miles and anomalous readings by day and vendor, with subtotals and a grand total.

    Trips are pre-aggregated at the finest grain, so the grouping sets expand only a few rows.
    The grand total is a separate global aggregate because it must return a row even for empty input.
    """
    minutes = col("trip_minutes")
    measures = {
        "trips": count("*"),
        "total_minutes": F.sum(minutes),
        "total_miles": F.sum(finite_or_null(col("distance"))),
        "zero_minute_trips": count_if(minutes == 0),
        "negative_trips": count_if(minutes < 0),
        "too_fast_trips": count_if(finite_or_null(col("avg_speed")) > too_fast_mph),
    }
    daily_vendor_totals = trips.groupBy(
        utc_date("pickup_ts").alias("pickup_date"), "vendor_id"
    ).agg(*(measure.alias(name) for name, measure in measures.items()))
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in measures]
    grain = when(grouping("vendor_id") == 1, "date").when(
        grouping("pickup_date") == 1, "vendor"
    )
    grouped = daily_vendor_totals.groupingSets(
        [["pickup_date", "vendor_id"], ["pickup_date"], ["vendor_id"]],
        "pickup_date",
        "vendor_id",
    ).agg(grain.otherwise("date_vendor").alias("grain"), *sums)
    total = daily_vendor_totals.agg(lit("total").alias("grain"), *sums)
    return grouped.unionByName(total, allowMissingColumns=True).select(
        "grain", "pickup_date", "vendor_id", *measures
    )
