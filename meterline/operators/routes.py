"""Route statistics. A route is an ordered pair of pickup and drop-off locations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    struct,
    weekday,
    xxhash64,
)

from meterline.functions.clock import utc_date
from meterline.operators.groups import nearest_rank
from meterline.operators.traffic import (
    DEFAULT_LIMITS,
    TripLimits,
    filter_plausible_trips,
)
from meterline.schemas import ROUTE, make_schema

SKETCH_DAY_SCHEMA = make_schema(pickup_date="date")
ROUTE_SKETCH_SCHEMA = make_schema(trips="long", sketch="binary")

# 2**15 registers give a standard error of about 0.6%.
_SKETCH_BITS = 15


def filter_trips_with_route(trips: DataFrame) -> DataFrame:
    """Return trips with non-null pickup and drop-off locations."""
    return trips.filter(
        isnotnull("pickup_location_id") & isnotnull("dropoff_location_id")
    )


def travel_times(trips: DataFrame, limits: TripLimits = DEFAULT_LIMITS) -> DataFrame:
    """Compute trip count, exact median and 90th percentile duration, and mean distance per route.

    Trips are pre-aggregated by duration in whole minutes, so even the busiest route has at most one
    row per duration allowed by ``limits``.
    """
    route_window = Window.partitionBy(*ROUTE.names)
    return (
        filter_plausible_trips(filter_trips_with_route(trips), limits)
        .groupBy(*ROUTE.names, "trip_minutes")
        .agg(count("*").alias("count"), F.sum("distance").alias("miles"))
        .withColumn(
            "running_total", F.sum("count").over(route_window.orderBy("trip_minutes"))
        )
        .withColumn("group_total", F.sum("count").over(route_window))
        .groupBy(*ROUTE.names)
        .agg(
            F.sum("count").alias("trips"),
            nearest_rank("trip_minutes", 50).alias("median_minutes"),
            nearest_rank("trip_minutes", 90).alias("p90_minutes"),
            (F.sum("miles") / F.sum("count")).alias("mean_distance"),
        )
    )


def frequent_routes(trips: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return routes that account for at least ``min_share`` of all trips with a route.

    Map-side partial aggregation shuffles no more data than a sufficiently accurate sketch would,
    so ``estimated_trips`` is an exact count.
    """
    counts = (
        filter_trips_with_route(trips)
        .groupBy(*ROUTE.names)
        .agg(count("*").alias("estimated_trips"))
    )
    total = counts.agg(F.sum("estimated_trips")).scalar()
    return counts.withColumn("total_trips", total).filter(
        col("estimated_trips") / col("total_trips") >= min_share
    )


def daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Compute the trip count and a mergeable HyperLogLog sketch of routes per pickup date."""
    route_hash = xxhash64(*ROUTE.names)
    return (
        filter_trips_with_route(trips)
        .filter(isnotnull("pickup_ts"))
        .groupBy(utc_date("pickup_ts").alias("pickup_date"))
        .agg(
            count("*").alias("trips"),
            hll_sketch_agg(route_hash, _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into trip counts and distinct route estimates by day, week (from Monday) and overall."""
    date = col("pickup_date")
    starts = {
        "day": date,
        "week": date_sub(date, weekday(date)),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return (
        sketches.select(inline(array(*periods)), "trips", "sketch")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("trips").alias("trips"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("routes"),
        )
    )
