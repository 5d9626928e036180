"""Pickup volume aggregations for forecasting and demand reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from meterline.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    truncate_to_hour,
    period_start,
    periods_since_epoch,
    utc_date,
)
from meterline.operators.groups import running_total
from meterline.storage.scratch import materialize


def hourly_volumes(trips: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count pickups per key and hour as ``volume``, omitting empty hours. Supports batch and streaming."""
    pickups = trips.filter(isnotnull("pickup_ts"))
    return pickups.groupBy(
        *keys, truncate_to_hour("pickup_ts").alias("hour_start")
    ).agg(count("*").alias("volume"))


def filter_complete_pickups(trips: DataFrame) -> DataFrame:
    """Return trips with a non-null pickup timestamp and location."""
    return trips.filter(isnotnull("pickup_ts") & isnotnull("pickup_location_id"))


def busiest_locations(trips: DataFrame, top: int = 10) -> DataFrame:
    """Return each day's ``top`` pickup locations, with their share of daily trips and their count a week earlier."""
    grouped = filter_complete_pickups(trips).groupBy(
        utc_date("pickup_ts").alias("pickup_date"), "pickup_location_id"
    )
    daily_counts = materialize(grouped.agg(count("*").alias("trips")), "daily-pickups")
    window = Window.partitionBy("pickup_date").orderBy(
        desc("trips"), "pickup_location_id"
    )
    top_locations = daily_counts.withColumn(
        "day_rank", row_number().over(window)
    ).filter(col("day_rank") <= top)
    daily_totals = daily_counts.groupBy("pickup_date").agg(
        F.sum("trips").alias("day_trips")
    )
    prior_week_counts = daily_counts.select(
        date_add("pickup_date", 7).alias("pickup_date"),
        "pickup_location_id",
        col("trips").alias("earlier_trips"),
    )
    return (
        top_locations.join(daily_totals, "pickup_date", "left")
        .join(prior_week_counts, ["pickup_date", "pickup_location_id"], "left")
        .select(
            "pickup_date",
            "day_rank",
            "pickup_location_id",
            "trips",
            (col("trips") / col("day_trips")).alias("day_share"),
            coalesce("earlier_trips", lit(0)).alias("trips_week_before"),
        )
    )


def net_flow(trips: DataFrame) -> DataFrame:
    """Count pickups and drop-offs per location and hour, with the cumulative net inflow since midnight."""
    events = [
        struct(
            col(f"{event_type}_location_id").alias("location_id"),
            truncate_to_hour(f"{event_type}_ts").alias("hour_start"),
            lit(event_type == "pickup").alias("is_pickup"),
        )
        for event_type in ("pickup", "dropoff")
    ]
    daily_window = Window.partitionBy("location_id", utc_date("hour_start")).orderBy(
        "hour_start"
    )
    return (
        trips.select(inline(array(*events)))
        .dropna()
        .groupBy("location_id", "hour_start")
        .agg(
            count_if("is_pickup").alias("pickups"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
        .withColumn(
            "day_balance", F.sum(col("dropoffs") - col("pickups")).over(daily_window)
        )
    )


def peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return each hour's peak number of concurrent trips, measured at pickups, and when it first occurred.

    Concurrency is a running total of +1 per pickup and -1 per drop-off. A global window would run in
    a single task, so events are rolled up into minutes and then hours, and only the hourly net
    changes are summed across the whole history.
    """
    events = array(
        struct(col("pickup_ts").alias("start"), lit(1).alias("change")),
        struct(col("dropoff_ts").alias("start"), lit(-1).alias("change")),
    )
    deltas = (
        trips.filter(col("dropoff_ts") > col("pickup_ts"))
        .select(inline(events))
        .groupBy("start")
        .agg(
            count_if(col("change") > 0).alias("pickups"),
            F.sum("change").alias("change"),
        )
        .withColumns(
            {"peak": when(col("pickups") > 0, col("change")), "peak_at": col("start")}
        )
    )
    hourly = _merge_spans(_merge_spans(deltas, SECONDS_PER_MINUTE), SECONDS_PER_HOUR)
    numbered = materialize(
        hourly.withColumn("hour", periods_since_epoch("start", SECONDS_PER_HOUR)),
        "hourly-peaks",
    )
    return (
        running_total(numbered, [], "hour", "change")
        .filter(col("pickups") > 0)
        .select(
            col("start").alias("hour_start"),
            "pickups",
            (col("running_total") - col("change") + col("peak")).alias("peak_trips"),
            "peak_at",
        )
    )


def _merge_spans(spans: DataFrame, period_seconds: int) -> DataFrame:
    """Roll up time spans into longer periods. A span's ``peak`` is relative to the concurrency at its start."""
    window = (
        Window.partitionBy("period")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rebased = spans.withColumn(
        "period", period_start("start", period_seconds)
    ).withColumn("peak", F.sum("change").over(window) - col("change") + col("peak"))
    earliest_max_peak = F.min(
        when(isnotnull("peak"), struct((-col("peak")).alias("depth"), "peak_at"))
    )
    return (
        rebased.groupBy("period")
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum("change").alias("change"),
            F.max("peak").alias("peak"),
            earliest_max_peak["peak_at"].alias("peak_at"),
        )
        .withColumnRenamed("period", "start")
    )
