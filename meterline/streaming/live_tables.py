"""Incrementally updated streaming aggregates of the input topic.

Each job has two functions: one opens its table and the other starts the query that writes to it. None
uses a watermark, because meter clocks can be years ahead and one such trip would make all others late.
State size grows with the time range covered, not with the number of messages.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from meterline.forecasting.lines import apply_lines
from meterline.functions.clock import truncate_to_hour, hour_of_day, period_start
from meterline.operators.traffic import DEFAULT_LIMITS, TripLimits, sliding_window_speed
from meterline.operators.trips import (
    classify_lines,
    enrich_messages,
    parse_trips,
    verdict_counts,
)
from meterline.operators.volumes import hourly_volumes
from meterline.schemas import POSITION_SCHEMA, TRIP_SCHEMA, make_schema
from meterline.session import cached
from meterline.sinks.keyed_table import KeyedTable, day_partition
from meterline.sinks.log_table import LogTable
from meterline.sources.topics import Topic
from meterline.storage.delivery import Delivery
from meterline.storage.paths import PathLike
from meterline.streaming.runner import StreamOptions, start_stream

LOCATION = make_schema(pickup_location_id="string")
HOUR = make_schema(hour_start="timestamp")
LATE_TRIP = make_schema(POSITION_SCHEMA, TRIP_SCHEMA)
GRACE_PERIOD = timedelta(hours=2)

_SURGE_MARGIN = 0.001


def volume_table(spark: SparkSession, path: PathLike) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        make_schema(LOCATION, HOUR),
        make_schema(volume="long"),
        day_partition("hour_start"),
    )


def start_hourly_volumes(
    source: Topic, table: KeyedTable, options: StreamOptions
) -> StreamingQuery:
    """Count pickups per location and hour. Late trips update their hour's count with no lateness limit."""
    volumes_df = hourly_volumes(
        parse_trips(source.subscribe(options.checkpoint)), LOCATION.names
    )
    return start_stream(volumes_df, table.upsert, options, "update")


def closed_hour_table(spark: SparkSession, path: PathLike) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        HOUR,
        make_schema(volume="long", late_trips="long"),
        day_partition("hour_start"),
    )


def start_closed_hours(
    source: Topic,
    table: KeyedTable,
    late_trips: LogTable,
    options: StreamOptions,
    grace: timedelta = GRACE_PERIOD,
) -> StreamingQuery:
    """Count pickups per hour until ``grace`` after the hour ends, routing later arrivals to ``late_trips``.

    Lateness is based on each message's own timestamp, so replays are deterministic.
    """

    def process_batch(batch_df: DataFrame, delivery: Delivery) -> None:
        with cached(batch_df) as trips_df:
            counts_df = trips_df.groupBy("hour_start").agg(
                count_if(~col("late")).alias("volume"),
                count_if("late").alias("late_trips"),
            )
            table.accumulate(counts_df, delivery)
            if not trips_df.filter("late").isEmpty():
                late_trips.append(trips_df.filter("late"), delivery)

    cutoff_ts = unix_seconds(truncate_to_hour("pickup_ts")) + int(
        (timedelta(hours=1) + grace).total_seconds()
    )
    flagged_df = enrich_messages(source.subscribe(options.checkpoint)).select(
        *LATE_TRIP.names,
        truncate_to_hour("pickup_ts").alias("hour_start"),
        (col("ingest_ts") >= cutoff_ts).alias("late")
    )
    return start_stream(flagged_df, process_batch, options)


def alert_table(spark: SparkSession, path: PathLike) -> KeyedTable:
    value_schema = make_schema(volume="long", expected="double", surge="boolean")
    return KeyedTable(
        spark,
        path,
        make_schema(LOCATION, HOUR),
        value_schema,
        day_partition("hour_start"),
    )


def start_volume_alerts(
    source: Topic,
    lines: DataFrame,
    table: KeyedTable,
    options: StreamOptions,
    surge_factor: float = 2.0,
) -> StreamingQuery:
    """Flag the hours in which a location's volume exceeds ``surge_factor`` times its trend line.

    ``lines`` has a ``slope`` and an ``intercept`` per location. It is read in every micro-batch, so pass
    a materialized table rather than a lazily evaluated fit.
    """

    def process_batch(batch_df: DataFrame, delivery: Delivery) -> None:
        scored_df = apply_lines(
            batch_df, lines, LOCATION.names, hour_of_day("hour_start"), "expected"
        )
        excess = col("volume") - surge_factor * col("expected")
        table.upsert(
            scored_df.withColumn("surge", coalesce(excess > _SURGE_MARGIN, lit(False))),
            delivery,
        )

    volumes_df = hourly_volumes(
        parse_trips(source.subscribe(options.checkpoint)), LOCATION.names
    )
    return start_stream(volumes_df, process_batch, options, "update")


def speed_table(spark: SparkSession, path: PathLike) -> KeyedTable:
    value_schema = make_schema(trips="long", overall_speed="double")
    return KeyedTable(
        spark,
        path,
        make_schema(window_start="timestamp"),
        value_schema,
        day_partition("window_start"),
    )


def start_sliding_speed(
    source: Topic,
    table: KeyedTable,
    options: StreamOptions,
    limits: TripLimits = DEFAULT_LIMITS,
) -> StreamingQuery:
    """Compute citywide speed over 15-minute windows that slide every 5 minutes."""
    speeds_df = sliding_window_speed(
        parse_trips(source.subscribe(options.checkpoint)), limits=limits
    )
    return start_stream(speeds_df, table.upsert, options, "update")


def ledger_table(spark: SparkSession, path: PathLike) -> KeyedTable:
    value_schema = make_schema(
        messages="long", headers="long", rejects="long", trips="long", skipped="boolean"
    )
    return KeyedTable(
        spark,
        path,
        make_schema(interval_start="timestamp"),
        value_schema,
        day_partition("interval_start"),
    )


def start_feed_ledger(
    source: Topic, table: KeyedTable, options: StreamOptions, interval_seconds: int = 3
) -> StreamingQuery:
    """Count messages, headers, rejects and trips per arrival interval, marking it ``skipped`` if it has no trips."""
    counts_df = (
        classify_lines(source.subscribe(options.checkpoint))
        .groupBy(period_start("arrived_at", interval_seconds).alias("interval_start"))
        .agg(count("*").alias("messages"), *verdict_counts())
        .withColumn("skipped", col("trips") == 0)
    )
    return start_stream(counts_df, table.upsert, options, "update")
