"""Commands that incrementally update results from the trip stream."""

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import SparkSession

from meterline.cli import options as opt
from meterline.cli.options import CommandResult, command, option
from meterline.jobs.forecasts import fit_location_lines
from meterline.sinks.log_table import LogTable
from meterline.storage.scratch import materialize
from meterline.streaming import live_tables, sessions, trends

_LIVE_RESULTS = {
    "volumes": live_tables.volume_table,
    "speed": live_tables.speed_table,
    "sessions": sessions.FeedSessionStore,
    "ledger": live_tables.ledger_table,
    "closed-hours": live_tables.closed_hour_table,
    "surges": live_tables.alert_table,
    "trends": trends.TrendStore,
    "next-hour": trends.ProvisionalForecastStore,
}
_STREAM_STARTERS = {
    "volumes": live_tables.start_hourly_volumes,
    "speed": live_tables.start_sliding_speed,
    "sessions": sessions.start_feed_sessions,
    "ledger": live_tables.start_feed_ledger,
}
_FOLDER_OPTION = option("folder", "folder in which the results are kept")


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


@command(
    opt.choice_option("kind", _STREAM_STARTERS),
    opt.SOURCE_OPTION,
    _FOLDER_OPTION,
    *opt.STREAM_OPTIONS,
)
def watch(spark: SparkSession, args: Namespace) -> CommandResult:
    """Continuously update hourly volumes, sliding-window speed, feed sessions or the feed ledger."""
    source = opt.open_source_topic(spark, args, args.source)
    sink = _LIVE_RESULTS[args.kind](spark, args.folder)
    return _STREAM_STARTERS[args.kind](source, sink, opt.stream_options(args))


@command(
    opt.SOURCE_OPTION,
    _FOLDER_OPTION,
    option("--late", "folder for the trips that came too late", required=True),
    option(
        "--grace",
        "hours that an hour stays open after its end",
        type=_parse_hours,
        default=live_tables.GRACE_PERIOD,
    ),
    *opt.STREAM_OPTIONS,
)
def close_hours(spark: SparkSession, args: Namespace) -> CommandResult:
    """Aggregate hourly volumes and finalize each window after a grace period."""
    source = opt.open_source_topic(spark, args, args.source)
    hourly_table = live_tables.closed_hour_table(spark, args.folder)
    late_trip_table = LogTable(spark, args.late, live_tables.LATE_TRIP)
    return live_tables.start_closed_hours(
        source, hourly_table, late_trip_table, opt.stream_options(args), args.grace
    )


@command(opt.SOURCE_OPTION, *opt.TABLE_OPTIONS, _FOLDER_OPTION, *opt.STREAM_OPTIONS)
def watch_surges(spark: SparkSession, args: Namespace) -> CommandResult:
    """Flag live hourly volumes that far exceed the historical trend in the trip table."""
    trend_lines_df = materialize(
        fit_location_lines(opt.open_existing_table(spark, args).read()),
        "location-lines",
    )
    source = opt.open_source_topic(spark, args, args.source)
    alert_table = live_tables.alert_table(spark, args.folder)
    return live_tables.start_volume_alerts(
        source, trend_lines_df, alert_table, opt.stream_options(args)
    )


@command(
    opt.SOURCE_OPTION,
    _FOLDER_OPTION,
    option(
        "--table",
        "trip table that a new store starts from; it must not hold the topic's trips",
    ),
    opt.TABLE_NAME_OPTION,
    opt.HOUR_OPTION,
    *opt.STREAM_OPTIONS,
)
def watch_trends(spark: SparkSession, args: Namespace) -> CommandResult:
    """Continuously update each location's trend line, or refresh the lines once with --drain."""
    store = trends.TrendStore(spark, args.folder, args.hour)
    if args.table:
        store.load_history(opt.open_existing_table(spark, args).read())
    return trends.start_trend_models(
        opt.open_source_topic(spark, args, args.source), store, opt.stream_options(args)
    )


@command(opt.SOURCE_OPTION, _FOLDER_OPTION, *opt.STREAM_OPTIONS)
def watch_next_hour(spark: SparkSession, args: Namespace) -> CommandResult:
    """Publish a provisional forecast for the next hour after every micro-batch."""
    source = opt.open_source_topic(spark, args, args.source)
    store = trends.ProvisionalForecastStore(spark, args.folder)
    return trends.start_provisional_forecasts(source, store, opt.stream_options(args))


@command(opt.choice_option("kind", _LIVE_RESULTS), _FOLDER_OPTION, opt.OUTPUT_OPTION)
def show(spark: SparkSession, args: Namespace) -> CommandResult:
    """Read the current results of a watch command or close-hours."""
    return _LIVE_RESULTS[args.kind](
        spark, opt.require_existing_path(spark, args.folder)
    ).read()
