"""Commands that report on the trip table, raw files, a topic or a dataset directory."""

import inspect
from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from meterline.cli import options as opt
from meterline.cli.options import CommandResult, command, option
from meterline.forecasting.clusters import cluster_profiles, build_demand_profiles
from meterline.forecasting.lines import fit_daily_lines, with_forecast
from meterline.operators import chains, quality, routes, traffic, volumes
from meterline.operators.messages import consumer_backlog
from meterline.plans import forecasts, indexes, live, reports, table, topics, trips
from meterline.sinks.trip_table import PARTITION_COLUMN

TABLE_REPORTS = {
    "hourly-volumes": lambda df: volumes.hourly_volumes(df, ["pickup_location_id"]),
    "busiest-locations": volumes.busiest_locations,
    "net-flow": volumes.net_flow,
    "peak-trips": volumes.peak_concurrency,
    "daily-trends": lambda df: with_forecast(fit_daily_lines(df)),
    "location-clusters": lambda df: cluster_profiles(build_demand_profiles(df)),
    "weekly-speed": traffic.weekly_speed_profile,
    "speed-percentiles": traffic.speed_percentiles,
    "vendor-totals": traffic.vendor_totals,
    "travel-times": routes.travel_times,
    "frequent-routes": routes.frequent_routes,
    "distinct-routes": lambda df: routes.estimate_distinct_routes(
        routes.daily_route_sketches(df)
    ),
    "fastest-routes": lambda df: chains.find_shortest_paths(
        chains.build_frequent_links(df)
    ),
    "ingest-delays": quality.ingest_delays,
    "wrong-measures": quality.wrong_measures,
}

PLANS = {
    name: function
    for module in (trips, topics, table, indexes, reports, forecasts, live)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


@command(
    opt.choice_option("name", TABLE_REPORTS),
    *opt.TABLE_OPTIONS,
    opt.date_option("--since", "read only pickup dates from this one on"),
    opt.date_option("--before", "read only earlier pickup dates"),
    opt.OUTPUT_OPTION,
)
def report(spark: SparkSession, args: Namespace) -> CommandResult:
    """Report on demand, speeds, routes or data quality in the trip table."""
    trips_df = opt.open_existing_table(spark, args).read()
    if args.since:
        trips_df = trips_df.filter(col(PARTITION_COLUMN) >= args.since)
    if args.before:
        trips_df = trips_df.filter(col(PARTITION_COLUMN) < args.before)
    return TABLE_REPORTS[args.name](trips_df)


@command(*opt.BUCKET_OPTIONS, opt.OUTPUT_OPTION)
def profile(spark: SparkSession, args: Namespace) -> CommandResult:
    """Profile each field in the raw files to detect schema drift before loading."""
    return quality.profile_fields(opt.bucket(spark, args).lines()).orderBy(
        "field_position"
    )


@command(
    opt.SOURCE_OPTION,
    option("commits", "Parquet log of a consumer's commits"),
    opt.KAFKA_OPTION,
    opt.OUTPUT_OPTION,
)
def backlog(spark: SparkSession, args: Namespace) -> CommandResult:
    """Show consumer lag for each partition of a topic."""
    return consumer_backlog(
        opt.open_source_topic(spark, args, args.source).read(),
        opt.read_commit_log(spark, args.commits),
    )


@command(
    opt.choice_option("name", sorted(PLANS)),
    option("data_dir", "folder with a NAME.parquet per table"),
    opt.OUTPUT_OPTION,
)
def plan(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run a predefined plan on a dataset directory."""
    return PLANS[args.name](spark, args.data_dir)
