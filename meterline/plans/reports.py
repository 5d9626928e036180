"""Plans that report on the stored trips: demand, speed and routes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, substring_index

from meterline.functions.parsing import parse_hourly_time
from meterline.operators import chains, routes, traffic, volumes
from meterline.sinks.keyed_table import KeyedTable
from meterline.sources.bucket import Bucket
from meterline.sources.datasets import read_table
from meterline.sources.hourly_csv import HourlyCsv
from meterline.storage.scratch import create_scratch_dir


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per location and hourly bucket."""
    return volumes.hourly_volumes(_read_trips(spark, data_dir), ["pickup_location_id"])


def export_hourly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export citywide hourly pickup volumes to CSV for the forecast jobs and return the data lines."""
    output_dir = create_scratch_dir(spark, "hourly-csv") / "volumes"
    HourlyCsv(spark, output_dir).write(
        volumes.hourly_volumes(_read_trips(spark, data_dir))
    )
    hour_start = parse_hourly_time(substring_index("line_text", ",", 1))
    lines = (
        Bucket(spark, output_dir)
        .lines()
        .select(hour_start.alias("hour_start"), col("line_text").alias("csv_line"))
    )
    return lines.filter(isnotnull("hour_start"))


def busiest_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pickup locations by trip count for each day."""
    return volumes.busiest_locations(_read_trips(spark, data_dir))


def location_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly pickups, dropoffs and the cumulative daily net flow of taxis for each location."""
    return volumes.net_flow(_read_trips(spark, data_dir))


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per hour as a measure of the required fleet size."""
    return volumes.peak_concurrency(_read_trips(spark, data_dir))


def speed_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip speed and duration by day of week and hour to measure congestion."""
    return traffic.weekly_speed_profile(_read_trips(spark, data_dir))


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed percentiles for each pickup location."""
    return traffic.speed_percentiles(_read_trips(spark, data_dir))


def vendor_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, miles and anomalous readings by day and vendor, with subtotals."""
    return traffic.vendor_totals(_read_trips(spark, data_dir))


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel time statistics for each origin-destination pair."""
    return routes.travel_times(_read_trips(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which routes account for at least 0.1% of trips."""
    return routes.frequent_routes(_read_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct route counts per day, per week and overall by merging stored daily sketches."""
    sketch_table = KeyedTable(
        spark,
        create_scratch_dir(spark, "route-sketches"),
        routes.SKETCH_DAY_SCHEMA,
        routes.ROUTE_SKETCH_SCHEMA,
    )
    sketch_table.upsert(routes.daily_route_sketches(_read_trips(spark, data_dir)))
    return routes.estimate_distinct_routes(sketch_table.read())


def fastest_route_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times between all connected locations, including pairs with few direct trips."""
    return chains.find_shortest_paths(
        chains.build_frequent_links(_read_trips(spark, data_dir))
    )


def _read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_trips")
