"""Forecast jobs that train models and generate predictions from hourly files or trips."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from meterline.forecasting.duration import DurationModel
from meterline.forecasting.estimator import TrendEstimator, mean_by_hour
from meterline.forecasting.lines import (
    FORECAST_HOUR,
    LINE,
    fit_lines,
    line_sums,
    with_forecast,
    with_line_coefficients,
)
from meterline.forecasting.points import (
    cells_to_points,
    volumes_to_points,
    find_invalid_rows,
)
from meterline.operators.columns import empty_dataframe
from meterline.operators.traffic import (
    DEFAULT_LIMITS,
    TripLimits,
    filter_plausible_trips,
)
from meterline.operators.trips import parse_trips
from meterline.operators.volumes import hourly_volumes, filter_complete_pickups
from meterline.schemas import make_schema
from meterline.session import cached
from meterline.sinks.keyed_table import KeyedTable
from meterline.sinks.log_table import LogTable
from meterline.sources.hourly_csv import HourlyCsv
from meterline.storage.paths import PathLike

_HOUR_PREDICTION = make_schema(
    hour_of_day="integer", coefficient="double", intercept="double", predicted="double"
)


def least_squares_forecast(
    source: HourlyCsv, quarantine: LogTable, hour: int = FORECAST_HOUR
) -> DataFrame:
    """Fit a closed-form linear regression to all points in the source and add its ``forecast`` for ``hour``."""
    cells = source.read()
    quarantine.append(find_invalid_rows(cells))
    return with_forecast(fit_lines(cells_to_points(cells)), hour)


def estimator_forecast(
    source: HourlyCsv, model_path: PathLike, hour: int = FORECAST_HOUR
) -> DataFrame:
    """Fit the same regression as a ``TrendEstimator``, save it, and predict with the reloaded model.

    The result covers ``hour`` and every hour of day in the source. It is empty if there are no data points.
    """
    with cached(mean_by_hour(cells_to_points(source.read()))) as hourly_means:
        observed_hours = {row.hour_of_day for row in hourly_means.collect()}
        if not observed_hours:
            return empty_dataframe(source.spark, _HOUR_PREDICTION)
        TrendEstimator.fit(hourly_means).save(model_path)
    hours = source.spark.range(0, 1, 1, 1).select(
        explode(lit(sorted(observed_hours | {hour}))).alias("hour_of_day")
    )
    return TrendEstimator.load(model_path).predict(hours)


def pickup_forecast(messages: DataFrame, hour: int = FORECAST_HOUR) -> DataFrame:
    """Aggregate raw messages into citywide hourly pickups, fit an hour-of-day trend and add its ``forecast``."""
    sums = volumes_to_points(hourly_volumes(parse_trips(messages))).agg(*line_sums())
    trend = with_line_coefficients(sums).select(
        col("sum_y").cast("long").alias("trips"), "points", *LINE.names
    )
    return with_forecast(trend, hour)


def fit_location_lines(trips: DataFrame) -> DataFrame:
    """Fit a regression line per pickup location, using only the hours in which it had pickups."""
    keys = ["pickup_location_id"]
    return fit_lines(
        volumes_to_points(hourly_volumes(filter_complete_pickups(trips), keys)), keys
    )


def series_model_table(spark: SparkSession, path: PathLike) -> KeyedTable:
    """Return the table in which ``store_series_lines`` stores one regression line per series."""
    return KeyedTable(
        spark,
        path,
        make_schema(series_id="long"),
        make_schema(make_schema(points="long"), LINE, forecast="double"),
    )


def store_series_lines(
    cells: DataFrame, model_table: KeyedTable, hour: int = FORECAST_HOUR
) -> None:
    """Fit a regression line to each series in ``cells`` and upsert it into ``model_table``."""
    model_table.upsert(
        with_forecast(fit_lines(cells_to_points(cells), model_table.keys), hour)
    )


def score_later_trips(
    trips: DataFrame,
    cutoff: datetime,
    model_path: PathLike,
    limits: TripLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Train and save a duration model on trips before ``cutoff``, then score the rest with the reloaded model."""
    valid_trips = filter_plausible_trips(trips, limits)
    train_trips = valid_trips.filter(col("pickup_ts") < cutoff)
    test_trips = valid_trips.filter(col("pickup_ts") >= cutoff)
    spark = trips.sparkSession
    if train_trips.isEmpty():
        return empty_dataframe(
            spark, make_schema(trips.schema, predicted_minutes="double")
        )
    DurationModel.fit(train_trips).save(spark, model_path)
    return DurationModel.load(spark, model_path).predict(test_trips, limits)
