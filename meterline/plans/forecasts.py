"""Plans that fit, apply and evaluate models."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterline.forecasting import backtests, clusters, lines, points, robust, seasonal
from meterline.functions.clock import hour_of_day
from meterline.jobs.forecasts import (
    pickup_forecast,
    score_later_trips,
    series_model_table,
    store_series_lines,
)
from meterline.schemas import ROUTE
from meterline.sources.datasets import read_table
from meterline.storage.scratch import create_scratch_dir

AFTERNOON_HOURS = (13, 14, 15, 16, 17)
TRAINING_CUTOFF = datetime(2024, 2, 26, tzinfo=UTC)


def trips_to_forecast(
    spark: SparkSession, data_dir: str, hour: int = lines.FORECAST_HOUR
) -> DataFrame:
    """Forecast citywide pickup volume for ``hour`` from a linear trend fitted to the input topic."""
    return pickup_forecast(read_table(spark, data_dir, "trip_messages"), hour)


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw fields of the hourly volume files alongside their parsed values."""
    return points.parse_cells(read_table(spark, data_dir, "hourly_volumes"))


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum hour and volume of each series."""
    return points.extents(_read_points(spark, data_dir))


def sample_plot_points(
    spark: SparkSession, data_dir: str, size: int = 50, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of each series for a scatter plot."""
    return points.sample_points(_read_points(spark, data_dir), size=size, seed=seed)


def trend_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series and return the resulting model table."""
    model_table = series_model_table(spark, create_scratch_dir(spark, "series-models"))
    store_series_lines(read_table(spark, data_dir, "hourly_volumes"), model_table)
    return model_table.read()


def fitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed volume with the fitted value from its series' linear trend."""
    return lines.with_fitted(_read_points(spark, data_dir))


def forecast_volume(
    spark: SparkSession, data_dir: str, hours: Sequence[int] = AFTERNOON_HOURS
) -> DataFrame:
    """Forecast the volume of each series for the given hours."""
    forecasts = lines.forecast_hours(
        lines.fit_lines(_read_points(spark, data_dir), points.SERIES_KEYS), hours
    )
    return forecasts.select(*points.SERIES_KEYS, "target_hour", "forecast")


def forecast_requested_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its forecast, which is null if the series has no fitted trend."""
    models = lines.fit_lines(_read_points(spark, data_dir), points.SERIES_KEYS)
    requests = read_table(spark, data_dir, "forecast_requests")
    return lines.apply_lines(
        requests, models, points.SERIES_KEYS, col("target_hour"), "forecast"
    )


def trend_fit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R-squared and the residual, slope and forecast standard errors for each series."""
    return lines.fit_quality(_read_points(spark, data_dir))


def daily_location_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend and compute a forecast for each pickup location and day."""
    return lines.with_forecast(
        lines.fit_daily_lines(read_table(spark, data_dir, "stored_trips"))
    )


def midday_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hour 13 of each day from hours 8 to 12 and compare it with the actual volume."""
    return backtests.backtest_days(_read_points(spark, data_dir))


def rolling_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each hour from a rolling window of the previous five hours."""
    return backtests.rolling_forecasts(_read_points(spark, data_dir))


def forecast_error_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling forecast errors by hour of day. The five-hour trend overshoots at turning points in demand."""
    forecasts = rolling_trend_forecast(spark, data_dir).withColumn(
        "hour_of_day", hour_of_day("hour_start")
    )
    return backtests.compute_forecast_errors(forecasts, ["hour_of_day"])


def trend_degree_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the polynomial degree (linear, quadratic or cubic) that best predicts each series' last day."""
    return backtests.select_degrees(_read_points(spark, data_dir))


def robust_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least absolute deviations regression and compute a forecast for each series."""
    return lines.with_forecast(
        robust.least_absolute_lines(_read_points(spark, data_dir))
    )


def trimmed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series excluding outlier hours, and report the outlier count."""
    return robust.trimmed_lines(_read_points(spark, data_dir))


def volume_seasonal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the seasonal model and the linear trend on the last day of each series."""
    return seasonal.backtest_seasonal(_read_points(spark, data_dir)).drop("hour_of_day")


def trip_minutes_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a duration model on trips before ``cutoff`` and score the trips at or after it."""
    model_path = create_scratch_dir(spark, "duration") / "model"
    scored = score_later_trips(
        read_table(spark, data_dir, "stored_trips"), cutoff, model_path
    )
    return scored.select(
        "pickup_ts", *ROUTE.names, "distance", "trip_minutes", "predicted_minutes"
    )


def location_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup locations into four clusters by daily demand profile."""
    return clusters.cluster_profiles(
        clusters.build_demand_profiles(read_table(spark, data_dir, "stored_trips"))
    )


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return points.cells_to_points(read_table(spark, data_dir, "hourly_volumes"))
