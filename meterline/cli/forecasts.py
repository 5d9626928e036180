"""Commands for model fitting and forecasting."""

from argparse import Namespace
from datetime import UTC, datetime, time

from pyspark.sql import SparkSession

from meterline.cli import options as opt
from meterline.cli.options import CommandResult, command, option
from meterline.forecasting import backtests, lines, points, robust, seasonal
from meterline.jobs.forecasts import (
    estimator_forecast,
    least_squares_forecast,
    pickup_forecast,
    score_later_trips,
)
from meterline.operators.volumes import hourly_volumes
from meterline.schemas import REJECTED_CELLS, TRIP_SCHEMA
from meterline.sinks.log_table import LogTable
from meterline.sources.hourly_csv import TIME_COLUMN, VOLUME_COLUMN, HourlyCsv

SERIES_ANALYSES = {
    "lines": lines.fit_lines,
    "robust-lines": robust.least_absolute_lines,
    "trimmed-lines": robust.trimmed_lines,
    "fit-quality": lines.fit_quality,
    "fitted-values": lines.with_fitted,
    "extent": points.extents,
    "sample": points.sample_points,
    "midday-backtest": backtests.backtest_days,
    "rolling-backtest": backtests.rolling_forecasts,
    "seasonal-backtest": seasonal.backtest_seasonal,
    "degrees": backtests.select_degrees,
}

_CSV_OPTIONS = (
    option("files", "hourly volume CSV file, or a folder of them"),
    option("--columns", "the files' header", default=f"{TIME_COLUMN},{VOLUME_COLUMN}"),
    option(
        "--split",
        "share large files among tasks; no cell may hold a line break",
        action="store_true",
    ),
)
_MODEL_OPTION = option("model", "new folder for the trained model")


@command(*_CSV_OPTIONS, opt.HOUR_OPTION, opt.QUARANTINE_OPTION, opt.OUTPUT_OPTION)
def forecast(spark: SparkSession, args: Namespace) -> CommandResult:
    """Fit a single least-squares line to hourly volume files and forecast the given hour."""
    quarantine = LogTable(spark, args.quarantine, REJECTED_CELLS)
    return least_squares_forecast(_open_hourly_csv(spark, args), quarantine, args.hour)


@command(*_CSV_OPTIONS, _MODEL_OPTION, opt.HOUR_OPTION, opt.OUTPUT_OPTION)
def train_forecast(spark: SparkSession, args: Namespace) -> CommandResult:
    """Train a linear model on hourly volume files, save it and generate predictions."""
    return estimator_forecast(_open_hourly_csv(spark, args), args.model, args.hour)


@command(
    opt.choice_option("analysis", SERIES_ANALYSES), *_CSV_OPTIONS, opt.OUTPUT_OPTION
)
def series(spark: SparkSession, args: Namespace) -> CommandResult:
    """Fit or backtest each hourly volume file as a separate time series."""
    return SERIES_ANALYSES[args.analysis](
        points.cells_to_points(_open_hourly_csv(spark, args).read()), ["source_file"]
    )


@command(opt.SOURCE_OPTION, opt.HOUR_OPTION, opt.KAFKA_OPTION, opt.OUTPUT_OPTION)
def forecast_pickups(spark: SparkSession, args: Namespace) -> CommandResult:
    """Forecast pickups for the given hour directly from a topic's raw lines."""
    return pickup_forecast(
        opt.open_source_topic(spark, args, args.source).read(), args.hour
    )


@command(*opt.TABLE_OPTIONS, option("files", "new folder for the CSV files"))
def export_hourly(spark: SparkSession, args: Namespace) -> CommandResult:
    """Export hourly pickup counts from the trip table as CSV input for the forecast commands."""
    HourlyCsv(spark, args.files).write(
        hourly_volumes(opt.open_existing_table(spark, args).read())
    )


@command(
    *opt.TABLE_OPTIONS,
    _MODEL_OPTION,
    opt.date_option("--cutoff", "first pickup date to score", required=True),
    opt.OUTPUT_OPTION,
)
def train_duration(spark: SparkSession, args: Namespace) -> CommandResult:
    """Train a duration model on trips before the cutoff date, save it and score the remaining trips."""
    trips_df = opt.open_existing_table(spark, args).read().select(*TRIP_SCHEMA.names)
    return score_later_trips(
        trips_df, datetime.combine(args.cutoff, time(), UTC), args.model
    )


def _open_hourly_csv(spark: SparkSession, args: Namespace) -> HourlyCsv:
    return HourlyCsv(spark, args.files, args.columns.split(","), args.split)
