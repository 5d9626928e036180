"""Backtests that evaluate forecasting methods against historical data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    nullif,
    posexplode,
    regr_slope,
    regr_syy,
    sequence,
    sqrt,
    transform,
    try_divide,
    when,
)

from meterline.forecasting.lines import (
    FORECAST_HOUR,
    predict_at_hour,
    line_sums,
    with_line_coefficients,
)
from meterline.forecasting.points import SERIES_KEYS, with_holdout_flag
from meterline.functions.clock import (
    SECONDS_PER_HOUR,
    truncate_to_hour,
    floored_quotient,
    periods_since_epoch,
    utc_date,
)

WINDOW_HOURS = 5

_HOURS_PER_BLOCK = 1_024


def backtest_days(
    points: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    hour: int = FORECAST_HOUR,
    window_hours: int = WINDOW_HOURS,
) -> DataFrame:
    """Forecast ``hour`` from the preceding hours and compare it with the actual volume, per series and date."""
    x = col("hour_of_day")
    sums = (
        points.filter(x.between(hour - window_hours, hour))
        .withColumn("trains", (x < hour).cast("int"))
        .groupBy(*keys, utc_date("observed_at").alias("volume_date"))
        .agg(
            *line_sums(weight="trains"),
            avg(when(x == hour, col("volume"))).alias("actual"),
        )
    )
    return (
        with_line_coefficients(sums)
        .filter(isnotnull("slope"))
        .select(
            *keys,
            "volume_date",
            "points",
            predict_at_hour(hour).alias("forecast"),
            "actual",
        )
        .withColumn("abs_error", F.abs(col("forecast") - col("actual")))
    )


def rolling_forecasts(
    points: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    window_hours: int = WINDOW_HOURS,
) -> DataFrame:
    """Forecast each hour's mean volume with a linear regression over the preceding hours.

    Long series are partitioned into blocks of about six weeks for parallelism. The last hours of each
    block are replicated into the next, where they are used only for the lookback window.
    """
    epoch_hour = periods_since_epoch("hour_start", SECONDS_PER_HOUR)
    block_ids = sequence(
        *(
            floored_quotient(epoch_hour + offset, _HOURS_PER_BLOCK)
            for offset in (0, window_hours)
        )
    )
    lookback = (
        Window.partitionBy(*keys, "block").orderBy("x").rangeBetween(-window_hours, -1)
    )
    slope = regr_slope("volume", "x").over(lookback)
    return (
        points.groupBy(*keys, truncate_to_hour("observed_at").alias("hour_start"))
        .agg(avg("volume").alias("volume"))
        .withColumn("block", explode(block_ids))
        .withColumn("x", epoch_hour - col("block") * _HOURS_PER_BLOCK)
        .withColumns(
            {
                "window_hours": count("*").over(lookback).cast("int"),
                "forecast": avg("volume").over(lookback)
                + slope * (col("x") - avg("x").over(lookback)),
            }
        )
        .filter(col("x") >= 0)
        .drop("block", "x")
    )


def compute_forecast_errors(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute error metrics of ``forecast`` against ``volume`` per key. A positive ``bias`` means overforecasting."""
    error = col("forecast") - col("volume")
    return (
        forecasts.filter(isnotnull("forecast"))
        .groupBy(*keys)
        .agg(
            count("*").alias("forecasts"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mean_abs_error"),
            try_divide(F.sum(F.abs(error)), F.sum(F.abs("volume"))).alias(
                "relative_error"
            ),
        )
    )


def select_degrees(
    points: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    max_degree: int = 3,
    tolerance: float = 0.01,
) -> DataFrame:
    """Score each polynomial degree on every series' held-out last date and flag the lowest acceptable one.

    A degree is acceptable if its RMSE is at most ``best_rmse * (1 + tolerance) + tolerance``. Points are
    pre-aggregated to a count, mean and sum of squared deviations per hour, so a series has at most 48 rows.
    """
    n, held_out = col("n"), col("held_out")
    hourly_stats = (
        with_holdout_flag(points, keys)
        .groupBy(*keys, "held_out", "hour_of_day")
        .agg(
            count("*").alias("n"),
            avg("volume").alias("mean"),
            regr_syy("volume", "hour_of_day").alias("scatter"),
        )
        .withColumn("weight", when(held_out, 0).otherwise(n))
    )
    degrees = range(1, max_degree + 1)
    test_count = F.sum(when(held_out, n))
    sse_by_degree = [
        F.sum(when(held_out, col("scatter") + n * col(f"residual_{d}") ** 2))
        for d in degrees
    ]
    scores = (
        _with_polynomial_residuals(hourly_stats, keys, max_degree)
        .groupBy(*keys)
        .agg(
            count_if(~held_out).alias("train_hours"),
            F.sum("weight").alias("train_points"),
            test_count.alias("test_points"),
            array(*(sqrt(sse / test_count) for sse in sse_by_degree)).alias("errors"),
        )
        .filter(col("train_hours") > max_degree)
    )
    within_tolerance = transform(
        "errors", lambda rmse: rmse <= array_min("errors") * (1 + tolerance) + tolerance
    )
    degree = col("place") + 1
    return scores.select("*", posexplode("errors").alias("place", "test_rmse")).select(
        *keys,
        degree.alias("degree"),
        "train_points",
        "test_points",
        "test_rmse",
        (degree == array_position(within_tolerance, True)).alias("chosen"),
    )


def _with_polynomial_residuals(
    hourly_stats: DataFrame, keys: Sequence[str], max_degree: int
) -> DataFrame:
    """Add ``residual_D``: each ``mean`` minus the weighted least-squares polynomial of degree D.

    The three-term recurrence (Forsythe, 1957) yields polynomials that are orthogonal over the series'
    observed hours. Each degree then needs one projection, with no system of equations to solve.
    """
    series_window = Window.partitionBy(*keys)
    x = col("hour_of_day")
    weight = col("weight")
    basis = col("basis")
    norm = col("norm")
    df = hourly_stats.withColumns(
        {
            "basis": lit(1.0),
            "lower_basis": lit(0.0),
            "lower_norm": lit(1.0),
            "residual": col("mean"),
        }
    )
    for degree in range(max_degree + 1):
        df = df.withColumns(
            {
                "norm": nullif(
                    F.sum(weight * basis * basis).over(series_window), lit(0.0)
                ),
                "moment": F.sum(weight * basis * basis * x).over(series_window),
                "projection": F.sum(weight * basis * col("residual")).over(
                    series_window
                ),
            }
        )
        residual = col("residual") - basis * col("projection") / norm
        next_basis = (x - col("moment") / norm) * basis - norm / col(
            "lower_norm"
        ) * col("lower_basis")
        df = df.withColumns(
            {
                "residual": residual,
                f"residual_{degree}": residual,
                "basis": next_basis,
                "lower_basis": basis,
                "lower_norm": norm,
            }
        )
    return df
