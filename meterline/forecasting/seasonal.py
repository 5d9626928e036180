"""A model of daily and weekly seasonality in volume, which a linear trend cannot capture."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    percentile_approx,
)

from meterline.forecasting.lines import apply_lines, line_sums, with_line_coefficients
from meterline.forecasting.points import SERIES_KEYS, with_holdout_flag
from meterline.functions.clock import day_of_week
from meterline.operators.groups import join_groups
from meterline.storage.scratch import materialize

MIN_DATES = 3

_HOUR_OF_WEEK_KEYS = ["day_of_week", "hour_of_day"]
_MEDIAN_ACCURACY = 1_000
# An hour-of-week effect estimated from this many points is shrunk by half.
_SHRINKAGE_POINTS = 10


@dataclass(frozen=True)
class SeasonalModel:
    """A multiplicative model: volume is a per-series hour-of-day baseline times an hour-of-week factor.

    The weekly factors are pooled across series, since few have enough history to estimate their own.
    Both components are medians of log volume, so they are robust to spikes. Predictions fall back to
    the series' linear trend for hours of day not seen in training.
    """

    keys: Sequence[str]
    lines: DataFrame
    daily: DataFrame
    weekly: DataFrame

    @classmethod
    def fit(cls, points: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> SeasonalModel:
        log_volume = log1p(greatest("volume", lit(0)))
        daily = points.groupBy(*keys, "hour_of_day").agg(
            _approx_median(log_volume).alias("level"), count("*").alias("seen")
        )
        shrinkage_factor = count("*") / (count("*") + _SHRINKAGE_POINTS)
        weekly = (
            join_groups(_with_weekday(points), daily, [*keys, "hour_of_day"])
            .filter(col("seen") > 1)
            .groupBy(*_HOUR_OF_WEEK_KEYS)
            .agg(
                (_approx_median(log_volume - col("level")) * shrinkage_factor).alias(
                    "effect"
                )
            )
        )
        lines = with_line_coefficients(points.groupBy(*keys).agg(*line_sums())).select(
            *keys,
            coalesce("slope", lit(0.0)).alias("slope"),
            coalesce("intercept", col("sum_y").cast("double") / col("points")).alias(
                "intercept"
            ),
        )
        return cls(keys, lines, daily, weekly)

    def predict(self, points: DataFrame) -> DataFrame:
        """Add the non-negative ``predicted`` volume, and the linear ``line_forecast`` for comparison."""
        df = apply_lines(
            _with_weekday(points),
            self.lines,
            self.keys,
            col("hour_of_day"),
            "line_forecast",
        )
        df = join_groups(df, self.daily, [*self.keys, "hour_of_day"])
        # Safe to broadcast: at most 168 rows (one per hour of the week), regardless of input size.
        df = df.join(broadcast(self.weekly), _HOUR_OF_WEEK_KEYS, "left")
        seasonal_forecast = expm1(col("level") + coalesce("effect", lit(0.0)))
        predicted = greatest(coalesce(seasonal_forecast, "line_forecast"), lit(0.0))
        return df.select(*points.columns, "line_forecast", predicted.alias("predicted"))


def backtest_seasonal(
    points: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Hold out each series' last date, train on the rest and predict the held-out points."""
    flagged = materialize(
        with_holdout_flag(points, keys).filter(col("dates") >= MIN_DATES).drop("dates"),
        "split-points",
    )
    model = SeasonalModel.fit(flagged.filter(~col("held_out")), keys)
    return model.predict(flagged.filter("held_out").drop("held_out"))


def _with_weekday(points: DataFrame) -> DataFrame:
    return points.withColumn("day_of_week", day_of_week("observed_at"))


def _approx_median(value: Column) -> Column:
    """Estimate the median with a bounded-size sketch, averaging the middle two values of small even-sized groups."""
    percentiles = percentile_approx(value, [0.499, 0.501], _MEDIAN_ACCURACY)
    return (percentiles[0] + percentiles[1]) / 2
