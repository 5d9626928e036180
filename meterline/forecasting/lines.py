"""Least-squares regression of volume on hour of day, scaling from one series to millions.

Each fit is derived from five sums. They are partially aggregated before the shuffle, so a skewed series
costs one row per task. They are exact integers, so results do not depend on row order or later merges.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    regr_syy,
    sqrt,
    try_divide,
    try_multiply,
    try_subtract,
)
from pyspark.sql.types import DecimalType

from meterline.forecasting.points import SERIES_KEYS
from meterline.functions.clock import HOURS_PER_DAY, hour_of_day, utc_date
from meterline.operators.groups import join_groups
from meterline.operators.volumes import filter_complete_pickups
from meterline.schemas import make_schema

FORECAST_HOUR = 13

_WIDE_INTEGER = DecimalType(38, 0)

LINE = make_schema(slope="double", intercept="double")
REGRESSION_SUMS = make_schema(
    points="long",
    sum_x="long",
    sum_xx="long",
    sum_y=_WIDE_INTEGER,
    sum_xy=_WIDE_INTEGER,
)


@cache
def line_sums(weight: str | None = None) -> Sequence[Column]:
    """Return the aggregate expressions for ``REGRESSION_SUMS``, optionally weighted by the ``weight`` column."""
    x = col("hour_of_day").cast("long")
    y = col("volume").cast("decimal(19,0)")
    terms = [lit(1), x, x * x, y, x * y]
    weighted = [term * col(weight) for term in terms] if weight else terms
    return [
        coalesce(F.sum(term), lit(0)).alias(name)
        for name, term in zip(REGRESSION_SUMS.names, weighted, strict=True)
    ]


def with_line_coefficients(sums: DataFrame) -> DataFrame:
    """Add ``slope`` and ``intercept`` from ``REGRESSION_SUMS``; both are null with fewer than two distinct hours."""
    return sums.withColumns(_solve_normal_equations())


def predict_at_hour(hour: Column | int) -> Column:
    """Evaluate the current row's regression line at ``hour``, without rounding or clamping."""
    return col("intercept") + col("slope") * hour


def fit_lines(
    points: DataFrame, keys: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return ``points``, ``slope`` and ``intercept`` per key across all dates, or exactly one row without keys."""
    return with_line_coefficients(points.groupBy(*keys).agg(*line_sums(weight))).select(
        *keys, "points", *LINE.names
    )


def with_forecast(lines: DataFrame, hour: int = FORECAST_HOUR) -> DataFrame:
    return lines.withColumn("forecast", predict_at_hour(hour))


def forecast_hours(lines: DataFrame, target_hours: Sequence[int]) -> DataFrame:
    """Return one ``forecast`` row per regression line and ``target_hour``."""
    targets = lines.withColumn(
        "target_hour", explode(lit(list(target_hours)).cast("array<int>"))
    )
    return targets.withColumn("forecast", predict_at_hour(col("target_hour")))


def apply_lines(
    df: DataFrame,
    lines: DataFrame,
    keys: Sequence[str],
    hour: Column,
    output_column: str,
) -> DataFrame:
    """Add each row's prediction at ``hour`` as ``output_column``; null if its key has no fitted line."""
    joined = join_groups(df, lines.select(*keys, *LINE.names), keys)
    return joined.withColumn(output_column, predict_at_hour(hour)).drop(*LINE.names)


def with_fitted(points: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Fit a line per series and add each point's ``fitted`` value."""
    return apply_lines(
        points, fit_lines(points, keys), keys, col("hour_of_day"), "fitted"
    )


def fit_quality(
    points: DataFrame, keys: Sequence[str] = SERIES_KEYS, hour: int = FORECAST_HOUR
) -> DataFrame:
    """Compute R-squared and standard errors for each series with at least three points and two distinct hours.

    The sum of squared errors is decomposed into within-hour variation and the residual of each hourly
    mean. This needs one pass and at most 24 rows per series, and avoids the catastrophic cancellation
    that subtracting large sums causes when the fit is nearly perfect.
    """
    n, mean = col("n"), col("mean")
    hourly_stats = points.groupBy(*keys, "hour_of_day").agg(
        count("*").alias("n"),
        avg(col("volume").cast("decimal(28,8)")).alias("mean"),
        regr_syy("volume", "hour_of_day").alias("scatter"),
    )
    series_window = Window.partitionBy(*keys)

    def subtract_mean(value: Column) -> Column:
        return value - F.sum(n * value).over(series_window) / F.sum(n).over(
            series_window
        )

    dx, dy = col("dx"), col("dy")
    series_stats = (
        hourly_stats.withColumn(
            "rise", (mean - F.min(mean).over(series_window)).cast("double")
        )
        .withColumns(
            {"dx": subtract_mean(col("hour_of_day")), "dy": subtract_mean(col("rise"))}
        )
        .withColumn(
            "slope",
            try_divide(
                F.sum(n * dx * dy).over(series_window),
                F.sum(n * dx * dx).over(series_window),
            ),
        )
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("points"),
            count("*").alias("hours"),
            (F.sum(n * col("hour_of_day")) / F.sum(n)).alias("mean_x"),
            F.sum(n * dx * dx).alias("sxx"),
            F.sum(col("scatter") + n * dy * dy).alias("syy"),
            F.sum(col("scatter") + n * (dy - col("slope") * dx) ** 2).alias("sse"),
        )
        .filter((col("points") >= 3) & (col("hours") >= 2))
    )
    residual_se = sqrt(col("sse") / (col("points") - 2))
    leverage = 1 / col("points") + (hour - col("mean_x")) ** 2 / col("sxx")
    return series_stats.select(
        *keys,
        "points",
        (1 - try_divide("sse", "syy")).alias("r_squared"),
        residual_se.alias("residual_se"),
        (residual_se / sqrt("sxx")).alias("slope_se"),
        (residual_se * sqrt(1 + leverage)).alias("forecast_se"),
    )


def fit_daily_lines(trips: DataFrame) -> DataFrame:
    """Fit a line over all 24 hours per pickup location and date, treating hours without pickups as zero.

    Zeros do not contribute to the volume sums and the hour sums are constants, so missing hours need
    no gap filling and the trips are aggregated only once.
    """
    hours = range(HOURS_PER_DAY)
    sums = (
        filter_complete_pickups(trips)
        .groupBy("pickup_location_id", utc_date("pickup_ts").alias("pickup_date"))
        .agg(count("*").alias("sum_y"), F.sum(hour_of_day("pickup_ts")).alias("sum_xy"))
        .withColumns(
            {
                "points": lit(len(hours)),
                "sum_x": lit(sum(hours)),
                "sum_xx": lit(sum(x * x for x in hours)),
            }
        )
    )
    return with_line_coefficients(sums).select(
        "pickup_location_id", "pickup_date", col("sum_y").alias("trips"), *LINE.names
    )


@cache
def _solve_normal_equations() -> Mapping[str, Column]:
    """Solve the normal equations for slope and intercept using Cramer's rule."""
    n, sum_x, sum_xx, sum_y, sum_xy = (col(name) for name in REGRESSION_SUMS.names)
    denominator = _determinant(n, sum_x, sum_x, sum_xx)
    return {
        "slope": try_divide(_determinant(n, sum_y, sum_x, sum_xy), denominator),
        "intercept": try_divide(
            _determinant(sum_y, sum_x, sum_xy, sum_xx), denominator
        ),
    }


def _determinant(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Compute ``a * d - b * c`` in exact 38-digit arithmetic, falling back to floating point on overflow."""
    exact = try_subtract(
        try_multiply(a.cast(_WIDE_INTEGER), d), try_multiply(b.cast(_WIDE_INTEGER), c)
    )
    return coalesce(exact.cast("double"), a.cast("double") * d - b.cast("double") * c)
