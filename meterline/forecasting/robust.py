"""Trend lines that are robust to outliers such as spikes and data entry errors."""

from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    log,
    pandas_udf,
    percentile_approx,
    signum,
    sort_array,
    sqrt,
    struct,
)

from meterline.forecasting import kernels
from meterline.forecasting.lines import (
    LINE,
    predict_at_hour,
    line_sums,
    with_line_coefficients,
)
from meterline.forecasting.points import SERIES_KEYS
from meterline.operators.groups import join_groups
from meterline.storage.scratch import materialize, write_scratch_table

_BAND_GROWTH = 1.01
_MEDIAN_ACCURACY = 100

# Pickle the kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(kernels)


def least_absolute_lines(
    points: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Fit an approximate least absolute deviations line to each series with at least two distinct hours.

    Each hour's volumes are binned into bands around their median, each 1% wider than the previous one
    and represented by its mean. Binning affects a line's error only in the band that the line crosses,
    by at most half the band width per point, so ``total_abs_error`` is within 1% of the optimum. It also
    caps a series at about 200,000 rows regardless of input size, so a single task can fit it. The
    reported error is computed on the original points.
    """
    hour_keys = [*keys, "hour_of_day"]
    points = materialize(points.select(*hour_keys, "volume"), "points")
    medians = points.groupBy(*hour_keys).agg(
        percentile_approx("volume", 0.5, _MEDIAN_ACCURACY).alias("median")
    )
    offset = col("volume").cast("double") - col("median")
    band = signum(offset) * ceil(log(_BAND_GROWTH, F.abs(offset) + 1))
    binned = (
        join_groups(points, medians, hour_keys)
        .groupBy(*hour_keys, "median", band.alias("band"))
        .agg((col("median") + avg(offset)).alias("volume"), count("*").alias("copies"))
    )
    series = _collect_series(binned, keys).where(
        array_min("packed.hour_of_day") < array_max("packed.hour_of_day")
    )
    return (
        join_groups(points, _fit_series(series, keys), keys)
        .groupBy(*keys, *LINE.names)
        .agg(
            count("*").alias("points"),
            F.sum(F.abs(_residual())).alias("total_abs_error"),
        )
        .where(isnotnull("total_abs_error"))
        .select(*keys, "points", *LINE.names, "total_abs_error")
    )


def trimmed_lines(
    points: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    deviations: float = 3.0,
    slack: float = 0.5,
) -> DataFrame:
    """Fit a least-squares line per series, iteratively dropping outliers and refitting until none remain.

    An outlier has an absolute residual above ``slack + deviations * RMSE``. Each iteration uses only
    aggregations and joins, so a series can be any size. A series has converged, and is excluded from later
    iterations, once an iteration drops none of its points.
    """
    point_counts = points.groupBy(*keys, "hour_of_day", "volume").agg(
        count("*").alias("copies")
    )
    current_table = write_scratch_table(point_counts, "trim-points")
    fits = []
    while True:
        fits.append(
            materialize(
                _fit_with_residual_limit(current_table.rows, keys, deviations, slack),
                "trim-lines",
            )
        )
        unconverged = fits[-1].where("drops")
        previous_table = current_table
        if unconverged.isEmpty():
            break
        inliers = join_groups(previous_table.rows, unconverged, keys, "inner").where(
            _centred_abs_residual() <= col("limit")
        )
        current_table = write_scratch_table(
            inliers.select(*point_counts.columns), "trim-points"
        )
        previous_table.release()
    current_table.release()
    fit_summary = (
        reduce(DataFrame.unionByName, fits)
        .groupBy(*keys)
        .agg(
            F.max("points").alias("points"),
            F.min(struct("points", *LINE.names)).alias("last"),
        )
    )
    dropped_count = (col("points") - col("last.points")).alias("dropped_points")
    return fit_summary.select(
        *keys, "points", dropped_count, "last.slope", "last.intercept"
    )


def _fit_with_residual_limit(
    points: DataFrame, keys: Sequence[str], deviations: float, slack: float
) -> DataFrame:
    """Fit a line per series, with its outlier threshold (``limit``) and whether any point exceeds it (``drops``).

    Doubles lose precision on very large volumes, so residuals are computed relative to an exact integer
    offset, ``centre``. ``rise`` is the intercept relative to that offset.
    """
    sums = points.groupBy(*keys).agg(
        *line_sums("copies"), F.min("volume").cast("decimal(19,0)").alias("centre")
    )
    centred_sums = {
        "sum_y": col("sum_y") - col("centre") * col("points"),
        "sum_xy": col("sum_xy") - col("centre") * col("sum_x"),
    }
    lines = with_line_coefficients(
        with_line_coefficients(sums)
        .withColumnRenamed("intercept", "level")
        .withColumns(centred_sums)
    ).select(
        *keys,
        "points",
        "centre",
        "slope",
        col("intercept").alias("rise"),
        col("level").alias("intercept")
    )
    threshold = slack + deviations * sqrt(
        F.sum(col("copies") * _centred_abs_residual() ** 2) / F.sum("copies")
    )
    return (
        join_groups(points, lines, keys)
        .groupBy(*lines.columns)
        .agg(
            threshold.alias("limit"),
            coalesce(F.max(_centred_abs_residual()) > threshold, lit(False)).alias(
                "drops"
            ),
        )
    )


def _centred_abs_residual() -> Column:
    centred_volume = (col("volume") - col("centre")).cast("double")
    return F.abs(centred_volume - col("rise") - col("slope") * col("hour_of_day"))


def _residual() -> Column:
    return col("volume") - predict_at_hour(col("hour_of_day"))


def _collect_series(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each series into one row, sorted so that fits are deterministic. Series size must be bounded."""
    sorted_points = sort_array(collect_list(struct("hour_of_day", "volume", "copies")))
    return points.groupBy(*keys).agg(sorted_points.alias("packed"))


def _fit_series(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    output_columns = LINE.names

    @pandas_udf(LINE)
    def solve(hours: pd.Series, volumes: pd.Series, weights: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(kernels.least_absolute_line, hours, volumes, weights),
            columns=output_columns,
        )

    fitted = series.select(
        *keys,
        solve("packed.hour_of_day", "packed.volume", "packed.copies").alias("solved")
    )
    return fitted.select(*keys, "solved.*")
