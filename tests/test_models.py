"""Tests for models with no SQL equivalent, validated against brute-force references or by holdout accuracy."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    floor,
    lit,
    timestamp_seconds,
    when,
)

from meterline.forecasting.clusters import cluster_profiles, build_demand_profiles
from meterline.forecasting.points import (
    with_holdout_flag,
    cells_to_points,
    sample_points,
)
from meterline.forecasting.robust import least_absolute_lines, trimmed_lines
from meterline.forecasting.seasonal import backtest_seasonal
from meterline.jobs.forecasts import score_later_trips
from meterline.plans import common_sql, forecasts, forecasts_sql
from meterline.schemas import TRIP_SCHEMA, make_schema
from meterline.sources.datasets import read_table
from tests.comparison import assert_matches_sql, run_query
from tests.samples import at, make_df, collect_rows, make_stored_trip, collect_values

POINT = make_schema(series_id="long", hour_of_day="integer", volume="long")


def load_series(data_dir) -> dict[int, pd.DataFrame]:
    return dict(iter(run_query(data_dir, common_sql.POINTS).groupby("series_id")))


def read_points(spark, data_dir):
    return cells_to_points(read_table(spark, data_dir, "hourly_volumes"))


def least_absolute_error(x, y):
    """Return the minimum total absolute error of any linear fit.

    At least one optimal line passes through a data point, and the best slope through a point is a weighted median.
    """
    errors = []
    for pivot_x, pivot_y in set(zip(x, y, strict=True)):
        mask = x != pivot_x
        slopes = (y[mask] - pivot_y) / (x[mask] - pivot_x)
        slope = np.quantile(
            slopes, 0.5, weights=np.abs(x[mask] - pivot_x), method="inverted_cdf"
        )
        errors.append(np.abs(y - pivot_y - slope * (x - pivot_x)).sum())
    return min(errors)


def test_robust_fit_error_is_within_one_percent_of_optimum(spark, data_dir):
    series = {
        series_id: points
        for series_id, points in load_series(data_dir).items()
        if points.x.nunique() > 1
    }
    fits = forecasts.robust_trend(spark, data_dir).collect()
    assert sorted(fit.series_id for fit in fits) == sorted(series)
    for fit in fits:
        x, y = series[fit.series_id][["x", "y"]].to_numpy(float).T
        assert fit.points == len(x)
        assert fit.total_abs_error == pytest.approx(
            np.abs(y - fit.intercept - fit.slope * x).sum(), abs=1e-6
        )
        assert fit.total_abs_error <= 1.01 * least_absolute_error(x, y) + 0.01 * len(x)


def test_robust_fit_ignores_extreme_outliers(spark):
    rows = [(1, hour, 1_000 + 7 * hour) for hour in range(24)] + [
        (1, 3, 2**63 - 1),
        (1, 20, -(2**63)),
    ]
    (fit,) = least_absolute_lines(make_df(spark, rows, POINT)).collect()
    assert (fit.slope, fit.intercept) == pytest.approx((7, 1_000), abs=1e-3)


def reference_trimmed_fit(points):
    x, y = points[["x", "y"]].to_numpy(float).T
    while len(set(x)) > 1:
        slope, intercept = np.polyfit(x, y, 1)
        residuals = y - intercept - slope * x
        is_inlier = np.abs(residuals) <= 0.5 + 3 * np.sqrt(np.mean(residuals**2))
        if is_inlier.all():
            return len(points), len(points) - len(x), slope, intercept
        x, y = x[is_inlier], y[is_inlier]
    return len(points), len(points) - len(x), None, None


def test_trimmed_fit_matches_reference_implementation(spark, data_dir):
    actual = collect_rows(trimmed_lines(read_points(spark, data_dir)))
    expected = [
        (series_id, *reference_trimmed_fit(points))
        for series_id, points in load_series(data_dir).items()
    ]
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), rtol=1e-9, atol=1e-6
    )


def test_trimmed_fit_is_null_when_too_few_distinct_hours_remain(spark):
    rows = [(1, 9, 50)] * 100 + [(1, 10, 9_000), (1, 10, -9_000)]
    assert collect_rows(trimmed_lines(make_df(spark, rows, POINT))) == [
        (1, 102, 2, None, None)
    ]


def test_trims_small_outlier_from_very_large_volumes(spark):
    points = [
        (hour, 10**17 + 7 * hour + noise) for hour in range(24) for noise in (0, 1)
    ] + [(5, 10**17 + 35 + 9)]
    rows = [(series_id, *point) for series_id in (1, 2) for point in points] + [
        (2, 12, -(2**63))
    ]
    assert collect_rows(trimmed_lines(make_df(spark, rows, POINT))) == [
        (1, 49, 1, 7.0, 1e17),
        (2, 50, 2, 7.0, 1e17),
    ]


def test_degree_selection_rmse_matches_numpy_polynomial_fits(spark, data_dir):
    expected = []
    for series_id, points in load_series(data_dir).items():
        dates = points.observed_at.dt.date
        train, test = points[dates < dates.max()], points[dates == dates.max()]
        if train.x.nunique() < 4:
            continue
        fits = [
            np.polynomial.Polynomial.fit(train.x, train.y, degree)
            for degree in (1, 2, 3)
        ]
        rmse = np.array([np.sqrt(np.mean((fit(test.x) - test.y) ** 2)) for fit in fits])
        selected_idx = np.argmax(rmse <= 1.01 * rmse.min() + 0.01)
        expected += [
            (series_id, i + 1, len(train), len(test), rmse[i], bool(i == selected_idx))
            for i in range(3)
        ]
    actual = collect_rows(forecasts.trend_degree_selection(spark, data_dir))
    assert actual == [
        (*row[:4], pytest.approx(row[4], rel=1e-9, abs=1e-6), row[5])
        for row in expected
    ]


def test_samples_each_series_without_replacement(spark, data_dir):
    series = load_series(data_dir)
    samples = pd.DataFrame(
        collect_rows(forecasts.sample_plot_points(spark, data_dir)),
        columns=["series_id", "number", "time", "y", "size"],
    )
    assert set(samples.series_id) == set(series)
    for series_id, sample in samples.groupby("series_id"):
        assert list(sample.number) == list(
            range(1, min(50, len(series[series_id])) + 1)
        )
        assert set(sample["size"]) == {len(series[series_id])}
        population = Counter(
            zip(
                series[series_id].observed_at.dt.tz_localize("UTC"),
                series[series_id].y,
                strict=True,
            )
        )
        assert Counter(zip(sample.time, sample.y, strict=True)) <= population


def test_sample_depends_on_seed_but_not_row_order(spark, ordinary_data):
    points = read_points(spark, ordinary_data)
    assert collect_rows(sample_points(points)) == collect_rows(
        sample_points(points.repartition(5, "volume"))
    )
    assert collect_rows(sample_points(points)) != collect_rows(
        sample_points(points, seed=1)
    )


def test_large_sample_of_hot_key_is_independent_of_partitioning(spark, with_settings):
    points = spark.range(30_000).selectExpr(
        "1 AS series_id", "timestamp_seconds(0) AS observed_at", "id % 7 AS volume"
    )
    baseline = collect_rows(sample_points(points, size=5_000))
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert collect_rows(sample_points(points, size=5_000)) == baseline
    assert [row_number for _, row_number, *_ in baseline] == list(range(1, 5_001))


def test_duplicate_points_are_sampled_uniformly(spark):
    point_index = col("id") % 100
    points = spark.range(100_000).select(
        floor(col("id") / 100).alias("series_id"),
        timestamp_seconds(lit(0)).alias("observed_at"),
        when(point_index < 60, 0).otherwise(point_index).alias("volume"),
    )
    counts_df = (
        sample_points(points, size=10)
        .groupBy("series_id")
        .agg(count_if(col("volume") == 0).alias("equal"))
    )
    duplicate_counts = collect_values(counts_df, "equal")
    assert np.mean(duplicate_counts) == pytest.approx(6, abs=0.15)
    assert np.var(duplicate_counts) == pytest.approx(10 * 0.6 * 0.4 * 90 / 99, abs=0.3)


def test_seasonal_backtest_scores_last_date_of_each_series(spark, data_dir):
    result = forecasts.volume_seasonal_model(spark, data_dir)
    assert_matches_sql(
        result.drop("predicted"), forecasts_sql.HELD_OUT_LINE_FORECASTS, data_dir
    )
    assert all(0 <= value < np.inf for value in collect_values(result, "predicted"))


def test_seasonal_model_beats_linear_baseline_without_holdout_leakage(
    spark, ordinary_data
):
    points = read_points(spark, ordinary_data)
    result = backtest_seasonal(points)
    volume, baseline, predicted = np.array(
        collect_rows(result, "volume", "line_forecast", "predicted")
    ).T
    assert np.median(np.abs(predicted - volume)) <= 0.4 * np.median(
        np.abs(baseline - volume)
    )
    masked_df = (
        with_holdout_flag(points)
        .withColumn("volume", expr("if(held_out, 7, volume)"))
        .select(*points.columns)
    )
    columns = ["series_id", "observed_at", "predicted"]
    assert collect_rows(backtest_seasonal(masked_df), *columns) == collect_rows(
        result, *columns
    )


def test_duration_model_scores_every_holdout_trip(spark, data_dir):
    result = forecasts.trip_minutes_model(spark, data_dir)
    assert_matches_sql(
        result.drop("predicted_minutes"), forecasts_sql.SCORED_TRIPS, data_dir
    )
    assert all(
        1 <= minutes <= 180 for minutes in collect_values(result, "predicted_minutes")
    )


def test_duration_model_beats_mean_baseline_without_label_leakage(
    spark, ordinary_data, tmp_path
):
    result = forecasts.trip_minutes_model(spark, ordinary_data)
    minutes, predicted = np.array(
        collect_rows(result, "trip_minutes", "predicted_minutes")
    ).T
    assert (
        np.abs(predicted - minutes).mean()
        <= 0.4 * np.abs(minutes.mean() - minutes).mean()
    )
    is_holdout = (col("pickup_ts") >= forecasts.TRAINING_CUTOFF) & col(
        "trip_minutes"
    ).between(1, 180)
    masked_df = read_table(spark, ordinary_data, "stored_trips").drop(
        "dropoff_ts", "avg_speed", "ingest_ts"
    )
    masked_df = masked_df.withColumn(
        "trip_minutes", when(is_holdout, 99).otherwise(col("trip_minutes"))
    )
    rescored_df = score_later_trips(
        masked_df, forecasts.TRAINING_CUTOFF, tmp_path / "model"
    )
    assert collect_values(rescored_df, "predicted_minutes") == pytest.approx(
        sorted(predicted)
    )


def test_each_location_is_assigned_to_nearest_centroid(spark, data_dir):
    pickups = run_query(data_dir, forecasts_sql.PICKUP_HOURS)
    counts = pd.crosstab(pickups.pickup_location_id, pickups.hour).reindex(
        columns=range(24), fill_value=0
    )
    counts = counts[counts.sum(axis=1) >= 24]
    result = (
        forecasts.location_demand_clusters(spark, data_dir)
        .toPandas()
        .set_index("pickup_location_id")
    )
    assert sorted(result.index) == sorted(counts.index)
    if result.empty:
        return
    result = result.loc[counts.index]
    shares = counts.div(counts.sum(axis=1), axis=0)
    centroids = shares.groupby(result.cluster_id).mean()
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert list(result.trips) == list(counts.sum(axis=1))
    assert list(result.peak_hour) == list(counts.idxmax(axis=1))
    assert list(result.centre_distance) == pytest.approx(
        distances[np.arange(len(result)), result.cluster_id]
    )
    assert list(result.centre_distance) == pytest.approx(distances.min(axis=1))


@pytest.mark.parametrize("shapes", [1, 3])
def test_cluster_count_does_not_exceed_distinct_profiles(spark, shapes):
    hours = [0] * 40 + list(range(shapes))
    trips = [
        make_stored_trip(
            pickup_location_id=str(location_id),
            pickup_ts=at(f"2024-02-05 {hour:02d}:00:00"),
        )
        for location_id, hour in enumerate(hours)
    ]
    result = cluster_profiles(
        build_demand_profiles(make_df(spark, trips, TRIP_SCHEMA), min_trips=1)
    )
    assert set(collect_rows(result, "cluster_id", "centre_distance")) == {
        (cluster, 0.0) for cluster in range(shapes)
    }
