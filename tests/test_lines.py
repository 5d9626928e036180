"""Tests for the linear regression forecast, both closed-form and as a trained model."""

from fractions import Fraction

import pytest

from meterline.forecasting.lines import fit_lines
from meterline.jobs.forecasts import estimator_forecast, least_squares_forecast
from meterline.schemas import REJECTED_CELLS, make_schema
from meterline.sinks.log_table import LogTable
from meterline.sources.hourly_csv import HourlyCsv
from tests.samples import make_df, collect_rows

# Volumes for hours 8 to 12 of one morning, with the least-squares fit computed by hand.
MORNING_VOLUMES = {8: 2286, 9: 3187, 10: 4510, 11: 6262, 12: 8002}
SLOPE = 1450.7
INTERCEPT = -9657.6
FORECAST = 9201.5

WEIGHTED_POINT = make_schema(hour_of_day="integer", volume="long", copies="long")


def write_hourly_csv(spark, tmp_path, points, *extra_lines):
    lines = [
        "Hourly,Trading volume",
        *(f'2020/1/1 {hour}:00,"{volume:,}"' for hour, volume in points),
        *extra_lines,
    ]
    (tmp_path / "volumes.csv").write_text("\r\n".join(lines), newline="")
    return HourlyCsv(spark, tmp_path / "volumes.csv")


def test_closed_form_forecast_quarantines_invalid_rows(spark, tmp_path):
    source = write_hourly_csv(
        spark,
        tmp_path,
        MORNING_VOLUMES.items(),
        'Total,"24,247"',
        "2020/1/1 7:00,n/a",
        "2020/1/1 6:00,1,234",
    )
    quarantine = LogTable(spark, tmp_path / "quarantine", REJECTED_CELLS)
    assert collect_rows(least_squares_forecast(source, quarantine)) == [
        pytest.approx((5, SLOPE, INTERCEPT, FORECAST))
    ]
    assert collect_rows(quarantine.read(), "reason", "hourly") == [
        ("bad_time", "Total"),
        ("bad_volume", "2020/1/1 7:00"),
        ("cell_count", "2020/1/1 6:00"),
    ]


def test_saved_model_matches_closed_form_fit(spark, tmp_path):
    predictions = estimator_forecast(
        write_hourly_csv(spark, tmp_path, MORNING_VOLUMES.items()), tmp_path / "model"
    )
    expected = [
        pytest.approx((hour, SLOPE, INTERCEPT, INTERCEPT + SLOPE * hour))
        for hour in range(8, 14)
    ]
    assert collect_rows(predictions) == expected


@pytest.mark.parametrize(
    ("points", "level"),
    [
        ([(9, 10), (9, 20), (9, 70)], 100 / 3),
        ([(0, 10_001)] * 6 + [(0, 3)], 60_009 / 7),
        ([(8, 123_456_789), (9, 123_456_789), (23, 123_456_789)], 123_456_789),
        ([(8, 0), (9, 0)], 0),
    ],
)
def test_model_has_zero_slope_for_constant_hour_or_volume(
    spark, tmp_path, points, level
):
    predictions = estimator_forecast(
        write_hourly_csv(spark, tmp_path, points), tmp_path / "model"
    )
    for row in collect_rows(predictions, "coefficient", "intercept", "predicted"):
        assert row == pytest.approx((0, level, level), rel=1e-12, abs=1e-7)


@pytest.mark.parametrize(
    "points",
    [
        [(0, 2**63 - 9, 1), (1, 2**63 - 5, 1), (2, 2**63 - 1, 1)],
        [(3, -(2**63), 2), (23, 2**63 - 1, 5), (7, 0, 1)],
        [(1, 2**62, 10**12), (2, 2**61, 3 * 10**12), (20, 17, 10**13)],
    ],
    ids=["tiny slope on huge volumes", "extreme volumes", "sums beyond 38 digits"],
)
def test_weighted_fit_matches_exact_rational_arithmetic(spark, points):
    total_weight = sum(weight for *_, weight in points)
    mean_x = Fraction(sum(x * weight for x, _, weight in points), total_weight)
    mean_y = Fraction(sum(y * weight for _, y, weight in points), total_weight)
    sum_squares_x = sum(weight * (x - mean_x) ** 2 for x, _, weight in points)
    slope = (
        sum(weight * (x - mean_x) * (y - mean_y) for x, y, weight in points)
        / sum_squares_x
    )
    (actual,) = collect_rows(
        fit_lines(make_df(spark, points, WEIGHTED_POINT), weight="copies")
    )
    assert actual == pytest.approx(
        (total_weight, float(slope), float(mean_y - slope * mean_x)), rel=1e-12
    )
