"""Tests for the string parsing functions. The malformed values are synthetic."""

from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterline.functions import parsing
from tests.samples import at, evaluate_column_function

TIMES = st.datetimes(datetime(1000, 1, 1), datetime(9999, 12, 31)).map(
    lambda t: t.replace(microsecond=0, tzinfo=UTC)
)


@pytest.mark.parametrize(
    ("reader", "write"),
    [
        (parsing.parse_meter_time, "{:%Y-%m-%d %H:%M:%S}".format),
        (
            parsing.parse_loose_meter_time,
            "{0.year}-{0.month}-{0.day} {0.hour}:{0.minute}:{0.second} or so".format,
        ),
        (parsing.parse_document_time, "{:%Y-%m-%dT%H:%M:%SZ}".format),
        (parsing.parse_record_time, "{:%a %b %d %H:%M:%S UTC %Y}".format),
    ],
    ids=["meter", "loose", "document", "record"],
)
@given(times=st.lists(TIMES, min_size=30, max_size=60))
def test_valid_timestamps_round_trip(spark, reader, write, times):
    assert (
        evaluate_column_function(
            spark, reader, [write(timestamp) for timestamp in times]
        )
        == times
    )


def test_lenient_timestamp_parsing_rolls_over_out_of_range_fields(spark):
    cases = {
        "2024-02-30 00:00:00": at("2024-03-01 00:00:00"),
        "2024-03-00 07:00:00": at("2024-02-29 07:00:00"),
        "2024-12-31 24:00:60": at("2025-01-01 00:01:00"),
        "2024-13-1 0:0:0.75": at("2025-01-01 00:00:00"),
        "2024-03-05 07:04:091": None,
        "24-03-05 07:04:09": None,
    }
    assert evaluate_column_function(
        spark, parsing.parse_loose_meter_time, list(cases)
    ) == list(cases.values())


def test_parses_local_times_around_dst_transitions(spark):
    cases = {
        "2024-03-10 01:59:59": at("2024-03-10 06:59:59"),
        "2024-03-10 02:30:00": at("2024-03-10 07:30:00"),
        "2024-11-03 01:30:00": at("2024-11-03 05:30:00"),
    }
    actual = evaluate_column_function(
        spark,
        lambda text: parsing.parse_meter_time(text, "America/New_York"),
        list(cases),
    )
    assert actual == list(cases.values())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_accepts_only_finite_decimals(spark, with_settings, ansi):
    with_settings({"spark.sql.ansi.enabled": ansi})
    cases = {".5": 0.5, "7.": 7.0, " +25e-2 ": 0.25, "-1E1": -10.0}
    cases |= dict.fromkeys(
        ["", ".", "1f", "0x1p1", "NaN", "Infinity", "1e39", "1\n", "\t1", "١", None]
    )
    assert evaluate_column_function(spark, parsing.parse_number, list(cases)) == list(
        cases.values()
    )


def test_parse_volume_strips_thousands_separators(spark):
    cases = {
        "2,286": 2286,
        " -1,456 ": -1456,
        "87": 87,
        "9,223,372,036,854,775,807": 2**63 - 1,
    }
    cases |= dict.fromkeys(["", ",", "12.5", "1 250", "9223372036854775808", None])
    assert evaluate_column_function(spark, parsing.parse_volume, list(cases)) == list(
        cases.values()
    )


def test_rejects_very_long_field_without_regex_backtracking(spark):
    assert evaluate_column_function(
        spark, parsing.parse_number, ["1" * 500_000 + "x", " " * 500_000]
    ) == [None, None]
