"""Tests for the trip enrichment rules. Malformed lines are synthetic."""

import time

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from meterline.functions.measures import average_speed
from meterline.operators import trips
from meterline.schemas import TRIP_SCHEMA, make_schema
from tests.samples import (
    RAW_HEADER,
    at,
    make_df,
    make_messages_df,
    make_raw_line,
    collect_rows,
    collect_values,
)


def test_valid_line_is_parsed_and_enriched(spark):
    enriched_df = trips.enrich_messages(
        make_messages_df(spark, [make_raw_line()], arrived="2024-03-05 07:09:00.9")
    )
    assert collect_rows(enriched_df, *TRIP_SCHEMA.names) == [
        (
            "2",
            at("2024-03-05 07:04:09"),
            at("2024-03-05 07:08:57"),
            4,
            np.float32(1.2),
            18.0,
            "41",
            "87",
            1709622540,
        )
    ]


def test_lines_are_classified_by_first_failed_check(spark):
    nine_fields = ",".join(make_raw_line().split(",")[:9])
    cases = {
        nine_fields: "trip",
        make_raw_line(vendor="", origin=""): "trip",
        make_raw_line(flag="VendorID"): "trip",
        RAW_HEADER: "header",
        make_raw_line(origin="VendorID", pickup="soon"): "header",
        None: "short_line",
        "VendorID,cut": "short_line",
        nine_fields.rpartition(",")[0]: "short_line",
        RAW_HEADER.lower(): "bad_pickup",
        make_raw_line(pickup="2024-02-30 00:00:00", dropoff=""): "bad_pickup",
        make_raw_line(dropoff="2024-03-05", distance=""): "bad_dropoff",
        make_raw_line(distance='"1.2"', destination=""): "bad_distance",
        make_raw_line(destination=""): "no_dropoff_location",
    }
    actual = collect_rows(
        trips.classify_lines(make_messages_df(spark, list(cases))),
        "msg_offset",
        "verdict",
    )
    assert actual == list(enumerate(cases.values()))


def test_minutes_are_truncated_toward_zero(spark):
    cases = {
        "07:05:08": (0, 0.0),
        "07:05:09": (1, 72.0),
        "07:03:10": (0, 0.0),
        "07:02:39": (-1, -72.0),
    }
    lines = [
        make_raw_line(dropoff=f"2024-03-05 {dropoff_time}") for dropoff_time in cases
    ]
    actual = collect_rows(
        trips.parse_trips(make_messages_df(spark, lines)),
        "msg_offset",
        "trip_minutes",
        "avg_speed",
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_minutes_wrap_on_int32_overflow(spark):
    line = make_raw_line(dropoff="9999-01-01 00:00:00")
    minutes = (
        at("9999-01-01") - at("2024-03-05 07:04:09")
    ).total_seconds() // 60 - 2**32
    speed = np.float32(1.2) / np.float32(minutes) * np.float32(60)
    assert collect_rows(
        trips.parse_trips(make_messages_df(spark, [line])), "trip_minutes", "avg_speed"
    ) == [(minutes, speed)]


def test_average_speed_matches_float32_arithmetic_exactly(spark):
    rng = np.random.default_rng(1)
    distances = (rng.integers(-500, 5_000, 20_000) / 100).astype(np.float32)
    minutes = np.concatenate(
        [rng.integers(1, 200, 10_000), rng.integers(-(2**31), 2**31, 10_000)]
    )
    rows = list(
        zip(range(len(minutes)), distances.tolist(), minutes.tolist(), strict=True)
    )
    input_df = make_df(
        spark, rows, make_schema(place="long", distance="float", minutes="integer")
    ).repartition(2)
    actual = collect_rows(
        input_df.select("place", average_speed(col("distance"), col("minutes")))
    )
    assert [speed for _, speed in actual] == (
        distances / minutes.astype(np.float32) * np.float32(60)
    ).tolist()


@given(
    edits=st.lists(
        st.tuples(st.integers(0, 70), st.text(',0 :-Ve"\r', max_size=2)),
        min_size=40,
        max_size=80,
    )
)
def test_every_non_header_line_is_either_accepted_or_rejected(spark, edits):
    lines = [
        RAW_HEADER,
        *(
            make_raw_line()[:pos] + text + make_raw_line()[pos + 1 :]
            for pos, text in edits
        ),
    ]
    classified_df = trips.classify_lines(make_messages_df(spark, lines))
    accepted_offsets = collect_values(trips.accepted_trips(classified_df), "msg_offset")
    rejected_offsets = collect_values(trips.rejected_lines(classified_df), "msg_offset")
    assert sorted(accepted_offsets + rejected_offsets) == list(range(1, len(lines)))


def test_all_rows_in_run_share_current_ingest_timestamp(spark):
    start_time = int(time.time())
    (ingest_ts,) = set(
        collect_values(trips.with_ingest_ts_from_clock(spark.range(100)), "ingest_ts")
    )
    assert start_time <= ingest_ts <= time.time()
