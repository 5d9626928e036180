"""Encoding and decoding of output records and search documents."""

import json

import numpy as np
from pyspark.sql.functions import isnull

from meterline.functions.records import encode_record, format_float
from meterline.operators.documents import decode_documents, trip_documents
from meterline.operators.messages import decode_records
from meterline.schemas import MEASURED_TRIP_SCHEMA, TRIP_SCHEMA, make_schema
from tests.awkward_dataset import IDS
from tests.samples import (
    at,
    evaluate_column_function,
    make_df,
    collect_rows,
    make_stored_trip,
    collect_values,
)

TRIPS = [
    *(
        make_stored_trip(
            vendor_id=id_value,
            pickup_location_id=id_value,
            dropoff_location_id=id_value,
        )
        for id_value in IDS
    ),
    make_stored_trip(
        pickup_ts=at("1500-02-28 23:59:59"),
        trip_minutes=-(2**31),
        distance=3.4e38,
        avg_speed=1e-44,
    ),
]


def test_encodes_trip_as_csv_record(spark):
    records_df = make_df(
        spark,
        [make_stored_trip(), make_stored_trip(pickup_ts=None, distance=None)],
        TRIP_SCHEMA,
    ).select(encode_record())
    assert collect_rows(records_df) == [
        ("2,,Mon Feb 05 07:08:57 UTC 2024,4,,18.0,41,87",),
        (
            "2,Mon Feb 05 07:04:09 UTC 2024,Mon Feb 05 07:08:57 UTC 2024,4,1.2,18.0,41,87",
        ),
    ]


def test_format_float_scientific_notation_thresholds(spark):
    cases = {
        12: "12.0",
        -0.0: "-0.0",
        0.001: "0.001",
        2.5e-5: "2.5E-5",
        9999999: "9999999.0",
        1e7: "1.0E7",
    }
    cases |= {
        -227112864: "-2.2711286E8",
        1e20: "1.0E20",
        1e-10: "1.0E-10",
        float("inf"): "Infinity",
    }
    assert evaluate_column_function(
        spark, format_float, [float(number) for number in cases], "float"
    ) == list(cases.values())


def test_floats_of_any_magnitude_use_shortest_representation(spark):
    numbers = (
        np.random.default_rng(2)
        .integers(1 << 23, 255 << 23, 20_000, dtype=np.uint32)
        .view(np.float32)
    )
    actual = evaluate_column_function(spark, format_float, numbers.tolist(), "float")
    assert [float(text) for text in actual] == [
        float(np.format_float_scientific(number)) for number in numbers
    ]


def test_powers_of_two_use_shortest_representation(spark):
    cases = {
        2.0**87: "1.5474251E26",
        -(2.0**90): "-1.2379401E27",
        2.0**-96: "1.2621775E-29",
    }
    assert evaluate_column_function(spark, format_float, list(cases), "float") == list(
        cases.values()
    )
    powers = [2.0**exponent for exponent in range(-126, 128)]
    actual = evaluate_column_function(spark, format_float, powers, "float")
    assert [float(text) for text in actual] == [
        float(np.format_float_scientific(np.float32(n))) for n in powers
    ]


def test_trip_records_round_trip(spark):
    trips_df = make_df(spark, TRIPS, TRIP_SCHEMA)
    decoded_df = decode_records(
        trips_df.select(encode_record().alias("line")), "line"
    ).filter(isnull("reason"))
    assert collect_rows(decoded_df, *MEASURED_TRIP_SCHEMA.names) == collect_rows(
        trips_df, *MEASURED_TRIP_SCHEMA.names
    )


def test_trip_document_is_routed_to_index_by_ingestion_date(spark):
    trip = make_stored_trip(ingest_ts=int(at("2024-03-01 23:59:59").timestamp()))
    assert collect_rows(
        trip_documents(make_df(spark, [trip], TRIP_SCHEMA), prefix="rides_")
    ) == [
        (
            "rides_20240301",
            '{"vendorID":"2","puDT":"2024-02-05T07:04:09Z","doDT":"2024-02-05T07:08:57Z","diffDT":4,"distance":1.2,'
            '"avgSpeed":18.0,"puLID":"41","doLID":"87","ts":1709337599}',
        )
    ]


def test_documents_omit_null_and_non_finite_values(spark):
    trip = make_stored_trip(
        vendor_id=None, distance=float("nan"), avg_speed=float("-inf")
    )
    (doc,) = collect_values(trip_documents(make_df(spark, [trip], TRIP_SCHEMA)), "doc")
    assert list(json.loads(doc)) == ["puDT", "doDT", "diffDT", "puLID", "doLID", "ts"]


def test_trip_documents_round_trip(spark):
    trips_df = make_df(spark, TRIPS, TRIP_SCHEMA)
    for bare_ids in (True, False):
        assert collect_rows(
            decode_documents(trip_documents(trips_df), bare_ids), *TRIP_SCHEMA.names
        ) == collect_rows(trips_df)


def decode_to_rows(spark, docs, *columns, bare_ids=True):
    docs_df = make_df(
        spark, list(enumerate(docs)), make_schema(place="long", doc="string")
    )
    return [
        row[1:]
        for row in collect_rows(decode_documents(docs_df, bare_ids), "place", *columns)
    ]


def test_unquoted_ids_are_preserved_verbatim_unless_strings_are_required(spark):
    ids = ["2.50", "1E1", "-0", "1e400", "7" * 1_200, "true"]
    docs = [
        f'{{"note":"1, \\"2\\", 3\\\\","vendorID": {text} ,"puLID":"{text}"}}'
        for text in ids
    ]
    assert decode_to_rows(spark, docs, "vendor_id", "pickup_location_id") == [
        (text, text) for text in ids
    ]
    assert decode_to_rows(
        spark, docs, "vendor_id", "pickup_location_id", bare_ids=False
    ) == [(None, text) for text in ids]


def test_oversized_value_does_not_affect_other_columns(spark):
    fields = [
        '"ts":' + "9" * 1_200,
        '"extra":[0.' + "9" * 1_200 + "]",
        '"extra":' + "[" * 5_000 + "]" * 5_000,
    ]
    docs = [f'{{"vendorID":"[2]",{field},"diffDT":4}}' for field in fields]
    assert (
        decode_to_rows(spark, docs, "vendor_id", "trip_minutes", "ingest_ts")
        == [("[2]", 4, None)] * 3
    )


def test_malformed_number_invalidates_document(spark):
    docs = [
        f'{{"vendorID":"2",{field}}}'
        for field in ('"ts":01', '"ts":1.', '"ts":-', '"ts":+1', '"ts":1 2', "1:2")
    ]
    assert decode_to_rows(spark, docs, "vendor_id") == [(None,)] * 6
