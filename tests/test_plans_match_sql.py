"""Tests that every plan with an exact SQL equivalent returns the same rows as its reference query."""

import pytest

from meterline.operators.documents import decode_documents
from meterline.plans import (
    forecasts,
    forecasts_sql,
    indexes,
    indexes_sql,
    live,
    live_sql,
    reports,
    reports_sql,
    table,
    table_sql,
    topics,
    topics_sql,
    trips,
    trips_sql,
)
from tests.comparison import assert_matches_sql, pair_plans_with_sql
from tests.samples import collect_rows

EXACT_PLANS = pair_plans_with_sql(
    (trips, trips_sql),
    (topics, topics_sql),
    (table, table_sql),
    (indexes, indexes_sql),
    (reports, reports_sql),
    (forecasts, forecasts_sql),
    (live, live_sql),
)


@pytest.mark.parametrize(("plan", "sql"), EXACT_PLANS)
def test_plan_matches_reference_sql(spark, data_dir, plan, sql):
    assert_matches_sql(plan(spark, data_dir), sql, data_dir)


def test_keyed_trips_have_sequence_numbers_and_one_partition_per_key(spark, data_dir):
    result = topics.publish_keyed_trips(spark, data_dir)
    assert_matches_sql(
        result.drop("out_partition"), topics_sql.KEYED_TRIP_SEQUENCE, data_dir
    )
    partition_assignments = set(collect_rows(result, "out_key", "out_partition"))
    assert len(partition_assignments) == len({key for key, _ in partition_assignments})
    assert all(
        0 <= partition < topics.KEYED_PARTITIONS
        for _, partition in partition_assignments
    )


def test_indexed_documents_decode_to_source_trips(spark, data_dir):
    decoded = decode_documents(indexes.trip_index_documents(spark, data_dir)).drop(
        "doc"
    )
    assert_matches_sql(decoded, indexes_sql.INDEXED_TRIPS, data_dir)


def test_stored_trips_round_trip_through_json_documents(spark, data_dir):
    decoded = decode_documents(indexes.encode_trip_json(spark, data_dir)).drop("doc")
    assert_matches_sql(decoded, indexes_sql.DOCUMENTED_STORED_TRIPS, data_dir)


def test_bulk_requests_include_every_trip(spark, data_dir):
    result = indexes.bulk_index_requests(spark, data_dir, per_request=300)
    assert_matches_sql(
        result.drop("requests"), indexes_sql.DOCUMENTS_BY_INDEX, data_dir
    )
    assert all(
        count / 300 <= requests <= count
        for count, requests in collect_rows(result, "documents", "requests")
    )


def test_compressed_exports_match_source_table_totals(spark, data_dir):
    result = table.export_compressed_trips(spark, data_dir)
    assert_matches_sql(
        result.drop("copy_bytes"), table_sql.TOTALS_BY_CODEC_AND_VENDOR, data_dir
    )
    assert result.filter("copy_bytes <= 0").isEmpty()
