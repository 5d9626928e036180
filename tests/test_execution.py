"""Properties of the physical plans that matter at scale."""

import re

import pytest
from pyspark.sql.functions import col

from meterline.operators.documents import trip_documents_with_ids
from meterline.operators.messages import decode_records, output_messages
from meterline.operators.trips import enrich_messages
from meterline.plans import forecasts, indexes, reports, table, trips
from meterline.sources.datasets import read_table
from meterline.storage import scratch

# The JVM interprets methods with more bytecode than this and never JIT-compiles them.
MAX_JIT_METHOD_BYTES = 8_000


@pytest.fixture
def explained(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_enrichment_is_one_stage_that_splits_each_line_once(
    spark, ordinary_data, explained
):
    plan = explained(
        trips.enrich_trips(spark, ordinary_data).filter(
            "distance > 1 AND pickup_location_id = '87'"
        )
    )
    assert "Exchange" not in plan
    assert "Python" not in plan
    assert plan.count("split(") == 1


def test_each_document_is_parsed_once(spark, ordinary_data, explained):
    plan = explained(
        indexes.decode_trip_documents(spark, ordinary_data).filter("distance > 1")
    )
    assert plan.count('{"items":[') == 1


def test_hot_path_codegen_stays_within_jit_method_limit(
    spark, ordinary_data, explained
):
    enriched_df = enrich_messages(read_table(spark, ordinary_data, "trip_messages"))
    hot_paths = [
        output_messages(enriched_df),
        trip_documents_with_ids(enriched_df),
        decode_records(
            read_table(spark, ordinary_data, "output_messages"), "msg_value"
        ),
        trips.recover_lenient_times(spark, ordinary_data),
        forecasts.hourly_series(spark, ordinary_data),
    ]
    for df in hot_paths:
        method_sizes = [
            int(size)
            for size in re.findall(r"maxMethodCodeSize:(\d+)", explained(df, "codegen"))
        ]
        assert max(method_sizes) <= MAX_JIT_METHOD_BYTES


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, ordinary_data, explained
):
    plan = explained(reports.speed_by_hour_of_week(spark, ordinary_data), "formatted")
    assert "LessThanOrEqual(trip_minutes,180)" in plan
    assert (
        "ReadSchema: struct<pickup_ts:timestamp,trip_minutes:int,distance:float,avg_speed:float>"
        in plan
    )
    filtered_df = trips.enrich_trips(spark, ordinary_data).filter(
        col("partition_id") == 3
    )
    assert "EqualTo(partition_id,3)" in explained(filtered_df, "formatted")


@pytest.mark.parametrize(
    "plan", [forecasts.sample_plot_points, reports.busiest_pickup_locations]
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, ordinary_data, explained, plan
):
    assert re.search(
        r"WindowGroupLimit .* Partial", explained(plan(spark, ordinary_data))
    )


@pytest.mark.parametrize(
    ("plan", "shuffles"),
    [
        (forecasts.daily_location_trend, 1),
        (forecasts.midday_forecast_backtest, 1),
        (forecasts.trend_fit_quality, 2),
        (reports.route_travel_times, 2),
        (table.audit_stored_measures, 0),
        (table.reconcile_sinks, 2),
    ],
)
def test_number_of_shuffles(spark, ordinary_data, explained, plan, shuffles):
    assert explained(plan(spark, ordinary_data)).count("Exchange ") == shuffles


def test_intermediate_tables_are_materialized_to_shared_storage(spark):
    (file,) = scratch.materialize(spark.range(0, 3, 1, 1), "numbers").inputFiles()
    assert spark.conf.get(scratch.SHARED_FOLDER_SETTING) in file


def test_cluster_never_falls_back_to_local_scratch_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "meterline.test.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        scratch.create_scratch_dir(spark, "numbers")
