"""Tests that a small batch lists, reads and writes only the data it affects, regardless of the job's history size."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from meterline.schemas import MESSAGE_SCHEMA, make_schema
from meterline.sinks.document_index import DocumentIndex
from meterline.sinks.keyed_table import KeyedTable, day_partition
from meterline.sources.topics import FolderTopic
from meterline.storage.delivery import Delivery, PersistentCounter
from meterline.storage.paths import StoragePath
from meterline.streaming.sessions import FeedSessionStore
from meterline.streaming.trends import ProvisionalForecastStore
from tests.samples import Outage, at, fail, make_df, collect_rows, collect_values

START = at("2024-01-01 00:00")
HOUR = make_schema(hour="timestamp")
VOLUME = make_schema(volume="long")


def make_hourly_df(spark, *hour_offsets, name="hour"):
    rows = [(START + timedelta(hours=offset), 1) for offset in hour_offsets]
    return make_df(spark, rows, make_schema(make_schema(**{name: "timestamp"}), VOLUME))


def count_parquet_rows(files):
    return sum(
        pq.read_metadata(str(file).removeprefix("file://")).num_rows for file in files
    )


@pytest.fixture
def traffic(tmp_path, monkeypatch):
    """Provide a function that runs an action and returns the number of keyed table rows read and written."""

    def measure_io(action):
        files_read = set()
        original_versions = KeyedTable._versions
        existing_files = set(tmp_path.rglob("*.parquet"))

        def versions_spy(*args):
            df = original_versions(*args)
            files_read.update(df.inputFiles())
            return df

        with monkeypatch.context() as patch:
            patch.setattr(KeyedTable, "_versions", versions_spy)
            action()
        return count_parquet_rows(files_read), count_parquet_rows(
            set(tmp_path.rglob("*.parquet")) - existing_files
        )

    return measure_io


@pytest.fixture
def fold_at_once(monkeypatch):
    monkeypatch.setattr("meterline.sinks.keyed_table._FOLD_BYTES", 0)


def test_counter_handles_digit_carry_and_skips_claimed_values(
    spark, tmp_path, monkeypatch
):
    counter = PersistentCounter(StoragePath(spark, tmp_path))
    assert (counter.value(), counter.advance(), counter.value()) == (0, 1, 1)
    (counter.folder / "000/999/999").touch()
    assert (counter.advance(), counter.value()) == (1_000_000, 1_000_000)
    monkeypatch.setattr(counter, "value", lambda: 999_998)
    assert counter.advance() == 1_000_001


def test_send_does_not_list_previous_deliveries(spark, tmp_path, monkeypatch):
    for batch_id in range(5_100):
        delivery = Delivery(f"job-{batch_id:010d}")
        Path(tmp_path, delivery.group, delivery.label).mkdir(parents=True)
    listed, list_names = [], StoragePath.names
    monkeypatch.setattr(
        StoragePath,
        "names",
        lambda path: listed.extend(list_names(path)) or list_names(path),
    )
    topic = FolderTopic(spark, tmp_path)
    messages_df = spark.range(1).select(lit("new").alias("msg_value"))
    for batch_id in (17, 5_100, 5_100):
        topic.send(messages_df, Delivery(f"job-{batch_id:010d}"))
    assert len(listed) < 10 and len(list(tmp_path.iterdir())) < 10
    assert count_parquet_rows(tmp_path.rglob("*.parquet")) == 1


def test_time_keyed_table_reads_and_compacts_only_affected_partitions(
    spark, tmp_path, traffic, fold_at_once
):
    table = KeyedTable(spark, tmp_path, HOUR, VOLUME, day_partition("hour"))
    table.upsert(make_hourly_df(spark, *range(24 * 30)))
    table.upsert(make_hourly_df(spark, 24 * 30))
    rows_read, rows_written = traffic(
        lambda: table.accumulate(make_hourly_df(spark, 5))
    )
    assert (rows_read, rows_written) == (24 + 1, 1 + 1)
    assert collect_values(table.read(), "volume") == [1] * (24 * 30) + [2]


def test_compaction_is_atomic_and_preserves_deletes(
    spark, tmp_path, monkeypatch, fold_at_once
):
    table = KeyedTable(spark, tmp_path, HOUR, VOLUME, day_partition("hour"))
    table.upsert(make_hourly_df(spark, 0, 24))
    table.upsert(make_hourly_df(spark, 0).withColumn("removed", lit(True)))
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(PersistentCounter, "advance", fail)
        table.accumulate(make_hourly_df(spark, 24), Delivery("batch"))
    assert collect_rows(table.read()) == collect_rows(make_hourly_df(spark, 24))
    reopened_table = KeyedTable(spark, tmp_path, HOUR, VOLUME, day_partition("hour"))
    for label in ("batch", "batch", "next"):
        reopened_table.accumulate(make_hourly_df(spark, 24), Delivery(label))
    assert collect_rows(reopened_table.read()) == [(START + timedelta(days=1), 3)]


def test_forecast_reads_only_recent_partitions(spark, tmp_path, traffic, fold_at_once):
    forecasts = ProvisionalForecastStore(spark, tmp_path)
    forecasts.publish(
        make_hourly_df(spark, *range(24 * 30 - 1), name="minute_start"), Delivery()
    )
    forecasts.publish(
        make_hourly_df(spark, 24 * 30 - 1, name="minute_start"), Delivery()
    )
    rows_read, _ = traffic(
        lambda: forecasts.publish(
            make_hourly_df(spark, 24 * 30, name="minute_start"), Delivery()
        )
    )
    assert rows_read <= 3 * 24 + 1
    assert collect_rows(forecasts.read(), "window_hours", "forecast") == [(5, 1.0)] * 3


def test_new_message_rewrites_only_the_extended_session(
    spark, tmp_path, traffic, fold_at_once
):
    def ingest_messages(*minutes):
        messages = [
            (0, minute, START + timedelta(minutes=minute), None, None)
            for minute in minutes
        ]
        sessions.absorb(make_df(spark, messages, MESSAGE_SCHEMA), Delivery())

    sessions = FeedSessionStore(spark, tmp_path)
    minutes_per_month = 30 * 24 * 60
    ingest_messages(*range(0, minutes_per_month, 60))
    ingest_messages(minutes_per_month + 60)
    rows_read, rows_written = traffic(lambda: ingest_messages(minutes_per_month + 70))
    assert (rows_read, rows_written) == (1, 1 + 2)
    assert collect_values(sessions.read(), "messages") == [1] * (24 * 30) + [2]


def test_update_reads_only_affected_partition_of_target_index(
    spark, tmp_path, traffic, fold_at_once
):
    def make_documents(count, version, indexes=1):
        columns = [
            f"concat('day', id % {indexes}) AS index_name",
            "string(id) AS doc_id",
            f"{version}L AS doc_version",
        ]
        return spark.range(count).selectExpr(*columns, "'text' AS doc")

    index = DocumentIndex(spark, tmp_path)
    index.add(make_documents(3_200, 1, indexes=2))
    index.merge(make_documents(3_200, 2, indexes=2))
    index.merge(make_documents(1, 3))
    rows_read, rows_written = traffic(lambda: index.merge(make_documents(1, 4)))
    assert rows_read < 150 and rows_written < 150
    assert (
        count_parquet_rows(index._added(beside=make_documents(1, 5)).inputFiles())
        == 1_600
    )
    assert collect_values(index.read(), "doc_version") == [2] * 3_199 + [4]
