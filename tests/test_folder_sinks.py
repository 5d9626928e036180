"""Sinks that write one directory per delivery: log tables, keyed tables and the CSV archive."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, format_string

from meterline.functions.records import RECORD_HEADER
from meterline.schemas import make_schema
from meterline.sinks.archive import CsvArchive
from meterline.sinks.keyed_table import KeyedTable
from meterline.sinks.log_table import LogTable
from meterline.storage.delivery import Delivery
from meterline.storage.paths import StoragePath
from tests.samples import Outage, make_df, collect_rows, collect_values

KEY = make_schema(key="string")
COUNT = make_schema(count="long")


def counts(spark, counts_by_key):
    return make_df(spark, list(counts_by_key.items()), make_schema(KEY, COUNT))


def test_log_append_is_idempotent_per_delivery(spark, tmp_path):
    log = LogTable(spark, tmp_path / "log", make_schema(id="long"))
    assert log.read().isEmpty()
    for label in ("first", "first", "second"):
        log.append(spark.range(2), Delivery(label))
    assert collect_values(log.read(), "id") == [0, 0, 1, 1]


def test_failed_write_commits_no_rows(spark, tmp_path):
    log = LogTable(spark, tmp_path, make_schema(id="long"))
    with pytest.raises(Exception, match="disk full"):
        log.append(
            spark.range(0, 8, 1, 4).filter(expr("id < 7 OR raise_error('disk full')")),
            Delivery("batch"),
        )
    assert log.read().isEmpty()
    log.append(spark.range(8), Delivery("batch", repeated=True))
    assert collect_values(log.read(), "id") == list(range(8))


@pytest.mark.parametrize("files_moved", [0, 2, 4])
def test_retry_completes_interrupted_object_store_move(
    spark, tmp_path, monkeypatch, files_moved
):
    def move_files_then_fail(staging_dir, target_dir):
        for file in sorted(Path(staging_dir).glob("part-*"))[:files_moved]:
            Path(target_dir).mkdir(exist_ok=True)
            shutil.move(file, target_dir)
        raise Outage

    log = LogTable(spark, tmp_path, make_schema(id="long"))
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(StoragePath, "move_to", move_files_then_fail)
        log.append(spark.range(0, 8, 1, 4), Delivery("batch"))
    for _ in range(2):
        log.append(spark.range(8), Delivery("batch", repeated=True))
        assert collect_values(log.read(), "id") == list(range(8))


def test_upsert_keeps_latest_row_per_key(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, KEY, COUNT)
    table.upsert(counts(spark, {"a": 1, "b": 2, None: 3}))
    table.upsert(counts(spark, {"b": None, None: 0, "": 5}))
    assert collect_rows(table.read()) == [(None, 0), ("", 5), ("a", 1), ("b", None)]
    table.upsert(
        counts(spark, {"z": 9, "a": 0, None: 0}).withColumn(
            "removed", col("count") == 0
        )
    )
    assert collect_rows(table.read()) == [("", 5), ("b", None), ("z", 9)]


def test_accumulate_is_idempotent_and_snapshots_limit_directory_count(spark, tmp_path):
    KeyedTable(spark, tmp_path, KEY, COUNT).upsert(
        counts(spark, {"old": 1}), Delivery("earlier-run")
    )
    table = KeyedTable(spark, tmp_path, KEY, COUNT, fold_every=2)
    for batch_id in range(7):
        for is_retry in (False, True):
            table.accumulate(
                counts(spark, {"a": 1, None: batch_id}),
                Delivery(f"batch-{batch_id}", is_retry),
            )
    assert collect_rows(table.read()) == [(None, 21), ("a", 7), ("old", 1)]
    data_dirs = sorted({file.parent for file in tmp_path.rglob("*.parquet")})
    assert len(data_dirs) <= 7
    assert data_dirs[0].name.endswith("earlier-run")


def test_archive_repeats_header_and_uses_crlf_line_endings(spark, tmp_path):
    messages_df = spark.range(0, 500, 1, 2).select(
        format_string(' "é", %d', "id").alias("msg_value")
    )
    archive = CsvArchive(spark, tmp_path, headers_per_file=2)
    archive.append(messages_df)
    block_sizes_by_file = []
    for file in tmp_path.glob("*/part-*"):
        before_header, *blocks = (
            file.read_bytes().decode().split(RECORD_HEADER + "\r\n")
        )
        assert before_header == ""
        assert all(
            block.count("\n") == block.count("\r\n") and block.endswith("\r\n")
            for block in blocks
        )
        block_sizes_by_file.append([block.count("\r\n") for block in blocks])
    assert sorted(block_sizes_by_file) == [[50], [50], [100, 100], [100, 100]]
    assert collect_rows(archive.read()) == collect_rows(messages_df)
