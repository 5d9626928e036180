"""Tests for bucket, topic and hourly CSV sources."""

import gzip
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, spark_partition_id

from meterline.operators.messages import KEYED_HEADERS_SCHEMA, keyed_messages
from meterline.operators.trips import parse_trips
from meterline.schemas import make_schema
from meterline.sources.bucket import Bucket, UnreadableObjectsError
from meterline.sources.hourly_csv import HourlyCsv
from meterline.sources.topics import FolderTopic
from meterline.storage.paths import StoragePath
from tests.samples import (
    at,
    make_df,
    make_messages_df,
    make_raw_line,
    collect_rows,
    collect_values,
    write_files,
)


def test_bucket_preserves_object_keys_and_skips_marker_files(spark, tmp_path):
    objects = {
        "trip exports/a (retry) [1].csv": "ab\n",
        "50% + 1/x=y#?.csv": "é\n",
        "top.csv": "\n",
    }
    markers = ["_SUCCESS", ".gone.csv.crc", "_temporary/0/a.csv", ".top.csv.part"]
    root = write_files(
        tmp_path / "raw files [new]", objects | dict.fromkeys(markers, "x")
    )
    bucket = Bucket(spark, root, ignore=[".*.part"])
    assert collect_rows(bucket.objects()) == sorted(
        (key, len(text.encode())) for key, text in objects.items()
    )
    assert collect_rows(bucket.lines()) == sorted(
        (key, text[:-1]) for key, text in objects.items()
    )


def test_bucket_lists_hidden_and_empty_objects_and_raises_on_unreadable_ones(
    spark, tmp_path
):
    objects = {
        "a.csv": "a\n",
        "_2024.csv": "b\n",
        "_late/c.csv": "c\n",
        "empty.csv": "",
        "_day=1/d.csv": "d\n",
    }
    bucket = Bucket(spark, write_files(tmp_path, objects))
    assert collect_rows(bucket.objects()) == sorted(
        (key, len(text)) for key, text in objects.items()
    )
    for read in (bucket.lines, bucket.numbered_lines, bucket.stream_lines):
        with pytest.raises(UnreadableObjectsError, match=": _2024.csv, _late/c.csv$"):
            read()
    assert collect_values(
        Bucket(spark, tmp_path, ignore=["_2*", "_late"]).lines(), "line_text"
    ) == ["a", "d"]


def test_bucket_accepts_url_or_single_compressed_file(spark, tmp_path):
    (tmp_path / "day one.csv.gz").write_bytes(gzip.compress(b"first\r\nsecond"))
    for path in (f"file://{tmp_path}/", tmp_path / "day one.csv.gz"):
        assert collect_rows(Bucket(spark, path).lines()) == [
            ("day one.csv.gz", "first"),
            ("day one.csv.gz", "second"),
        ]


def test_storage_path_lists_names_with_special_characters(spark, tmp_path):
    names = [",", "a, b", "{x}", "é 50%"]
    folder = write_files(tmp_path / "one, two", dict.fromkeys(names, ""))
    for path in (folder, f"file://{folder}/", os.path.relpath(folder)):
        assert StoragePath(spark, path).names() == names
    assert StoragePath(spark, tmp_path / "missing").names() == []


def test_bucket_root_has_trailing_slash(spark):
    root = StoragePath(spark, "s3a://rides")
    assert (str(root), str(root / "2024" / "march")) == (
        "s3a://rides/",
        "s3a://rides/2024/march",
    )


def test_line_numbers_are_consecutive_across_file_splits(
    spark, tmp_path, with_settings
):
    with_settings(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    line_counts = {"long.csv": 2_000, "short.csv": 3}
    write_files(
        tmp_path,
        {
            key: "".join(f"{i + 1}\n" for i in range(count))
            for key, count in line_counts.items()
        },
    )
    expected = [
        (key, i + 1, str(i + 1))
        for key, count in line_counts.items()
        for i in range(count)
    ]
    assert collect_rows(Bucket(spark, tmp_path).numbered_lines()) == expected


@pytest.mark.parametrize("read", [Bucket.objects, Bucket.lines, Bucket.stream_lines])
def test_missing_bucket_raises(spark, tmp_path, read):
    with pytest.raises((AnalysisException, FileNotFoundError), match="does not exist"):
        read(Bucket(spark, tmp_path / "missing"))


def test_offsets_are_unique_per_partition_and_increase_across_sends(spark, tmp_path):
    topic = FolderTopic(spark, tmp_path)
    for value in ("early", "late"):
        topic.send(spark.range(0, 50, 1, 3).select(lit(value).alias("msg_value")))
    sent = collect_rows(topic.read(), "msg_offset", "partition_id", "msg_value")
    assert len({row[:2] for row in sent}) == 100
    assert [value for *_, value in sent] == ["early"] * 50 + ["late"] * 50


def test_keyed_topic_preserves_order_per_key(spark, tmp_path):
    topic = FolderTopic(spark, tmp_path, KEYED_HEADERS_SCHEMA)
    keyed_df = keyed_messages(
        parse_trips(
            make_messages_df(
                spark, [make_raw_line(origin=str(n % 5)) for n in range(40)]
            )
        ),
        3,
    )
    topic.send_in_order(keyed_df)
    consumed = collect_rows(
        topic.read(), "partition_id", "msg_offset", "msg_key", "source_offset"
    )
    for key in range(5):
        assert [
            offset for *_, msg_key, offset in consumed if msg_key == str(key)
        ] == list(range(key, 40, 5))
    with pytest.raises(ValueError, match="already holds"):
        topic.send_in_order(keyed_df)


def test_hourly_csv_quotes_only_volumes_with_thousands_separators(spark, tmp_path):
    rows = [(at("2024-03-05 07:00:00"), 1_234_567), (at("2024-12-25 23:00:00"), 87)]
    HourlyCsv(spark, tmp_path / "out").write(
        make_df(spark, rows, make_schema(hour_start="timestamp", volume="long"))
    )
    lines = set(collect_values(Bucket(spark, tmp_path / "out").lines(), "line_text"))
    assert lines == {
        "Hourly,Trading volume",
        '2024/3/5 7:00,"1,234,567"',
        "2024/12/25 23:00,87",
    }


def test_large_hourly_csv_can_be_split_across_partitions(
    spark, tmp_path, with_settings
):
    with_settings({"spark.sql.files.maxPartitionBytes": "1000"})
    write_files(
        tmp_path,
        {"long.csv": "Hourly,Trading volume\n" + '2024/3/5 7:00,"1,200"\n' * 300},
    )
    hourly_df = (
        HourlyCsv(spark, tmp_path, split=True)
        .read()
        .withColumn("task", spark_partition_id())
    )
    assert collect_values(hourly_df, "trading_volume") == ["1,200"] * 300
    assert len(set(collect_values(hourly_df, "task"))) > 5


def test_hourly_csv_resolves_columns_by_name(spark, tmp_path):
    write_files(
        tmp_path,
        {"wide.csv": 'Trading volume,Note,Hourly\n"1,200",busy,2024/3/5 7:00\n'},
    )
    custom_header_csv = HourlyCsv(spark, tmp_path, ["Trading volume", "Note", "Hourly"])
    assert collect_rows(custom_header_csv.read(), "hourly", "trading_volume") == [
        ("2024/3/5 7:00", "1,200")
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        HourlyCsv(spark, tmp_path).read().collect()
