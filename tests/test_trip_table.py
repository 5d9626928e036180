"""Tests for the trip table and the jobs that rewrite and export it."""

from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from meterline.jobs import loading, maintenance
from meterline.operators.trips import classify_lines, rejected_lines
from meterline.schemas import TRIP_SCHEMA, make_schema
from meterline.session import run_concurrently
from meterline.sinks.catalog_table import PositionalTable
from meterline.sinks.exports import CompressedExport
from meterline.sinks.trip_table import TripTable
from meterline.sources.datasets import read_table
from meterline.storage.delivery import Delivery
from tests.samples import (
    Outage,
    at,
    fail,
    make_df,
    make_messages_df,
    make_raw_line,
    collect_rows,
    make_stored_trip,
)

MONDAY = date(2024, 2, 5)
TUESDAY = date(2024, 2, 6)


def make_trips_df(spark, *days, **overrides):
    pickups = [at(f"{day} 23:30:00") if day else None for day in days]
    return make_df(
        spark,
        [make_stored_trip(pickup_ts=pickup, **overrides) for pickup in pickups],
        TRIP_SCHEMA,
    )


def layout(table):
    return collect_rows(maintenance.file_layout(table.read()))


def read_footer_codec(spark, file):
    if file.suffix == ".parquet":
        return pq.read_metadata(file).row_group(0).column(0).compression
    orc = spark._jvm.org.apache.orc.OrcFile
    path = spark._jvm.org.apache.hadoop.fs.Path(str(file))
    return (
        orc.createReader(path, orc.readerOptions(spark._jsc.hadoopConfiguration()))
        .getCompressionKind()
        .name()
    )


def reopen_table(table):
    """Drop the catalog entry and reopen the table from its location, simulating a session with an empty catalog."""
    table.spark.sql(f"DROP TABLE {table.name}")
    return TripTable.at(table.spark, table.location)


@pytest.fixture
def table(spark, tmp_path):
    return TripTable.at(spark, tmp_path / "the city's trips")


@pytest.fixture
def fragmented(spark, table):
    for _ in range(3):
        table.append(make_trips_df(spark, *[MONDAY] * 20, TUESDAY, None))
    return table


def test_append_partitions_by_pickup_date_and_uses_snappy(
    spark, table, tmp_path, with_settings
):
    with_settings({"spark.sql.parquet.compression.codec": "gzip"})
    table.append(make_trips_df(spark, MONDAY, MONDAY, None))
    table.append(make_trips_df(spark, TUESDAY).select(*reversed(TRIP_SCHEMA.names)))
    assert layout(table) == [(None, 1, 1), (MONDAY, 1, 2), (TUESDAY, 1, 1)]
    assert collect_rows(table.read(), *TRIP_SCHEMA.names) == collect_rows(
        make_trips_df(spark, None, MONDAY, MONDAY, TUESDAY)
    )
    assert {read_footer_codec(spark, file) for file in tmp_path.rglob("*.parquet")} == {
        "SNAPPY"
    }


def test_existing_table_preserves_schema_partitioning_and_codec(spark, tmp_path):
    columns_ddl = ", ".join(
        f"{field.name} {field.dataType.simpleString()}"
        for field in reversed(TRIP_SCHEMA.fields)
    )
    spark.sql(
        f"CREATE TABLE old_trips ({columns_ddl}, pickup_date date) USING orc OPTIONS (compression 'lzo') "
        f"PARTITIONED BY (pickup_date, vendor_id) LOCATION '{tmp_path}'"
    )
    table = TripTable(spark, "default.old_trips")
    table.append(make_trips_df(spark, MONDAY).withColumn("loaded_by", lit("files")))
    assert collect_rows(table.read(), *TRIP_SCHEMA.names) == collect_rows(
        make_trips_df(spark, MONDAY)
    )
    assert [
        read_footer_codec(spark, file) for file in tmp_path.glob("*/vendor_id=2/*.orc")
    ] == ["LZO"]
    with pytest.raises(ValueError, match="can only be replaced"):
        table.replace_dates(make_trips_df(spark, MONDAY))
    with pytest.raises(ValueError, match="is kept in"):
        TripTable.at(spark, tmp_path / "elsewhere", "old_trips")


def test_retried_delivery_appends_only_missing_rows(spark, table):
    table.append(make_trips_df(spark, MONDAY, None), Delivery("batch"))
    for _ in range(2):
        table.append(
            make_trips_df(spark, MONDAY, MONDAY, TUESDAY, None),
            Delivery("batch", repeated=True),
        )
        assert collect_rows(table.read(), "pickup_date") == [
            (None,),
            (MONDAY,),
            (MONDAY,),
            (TUESDAY,),
        ]


def test_retried_delivery_recovers_unregistered_partition(spark, table):
    make_trips_df(spark, MONDAY).write.parquet(
        str(table.location / f"pickup_date={MONDAY}")
    )
    table.append(make_trips_df(spark, MONDAY), Delivery("batch", repeated=True))
    assert table.read().count() == 1


def test_append_ignores_uncommitted_files_from_killed_run(spark, table):
    uncommitted_path = (
        table.location
        / f"_temporary/0/task_202403050000_0001_m_000000/pickup_date={MONDAY}"
    )
    make_trips_df(spark, MONDAY).write.parquet(str(uncommitted_path))
    table.append(make_trips_df(spark, MONDAY), Delivery("batch", repeated=True))
    table.append(make_trips_df(spark, TUESDAY))
    assert collect_rows(table.read(), "pickup_date") == [(MONDAY,), (TUESDAY,)]
    assert (table.location / "_temporary").names() == ["0"]


def test_supports_concurrent_appends(spark, table):
    run_concurrently(
        spark,
        [
            partial(table.append, make_trips_df(spark, *[MONDAY, TUESDAY] * size))
            for size in (1, 10, 5_000)
        ],
    )
    assert table.read().count() == 10_022


def test_replaced_partitions_accept_appends_and_persist_after_reopen(spark, table):
    table.append(make_trips_df(spark, MONDAY, TUESDAY, None, vendor_id="old"))
    for _ in range(2):
        table.replace_dates(
            make_trips_df(spark, MONDAY, None, date(2030, 1, 1), vendor_id="new")
        )
    table.append(make_trips_df(spark, MONDAY, None, vendor_id="late"))
    expected = [
        (None, "late"),
        (None, "new"),
        (MONDAY, "late"),
        (MONDAY, "new"),
        (TUESDAY, "old"),
    ]
    expected.append((date(2030, 1, 1), "new"))
    assert collect_rows(table.read(), "pickup_date", "vendor_id") == expected
    assert (
        collect_rows(reopen_table(table).read(), "pickup_date", "vendor_id") == expected
    )


def test_removing_superseded_folders_leaves_table_unchanged(spark, table, tmp_path):
    table.append(make_trips_df(spark, MONDAY, TUESDAY, None))
    table.replace_dates(make_trips_df(spark, MONDAY, None))
    table.replace_dates(make_trips_df(spark, MONDAY))
    with pytest.raises(Outage):
        table.replace_files(table.read(), check=fail)
    rows_before = collect_rows(table.read())
    superseded = table.superseded_folders()
    assert len(superseded) == 3
    for i, folder in enumerate(superseded):
        Path(folder.removeprefix("file:")).rename(tmp_path / f"retired-{i}")
    assert (
        collect_rows(table.read())
        == collect_rows(reopen_table(table).read())
        == rows_before
    )


def test_writer_with_separate_catalog_appends_to_compacted_partition(spark, fragmented):
    writer = TripTable.at(spark, fragmented.location, "trips_of_another_job")
    maintenance.compact(fragmented)
    writer.append(make_trips_df(spark, MONDAY))
    assert layout(fragmented) == [(None, 1, 3), (MONDAY, 2, 61), (TUESDAY, 1, 3)]


def test_compaction_preserves_rows_and_splits_large_partition(fragmented):
    rows_before = collect_rows(fragmented.read())
    original_layout_df = maintenance.compact(fragmented, rows_per_file=30)
    assert collect_rows(original_layout_df) == [
        (None, 3, 3),
        (MONDAY, 3, 60),
        (TUESDAY, 3, 3),
    ]
    assert layout(fragmented) == [(None, 1, 3), (MONDAY, 2, 60), (TUESDAY, 1, 3)]
    assert collect_rows(fragmented.read()) == rows_before
    files = sorted(fragmented.read().select("_metadata.file_path").distinct().collect())
    maintenance.compact(fragmented, rows_per_file=30)
    assert (
        sorted(fragmented.read().select("_metadata.file_path").distinct().collect())
        == files
    )


def test_compaction_rewrites_only_selected_partitions(fragmented):
    maintenance.compact(fragmented, dates=col("pickup_date") < TUESDAY)
    assert layout(fragmented) == [(None, 3, 3), (MONDAY, 1, 60), (TUESDAY, 3, 3)]


@pytest.mark.parametrize(
    "step", ["storage.paths.StoragePath.touch", "sinks.trip_table.TripTable._switch_to"]
)
def test_interrupted_compaction_loses_no_rows(fragmented, monkeypatch, step):
    rows_before = collect_rows(fragmented.read())
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(f"meterline.{step}", fail)
        maintenance.compact(fragmented)
    assert collect_rows(fragmented.read()) == rows_before
    table = reopen_table(fragmented)
    maintenance.compact(table)
    assert collect_rows(table.read()) == rows_before
    assert [file_count for _, file_count, _ in layout(table)] == [1, 1, 1]


@pytest.mark.parametrize(
    "writer_name", [None, "trips_of_a_stream"], ids=["one catalog", "two catalogs"]
)
def test_rows_appended_during_compaction_appear_exactly_once(
    spark, fragmented, monkeypatch, writer_name
):
    writer = TripTable.at(spark, fragmented.location, writer_name)
    original_replace_files = fragmented.replace_files
    original_insert = writer.insert

    def replace_with_concurrent_appends(rows, check, replaced):
        def check_and_append(copy_df):
            check(copy_df)
            writer.append(
                make_trips_df(spark, MONDAY, None, vendor_id="before the switch")
            )

        def insert_during_partition_swap(late_df):
            monkeypatch.setattr(writer, "insert", original_insert)
            original_replace_files(rows, check_and_append, replaced)
            late_df.drop("pickup_date").write.parquet(
                str(writer.location / f"pickup_date={MONDAY}"), mode="append"
            )

        writer.append(make_trips_df(spark, MONDAY, vendor_id="before the copy"))
        monkeypatch.setattr(writer, "insert", insert_during_partition_swap)
        writer.append(make_trips_df(spark, MONDAY, vendor_id="across the switch"))

    monkeypatch.setattr(fragmented, "replace_files", replace_with_concurrent_appends)
    maintenance.compact(fragmented)
    writer.append(make_trips_df(spark, MONDAY, vendor_id="right after"))
    expected = [
        ("2", 66),
        ("across the switch", 1),
        ("before the copy", 1),
        ("before the switch", 2),
    ]
    expected.append(("right after", 1))
    assert collect_rows(writer.read().groupBy("vendor_id").count()) == expected
    assert (
        collect_rows(reopen_table(fragmented).read().groupBy("vendor_id").count())
        == expected
    )


def test_retried_delivery_recovers_rows_from_superseded_folder(spark, fragmented):
    maintenance.compact(fragmented)
    late_df = make_trips_df(spark, MONDAY, vendor_id="late")
    late_df.write.parquet(
        str(fragmented.location / f"pickup_date={MONDAY}"), mode="append"
    )
    fragmented.append(late_df, Delivery("batch", repeated=True))
    assert collect_rows(fragmented.read().groupBy("vendor_id").count()) == [
        ("2", 66),
        ("late", 1),
    ]
    assert reopen_table(fragmented).read().count() == 67


def test_compaction_deletes_only_small_files_written_by_current_run(
    spark, fragmented, tmp_path
):
    current_run_files = set(tmp_path.rglob("*.parquet"))
    make_trips_df(spark, MONDAY).coalesce(1).write.parquet(
        str(fragmented.location / f"pickup_date={MONDAY}"), mode="append"
    )
    other_run_files = set(tmp_path.rglob("*.parquet")) - current_run_files
    maintenance.compact(fragmented)
    assert set(tmp_path.glob("*/pickup_date=*/*.parquet")) == other_run_files
    assert layout(fragmented) == [(None, 1, 3), (MONDAY, 1, 61), (TUESDAY, 1, 3)]


def test_user_table_inserts_by_position_once_per_delivery(
    spark, tmp_path, with_settings
):
    with_settings({"spark.sql.orc.compression.codec": "zlib"})
    columns_ddl = "cab string, miles double, day date"
    spark.sql(
        f"CREATE TABLE own_rides ({columns_ddl}) USING orc PARTITIONED BY (day) LOCATION '{tmp_path}'"
    )
    original_ddl = spark.sql("SHOW CREATE TABLE own_rides").first()
    with pytest.raises(ValueError, match="has 3 columns"):
        PositionalTable(spark, "own_rides")
    table = PositionalTable(
        spark, "own_rides", ["vendor_id", "distance", "pickup_date"]
    )
    table.append(make_trips_df(spark, MONDAY, distance=0.5), Delivery("first"))
    table.append(
        make_trips_df(spark, MONDAY, MONDAY, None, distance=0.5),
        Delivery("first", repeated=True),
    )
    table.append(
        make_trips_df(spark, MONDAY, distance=0.5), Delivery("second", repeated=True)
    )
    assert collect_rows(table.read()) == [("2", 0.5, None)] + [("2", 0.5, MONDAY)] * 3
    assert {
        read_footer_codec(spark, file) for file in tmp_path.glob("day=*/*.orc")
    } == {"SNAPPY"}
    assert spark.sql("SHOW CREATE TABLE own_rides").first() == original_ddl


def test_hive_settings_apply_only_during_insert(spark, table, monkeypatch):
    conf_key = "hive.exec.dynamic.partition.mode"
    captured_modes = []
    monkeypatch.setattr(table, "provider", "hive")
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement, rows: captured_modes.append(spark.conf.get(conf_key)),
    )
    table.append(make_trips_df(spark, MONDAY))
    assert (captured_modes, spark.conf.get(conf_key, None)) == (["nonstrict"], None)


def test_deduplication_is_idempotent(spark, tmp_path):
    trips_df = make_trips_df(spark, MONDAY, MONDAY, None).unionByName(
        make_trips_df(spark, None, ingest_ts=5)
    )
    for _ in range(2):
        deduped_df = maintenance.deduplicate(trips_df, tmp_path / "once").read()
        assert collect_rows(deduped_df, "copies", "ingest_ts") == [
            (2, 5),
            (2, make_stored_trip()["ingest_ts"]),
        ]
    deduped_twice_df = maintenance.deduplicate(deduped_df, tmp_path / "twice").read()
    assert collect_rows(deduped_twice_df, *TRIP_SCHEMA.names) == collect_rows(
        deduped_df, *TRIP_SCHEMA.names
    )


def test_reopened_table_preserves_extra_columns(spark, tmp_path):
    deduped_table = maintenance.deduplicate(
        make_trips_df(spark, MONDAY, MONDAY), tmp_path / "cleaned"
    )
    assert collect_rows(
        reopen_table(deduped_table).read(), "pickup_date", "copies"
    ) == [(MONDAY, 2)]


def test_recovered_trips_are_inserted_once(spark, table):
    unpadded_line = make_raw_line(pickup="2024-3-5 7:4:9")
    rejected_df = rejected_lines(
        classify_lines(
            make_messages_df(
                spark,
                [
                    make_raw_line(),
                    unpadded_line,
                    unpadded_line,
                    make_raw_line(pickup="later"),
                ],
            )
        )
    )
    for _ in range(2):
        loading.load_recovered(rejected_df, table)
        assert collect_rows(
            table.read(), "msg_offset", "trip_minutes", "loaded_by"
        ) == [(n, 4, "recovery") for n in (1, 2)]


@pytest.mark.parametrize("codec", ["snappy", "lzo"])
def test_compressed_export_matches_source_rows(spark, awkward_data, tmp_path, codec):
    trips_df = read_table(spark, awkward_data, "stored_trips")
    export = CompressedExport(spark, tmp_path / "copy", codec)
    maintenance.export_verified_copy(trips_df, export)
    assert (
        export.read().exceptAll(trips_df).isEmpty()
        and trips_df.exceptAll(export.read()).isEmpty()
    )
    (file,) = tmp_path.glob("copy/part-*")
    assert read_footer_codec(spark, file) == codec.upper()


def test_export_verification_detects_value_in_wrong_column(
    spark, tmp_path, monkeypatch
):
    schema = make_schema(first="string", second="string")
    export = CompressedExport(spark, tmp_path / "copy", "snappy", schema)
    monkeypatch.setattr(export, "read", lambda: make_df(spark, [(None, "x")], schema))
    with pytest.raises(maintenance.CopyMismatchError):
        maintenance.export_verified_copy(make_df(spark, [("x", None)], schema), export)
