"""Tests for streaming jobs across micro-batches, restarts and failures. Malformed lines are synthetic."""

import os
import re
import time
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from meterline.operators.messages import committed_positions, consumer_backlog
from meterline.operators.reconciliation import sink_totals
from meterline.plans import live_sql
from meterline.schemas import (
    COMMIT_SCHEMA,
    DOCUMENT,
    MESSAGE_SCHEMA,
    REJECTED_DOCUMENT,
    REJECTED_LINE,
    REJECTED_MESSAGE,
    make_schema,
)
from meterline.sinks.archive import CsvArchive
from meterline.sinks.document_index import DocumentIndex
from meterline.sinks.log_table import LogTable
from meterline.sinks.trip_table import TripTable
from meterline.sources.bucket import Bucket
from meterline.sources.datasets import read_table
from meterline.sources.topics import FolderTopic
from meterline.streaming import live_tables, sessions, trends
from meterline.streaming.archiver import start_archiver
from meterline.streaming.chain import StreamingPipeline
from meterline.streaming.files import start_file_loader, start_publisher
from meterline.streaming.relays import (
    open_dedup_state,
    start_document_upserts,
    start_deduplicator,
    start_value_forwarder,
)
from meterline.streaming.runner import StreamOptions, start_stream
from meterline.streaming.supervision import supervise_jobs
from meterline.streaming.trip_etl import TripSinks, start_trip_etl
from tests.comparison import assert_matches_sql
from tests.samples import (
    RAW_HEADER,
    Outage,
    at,
    fail,
    make_df,
    make_messages_df,
    make_raw_line,
    collect_rows,
    collect_values,
    write_files,
)


@pytest.fixture
def source(spark, tmp_path):
    return FolderTopic(spark, tmp_path / "source").create()


@pytest.fixture
def target(spark, tmp_path):
    return FolderTopic(spark, tmp_path / "target").create()


@pytest.fixture
def crash(monkeypatch):
    """Return a helper that runs a job with a failure injected just before or after a sink write."""

    def run_with_failure(start, sink, method, after_write=True):
        original_write = getattr(sink, method)

        def failing_write(*args):
            if after_write:
                original_write(*args)
            raise Outage

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Outage"
        ):
            patch.setattr(sink, method, failing_write)
            start().awaitTermination()

    return run_with_failure


def make_pickup_lines(*pickup_times):
    return [
        make_raw_line(pickup=f"2024-03-05 {pickup_time}:00")
        for pickup_time in pickup_times
    ]


@pytest.mark.parametrize(
    ("sink", "method"), [("topic", "send"), ("table", "append"), ("index", "add")]
)
def test_batch_reaches_all_sinks_exactly_once_after_sink_failure(
    spark, tmp_path, source, drain, crash, sink, method
):
    sinks = TripSinks.in_folder(spark, tmp_path / "sinks")

    def start():
        return start_trip_etl(source, sinks, drain, wall_clock=True)

    source.send(
        make_messages_df(spark, [make_raw_line(), make_raw_line(), "cut", RAW_HEADER])
    )
    crash(start, getattr(sinks, sink), method, after_write=False)
    source.send(make_messages_df(spark, [make_raw_line()], first_offset=10))
    start().awaitTermination()
    totals_df = sink_totals(sinks.table.read(), sinks.topic.read(), sinks.index.read())
    assert collect_rows(totals_df, "sink", "trips", "total_minutes") == [
        (name, 3, 12) for name in ("index", "table", "topic")
    ]
    assert collect_rows(sinks.quarantine.read()) == [(0, 2, "cut", "short_line")]


def test_batch_without_trips_writes_only_to_quarantine(spark, tmp_path, source, drain):
    source.send(make_messages_df(spark, [RAW_HEADER, None]))
    start_trip_etl(
        source, TripSinks.in_folder(spark, tmp_path / "sinks"), drain
    ).awaitTermination()
    written_sinks = {
        file.relative_to(tmp_path).parts[1]
        for file in (tmp_path / "sinks").rglob("*")
        if file.is_file()
    }
    assert written_sinks == {"quarantine"}


def test_skewed_date_partition_is_written_by_multiple_tasks(
    spark, tmp_path, source, drain, with_settings
):
    with_settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    source.send(
        spark.range(0, 40_000, 1, 4).select(lit(make_raw_line()).alias("msg_value"))
    )
    sinks = TripSinks.in_folder(spark, tmp_path / "sinks")
    start_trip_etl(source, sinks, drain).awaitTermination()
    for sink in ("table", "index"):
        row_counts = [
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "sinks" / sink).rglob("*.parquet")
        ]
        assert sum(row_counts) == 40_000 and max(row_counts) <= 20_000


def test_restart_resumes_from_checkpoint_instead_of_latest_offset(
    spark, source, target, drain
):
    for offset, value in enumerate(
        ["before subscribing", "while stopped", "while stopped again"]
    ):
        source.send(make_messages_df(spark, [value], first_offset=offset))
        start_value_forwarder(source, target, drain, "latest").awaitTermination()
    assert collect_values(target.read(), "msg_value") == [
        "while stopped",
        "while stopped again",
    ]


def test_archiver_starts_from_given_offsets_and_recovers_from_failure(
    spark, tmp_path, source, drain, crash
):
    archive = CsvArchive(spark, tmp_path / "archive")
    quarantine = LogTable(spark, tmp_path / "unfit", REJECTED_MESSAGE)
    starting_offsets_df = make_df(
        spark, [(0, 1)], make_schema(partition_id="long", next_offset="long")
    )

    def start():
        return start_archiver(source, archive, quarantine, drain, starting_offsets_df)

    source.send(
        make_messages_df(spark, ["archived before", "twice", "twice", "two\nlines"])
    )
    crash(start, archive, "append")
    source.send(make_messages_df(spark, ["new", None], first_offset=4))
    start().awaitTermination()
    assert collect_values(archive.read(), "archive_line") == ["new", "twice", "twice"]
    assert collect_rows(quarantine.read(), "msg_offset", "reason") == [
        (3, "line_break"),
        (5, "null_value"),
    ]


def test_archiver_commit_log_shows_zero_lag_and_lets_new_consumer_resume(
    spark, tmp_path, source, drain, crash
):
    archive = CsvArchive(spark, tmp_path / "archive")
    quarantine = LogTable(spark, tmp_path / "unfit", REJECTED_MESSAGE)
    commits = LogTable(spark, tmp_path / "commits", COMMIT_SCHEMA)

    def start(options=drain, starting_offsets="earliest"):
        return start_archiver(
            source, archive, quarantine, options, starting_offsets, commits=commits
        )

    source.send(make_messages_df(spark, ["a", None], first_offset=10))
    crash(start, commits, "append", after_write=False)
    source.send(make_messages_df(spark, ["out of order"], first_offset=3))
    start().awaitTermination()
    assert collect_rows(
        consumer_backlog(source.read(), commits.read()), "committed_offset", "backlog"
    ) == [(12, 0)]
    source.send(make_messages_df(spark, ["b"], first_offset=20))
    start(
        StreamOptions(tmp_path / "successor", drain=True),
        committed_positions(commits.read()),
    ).awaitTermination()
    assert collect_values(archive.read(), "archive_line") == ["a", "b", "out of order"]
    assert collect_values(commits.read(), "next_offset") == [12, 12, 21]


def test_publisher_fails_on_unreadable_object_added_while_running(
    spark, tmp_path, target, monkeypatch
):
    monkeypatch.setattr("meterline.sources.bucket._RECHECK_SECONDS", 0)
    root = write_files(tmp_path / "bucket", {"_SUCCESS": ""})
    query = start_publisher(
        Bucket(spark, root),
        target,
        StreamOptions(tmp_path / "progress", "100 milliseconds"),
    )
    write_files(root, {"_2024.csv": "hidden\n", "a.csv": "seen\n"})
    with pytest.raises(StreamingQueryException, match="_2024.csv"):
        query.awaitTermination(60)


def test_files_are_loaded_once_regardless_of_modification_time(
    spark, tmp_path, drain, crash
):
    root = tmp_path / "bucket"
    text = f"{RAW_HEADER}\n{make_raw_line()}\n{make_raw_line()}\ncut\n"
    table = TripTable.at(spark, tmp_path / "table")
    quarantine = LogTable(spark, tmp_path / "bad", REJECTED_LINE)

    def start():
        return start_file_loader(Bucket(spark, root), table, quarantine, drain)

    write_files(root, {"week 1/a.csv": text})
    crash(start, table, "append")
    start().awaitTermination()
    write_files(root, {"restored.csv": text})
    os.utime(root / "restored.csv", (0, 0))
    for _ in range(2):
        start().awaitTermination()
    assert (
        collect_values(table.read(), "object_key")
        == ["restored.csv"] * 2 + ["week 1/a.csv"] * 2
    )
    assert collect_rows(quarantine.read()) == [
        (key, "cut", "short_line") for key in ("restored.csv", "week 1/a.csv")
    ]


def test_dedup_state_persists_across_failure(spark, source, target, drain, crash):
    def start():
        return start_deduplicator(source, target, drain)

    source.send(
        make_messages_df(
            spark,
            [make_raw_line(), make_raw_line(), "cut"],
            arrived="2024-03-05 00:00:00",
        )
    )
    crash(start, target, "send")
    source.send(
        make_messages_df(
            spark,
            [make_raw_line(), make_raw_line(flag="n")],
            first_offset=3,
            arrived="2024-03-05 23:59:59",
        )
    )
    source.send(
        make_messages_df(
            spark, [make_raw_line()], first_offset=5, arrived="2020-01-01 00:00:00"
        )
    )
    start().awaitTermination()
    assert collect_rows(target.read(), "arrived_at", "msg_value") == [
        (at("2020-01-01 00:00:00"), make_raw_line()),
        (at("2024-03-05 00:00:00"), make_raw_line()),
        (at("2024-03-05 23:59:59"), make_raw_line(flag="n")),
    ]


def test_deduplicates_hot_key_without_python_udfs_or_state_operators(
    spark, source, target, drain
):
    source.send(
        spark.range(0, 40_000, 1, 4).select(lit(make_raw_line()).alias("msg_value"))
    )
    query = start_deduplicator(source, target, drain)
    query.awaitTermination()
    assert (
        target.read().count()
        == open_dedup_state(spark, drain.checkpoint).read().count()
        == 1
    )
    assert not query.lastProgress.stateOperators
    assert not re.search("Python|Arrow|Pandas", query._jsq.explainInternal(False))


@pytest.mark.parametrize(
    ("open_table", "start", "sql"),
    [
        (
            live_tables.volume_table,
            live_tables.start_hourly_volumes,
            live_sql.STREAMED_HOURLY_VOLUMES,
        ),
        (
            live_tables.speed_table,
            live_tables.start_sliding_speed,
            live_sql.STREAM_SLIDING_SPEED,
        ),
        (
            sessions.FeedSessionStore,
            sessions.start_feed_sessions,
            live_sql.STREAM_FEED_SESSIONS,
        ),
        (
            live_tables.ledger_table,
            live_tables.start_feed_ledger,
            live_sql.STREAM_BATCH_LEDGER,
        ),
    ],
    ids=["volumes", "speed", "sessions", "ledger"],
)
def test_live_tables_are_independent_of_batch_boundaries(
    spark, awkward_data, tmp_path, drain, crash, open_table, start, sql
):
    source = FolderTopic(spark, tmp_path / "source", max_files_per_batch=1)
    table = open_table(spark, tmp_path / "table")
    source.send(read_table(spark, awkward_data, "trip_messages").repartition(3))
    crash(lambda: start(source, table, drain), getattr(table, "table", table), "upsert")
    start(source, table, drain).awaitTermination()
    assert_matches_sql(table.read(), sql, awkward_data)


def test_out_of_order_message_merges_sessions_at_exact_gap_boundary(
    spark, tmp_path, source, drain
):
    table = sessions.FeedSessionStore(spark, tmp_path / "table")
    noon = at("2024-03-05 12:00")
    gap = timedelta(minutes=30)
    next_session_ts = noon + 3 * gap + timedelta(microseconds=1)
    for arrivals in ([noon, noon + 2 * gap, next_session_ts], [noon + gap]):
        source.send(
            make_df(
                spark,
                [(0, int(ts.timestamp()), ts, None, None) for ts in arrivals],
                MESSAGE_SCHEMA,
            )
        )
        sessions.start_feed_sessions(source, table, drain).awaitTermination()
    assert collect_rows(table.read()) == [
        (0, noon, noon + 2 * gap, 3),
        (0, next_session_ts, next_session_ts, 1),
    ]


def test_closed_hour_stays_final_and_late_trips_go_to_late_table(
    spark, tmp_path, source, drain, crash
):
    table = live_tables.closed_hour_table(spark, tmp_path / "table")
    late_table = LogTable(spark, tmp_path / "late", live_tables.LATE_TRIP)

    def start():
        return live_tables.start_closed_hours(source, table, late_table, drain)

    source.send(
        make_messages_df(
            spark,
            [make_raw_line(pickup="2090-01-01 00:00:00"), make_raw_line()],
            arrived="2024-03-05 09:59:59.9",
        )
    )
    start().awaitTermination()
    source.send(
        make_messages_df(
            spark, [make_raw_line()], first_offset=2, arrived="2024-03-05 10:00:00"
        )
    )
    crash(start, late_table, "append")
    start().awaitTermination()
    assert collect_rows(table.read()) == [
        (at("2024-03-05 07:00:00"), 1, 1),
        (at("2090-01-01 00:00:00"), 1, 0),
    ]
    assert collect_values(late_table.read(), "msg_offset") == [2]


@pytest.mark.parametrize("table", ["models", "volumes"])
def test_late_trip_is_counted_once_after_failure_at_either_upsert(
    spark, tmp_path, source, drain, crash, table
):
    store = trends.TrendStore(spark, tmp_path / "store")

    def start():
        return trends.start_trend_models(source, store, drain)

    source.send(make_messages_df(spark, make_pickup_lines("08:10", "09:10")))
    start().awaitTermination()
    source.send(
        make_messages_df(
            spark, make_pickup_lines("09:50", "10:01", "10:02", "10:03"), first_offset=2
        )
    )
    crash(start, getattr(store, table), "upsert")
    start().awaitTermination()
    assert collect_rows(store.read()) == [("41", 6, 6, 3, 1.0, -7.0, 6.0)]
    assert collect_values(store.volumes.read(), "volume") == [1, 2, 3]


def test_each_batch_publishes_forecast_ignoring_future_timestamps(
    spark, tmp_path, source, drain
):
    forecasts = trends.ProvisionalForecastStore(spark, tmp_path / "forecasts")
    start_time = time.time()
    batches = [
        make_pickup_lines("08:29", "09:00", "09:29"),
        [*make_pickup_lines("09:30", "10:00", "10:29"), *make_pickup_lines("23:00")],
    ]
    for batch_index, lines in enumerate(batches):
        source.send(
            make_messages_df(
                spark,
                lines,
                first_offset=10 * batch_index,
                arrived="2024-03-05 11:00:00",
            )
        )
        trends.start_provisional_forecasts(source, forecasts, drain).awaitTermination()
    published = collect_rows(forecasts.read())
    assert [row[1:] for row in published] == [
        (at("2024-03-05 09:30"), 2, 2, 3.0),
        (at("2024-03-05 10:30"), 3, 3, 4.0),
    ]
    assert all(start_time <= row[0].timestamp() <= time.time() for row in published)


def test_upsert_ignores_stale_updates_across_batches(spark, tmp_path, drain):
    updates = LogTable(spark, tmp_path / "updates", DOCUMENT)
    index = DocumentIndex(spark, tmp_path / "index")
    quarantine = LogTable(spark, tmp_path / "incomplete", REJECTED_DOCUMENT)
    for batch in (
        [("a", 5, "new"), ("b", 1, "x"), (None, 1, "x")],
        [("a", 4, "stale"), ("b", 1, "y"), ("b", 9, None)],
    ):
        updates.append(make_df(spark, [("day", *update) for update in batch], DOCUMENT))
        start_document_upserts(
            updates.read_stream(), index, quarantine, drain
        ).awaitTermination()
    assert collect_rows(index.read(), "doc_id", "doc") == [("a", "new"), ("b", "y")]
    assert collect_values(quarantine.read(), "reason") == ["no_doc", "no_id"]


def test_pipeline_recovers_from_output_topic_outage(spark, tmp_path, monkeypatch):
    bucket = Bucket(
        spark,
        write_files(
            tmp_path / "bucket", {"a.csv": f"{RAW_HEADER}\n{make_raw_line()}\n"}
        ),
    )
    pipeline = StreamingPipeline.in_folder(bucket, tmp_path / "chain")
    send_attempts = iter([fail, fail, pipeline.sinks.topic.send])
    monkeypatch.setattr(
        pipeline.sinks.topic, "send", lambda *args: next(send_attempts)(*args)
    )
    options = StreamOptions(tmp_path / "checkpoints", "100 milliseconds")
    assert pipeline.run(options, until_idle=True, first_pause_seconds=0) == {"etl": 2}
    assert collect_rows(pipeline.archive.read()) == [
        (
            "2,Tue Mar 05 07:04:09 UTC 2024,Tue Mar 05 07:08:57 UTC 2024,4,1.2,18.0,41,87",
        )
    ]
    assert not spark.streams.active


def test_supervisor_retries_failed_restart(spark, source, target, drain):
    def start(write_batch):
        return start_stream(source.subscribe(drain.checkpoint), write_batch, drain)

    source.send(make_messages_df(spark, ["any"]))
    start_attempts = iter([lambda: start(fail), fail, lambda: start(target.send)])
    assert supervise_jobs(
        {"job": lambda: next(start_attempts)()}, first_pause_seconds=0
    ) == {"job": 2}
    assert target.read().count() == 1


def test_supervisor_stops_all_jobs_after_max_failures(spark, tmp_path, source):
    def make_job(name, write_batch):
        options = StreamOptions(tmp_path / name, "100 milliseconds")
        return lambda: start_stream(
            source.subscribe(options.checkpoint), write_batch, options
        )

    source.send(make_messages_df(spark, ["any"]))
    jobs = {
        "sound": make_job("sound", lambda batch, delivery: None),
        "broken": make_job("broken", fail),
    }
    with pytest.raises(StreamingQueryException, match="Outage"):
        supervise_jobs(jobs, max_failures=2, first_pause_seconds=0)
    assert not spark.streams.active
