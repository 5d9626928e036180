"""End-to-end tests that chain CLI commands as an operator would. The malformed lines are synthetic."""

import shlex
import subprocess
import sys
from pathlib import Path

import pytest

import meterline
from meterline.cli.forecasts import SERIES_ANALYSES
from meterline.cli.main import build_parser, run_command
from meterline.cli.reports import TABLE_REPORTS
from meterline.forecasting.duration import FACTORS, DurationModel
from meterline.schemas import COMMIT_SCHEMA, DOCUMENT
from meterline.sinks.archive import CsvArchive
from meterline.sinks.document_index import DocumentIndex
from meterline.sinks.trip_table import TripTable
from meterline.sources.datasets import read_table
from meterline.sources.topics import FolderTopic
from tests.samples import (
    RAW_HEADER,
    at,
    make_df,
    make_messages_df,
    make_raw_line,
    collect_rows,
    collect_values,
    write_files,
)

LINES = [make_raw_line(pickup=f"2024-03-05 0{hour}:00:00") for hour in (5, 6, 6)]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a command line, expanding ``~`` to ``tmp_path``, and returns its stdout."""

    def run_cli(line):
        run_command(
            spark,
            build_parser().parse_args(
                [arg.replace("~", str(tmp_path)) for arg in shlex.split(line)]
            ),
        )
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def bucket(tmp_path):
    lines_by_key = {
        "clean.csv": [RAW_HEADER, *LINES],
        "dirty.csv": [make_raw_line(), make_raw_line(pickup="2024-3-5 7:0:0")],
    }
    return write_files(
        tmp_path / "bucket",
        {key: "\n".join(lines) for key, lines in lines_by_key.items()},
    )


@pytest.fixture(scope="module")
def stored_table(spark, awkward_data, tmp_path_factory):
    table = TripTable.at(spark, tmp_path_factory.mktemp("stored"))
    table.append(read_table(spark, awkward_data, "stored_trips"))
    return shlex.quote(str(table.location))


def read_loader_names(spark, table_dir):
    return collect_values(TripTable.at(spark, table_dir).read(), "loaded_by")


def test_archive_round_trip_and_sink_repair(spark, tmp_path, bucket, run):
    assert "dirty.csv" in run("list-objects ~/bucket")
    run("publish ~/bucket ~/in --checkpoint ~/c1 --drain")
    run(
        "etl ~/in --topic ~/out --table ~/trips --index ~/index --quarantine ~/bad --checkpoint ~/c2 --drain"
    )
    run("archive ~/out ~/archive --quarantine ~/unfit --checkpoint ~/c3 --drain")
    run("restore ~/archive ~/restored --quarantine ~/invalid")
    assert read_loader_names(spark, tmp_path / "restored") == ["restore"] * 4

    run("recover ~/bad ~/trips")
    run("reconcile ~/trips ~/out ~/index --output ~/report")
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "report")).drop("pickup_date")
    ) == [(5, 4, 4, 4, 0, 1, 1)]
    assert "UTC 2024" not in run(
        "repair-topic ~/trips ~/out --retained-from 99999999999"
    )
    for expected_sent in (1, 0):
        assert (
            run("repair-topic ~/trips ~/out --retained-from 0").count(
                "07:00:00 UTC 2024"
            )
            == expected_sent
        )
    assert FolderTopic(spark, tmp_path / "out").read().count() == 5
    assert run("rebuild-index ~/trips ~/requests") == "5 documents written\n"
    for _ in range(2):
        run("post-requests ~/requests ~/rebuilt")
        assert DocumentIndex(spark, tmp_path / "rebuilt").read().count() == 5


def test_run_all_chains_publish_etl_and_archive(spark, tmp_path, bucket, run):
    run(
        "run-all ~/bucket --input-topic ~/in --topic ~/out --archive ~/csv --quarantine ~/bad --checkpoint ~/c --drain"
    )
    assert CsvArchive(spark, tmp_path / "csv").read().count() == 4


def test_table_load_and_maintenance_commands(spark, tmp_path, bucket, run):
    run("load-strict ~/bucket ~/trips --refusals ~/refused --output ~/account")
    load_report_df = spark.read.parquet(str(tmp_path / "account"))
    assert collect_rows(load_report_df, "object_key", "first_bad_line") == [
        ("clean.csv", None),
        ("dirty.csv", 2),
    ]
    run("backfill ~/bucket ~/trips")
    assert read_loader_names(spark, tmp_path / "trips") == [
        "backfill",
        "files",
        "files",
        "files",
    ]
    run("reload ~/bucket ~/trips --lenient")
    assert read_loader_names(spark, tmp_path / "trips") == ["reload"] * 5
    run("load ~/bucket ~/trips --quarantine ~/bad --clock 7")
    run("load-new ~/bucket ~/trips --quarantine ~/bad --checkpoint ~/c --drain")
    run("compact ~/trips --before 2024-03-06")
    assert len(run("list-superseded ~/trips").splitlines()) == 2
    run("dedupe ~/trips ~/cleaned")
    assert collect_values(
        TripTable.at(spark, tmp_path / "cleaned").read(), "copies"
    ) == [1, 3, 3, 6]
    assert "verified" in run("export ~/cleaned ~/copy --codec lzo")


def test_closed_form_trained_and_direct_forecasts_match(spark, tmp_path, bucket, run):
    FolderTopic(spark, tmp_path / "in").send(make_messages_df(spark, LINES))
    run("load ~/bucket/clean.csv ~/trips --quarantine ~/bad")
    run("export-hourly ~/trips ~/hourly")
    run("forecast ~/hourly --hour 9 --quarantine ~/cells --output ~/closed-form")
    run("train-forecast ~/hourly ~/model --hour 9 --output ~/trained")
    run("forecast-pickups ~/in --hour 9 --output ~/direct")
    for dir_name, column in [
        ("closed-form", "forecast"),
        ("trained", "predicted"),
        ("direct", "forecast"),
    ]:
        assert collect_values(spark.read.parquet(str(tmp_path / dir_name)), column)[
            -1
        ] == pytest.approx(5)


@pytest.mark.parametrize(
    ("line", "count"),
    [
        ("republish ~/in ~/out --partitions 2", 3),
        ("drop-resends ~/in ~/out --checkpoint ~/c --drain", 2),
        ("relay ~/in ~/out --checkpoint ~/c --drain", 0),
        ("relay ~/in ~/out --checkpoint ~/c --drain --start earliest", 4),
    ],
)
def test_topic_to_topic_commands(spark, tmp_path, run, line, count):
    FolderTopic(spark, tmp_path / "in").send(
        make_messages_df(spark, [RAW_HEADER, *LINES])
    )
    run(line)
    assert FolderTopic(spark, tmp_path / "out").read().count() == count


@pytest.mark.parametrize(
    ("line", "kind", "count"),
    [
        ("watch volumes ~/in ~/live", "volumes", 2),
        ("close-hours ~/in ~/live --late ~/late", "closed-hours", 2),
        ("watch-surges ~/in ~/trips ~/live", "surges", 2),
        ("watch-trends ~/in ~/live --table ~/trips", "trends", 1),
        ("watch-next-hour ~/in ~/live", "next-hour", 1),
    ],
)
def test_show_outputs_streaming_results(spark, tmp_path, run, line, kind, count):
    (tmp_path / "trips").mkdir()
    FolderTopic(spark, tmp_path / "in").send(make_messages_df(spark, LINES))
    run(f"{line} --checkpoint ~/c --drain")
    run(f"show {kind} ~/live --output ~/shown")
    assert spark.read.parquet(str(tmp_path / "shown")).count() == count


def test_index_maintenance_commands(spark, tmp_path, bucket, run):
    update = ("trip_info_19700101", "a", 1, '{"puDT":"2024-03-05T07:04:09Z"}')
    make_df(spark, [update], DOCUMENT).write.parquet(str(tmp_path / "updates"))
    run("upsert ~/updates ~/index --quarantine ~/bad")
    run("upsert-new ~/updates ~/index --quarantine ~/bad --checkpoint ~/c --drain")
    run("reindex ~/index ~/by-trip")
    assert collect_rows(
        DocumentIndex(spark, tmp_path / "by-trip").read(), "index_name"
    ) == [("trip_info_20240305",)]
    run("load ~/bucket ~/trips --quarantine ~/lines --clock 0")
    assert (
        run("repair-index ~/trips ~/updates ~/requests").count("trip_info_19700101")
        == 3
    )
    run("expire-indexes ~/index ~/cold --keep-from 2024-01-01")
    assert DocumentIndex(spark, tmp_path / "index").read().isEmpty()


def test_streams_into_user_defined_table(spark, tmp_path, run):
    spark.sql(
        f"CREATE TABLE own_legs (origin string, minutes long) USING parquet LOCATION '{tmp_path}/legs'"
    )
    FolderTopic(spark, tmp_path / "in").send(
        make_messages_df(spark, [RAW_HEADER, make_raw_line()])
    )
    run(
        "append-to ~/in own_legs --columns pickup_location_id trip_minutes --quarantine ~/bad --checkpoint ~/c --drain"
    )
    assert collect_rows(spark.table("own_legs")) == [("41", 4)]


@pytest.mark.parametrize("name", TABLE_REPORTS)
def test_every_report_runs_on_a_trip_table(run, stored_table, name):
    assert len(run(f"report {name} {stored_table}").splitlines()) > 5


def test_report_filters_by_date_range(spark, tmp_path, run, stored_table):
    run(
        f"report daily-trends {stored_table} --since 2024-02-19 --before 2024-02-21 --output ~/trends"
    )
    assert {
        day.day
        for day in collect_values(
            spark.read.parquet(str(tmp_path / "trends")), "pickup_date"
        )
    } == {19, 20}


def test_trains_duration_model_on_a_trip_table(spark, tmp_path, run, stored_table):
    assert "predicted_minutes" in run(
        f"train-duration {stored_table} ~/model --cutoff 2024-02-26"
    )
    assert set(DurationModel.load(spark, tmp_path / "model").effects) == set(FACTORS)


@pytest.mark.parametrize("name", SERIES_ANALYSES)
def test_each_hourly_file_is_a_separate_series(spark, tmp_path, run, name):
    csv_body = "".join(
        f"2024/3/{day} {hour}:00,{day + hour * hour}\n"
        for day in (4, 5, 6)
        for hour in range(8, 14)
    )
    write_files(
        tmp_path / "hourly",
        dict.fromkeys(["a.csv", "b.csv"], "Hourly,Trading volume\n" + csv_body),
    )
    run(f"series {name} ~/hourly --output ~/result")
    files = collect_values(spark.read.parquet(str(tmp_path / "result")), "source_file")
    assert {Path(file).name for file in files} == {"a.csv", "b.csv"}


def test_profile_backlog_and_resume_from_committed_offsets(
    spark, tmp_path, bucket, run
):
    assert len(run("profile ~/bucket").strip().splitlines()) == 18 + 4
    FolderTopic(spark, tmp_path / "out").send(make_messages_df(spark, ["a", "b", "c"]))
    make_df(spark, [(0, 1, at("2024-03-05 08:00"))], COMMIT_SCHEMA).write.parquet(
        str(tmp_path / "commits")
    )
    run("backlog ~/out ~/commits --output ~/backlog")
    assert collect_values(spark.read.parquet(str(tmp_path / "backlog")), "backlog") == [
        2
    ]
    run(
        "archive ~/out ~/csv --resume-from ~/commits --commits ~/own --quarantine ~/unfit --checkpoint ~/c --drain"
    )
    run("backlog ~/out ~/own --output ~/drained")
    assert collect_values(spark.read.parquet(str(tmp_path / "drained")), "backlog") == [
        0
    ]
    assert collect_values(
        CsvArchive(spark, tmp_path / "csv").read(), "archive_line"
    ) == ["b", "c"]


def test_runs_plan_by_name(ordinary_data, run):
    assert "oldest_waiting" in run(f"plan archive_backlog {shlex.quote(ordinary_data)}")


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("compact ~/mistyped", "does not exist"),
        ("etl ~ --quarantine ~/bad --checkpoint ~/c", "at least one of"),
        ("upsert ~ http://search.invalid --quarantine ~/bad", "needs --receipts"),
    ],
)
def test_rejects_invalid_arguments(run, line, message):
    with pytest.raises((FileNotFoundError, ValueError), match=message):
        run(line)


def test_exits_with_status_1_when_source_is_missing(tmp_path):
    warehouse_conf = f"spark.sql.warehouse.dir={tmp_path}"
    args = [
        "--master",
        "local[1]",
        "--conf",
        warehouse_conf,
        "list-objects",
        str(tmp_path / "missing"),
    ]
    root = Path(meterline.__file__).parents[1]
    result = subprocess.run(
        [sys.executable, "-m", "meterline", *args],
        cwd=root,
        capture_output=True,
        timeout=120,
    )
    assert result.returncode == 1
    assert f"meterline: {tmp_path / 'missing'} does not exist" in result.stderr.decode()
