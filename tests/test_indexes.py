"""Tests for the document sinks: file-based indexes, bulk request files and the search cluster.

No real cluster is used; the responses and the access token are fake.
"""

import io
import json
import urllib.error
from datetime import date

import pytest
from pyspark.sql.functions import lit

from meterline.jobs import indexing
from meterline.operators.documents import trip_documents
from meterline.schemas import DOCUMENT, TRIP_SCHEMA
from meterline.sinks import bulk_client
from meterline.sinks.bulk_client import BulkClient, BulkRequestError, BulkItem
from meterline.sinks.bulk_requests import BulkRequestFileSink
from meterline.sinks.document_index import DocumentIndex
from meterline.sinks.log_table import LogTable
from meterline.sinks.search_cluster import RECEIPT, SearchCluster
from meterline.sources.datasets import read_table
from meterline.storage.delivery import Delivery
from tests.samples import (
    Outage,
    fail,
    make_df,
    collect_rows,
    make_stored_trip,
    collect_values,
)


def documents(spark, *rows):
    return make_df(spark, [("day", *row) for row in rows], DOCUMENT)


def test_merge_applies_only_higher_versions_and_is_idempotent(spark, tmp_path):
    index = DocumentIndex(spark, tmp_path / "index")
    index.add(documents(spark, ("a", 2, "stored"), ("b", 2, "stored"), ("c", 2, None)))
    updates = documents(
        spark,
        ("a", 1, "stale"),
        ("b", 2, "tied"),
        ("c", 3, "x"),
        ("c", 3, "y"),
        ("d", 1, ""),
    )
    for _ in range(2):
        index.merge(updates)
        expected = [("a", 2, "stored"), ("b", 2, "stored"), ("c", 3, "y"), ("d", 1, "")]
        assert collect_rows(index.read(), "doc_id", "doc_version", "doc") == expected


def test_replayed_delivery_adds_only_missing_documents(spark, tmp_path):
    index = DocumentIndex(spark, tmp_path / "index")
    index.add(documents(spark, ("a", 1, "same")), Delivery("batch", repeated=True))
    index.add(
        documents(spark, ("a", 1, "same"), ("b", 1, "same")),
        Delivery("batch", repeated=True),
    )
    assert collect_rows(index.read(), "doc_id") == [("a",), ("b",)]


def test_ignores_uncommitted_files_from_killed_run(spark, tmp_path):
    uncommitted_dir = (
        tmp_path / "_temporary/0/task_202403050000_0001_m_000000/index_folder=day"
    )
    documents(spark, ("a", 1, "text")).write.parquet(str(uncommitted_dir))
    index = DocumentIndex(spark, tmp_path)
    index.add(documents(spark, ("a", 1, "text")), Delivery("batch", repeated=True))
    assert index.read().count() == 1


def test_merge_breaks_version_ties_against_added_document_text(spark, tmp_path):
    index = DocumentIndex(spark, tmp_path / "index")
    index.add(documents(spark, ("a", 2, "m"), ("b", 2, "m"), ("c", 2, None)))
    index.merge(
        documents(spark, ("a", 2, "z"), ("b", 2, "a"), ("c", 2, "")),
        text_breaks_ties=True,
    )
    assert collect_rows(index.read(), "doc_id", "doc") == [
        ("a", "z"),
        ("b", "m"),
        ("c", ""),
    ]


@pytest.mark.parametrize("stop", ["copy", "files", "merged"])
def test_expiry_archives_documents_exactly_once_after_failure_at_any_step(
    spark, tmp_path, monkeypatch, stop
):
    expired = ["trip_info_20240229", "trip_info_00010101"]
    retained = [
        "trip_info_20240301",
        "trip_info_20240230",
        "trip_info_00000101",
        expired[0].title(),
        expired[0] + " ",
    ]
    index = DocumentIndex(spark, tmp_path / "index")
    archive = LogTable(spark, tmp_path / "cold", DOCUMENT)
    index.add(
        make_df(
            spark,
            [(name, doc_id, 1, None) for name in expired + retained for doc_id in "ab"],
            DOCUMENT,
        )
    )
    index.merge(
        make_df(
            spark,
            [
                (name, doc_id, 2, "new")
                for name in (expired[0], retained[0])
                for doc_id in "bc"
            ],
            DOCUMENT,
        )
    )
    original_rows = collect_rows(index.read(), *DOCUMENT.names)
    steps = {
        "copy": (archive, "append"),
        "files": (index._dropped, "append"),
        "merged": (index.merged, "upsert"),
    }
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(*steps[stop], fail)
        indexing.expire(index, archive, date(2024, 3, 1))
    indexing.expire(index, archive, date(2024, 3, 1))
    assert collect_rows(archive.read()) == [
        row for row in original_rows if row[0] in expired
    ]
    assert collect_rows(index.read(), *DOCUMENT.names) == [
        row for row in original_rows if row[0] in retained
    ]
    files = sorted(tmp_path.rglob("*.parquet"))
    assert not any(expired[0] in str(file) for file in files)
    indexing.expire(index, archive, date(2024, 3, 1))
    assert sorted(tmp_path.rglob("*.parquet")) == files


def test_expiry_preserves_files_from_other_runs_and_concurrently_added_documents(
    spark, tmp_path
):
    index = DocumentIndex(spark, tmp_path)
    documents(spark, ("earlier run", 1, "")).coalesce(1).write.parquet(
        str(tmp_path / "index_folder=day")
    )
    index.drop(
        lit(True), save=lambda df: index.add(documents(spark, ("meanwhile", 1, "")))
    )
    assert collect_values(index.read(), "doc_id") == ["meanwhile"]
    assert index.dropped_files().count() == 1


def test_bulk_request_file_pairs_each_document_with_an_action(spark, tmp_path):
    trips = make_df(
        spark,
        [make_stored_trip(vendor_id="two\nlines")] * 5
        + [make_stored_trip(ingest_ts=0)],
        TRIP_SCHEMA,
    ).coalesce(1)
    assert (
        indexing.rebuild_indexes(
            trips,
            BulkRequestFileSink(spark, tmp_path / "bulk", documents_per_request=2),
        )
        == 6
    )
    request_sizes = []
    for file in tmp_path.glob("bulk/*/part-*"):
        index_name = file.parent.name.removeprefix("index_name=")
        *lines, last_line = file.read_text().split("\n")
        assert last_line == ""
        assert all(
            json.loads(line) == {"index": {"_index": index_name, "_type": "_doc"}}
            for line in lines[::2]
        )
        assert all(json.loads(line)["diffDT"] == 4 for line in lines[1::2])
        request_sizes.append((index_name, len(lines) / 2))
    assert sorted(request_sizes) == [("trip_info_19700101", 1)] + [
        ("trip_info_20240205", size) for size in (1, 2, 2)
    ]


def test_empty_input_writes_no_request_files(spark, tmp_path):
    assert (
        indexing.rebuild_indexes(
            make_df(spark, [], TRIP_SCHEMA),
            BulkRequestFileSink(spark, tmp_path / "bulk"),
        )
        == 0
    )
    assert not list(tmp_path.rglob("part-*"))


def test_repair_backfills_all_missing_documents(spark, awkward_data, tmp_path):
    trips = read_table(spark, awkward_data, "stored_trips")
    indexed = read_table(spark, awkward_data, "index_documents")
    request_sink = BulkRequestFileSink(spark, tmp_path / "first")
    assert (
        indexing.repair_indexes(trips, indexed, request_sink).count()
        == request_sink.read().count()
        > 0
    )
    repaired = indexed.unionByName(request_sink.read(), allowMissingColumns=True)
    assert indexing.repair_indexes(
        trips, repaired, BulkRequestFileSink(spark, tmp_path / "second")
    ).isEmpty()


class FakeCluster:
    """Fake transport that replays scripted responses in order: an exception, an HTTP status or per-item statuses."""

    def __init__(self, *responses):
        self.script = list(responses)
        self.bodies = []

    def __call__(self, url, body, headers, timeout):
        self.bodies.append(body)
        response = self.script.pop(0) if self.script else [201] * len(body)
        if isinstance(response, Exception):
            raise response
        if isinstance(response, int):
            return response, b"not now"
        return (
            200,
            json.dumps(
                {
                    "items": [
                        {"index": {"status": status, "error": "why"}}
                        for status in response
                    ]
                }
            ).encode(),
        )

    def outcomes(self, item_ids, **limits):
        client = BulkClient(
            "http://search.invalid", first_pause_seconds=0, transport=self, **limits
        )
        return sorted(
            client.send(BulkItem(item_id, item_id.encode()) for item_id in item_ids)
        )


@pytest.mark.parametrize("limit", ["max_items", "max_bytes"])
def test_requests_respect_size_limits_and_are_never_empty(limit):
    cluster = FakeCluster()
    assert cluster.outcomes("", **{limit: 2}) == []
    assert len(cluster.outcomes("abcde", **{limit: 2})) == 5
    assert cluster.bodies == [b"ab", b"cd", b"e"]


def test_retries_only_throttled_items():
    cluster = FakeCluster(TimeoutError(), 503, [201, 429, 400, 409], [200])
    assert cluster.outcomes("abcd") == [
        ("a", "indexed", None),
        ("b", "indexed", None),
        ("c", "refused", '400 "why"'),
        ("d", "superseded", None),
    ]
    assert cluster.bodies == [b"abcd", b"abcd", b"abcd", b"b"]


@pytest.mark.parametrize("script", [[401], [ConnectionError()] * 3, [[429]] * 3])
def test_send_raises_on_non_retryable_error_or_exhausted_retries(script):
    with pytest.raises(BulkRequestError):
        FakeCluster(*script).outcomes("a", attempts=3)


def test_http_transport_posts_and_returns_error_responses(monkeypatch):
    captured_requests = []

    def fake_urlopen(request, timeout):
        captured_requests.append(
            (request.full_url, request.method, request.data, request.headers, timeout)
        )
        raise urllib.error.HTTPError(
            request.full_url, 403, "Forbidden", {}, io.BytesIO(b"no entry")
        )

    monkeypatch.setattr(bulk_client.urllib.request, "urlopen", fake_urlopen)
    client = BulkClient("https://search.invalid/", {"Authorization": "Bearer made-up"})
    with pytest.raises(BulkRequestError, match="403: no entry"):
        list(client.send([BulkItem(None, b"lines")]))
    headers = {
        "Content-type": "application/x-ndjson",
        "Authorization": "Bearer made-up",
    }
    assert captured_requests == [
        ("https://search.invalid/_bulk", "POST", b"lines", headers, 10.0)
    ]
    assert "made-up" not in repr(client)


def test_executors_post_versioned_documents_and_log_receipts(spark, tmp_path):
    def fake_transport(url, body, headers, timeout):
        *lines, _ = body.decode().split("\n")
        statuses = []
        for action, doc in zip(lines[::2], lines[1::2], strict=True):
            metadata = json.loads(action)["index"]
            assert set(metadata) == {"_index", "_id", "version", "version_type"}
            statuses.append(
                400 if doc == "junk" else 409 if metadata["version"] < 2 else 201
            )
        return (
            200,
            json.dumps(
                {"items": [{"index": {"status": status}} for status in statuses]}
            ).encode(),
        )

    client = BulkClient("http://search.invalid", transport=fake_transport)
    cluster = SearchCluster(
        client, LogTable(spark, tmp_path, RECEIPT), document_type=None
    )
    rows = [
        ("a", 1, "{}"),
        ("a", 2**62, "{\n}"),
        ("b", 1, "{}"),
        ("c", 2, "junk"),
        ("d", 2, " "),
        ("", 2, "{}"),
    ]
    for is_replay in (False, True):
        cluster.merge(documents(spark, *rows), Delivery("batch", is_replay))
    assert collect_rows(cluster.outcomes()) == [
        ("day", "indexed", 1),
        ("day", "refused", 3),
        ("day", "superseded", 1),
    ]
    assert collect_rows(cluster.refused(), "doc_id", "reason") == [
        ("", "bad_id"),
        ("c", "400 null"),
        ("d", "empty_doc"),
    ]


def test_retrying_accepted_request_after_timeout_does_not_duplicate_documents(
    spark, tmp_path
):
    request_log = tmp_path / "received"

    def time_out_first_request(url, body, headers, timeout):
        is_first = not request_log.exists()
        with request_log.open("ab") as log:
            log.write(body)
        if is_first:
            raise TimeoutError
        return (
            200,
            json.dumps(
                {"items": [{"index": {"status": 200}}] * (body.count(b"\n") // 2)}
            ).encode(),
        )

    client = BulkClient(
        "http://search.invalid", first_pause_seconds=0, transport=time_out_first_request
    )
    trips = make_df(spark, [make_stored_trip()] * 3, TRIP_SCHEMA).coalesce(1)
    SearchCluster(client, LogTable(spark, tmp_path / "receipts", RECEIPT)).add(
        trip_documents(trips)
    )
    actions = [
        json.loads(line)["index"] for line in request_log.read_text().splitlines()[::2]
    ]
    assert all(set(action) == {"_index", "_type", "_id"} for action in actions)
    assert (
        actions[:3] == actions[3:] and len({action["_id"] for action in actions}) == 3
    )
