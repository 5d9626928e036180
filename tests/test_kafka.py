"""Tests for reads and writes through Spark's Kafka connector. No real broker is used; the addresses are fake."""

import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from meterline.operators.messages import KEYED_HEADERS_SCHEMA, keyed_messages
from meterline.operators.trips import parse_trips
from meterline.schemas import REJECTED_MESSAGE, make_schema
from meterline.sinks.log_table import LogTable
from meterline.sources.topics import FolderTopic, KafkaTopic, open_topic
from meterline.streaming.trip_etl import TripSinks, start_trip_etl
from tests.samples import at, make_df, make_messages_df, make_raw_line, collect_rows


@pytest.fixture
def connector(spark, tmp_path, monkeypatch):
    """Replace the Kafka connector with a fake that serves two trips. Return a function listing the records written."""
    source_records = [
        (None, make_raw_line().encode(), 3, offset, at("2024-03-05 08:00:00"), None)
        for offset in (10, 11)
    ]

    class Reader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"read": 0}

        def read(self, start):
            return iter(source_records[start["read"] :]), {"read": len(source_records)}

        def readBetweenOffsets(self, start, end):
            return iter(source_records[start["read"] : end["read"]])

    class Writer(DataSourceWriter):
        def __init__(self, topic):
            self.topic = topic

        def write(self, rows):
            records = [
                row.asDict() | {"topic": self.topic, "headers": dict(row.headers)}
                for row in rows
            ]
            Path(tmp_path, f"{uuid.uuid4()}.sent").write_text(
                json.dumps(records, default=lambda value: value.decode())
            )
            return WriterCommitMessage()

    class Connector(DataSource):
        def schema(self):
            headers_type = "array<struct<key: string, value: binary>>"
            return f"key binary, value binary, partition int, offset bigint, timestamp timestamp, headers {headers_type}"

        def simpleStreamReader(self, schema):
            return Reader()

        def writer(self, schema, overwrite):
            return Writer(self.options["topic"])

    spark.dataSource.register(Connector)
    monkeypatch.setattr("meterline.sources.topics.KAFKA_FORMAT", Connector.name())
    return lambda: [
        record
        for file in tmp_path.glob("*.sent")
        for record in json.loads(file.read_text())
    ]


def test_trip_etl_streams_from_source_topic_to_target_topic(
    spark, tmp_path, connector, drain
):
    source, target = (
        open_topic(spark, f"kafka://a.invalid:9092/{name}")
        for name in ("raw?partitions=4", "trips")
    )
    sinks = TripSinks(LogTable(spark, tmp_path / "rejects", REJECTED_MESSAGE), target)
    starting_offsets = make_df(
        spark, [(3, 11)], make_schema(partition_id="long", next_offset="long")
    )
    start_trip_etl(source, sinks, drain, start=starting_offsets).awaitTermination()
    assert connector() == [
        {
            "topic": "trips",
            "key": None,
            "value": "2,Tue Mar 05 07:04:09 UTC 2024,Tue Mar 05 07:08:57 UTC 2024,4,1.2,18.0,41,87",
            "headers": {"partition_id": "3", "msg_offset": "11"},
        }
    ]


def test_each_key_is_sent_in_order_to_one_partition(spark, connector):
    trips = parse_trips(
        make_messages_df(
            spark, [make_raw_line(origin=str(i % 5)) for i in range(40)]
        ).repartition(4)
    )
    KafkaTopic(spark, "a.invalid:9092", "keyed", KEYED_HEADERS_SCHEMA).send_in_order(
        keyed_messages(trips, 3)
    )
    for key in "01234":
        sent_messages = [message for message in connector() if message["key"] == key]
        assert [
            int(message["headers"]["key_sequence"]) for message in sent_messages
        ] == list(range(1, 9))
        assert len({message["partition"] for message in sent_messages}) == 1


def test_open_topic_selects_implementation_from_uri(spark, tmp_path):
    assert isinstance(open_topic(spark, tmp_path), FolderTopic)
    topic = open_topic(
        spark,
        "kafka://a.invalid:9092,b.invalid:9092/raw",
        500,
        {"kafka.security.protocol": "SSL"},
    )
    assert topic.consumer_options("latest") == {
        "kafka.bootstrap.servers": "a.invalid:9092,b.invalid:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "raw",
        "startingOffsets": "latest",
        "includeHeaders": "true",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "maxOffsetsPerTrigger": "500",
    }
    assert (
        topic.producer_options().items()
        >= {"topic": "raw", "kafka.acks": "all"}.items()
    )
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic(spark, "kafka://a.invalid:9092")


def test_consumer_starts_at_given_offsets_and_defaults_to_earliest(spark, monkeypatch):
    starting_offsets = make_df(
        spark,
        [(1, 2**40), (9, 5)],
        make_schema(partition_id="long", next_offset="long"),
    )
    options = open_topic(
        spark, "kafka://a.invalid:9092/out?partitions=3"
    ).consumer_options(starting_offsets)
    assert json.loads(options["startingOffsets"]) == {
        "out": {"0": -2, "1": 2**40, "2": -2}
    }
    monkeypatch.setattr(KafkaTopic, "_count_partitions", lambda topic: 2)
    options = open_topic(spark, "kafka://a.invalid:9092/out").consumer_options(
        starting_offsets
    )
    assert json.loads(options["startingOffsets"]) == {"out": {"0": -2, "1": 2**40}}


def test_messages_round_trip_through_kafka_record_format(spark):
    topic = KafkaTopic(
        spark, "a.invalid:9092", "keyed", make_schema(key_sequence="long")
    )
    produced = topic.to_records(
        make_messages_df(spark, ["é,1", None], first_offset=7).withColumn(
            "key_sequence", lit(3)
        )
    )
    assert dict(produced.dtypes) == dict(
        key="string", value="string", headers="array<struct<key:string,value:binary>>"
    )
    consumed = produced.withColumns(
        {name: col(name).cast("binary") for name in ("key", "value")}
    ).withColumns(
        {
            "partition": lit(4),
            "offset": lit(11),
            "timestamp": lit(at("2024-03-05 08:00:00")),
        }
    )
    expected = [
        (4, 11, at("2024-03-05 08:00:00"), None, value, 3) for value in (None, "é,1")
    ]
    assert collect_rows(topic.from_records(consumed)) == expected
    assert dict(produced.first().headers) == {
        "partition_id": b"0",
        "msg_offset": b"7",
        "key_sequence": b"3",
    }
