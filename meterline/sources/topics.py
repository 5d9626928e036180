"""Kafka and file-based message topics behind a common read/write interface."""

import json
import re
from collections.abc import Mapping
from contextlib import closing
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    lit,
    spark_partition_id,
    struct,
    try_element_at,
)
from pyspark.sql.types import DecimalType, StructType

from meterline.operators.columns import (
    MAX_ROWS_PER_TASK,
    conform_to_schema,
    row_index_in_task,
)
from meterline.operators.messages import end_positions, unread_messages
from meterline.schemas import MESSAGE_SCHEMA, POSITION_SCHEMA, make_schema
from meterline.storage.delivery import (
    Delivery,
    PersistentCounter,
    publish_folder,
    list_published_names,
    build_file_stream_reader,
)
from meterline.storage.paths import PathLike, StoragePath

# Starting offsets for a consumer with no checkpoint. A DataFrame provides ``partition_id`` and
# ``next_offset``; partitions missing from it start at the earliest offset.
StartingOffsets = Literal["earliest", "latest"] | DataFrame

KAFKA_FORMAT = "kafka"
KAFKA_SCHEME = "kafka://"
NO_HEADERS = make_schema()

_STARTING_OFFSETS_SCHEMA = make_schema(
    partition_id="long", next_offset=DecimalType(20, 0)
)
_KAFKA_EARLIEST = -2
_BATCH_MESSAGES_PER_CORE = 1_000_000


class Topic(Protocol):
    """A topic whose rows have the ``schemas.MESSAGE_SCHEMA`` columns followed by its declared headers."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch DataFrame."""

    def subscribe(
        self, checkpoint: PathLike, starting_offsets: StartingOffsets = "earliest"
    ) -> DataFrame:
        """Return a streaming DataFrame for the consumer that tracks its progress in ``checkpoint``."""

    def send(self, messages_df: DataFrame, delivery: Delivery | None = None) -> None:
        """Append messages to the topic. Only ``msg_value`` is required."""

    def send_in_order(self, messages_df: DataFrame) -> None:
        """Append messages to the partitions given by ``partition_id``, ordered by ``msg_offset``."""


def open_topic(
    spark: SparkSession,
    address: PathLike,
    batch_limit: int | None = None,
    kafka_options: Mapping[str, str] | None = None,
    headers: StructType = NO_HEADERS,
) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port]/name``, or a file-based topic for any other address.

    A Kafka address may end in ``?partitions=N``; otherwise the count is fetched from the brokers when needed.
    ``batch_limit`` caps the micro-batch size, in messages for Kafka and in files for a file-based topic.
    """
    if not str(address).startswith(KAFKA_SCHEME):
        return FolderTopic(spark, address, headers, batch_limit)
    address_match = re.fullmatch(
        r"([^/]+)/([^?]+)(?:\?partitions=([1-9]\d*))?",
        str(address).removeprefix(KAFKA_SCHEME),
    )
    if not address_match:
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, got {address}")
    brokers, name, partitions = address_match.groups()
    return KafkaTopic(
        spark,
        brokers,
        name,
        headers,
        batch_limit,
        partitions and int(partitions),
        kafka_options,
    )


class FolderTopic:
    """A topic backed by Parquet files, used for topic dumps or to connect jobs without a broker."""

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        headers: StructType = NO_HEADERS,
        max_files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.path = StoragePath(spark, path)
        self.schema = make_schema(MESSAGE_SCHEMA, headers)
        self.max_files_per_batch = max_files_per_batch

    def create(self) -> "FolderTopic":
        """Create the directory so consumers can start before the first message is written."""
        self.path.make_folder()
        return self

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            self.path.literal, recursiveFileLookup=True
        )

    def subscribe(
        self, checkpoint: PathLike, starting_offsets: StartingOffsets = "earliest"
    ) -> DataFrame:
        messages_df = (
            build_file_stream_reader(self.spark, self.max_files_per_batch)
            .schema(self.schema)
            .parquet(self.path.literal)
        )
        if isinstance(starting_offsets, DataFrame):
            return unread_messages(
                messages_df, _persist_starting_offsets(starting_offsets, checkpoint)
            )
        if starting_offsets == "latest":
            return unread_messages(
                messages_df,
                _persist_starting_offsets(end_positions(self.read()), checkpoint),
            )
        return messages_df

    def send(self, messages_df: DataFrame, delivery: Delivery | None = None) -> None:
        """Append messages, preserving the partition, offset and timestamp of those derived from another topic.

        Other messages get the Spark partition ID and offsets that increase across deliveries. The output
        directory is derived from the delivery label, so earlier deliveries never need to be listed.
        """

        def write_messages(output_dir: str) -> None:
            with_offsets_df = (
                messages_df
                if "msg_offset" in messages_df.columns
                else self._with_new_positions(messages_df)
            )
            conform_to_schema(with_offsets_df, self.schema).write.parquet(output_dir)

        delivery = delivery or Delivery()
        publish_folder(self.path / delivery.group, delivery.label, write_messages)

    def send_in_order(self, messages_df: DataFrame) -> None:
        """Write to a topic that must be empty. Offsets define the order, so many tasks can write one partition."""
        if list_published_names(self.path):
            raise ValueError(
                f"{self.path} already holds messages, whose offsets would be used again"
            )
        output_df = conform_to_schema(messages_df, self.schema).withColumn(
            "partition", col("partition_id")
        )
        publish_folder(
            self.path,
            Delivery().label,
            output_df.write.partitionBy("partition").parquet,
        )

    def _with_new_positions(self, messages_df: DataFrame) -> DataFrame:
        offset = (
            row_index_in_task()
            + PersistentCounter(self.path / "_sends").advance() * MAX_ROWS_PER_TASK
        )
        return messages_df.withColumns(
            {
                "partition_id": spark_partition_id(),
                "msg_offset": offset,
                "arrived_at": current_timestamp(),
            }
        )


class KafkaTopic:
    """A Kafka topic accessed through the ``spark-sql-kafka-0-10`` connector.

    Spark's Kafka writes are not transactional, so a retried delivery is sent again. Messages derived from
    another topic carry their source partition and offset as headers, which consumers can use to deduplicate.
    ``options`` are passed to the connector, for example ``kafka.security.protocol``.
    """

    def __init__(
        self,
        spark: SparkSession,
        brokers: str,
        name: str,
        headers: StructType = NO_HEADERS,
        max_messages_per_batch: int | None = None,
        partitions: int | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.headers = headers
        self.max_messages_per_batch = max_messages_per_batch
        self.partitions = partitions
        self.options = {"kafka.bootstrap.servers": brokers, **(options or {})}

    def read(self) -> DataFrame:
        return self.from_records(
            self.spark.read.load(
                format=KAFKA_FORMAT, **self.consumer_options("earliest")
            )
        )

    def subscribe(
        self, checkpoint: PathLike, starting_offsets: StartingOffsets = "earliest"
    ) -> DataFrame:
        if isinstance(starting_offsets, DataFrame):
            starting_offsets = _persist_starting_offsets(starting_offsets, checkpoint)
        messages_df = self.from_records(
            self.spark.readStream.load(
                format=KAFKA_FORMAT, **self.consumer_options(starting_offsets)
            )
        )
        return (
            unread_messages(messages_df, starting_offsets)
            if isinstance(starting_offsets, DataFrame)
            else messages_df
        )

    def send(self, messages_df: DataFrame, delivery: Delivery | None = None) -> None:
        self.to_records(messages_df).write.save(
            format=KAFKA_FORMAT, mode="append", **self.producer_options()
        )

    def send_in_order(self, messages_df: DataFrame) -> None:
        """Send each partition from a single task, since Kafka only preserves order per producer."""
        sorted_df = messages_df.repartition("partition_id").sortWithinPartitions(
            *POSITION_SCHEMA.names
        )
        records_df = self.to_records(sorted_df, choose_partition=True)
        records_df.write.save(
            format=KAFKA_FORMAT, mode="append", **self.producer_options()
        )

    def consumer_options(self, starting_offsets: StartingOffsets) -> dict[str, str]:
        """Return the Kafka source options. ``minPartitions`` splits a hot partition across several tasks.

        The connector requires explicit starting offsets to cover every partition of the topic.
        """
        offsets_option = starting_offsets
        if isinstance(starting_offsets, DataFrame):
            num_partitions = self.partitions or self._count_partitions()
            offset_rows = (
                starting_offsets.filter(
                    col("partition_id").between(0, num_partitions - 1)
                )
                .dropna()
                .collect()
            )
            partition_offsets = {
                row.partition_id: int(row.next_offset) for row in offset_rows
            }
            offsets_option = json.dumps(
                {
                    self.name: dict.fromkeys(range(num_partitions), _KAFKA_EARLIEST)
                    | partition_offsets
                }
            )
        num_cores = self.spark.sparkContext.defaultParallelism
        return {
            "subscribe": self.name,
            "startingOffsets": offsets_option,
            "includeHeaders": "true",
            "minPartitions": str(num_cores),
            "maxOffsetsPerTrigger": str(
                self.max_messages_per_batch or _BATCH_MESSAGES_PER_CORE * num_cores
            ),
        } | self.options

    def producer_options(self) -> dict[str, str]:
        """Return the Kafka sink options: ``acks=all``, and idempotence so producer retries cannot duplicate or reorder."""
        return {
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
        } | self.options

    def from_records(self, records_df: DataFrame) -> DataFrame:
        """Convert Kafka source records to the topic's message schema."""

        def get_header(name: str) -> Column:
            return try_element_at(
                F.filter("headers", lambda header: header["key"] == name), lit(-1)
            )["value"]

        return records_df.select(
            col("partition").cast("long").alias("partition_id"),
            col("offset").alias("msg_offset"),
            col("timestamp").alias("arrived_at"),
            col("key").cast("string").alias("msg_key"),
            col("value").cast("string").alias("msg_value"),
            *(
                get_header(field.name)
                .cast("string")
                .try_cast(field.dataType)
                .alias(field.name)
                for field in self.headers
            ),
        )

    def to_records(
        self, messages_df: DataFrame, choose_partition: bool = False
    ) -> DataFrame:
        """Convert messages to the record schema expected by the Kafka sink."""
        source_position_cols = (
            []
            if choose_partition
            else [name for name in POSITION_SCHEMA.names if name in messages_df.columns]
        )
        headers = [
            struct(
                lit(name).alias("key"),
                col(name).cast("string").cast("binary").alias("value"),
            )
            for name in dict.fromkeys([*source_position_cols, *self.headers.names])
        ]
        columns = [col("msg_key").alias("key"), col("msg_value").alias("value")]
        if headers:
            columns.append(array(*headers).alias("headers"))
        if choose_partition:
            columns.append(col("partition_id").cast("int").alias("partition"))
        return conform_to_schema(
            messages_df, make_schema(MESSAGE_SCHEMA, self.headers)
        ).select(columns)

    def _count_partitions(self) -> int:
        """Fetch the partition count from the brokers using the connector's bundled Kafka client."""
        jvm, prefix = self.spark._jvm, "kafka."
        consumer_config = {
            key.removeprefix(prefix): value
            for key, value in self.options.items()
            if key.startswith(prefix)
        }
        deserializer = jvm.org.apache.kafka.common.serialization.ByteArrayDeserializer()
        with closing(
            jvm.org.apache.kafka.clients.consumer.KafkaConsumer(
                consumer_config, deserializer, deserializer
            )
        ) as consumer:
            return consumer.partitionsFor(self.name).size()


def _persist_starting_offsets(offsets_df: DataFrame, checkpoint: PathLike) -> DataFrame:
    """Save the starting offsets on the first run and reuse them afterwards, so a restart cannot skip messages."""
    checkpoint_dir = StoragePath(offsets_df.sparkSession, checkpoint)
    publish_folder(
        checkpoint_dir,
        "start",
        conform_to_schema(offsets_df, _STARTING_OFFSETS_SCHEMA).write.parquet,
    )
    return offsets_df.sparkSession.read.schema(_STARTING_OFFSETS_SCHEMA).parquet(
        (checkpoint_dir / "start").literal
    )
