"""Trip message encoding and decoding, and consumer offset tracking."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    crc32,
    isnull,
    lit,
    struct,
    when,
)

from meterline.functions.records import (
    RECORD_FIELD_COUNT,
    decode_record,
    encode_record,
    split_record,
)
from meterline.operators.columns import with_columns_once
from meterline.operators.groups import join_groups, number_rows
from meterline.schemas import MEASURED_TRIP_SCHEMA, POSITION_SCHEMA, make_schema
from meterline.storage.scratch import materialize

# Headers sent alongside the key and value of a keyed message.
KEYED_HEADERS_SCHEMA = make_schema(
    source_partition="long", source_offset="long", key_sequence="long"
)


def output_messages(trips: DataFrame) -> DataFrame:
    """Encode each trip as an unkeyed output message, preserving its source partition and offset."""
    return trips.select(
        *POSITION_SCHEMA.names, "arrived_at", encode_record().alias("msg_value")
    )


def keyed_messages(trips: DataFrame, num_partitions: int) -> DataFrame:
    """Key raw trip lines by pickup location, in arrival order within each key.

    A key always hashes to the same partition, where its offsets increase with ``key_sequence``.
    The sequence has no gaps, so consumers can detect lost or duplicate messages.
    """
    keyed = trips.select(
        col("pickup_location_id").alias("msg_key"),
        "msg_value",
        "arrived_at",
        col("partition_id").alias("source_partition"),
        col("msg_offset").alias("source_offset"),
    )
    return (
        number_rows(
            keyed,
            ["msg_key"],
            ["arrived_at", "source_partition", "source_offset"],
            "key_sequence",
        )
        .withColumn(
            "partition_id", crc32(col("msg_key").cast("binary")) % num_partitions
        )
        .withColumnRenamed("row_position", "msg_offset")
    )


def read_records(df: DataFrame, line_col: str, columns: Sequence[str]) -> DataFrame:
    """Decode the given trip columns from each output record. ``whole`` flags a correct field count."""
    decoded = {name: decode_record("fields")[name] for name in columns}
    decoded["whole"] = array_size("fields").eqNullSafe(RECORD_FIELD_COUNT)
    return with_columns_once(
        df.withColumn("fields", split_record(col(line_col))), decoded
    ).drop("fields")


def decode_records(df: DataFrame, line_col: str) -> DataFrame:
    """Decode all trip columns from each output record and add a rejection ``reason`` (null if valid)."""
    reason = (
        when(~col("whole"), "field_count")
        .when(isnull("pickup_ts") | isnull("dropoff_ts"), "bad_time")
        .when(
            isnull("trip_minutes") | isnull("distance") | isnull("avg_speed"),
            "bad_number",
        )
    )
    return (
        read_records(df, line_col, MEASURED_TRIP_SCHEMA.names)
        .withColumn("reason", reason)
        .drop("whole")
    )


def committed_positions(commits: DataFrame) -> DataFrame:
    """Return each partition's ``next_offset`` from its latest commit, which may be a rewind."""
    latest_commit = F.max(struct("committed_at", "next_offset"))
    return commits.groupBy("partition_id").agg(
        latest_commit["next_offset"].alias("next_offset")
    )


def end_positions(messages: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return each partition's end offset as ``next_offset``, either now or just before ``as_of``."""
    available = (
        messages if as_of is None else messages.filter(col("arrived_at") < lit(as_of))
    )
    end_offset = F.max("msg_offset").cast("decimal(20,0)") + 1
    return available.groupBy("partition_id").agg(end_offset.alias("next_offset"))


def unread_messages(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Return batch or streaming messages at or after their partition's ``next_offset``, or all if it has none."""
    return (
        join_groups(messages, positions, ["partition_id"])
        .filter(_is_unread())
        .drop("next_offset")
    )


def messages_before(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Return messages before their partition's ``next_offset``, the complement of ``unread_messages``."""
    return (
        join_groups(messages, positions, ["partition_id"])
        .filter(~_is_unread())
        .drop("next_offset")
    )


def consumer_backlog(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Report consumer lag per partition and whether unread messages may have expired.

    Offsets have gaps, so lag is computed by counting messages rather than subtracting offsets.
    """
    positions = materialize(committed_positions(commits), "positions")
    partition_stats = (
        join_groups(messages, positions, ["partition_id"])
        .groupBy("partition_id")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count_if(_is_unread()).alias("backlog"),
            F.min(when(_is_unread(), col("arrived_at"))).alias("oldest_waiting"),
        )
    )
    return partition_stats.join(positions, "partition_id", "full").select(
        "partition_id",
        col("next_offset").alias("committed_offset"),
        "first_offset",
        "last_offset",
        coalesce("backlog", lit(0)).alias("backlog"),
        "oldest_waiting",
        coalesce(col("next_offset") < col("first_offset"), lit(False)).alias("expired"),
    )


def _is_unread() -> Column:
    return isnull("next_offset") | (col("msg_offset") >= col("next_offset"))
