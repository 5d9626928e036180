"""Sessionization of message arrivals for each partition of a topic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    floored_quotient,
)
from meterline.schemas import make_schema
from meterline.session import cached
from meterline.sinks.keyed_table import KeyedTable, day_partition
from meterline.sources.topics import Topic
from meterline.storage.delivery import Delivery
from meterline.storage.paths import PathLike
from meterline.streaming.runner import StreamOptions, start_stream

SESSION_GAP = timedelta(minutes=30)


class FeedSessionStore:
    """Arrival sessions, split on inactivity longer than ``gap`` and partitioned by end date.

    Each batch reads only the day partitions from its earliest arrival (minus the gap) onward, and writes
    only the sessions that it creates, extends or merges.
    """

    def __init__(
        self, spark: SparkSession, path: PathLike, gap: timedelta = SESSION_GAP
    ):
        key_schema = make_schema(partition_id="long", last_arrival="timestamp")
        value_schema = make_schema(first_arrival="timestamp", messages="long")
        self.table = KeyedTable(
            spark, path, key_schema, value_schema, day_partition("last_arrival")
        )
        self.gap_micros = gap // timedelta(microseconds=1)

    def read(self) -> DataFrame:
        return self.table.read().select(
            "partition_id", "first_arrival", "last_arrival", "messages"
        )

    def absorb(self, messages: DataFrame, delivery: Delivery) -> None:
        """Merge a batch into the stored sessions.

        Arrivals in the same gap-sized window always share a session, so the batch is pre-aggregated to
        one row per topic partition and window.
        """
        period = floored_quotient(
            unix_micros("arrived_at"), max(self.gap_micros, 1)
        ).alias("period")
        partial_sessions = messages.groupBy("partition_id", period).agg(
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
            count("*").alias("messages"),
        )
        with cached(
            partial_sessions.drop("period").withColumn("is_new", lit(True))
        ) as new_df:
            earliest_micros = new_df.agg(unix_micros(F.min("first_arrival"))).first()[0]
            if earliest_micros is not None:
                stored_df = self.table.read_from(
                    (earliest_micros - self.gap_micros)
                    // (SECONDS_PER_DAY * MICROS_PER_SECOND)
                )
                self.table.upsert(
                    self._changes(
                        new_df.unionByName(stored_df.withColumn("is_new", lit(False)))
                    ),
                    delivery,
                )

    def _changes(self, partial_sessions: DataFrame) -> DataFrame:
        """Return upserts for sessions with new arrivals, and tombstones for the stored sessions they supersede."""
        arrival_window = Window.partitionBy("partition_id").orderBy(
            "first_arrival", "is_new"
        )
        previous_max_end = F.max("last_arrival").over(
            arrival_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = (
            unix_micros("first_arrival") - unix_micros(previous_max_end)
            > self.gap_micros
        )
        sessions = (
            partial_sessions.withColumn("opens", is_session_start)
            .withColumn("session", count_if("opens").over(arrival_window))
            .groupBy("partition_id", "session")
            .agg(
                F.min("first_arrival").alias("first_arrival"),
                F.max("last_arrival").alias("end"),
                F.sum("messages").alias("messages"),
                collect_set(when(~col("is_new"), col("last_arrival"))).alias(
                    "former_ends"
                ),
                bool_or("is_new").alias("changed"),
            )
        )
        end_times = explode(array_union("former_ends", array("end")))
        changes_df = sessions.filter("changed").withColumn("last_arrival", end_times)
        return changes_df.withColumn("removed", col("last_arrival") < col("end"))


def start_feed_sessions(
    source: Topic, table: FeedSessionStore, options: StreamOptions
) -> StreamingQuery:
    """Start a stream that sessionizes a topic. An out-of-order message can merge two sessions, however late it is."""
    arrivals = source.subscribe(options.checkpoint).select("partition_id", "arrived_at")
    return start_stream(arrivals, table.absorb, options)
