"""Reconciliation of the files, table, topic and indexes, which are not written in a single transaction."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, count, count_if, lit, struct

from meterline.functions.clock import epoch_seconds_to_date, period_start, utc_date
from meterline.functions.documents import INDEX_PREFIX, index_date
from meterline.functions.records import encode_record
from meterline.operators.columns import with_columns_once
from meterline.operators.documents import decode_documents, processing_day_index
from meterline.operators.groups import join_groups
from meterline.operators.messages import read_records
from meterline.operators.trips import METERED_COLUMNS
from meterline.schemas import MEASURED_TRIP_SCHEMA, TRIP_SCHEMA
from meterline.storage.scratch import materialize

# Composite key for matching trips across sinks. Every sink preserves these values exactly.
TRIP_KEY = ("pickup_ts", "dropoff_ts", "pickup_location_id", "dropoff_location_id")


def compare_sinks(
    trips: DataFrame, messages: DataFrame, documents: DataFrame
) -> DataFrame:
    """Count each sink's rows and missing trips, and the distinct trips across all sinks, per pickup date.

    The sinks are unioned and aggregated by trip key, which needs one large shuffle and no join.
    """
    sinks = {
        "table": _select_complete_keys(trips),
        "topic": _topic_keys(messages),
        "index": _index_keys(documents),
    }
    unioned = reduce(
        DataFrame.unionByName,
        (df.withColumn("sink", lit(sink)) for sink, df in sinks.items()),
    )
    trip_counts = unioned.groupBy(*TRIP_KEY).agg(
        *(count_if(col("sink") == sink).alias(sink) for sink in sinks)
    )
    return trip_counts.groupBy(utc_date("pickup_ts").alias("pickup_date")).agg(
        *(F.sum(sink).alias(f"{sink}_rows") for sink in sinks),
        count("*").alias("trip_keys"),
        *(count_if(col(sink) == 0).alias(f"missing_in_{sink}") for sink in sinks),
    )


def sink_totals(
    trips: DataFrame, messages: DataFrame, documents: DataFrame
) -> DataFrame:
    """Total the trips and minutes per sink and pickup date, as a consistency check with no large shuffle."""
    records = read_records(messages, "msg_value", ["pickup_ts", "trip_minutes"])
    sinks = {"topic": records, "table": trips, "index": decode_documents(documents)}
    sink_dfs = (
        df.select(
            lit(sink).alias("sink"),
            utc_date("pickup_ts").alias("pickup_date"),
            "trip_minutes",
        )
        for sink, df in sinks.items()
    )
    return (
        reduce(DataFrame.unionByName, sink_dfs)
        .groupBy("sink", "pickup_date")
        .agg(count("*").alias("trips"), F.sum("trip_minutes").alias("total_minutes"))
    )


def unindexed_trips(
    trips: DataFrame, documents: DataFrame, prefix: str = INDEX_PREFIX
) -> DataFrame:
    """Return the first ingested row of each stored trip missing from all indexes, with its target ``index_name``.

    Trips whose index no longer exists are treated as expired and are not reported. Only rows ingested
    on dates that still have an index are compared; the remaining history is scanned only for earlier
    duplicates of the few missing trips.
    """
    index_names = documents.select("index_name").distinct()
    index_days = materialize(
        index_names.select(index_date(col("index_name"), prefix).alias("day")),
        "indexed-days",
    )

    def filter_retained(df: DataFrame) -> DataFrame:
        return df.join(
            index_days,
            epoch_seconds_to_date(col("ingest_ts")) == col("day"),
            "left_semi",
        )

    keys = list(TRIP_KEY)
    stored = _with_complete_keys(trips)
    missing = materialize(
        _subtract_by_aggregation(filter_retained(stored), _index_keys(documents), keys),
        "missing-keys",
    )
    earliest = F.min(
        struct(
            "ingest_ts",
            *(name for name in MEASURED_TRIP_SCHEMA.names if name not in keys),
        )
    )
    earliest_trips = (
        join_groups(stored, missing, keys, "left_semi")
        .groupBy(keys)
        .agg(earliest.alias("first"))
    )
    index_name = processing_day_index(prefix).alias("index_name")
    return filter_retained(earliest_trips.select(*keys, "first.*")).select(
        *TRIP_SCHEMA.names, index_name
    )


def unsent_trips(
    trips: DataFrame, messages: DataFrame, retained_from: int
) -> DataFrame:
    """Return the ``TRIP_KEY``, earliest ``ingest_ts`` and ``msg_value`` of each stored trip missing from a topic.

    The topic retains data ingested at or after ``retained_from`` (epoch seconds), so only those rows are
    compared; the remaining history is scanned only for earlier duplicates of the few missing trips.
    Trips with a comma in an ID are excluded because their records cannot be parsed for matching.
    """
    keys = list(TRIP_KEY)
    has_comma = concat_ws(
        "", "vendor_id", "pickup_location_id", "dropoff_location_id"
    ).contains(",")
    stored = _with_complete_keys(trips).filter(~has_comma)
    is_retained = col("ingest_ts") >= retained_from
    missing = materialize(
        _subtract_by_aggregation(
            stored.filter(is_retained), _topic_keys(messages), keys
        ),
        "missing-keys",
    )
    earliest = F.min(struct("ingest_ts", encode_record().alias("msg_value")))
    earliest_trips = (
        join_groups(stored, missing, keys, "left_semi")
        .groupBy(keys)
        .agg(earliest.alias("first"))
    )
    # A record's key cannot be parsed if a year has more than four digits, so match on the raw text instead.
    unparseable = messages.filter(
        col("msg_value").rlike(r" UTC [+-]\d| UTC 0000")
    ).select("msg_value")
    return (
        earliest_trips.select(*keys, "first.*")
        .filter(is_retained)
        .join(unparseable, "msg_value", "left_anti")
    )


def unmatched_trips(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct candidate trips that match no stored trip on ``METERED_COLUMNS``."""
    return _subtract_by_aggregation(candidates, stored, METERED_COLUMNS)


def _subtract_by_aggregation(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute ``subtract`` as a single aggregation, so duplicate rows are combined before the shuffle."""
    return (
        left.select(*columns, lit(False).alias("matched"))
        .unionByName(right.select(*columns, lit(True).alias("matched")))
        .groupBy(*columns)
        .agg(bool_or("matched").alias("matched"))
        .filter(~col("matched"))
        .drop("matched")
    )


def _with_complete_keys(trips: DataFrame) -> DataFrame:
    """Drop trips with a null key column and truncate key timestamps to seconds to match records and documents."""
    truncated_timestamps = {
        name: period_start(name, 1) for name in ("pickup_ts", "dropoff_ts")
    }
    return trips.dropna(subset=list(TRIP_KEY)).withColumns(truncated_timestamps)


def _select_complete_keys(trips: DataFrame) -> DataFrame:
    return trips.select(*TRIP_KEY).dropna()


def _topic_keys(messages: DataFrame) -> DataFrame:
    return _select_complete_keys(
        read_records(messages, "msg_value", TRIP_KEY).filter("whole")
    )


def _index_keys(documents: DataFrame) -> DataFrame:
    trip_keys = decode_documents(documents, bare_ids=False).select(*TRIP_KEY)
    return _select_complete_keys(
        with_columns_once(trip_keys, {name: col(name) for name in TRIP_KEY})
    )
