"""Plans that stream the input topic into a live table and return the table once it has caught up."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterline.forecasting.lines import LINE
from meterline.jobs.forecasts import fit_location_lines
from meterline.sinks.keyed_table import KeyedTable
from meterline.sinks.log_table import LogTable
from meterline.sources.datasets import read_table, open_table_as_topic
from meterline.storage.paths import PathLike
from meterline.storage.scratch import materialize, create_scratch_dir
from meterline.streaming import live_tables
from meterline.streaming.runner import StreamOptions
from meterline.streaming.sessions import FeedSessionStore, start_feed_sessions
from meterline.streaming.trends import TrendStore, start_trend_models


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hour's pickups, separating those that arrived within the grace period from late arrivals."""
    late_table = LogTable(
        spark, create_scratch_dir(spark, "late-trips"), live_tables.LATE_TRIP
    )
    return _run_stream_and_read(
        spark,
        data_dir,
        live_tables.closed_hour_table,
        live_tables.start_closed_hours,
        late_trips=late_table,
    )


def stream_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare streamed hourly volumes with linear trends fitted to the stored trips and flag surges."""
    models = materialize(
        fit_location_lines(read_table(spark, data_dir, "stored_trips")),
        "location-lines",
    )
    return _run_stream_and_read(
        spark,
        data_dir,
        live_tables.alert_table,
        live_tables.start_volume_alerts,
        lines=models,
    )


def stream_sliding_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute citywide speed over 15-minute windows that slide every 5 minutes."""
    return _run_stream_and_read(
        spark, data_dir, live_tables.speed_table, live_tables.start_sliding_speed
    )


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each partition's messages by arrival time. Gaps between sessions indicate outages."""
    return _run_stream_and_read(spark, data_dir, FeedSessionStore, start_feed_sessions)


def stream_batch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, headers, rejected records and trips per 3-second interval of the feed."""
    return _run_stream_and_read(
        spark, data_dir, live_tables.ledger_table, live_tables.start_feed_ledger
    )


def trend_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the historical trend models from the input topic. The refresh runs twice; the second run is a no-op."""
    scratch_dir = create_scratch_dir(spark, "refresh")
    store = TrendStore(spark, scratch_dir / "trends")
    store.load_history(read_table(spark, data_dir, "stored_trips"))
    options = StreamOptions(scratch_dir / "checkpoint", drain=True)
    for _ in range(2):
        start_trend_models(
            open_table_as_topic(spark, data_dir, "trip_messages"), store, options
        ).awaitTermination()
    return store.read().select("pickup_location_id", "new_trips", "points", *LINE.names)


def _run_stream_and_read(
    spark: SparkSession,
    data_dir: str,
    open_table: Callable[[SparkSession, PathLike], KeyedTable | FeedSessionStore],
    start: Callable[..., StreamingQuery],
    **arguments,
) -> DataFrame:
    scratch_dir = create_scratch_dir(spark, "live-table")
    table = open_table(spark, scratch_dir / "table")
    options = StreamOptions(scratch_dir / "checkpoint", drain=True)
    start(
        open_table_as_topic(spark, data_dir, "trip_messages"),
        table=table,
        options=options,
        **arguments,
    ).awaitTermination()
    return table.read()
