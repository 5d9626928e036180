"""Trend models and forecasts, updated incrementally from the trip stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    floor,
    lit,
    max_by,
    regr_intercept,
    regr_slope,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from meterline.forecasting.backtests import WINDOW_HOURS
from meterline.forecasting.lines import (
    FORECAST_HOUR,
    LINE,
    REGRESSION_SUMS,
    with_forecast,
    with_line_coefficients,
)
from meterline.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    hour_of_day,
    period_start,
)
from meterline.operators.trips import parse_trips
from meterline.operators.volumes import hourly_volumes, filter_complete_pickups
from meterline.schemas import make_schema
from meterline.session import cached
from meterline.sinks.keyed_table import KeyedTable, day_partition
from meterline.sinks.log_table import LogTable
from meterline.sources.topics import Topic
from meterline.storage.delivery import Delivery
from meterline.storage.paths import PathLike, StoragePath
from meterline.streaming.live_tables import LOCATION, volume_table
from meterline.streaming.runner import StreamOptions, start_stream

_PROVISIONAL_FORECAST = make_schema(
    published_at="timestamp",
    as_of="timestamp",
    window_hours="integer",
    last_hour_volume="long",
    forecast="double",
)
_MODEL = make_schema(REGRESSION_SUMS, LINE, new_trips="long", forecast="double")
_HISTORY_DELIVERY = Delivery("history")


class TrendStore:
    """Incrementally maintained hourly volumes and a linear trend model per pickup location.

    Each model stores its exact regression sums. New trips only increment those sums, and the stored
    volumes determine whether an hour is a new data point or an update to an existing one. The result
    always equals a full refit, and only the hours and locations that changed are written.
    """

    def __init__(
        self, spark: SparkSession, path: PathLike, forecast_hour: int = FORECAST_HOUR
    ):
        root = StoragePath(spark, path)
        self.volumes = volume_table(spark, root / "volumes")
        self.models = KeyedTable(spark, root / "models", LOCATION, _MODEL)
        self.forecast_hour = forecast_hour

    def read(self) -> DataFrame:
        """Return each location's trend line and forecast. ``new_trips`` is ``trips`` excluding the backfill."""
        trip_count = col("sum_y").cast("long").alias("trips")
        return self.models.read().select(
            *LOCATION.names, trip_count, "new_trips", "points", *LINE.names, "forecast"
        )

    def load_history(self, trips: DataFrame) -> None:
        """Backfill a new store from historical trips. Does nothing if the store is already initialized."""
        if self.volumes.has_only(_HISTORY_DELIVERY):
            self.absorb(trips, _HISTORY_DELIVERY, as_new=False)

    def absorb(self, trips: DataFrame, delivery: Delivery, as_new: bool = True) -> None:
        """Add ``trips`` to the volumes and models. Idempotent per delivery.

        The models are written first, so a retry after a failure between the writes sees unchanged volumes.
        """
        counts = hourly_volumes(
            filter_complete_pickups(trips), LOCATION.names
        ).withColumn("added", col("volume"))
        added = col("added")
        x = hour_of_day("hour_start")
        is_new_point = (col("volume") == added).cast("int")
        with cached(counts), cached(
            self.volumes.added_to_stored(counts, ["volume"])
        ) as updated_volumes:
            deltas = updated_volumes.groupBy(*LOCATION.names).agg(
                F.sum(is_new_point).alias("points"),
                F.sum(is_new_point * x).alias("sum_x"),
                F.sum(is_new_point * x * x).alias("sum_xx"),
                F.sum(added).alias("sum_y"),
                F.sum(added * x).alias("sum_xy"),
                F.sum(added if as_new else lit(0)).alias("new_trips"),
            )
            updated_sums = self.models.added_to_stored(
                deltas, [*REGRESSION_SUMS.names, "new_trips"]
            )
            self.models.upsert(
                with_forecast(with_line_coefficients(updated_sums), self.forecast_hour),
                delivery,
            )
            self.volumes.upsert(updated_volumes, delivery)


def start_trend_models(
    source: Topic, store: TrendStore, options: StreamOptions
) -> StreamingQuery:
    """Stream the topic's trips into the store, either continuously or, with ``drain``, as a scheduled refresh."""
    pickups = parse_trips(source.subscribe(options.checkpoint)).select(
        "pickup_ts", *LOCATION.names
    )
    return start_stream(pickups, store.absorb, options)


class ProvisionalForecastStore:
    """Citywide pickup counts per minute, and a log of the next-hour forecasts derived from them."""

    def __init__(self, spark: SparkSession, path: PathLike):
        root = StoragePath(spark, path)
        key_schema = make_schema(minute_start="timestamp")
        self.minutes = KeyedTable(
            spark,
            root / "minutes",
            key_schema,
            make_schema(volume="long"),
            day_partition("minute_start"),
        )
        self.log = LogTable(spark, root / "forecasts", _PROVISIONAL_FORECAST)

    def read(self) -> DataFrame:
        """Return all forecasts with their processing time (``published_at``) and event time (``as_of``)."""
        return self.log.read()

    def publish(self, updated_counts: DataFrame, delivery: Delivery) -> None:
        """Upsert the per-minute counts and append a new forecast to the log.

        The lookback window is a few hours, so only the last two day partitions are needed.
        """
        self.minutes.upsert(updated_counts, delivery)
        last_day = self.minutes.last_folded_part()
        forecast = forecast_next_hour(
            self.minutes.read()
            if last_day is None
            else self.minutes.read_from(last_day - 1)
        )
        self.log.append(
            forecast.withColumn("published_at", current_timestamp()), delivery
        )


def start_provisional_forecasts(
    source: Topic, store: ProvisionalForecastStore, options: StreamOptions
) -> StreamingQuery:
    """Forecast the next hour's citywide pickups after every batch, while recent counts are still incomplete.

    Trips with a pickup time after their arrival time are dropped, since they would advance the forecast's "now".
    """
    trips = parse_trips(source.subscribe(options.checkpoint)).filter(
        col("pickup_ts") <= col("arrived_at")
    )
    minute = period_start("pickup_ts", SECONDS_PER_MINUTE).alias("minute_start")
    return start_stream(
        trips.groupBy(minute).agg(count("*").alias("volume")),
        store.publish,
        options,
        "update",
    )


def forecast_next_hour(
    minute_counts: DataFrame, window_hours: int = WINDOW_HOURS
) -> DataFrame:
    """Extrapolate a linear fit of recent hourly volumes by one hour. Returns no rows if there are no pickups.

    Hourly buckets are aligned to the latest minute with a pickup, so all have the same length and a
    partial clock hour does not bias the trend downward.
    """
    minute_end = unix_seconds("minute_start") + SECONDS_PER_MINUTE
    x, volume = col("x"), col("volume")
    return (
        minute_counts.withColumn("now", minute_counts.agg(F.max(minute_end)).scalar())
        .withColumn("x", -floor((col("now") - minute_end) / SECONDS_PER_HOUR))
        .filter(x > -window_hours)
        .groupBy("now", "x")
        .agg(F.sum(volume).alias("volume"))
        .groupBy(timestamp_seconds("now").alias("as_of"))
        .agg(
            count("*").alias("window_hours"),
            max_by(volume, x).alias("last_hour_volume"),
            (regr_intercept(volume, x) + regr_slope(volume, x)).alias("forecast"),
        )
    )
