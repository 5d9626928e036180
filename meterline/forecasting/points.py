"""Input data for the trend models. A point is a ``volume`` observed at an ``hour_of_day``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from meterline.functions.clock import hour_of_day, utc_date
from meterline.functions.parsing import parse_hourly_time, parse_volume
from meterline.operators.columns import with_columns_once
from meterline.operators.groups import join_groups

SERIES_KEYS = ("series_id",)

_FRACTION_BITS = 52


def parse_cells(raw_df: DataFrame) -> DataFrame:
    """Add ``observed_at``, ``hour_of_day`` and ``volume``. Each is null if its source field cannot be parsed."""
    parsed_cols = {
        "observed_at": parse_hourly_time(col("hourly")),
        "volume": parse_volume(col("trading_volume")),
    }
    return with_columns_once(raw_df, parsed_cols).select(
        *raw_df.columns,
        "observed_at",
        hour_of_day("observed_at").alias("hour_of_day"),
        "volume"
    )


def cells_to_points(raw_df: DataFrame) -> DataFrame:
    """Parse raw rows into typed points, dropping rows that fail validation."""
    return (
        parse_cells(raw_df)
        .filter(_rejection_reason(raw_df).isNull())
        .drop("hourly", "trading_volume", "misshapen")
    )


def find_invalid_rows(raw_df: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with a rejection ``reason``."""
    return (
        parse_cells(raw_df)
        .select(*raw_df.columns, _rejection_reason(raw_df).alias("reason"))
        .filter(isnotnull("reason"))
    )


def volumes_to_points(volumes: DataFrame) -> DataFrame:
    """Convert pickup counts per ``hour_start`` to points."""
    return volumes.withColumns(
        {"observed_at": col("hour_start"), "hour_of_day": hour_of_day("hour_start")}
    )


def with_holdout_flag(
    points: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add ``held_out``, true on each series' last date, and ``dates``, the series' distinct date count."""
    date_stats = (
        points.select(*keys, utc_date("observed_at").alias("date"))
        .groupBy(*keys)
        .agg(F.max("date").alias("last_date"), count_distinct("date").alias("dates"))
    )
    flagged = join_groups(points, date_stats, keys).withColumn(
        "held_out", utc_date("observed_at") == col("last_date")
    )
    return flagged.drop("last_date")


def extents(points: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return the point count and the minimum and maximum hour and volume of each series."""
    return points.groupBy(*keys).agg(
        count("*").alias("points"),
        F.min("hour_of_day").alias("min_hour"),
        F.max("hour_of_day").alias("max_hour"),
        F.min("volume").alias("min_volume"),
        F.max("volume").alias("max_volume"),
    )


def sample_points(
    points: DataFrame, keys: Sequence[str] = SERIES_KEYS, size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` points per series, uniformly without replacement and independent of row order.

    Each point gets a hash-derived exponential sort key, and the smallest keys are selected. For ``n``
    duplicates, the gaps between successive keys are exponential with rates ``n``, ``n - 1`` and so on, so
    only the first ``size`` keys need generating. Each series is first limited to ``size`` rows per
    partition, so a skewed series is never shuffled to a single task in full.
    """
    point_keys = [*keys, "observed_at", "volume"]

    def draw_exponential_gap(duplicate_rank: Column) -> Column:
        bits = shiftrightunsigned(
            xxhash64(lit(seed), *point_keys, duplicate_rank), 64 - _FRACTION_BITS
        )
        return -log((bits + 0.5) / 2**_FRACTION_BITS) / (
            col("copies") - duplicate_rank + 1
        )

    point_counts = points.groupBy(*point_keys).agg(count("*").alias("copies"))
    exploded = point_counts.withColumn(
        "copy", explode(sequence(lit(1), least("copies", lit(size))))
    )
    cumulative_window = Window.partitionBy(*point_keys).orderBy("copy")
    candidates = exploded.withColumn(
        "arrival", F.sum(draw_exponential_gap(col("copy"))).over(cumulative_window)
    )
    sampled = candidates.withColumn("slice", spark_partition_id())
    for partition_keys in ([*keys, "slice"], keys):
        rank_window = Window.partitionBy(*partition_keys).orderBy(
            "arrival", "observed_at", "volume"
        )
        sampled = sampled.withColumn(
            "sample_no", row_number().over(rank_window)
        ).filter(col("sample_no") <= size)
    series_counts = point_counts.groupBy(*keys).agg(
        F.sum("copies").alias("series_points")
    )
    return join_groups(sampled, series_counts, keys).select(
        *keys, "sample_no", "observed_at", "volume", "series_points"
    )


def _rejection_reason(raw_df: DataFrame) -> Column:
    is_malformed = col("misshapen") if "misshapen" in raw_df.columns else lit(False)
    return (
        when(is_malformed, "cell_count")
        .when(isnull("observed_at"), "bad_time")
        .when(isnull("volume"), "bad_volume")
    )
