"""Operators that handle data skew by spreading a hot key across multiple tasks."""

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, row_number, shiftright, when, xxhash64

from meterline.operators.groups import (
    BLOCK_BITS,
    join_groups,
    number_rows,
    running_total,
)
from tests.samples import collect_rows


def make_skewed_df(spark, num_rows):
    """Build a DataFrame in which half of the rows have key 0 and some have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 7 != 0, col("id") % 501)
    return spark.range(num_rows).select(
        "id", key.alias("key"), xxhash64("id").alias("order")
    )


def test_number_rows_matches_window_and_spreads_hot_key_across_partitions(
    spark, with_settings
):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = make_skewed_df(spark, 20_000)
    numbered_df = number_rows(df, ["key"], ["order"], "number")
    expected_df = df.withColumn(
        "number", row_number().over(Window.partitionBy("key").orderBy("order"))
    )
    assert collect_rows(numbered_df, "id", "number") == collect_rows(
        expected_df, "id", "number"
    )
    assert (
        numbered_df.filter("key = 0")
        .select(shiftright("row_position", 33))
        .distinct()
        .count()
        >= 3
    )


def test_running_totals_carry_across_blocks(spark):
    df = make_skewed_df(spark, 3_000).withColumn(
        "position", (col("id") - 1_000) * (1 << (BLOCK_BITS - 6))
    )
    window = Window.partitionBy("key")
    expected_df = df.select(
        "id", F.sum("id").over(window.orderBy("position")), F.sum("id").over(window)
    )
    actual_df = running_total(df, ["key"], "position", "id")
    assert collect_rows(
        actual_df, "id", "running_total", "group_total"
    ) == collect_rows(expected_df)


def test_aqe_splits_skewed_join_between_two_aggregations(spark, with_settings):
    with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    df = make_skewed_df(spark, 100_000)
    means_df = df.groupBy("key").agg(avg("order").alias("mean"))
    max_deviation_df = (
        join_groups(df, means_df, ["key"])
        .groupBy("key")
        .agg(F.max(col("order") - col("mean")))
    )
    assert len(max_deviation_df.collect()) == means_df.count()
    assert (
        "skew=true" in max_deviation_df._jdf.queryExecution().executedPlan().toString()
    )
