"""Skew-resistant per-group joins, row numbering and running totals.

A window partitioned by a key sends all of that key's rows to a single task. One location, series or
file can hold a third of the data, so these operators split each group across tasks instead.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from meterline.storage.scratch import materialize

# Each running-total block spans 2**20 positions, which caps the number of rows per window partition.
BLOCK_BITS = 20


def join_groups(
    df: DataFrame, group_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a table with one row per group. The join is null-safe, matching ``groupBy`` semantics.

    There is no broadcast hint: Spark broadcasts ``group_df`` if it is small enough, and otherwise
    splits skewed partitions. Skew handling only applies to a join that shares no shuffle with an
    upstream or downstream aggregation, and null-safe join keys always get their own shuffle.
    """
    key_aliases = {key: f"group_{key}" for key in keys}
    join_condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items())
    )
    return df.join(group_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1 in the given order, as ``row_number`` would.

    A global sort spreads each hot key over many partitions. Also adds ``row_position``, which
    increases monotonically across the whole result but is not consecutive.
    """
    return number_slices(
        df.orderBy(*keys, *order_cols).withColumn("slice", spark_partition_id()),
        keys,
        output_col,
    )


def number_slices(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Number each group's rows from 1, ordered by ``slice`` and then by read order.

    Rows with the same group and slice must be contiguous within one partition. They are materialized
    with their positions, and the window only processes one count per group and slice.
    """
    ordered = materialize(
        df.withColumn("row_position", monotonically_increasing_id()), "positioned"
    )
    slice_stats = ordered.groupBy(*keys, "slice").agg(
        count("*").alias("size"), F.min("row_position").alias("start")
    )
    offset = _exclusive_running_total(keys, "slice", "size") - col("start") + 1
    slice_offsets = materialize(
        slice_stats.select(*keys, "slice", offset.alias("shift")), "slice-shifts"
    )
    joined = join_groups(ordered, slice_offsets, [*keys, "slice"])
    return joined.withColumn(output_col, col("row_position") + col("shift")).drop(
        "slice", "shift"
    )


def running_total(
    df: DataFrame, keys: Sequence[str], position_col: str, value_col: str
) -> DataFrame:
    """Add each group's cumulative sum (``running_total``) and overall sum (``group_total``) of ``value_col``.

    ``position_col`` must be an integer column that is unique within each group. Cumulative sums are
    computed within blocks of adjacent positions, then offset by the total of the preceding blocks.
    """
    with_blocks = df.withColumn("block", shiftright(position_col, BLOCK_BITS))
    block_totals = with_blocks.groupBy(*keys, "block").agg(
        F.sum(value_col).alias("block_total")
    )
    offsets = block_totals.select(
        *keys,
        "block",
        _exclusive_running_total(keys, "block", "block_total").alias("carried"),
        F.sum("block_total").over(Window.partitionBy(*keys)).alias("group_total"),
    )
    window = (
        Window.partitionBy(*keys, "block")
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_groups(
            with_blocks.withColumn("running_total", F.sum(value_col).over(window)),
            offsets,
            [*keys, "block"],
        )
        .withColumn("running_total", col("running_total") + col("carried"))
        .drop("block", "carried")
    )


def nearest_rank(value_col: str, percentile: int) -> Column:
    """Return an aggregate for the exact, uninterpolated percentile of a histogram with running totals."""
    return F.min(
        when(
            col("running_total") * 100 >= col("group_total") * percentile,
            col(value_col),
        )
    )


def _exclusive_running_total(
    keys: Sequence[str], order_col: str, value_col: str
) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(preceding_window), lit(0))
