"""DataFrame helpers shared by the corpus operators. Uses only built-in Spark functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    ceil,
    coalesce,
    col,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from meterline.operators.groups import join_groups
from meterline.session import default_settings
from meterline.storage.scratch import ScratchTable, write_scratch_table

# Space, tab, line feed, vertical tab, form feed and carriage return, for use in a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

ROW_KEY_TYPE = "struct<no_id:boolean,doc_id:bigint,content:bigint>"

BROADCAST_BYTES = 32 << 20
_HASH_TABLE_BYTES_PER_ROW = 32

# Keys with fewer rows than this are not worth salting.
ROWS_PER_SALT = 1 << 14
# Hot keys are detected by counting rows per hash slot, which bounds the size of the counts table and its broadcast.
_KEY_SLOTS = 1 << 16

# Each Spark bitmap has 2**15 bits, so these bitmaps total 32 MB regardless of the number of keys.
_BITMAP_BITS = 1 << 15
_BITMAPS = 1 << 13

# Shuffle files are no longer needed once a step is materialised, but by default Spark keeps them until the
# application's next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(rows: DataFrame, purpose: str, **parquet_options: str) -> ScratchTable:
    """Materialise ``rows`` as a scratch table on shared storage and clean up the shuffle files."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return write_scratch_table(rows, purpose, **parquet_options)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Like ``store``, but return the DataFrame. Use for data that is needed until the application ends."""
    return store(rows, purpose).rows


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def row_key(*extra_columns: str) -> Column:
    """Build a row key from the document id and a hash of the text. It is never null, and null ids sort last."""
    doc_id = col("doc_id").cast("long")
    content_hash = xxhash64("text", *extra_columns)
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        content_hash.alias("content"),
    ).alias("row_key")


def wrap_with_row_key(docs: DataFrame, *extra_key_columns: str) -> DataFrame:
    """Add ``row_key`` and nest the input columns in a ``row`` struct to avoid name collisions with internal columns."""
    return docs.select(row_key(*extra_key_columns), struct("*").alias("row"))


def select_kept_documents(docs: DataFrame, report_df: DataFrame) -> DataFrame:
    """Return the documents marked as ``kept`` in ``report_df``, deduplicated by row key."""
    # Avoid a semi-join: Spark would push it below the aggregation, and the two would no longer share a shuffle.
    keys_df = report_df.filter("kept").select("row_key").distinct()
    return (
        wrap_with_row_key(docs)
        .dropDuplicates(["row_key"])
        .join(keys_df, "row_key")
        .select("row.*")
    )


def repeat_rows(rows: DataFrame, times: str) -> DataFrame:
    """Replicate each row by the count in column ``times``, numbering the copies from 1 in ``repeat``."""
    repeat_indices = when(
        col(times) > 0, sequence(lit(1).cast("long"), col(times).cast("long"))
    )
    return rows.withColumn("repeat", explode(repeat_indices))


def estimate_hash_table_bytes(rows: DataFrame, row_bytes: Column | int) -> int:
    """Estimate the memory ``rows`` would use as the build side of a hash join."""
    return (
        rows.agg(
            F.sum(lit(row_bytes).cast("long") + _HASH_TABLE_BYTES_PER_ROW)
        ).first()[0]
        or 0
    )


def broadcast_if_small(rows: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialised table if its estimated size is within ``BROADCAST_BYTES``."""
    return (
        broadcast(rows)
        if estimate_hash_table_bytes(rows, row_bytes) <= BROADCAST_BYTES
        else rows
    )


def fits_broadcast(max_rows: int, row_bytes: int) -> bool:
    return max_rows * (row_bytes + _HASH_TABLE_BYTES_PER_ROW) <= BROADCAST_BYTES


def join_lookup(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    row_bytes: Column | int,
    how: str = "left",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join to a materialised lookup table with one row per key, broadcasting it if small and salting otherwise."""
    if estimate_hash_table_bytes(per_key, row_bytes) <= BROADCAST_BYTES:
        return join_groups(rows, broadcast(per_key), keys, how)
    return join_salted(rows, per_key, keys, how, census)


def join_sparse_lookup(
    docs: DataFrame, lookup_df: DataFrame, row_bytes: Column | int
) -> DataFrame:
    """Left-join ``wrap_with_row_key(docs)`` on ``row_key`` to a materialised table that matches few of the documents.

    If the lookup table is too large to broadcast, a bitmap of its key hashes is broadcast as a pre-filter.
    Only documents that pass the filter are shuffled for the exact join.
    """
    keyed_df = wrap_with_row_key(docs)
    if estimate_hash_table_bytes(lookup_df, row_bytes) <= BROADCAST_BYTES:
        return keyed_df.join(broadcast(lookup_df), "row_key", "left")
    page = pmod(xxhash64("row_key", lit("page")), lit(_BITMAPS))
    bit = pmod(xxhash64("row_key", lit("bit")), lit(_BITMAP_BITS))
    bitmaps_df = stored(
        lookup_df.groupBy(page.alias("page")).agg(
            bitmap_construct_agg(bit).alias("marks")
        ),
        "bitmaps",
    )
    byte = substring("marks", shiftright(bit, 3).cast("int") + 1, 1)
    is_candidate = getbit(
        conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")
    ).eqNullSafe(1)
    with_bitmap_df = keyed_df.withColumn("page", page).join(
        broadcast(bitmaps_df), "page", "left"
    )
    candidates_df = stored(
        with_bitmap_df.filter(is_candidate).select(*keyed_df.columns), "marked-rows"
    )
    unmatched_df = with_bitmap_df.filter(~is_candidate).select(*keyed_df.columns)
    return join_salted(candidates_df, lookup_df, ["row_key"]).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def join_salted(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    census: DataFrame | None = None,
) -> DataFrame:
    """Like ``join_groups``, but salt hot keys instead of relying on adaptive query execution to detect skew.

    Rows in a hash slot with over four times the mean row count get one of several salts, and that slot's
    ``per_key`` rows are replicated for each salt, so ``per_key`` grows by about a quarter at most. The salt is
    derived from the input partition id, so identical rows are spread too and task retries assign the same salts.

    Pass ``census``, a DataFrame of the keys and their row ``count``, to avoid an extra scan of ``rows``.
    """
    slot = pmod(xxhash64(*keys), lit(_KEY_SLOTS))
    census = rows.select(*keys, lit(1).alias("count")) if census is None else census
    loads_df = stored(
        census.groupBy(slot.alias("key_slot")).agg(F.sum("count").alias("load")),
        "key-loads",
    )
    total_load, max_load = (
        stat or 0 for stat in loads_df.agg(F.sum("load"), F.max("load")).first()
    )
    threshold = max(ROWS_PER_SALT, 4 * total_load // _KEY_SLOTS)
    if max_load <= threshold:
        return join_groups(rows, per_key, keys, how)
    hot_slots_df = loads_df.filter(col("load") > threshold).select(
        "key_slot", ceil(col("load") / threshold).alias("salts")
    )
    num_salts = coalesce("salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        slotted_df = df.withColumn("key_slot", slot).join(
            broadcast(hot_slots_df), "key_slot", "left"
        )
        return slotted_df.withColumn("salt", salt).drop("key_slot", "salts")

    salted_df = add_salt(rows, pmod(spark_partition_id(), num_salts))
    replicated_df = add_salt(per_key, explode(sequence(lit(0), num_salts - 1)))
    return join_groups(salted_df, replicated_df, [*keys, "salt"], how).drop("salt")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Spark would otherwise inline it into a lambda and recompute it per element."""
    return transform(array(value), body)[0]


def exclusive_running_sum(
    value_col: str, keys: Sequence[str], order: Sequence[str | Column]
) -> Column:
    """Sum ``value_col`` over the preceding rows of each window partition. Use only for groups of bounded size."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(preceding_window), lit(0))


def with_prefix_sums(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``prefix_sum``, the exclusive running sum of ``value_col`` within groups of any size.

    Rows are range-partitioned, so a skewed group is spread across many tasks. Running sums are computed
    within each partition, and only one total per group and partition goes through the group-wide window.
    """
    sliced_df = stored(
        rows.repartitionByRange(*keys, *order).withColumn(
            "slice", spark_partition_id()
        ),
        "slices",
    )
    slice_keys = [*keys, "slice"]
    totals_df = sliced_df.groupBy(*slice_keys).agg(F.sum(value_col).alias("total"))
    offsets_df = totals_df.select(
        *slice_keys, exclusive_running_sum("total", keys, ["slice"]).alias("carried")
    )
    sums_df = join_groups(
        sliced_df.withColumn(
            "prefix_sum", exclusive_running_sum(value_col, slice_keys, order)
        ),
        offsets_df,
        slice_keys,
    )
    return sums_df.withColumn("prefix_sum", col("prefix_sum") + col("carried")).drop(
        "slice", "carried"
    )
