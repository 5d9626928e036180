"""Shuffle a corpus into training shards with a two-pass external shuffle.

The first pass partitions the rows by a seeded hash into buckets that fit in memory. The second shuffles each
bucket in memory with Fisher-Yates and writes it. Concatenating the buckets gives a uniformly random
permutation of all rows, which is split into shards whose row counts differ by at most one.

The order depends only on the rows and the arguments, not on how the input is partitioned. Identical texts,
null ids and even exact duplicate rows are bucketed independently, so none of them can cause bucket skew.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from meterline.llm.frames import (
    join_lookup,
    repeat_rows,
    store,
    stored,
    text_or_empty,
    with_prefix_sums,
)
from meterline.llm.tasks import map_cogroups
from meterline.session import PARQUET_SETTINGS, default_settings
from meterline.storage.paths import PathLike, StoragePath

BUCKET_BYTES = 32 << 20

_RECORD_OVERHEAD_BYTES = 16


def record_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text plus a fixed overhead for its id and length."""
    return octet_length(text_or_empty()).cast("long") + _RECORD_OVERHEAD_BYTES


def write_shuffled_shards(
    docs: DataFrame,
    output_dir: PathLike,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write all rows as Parquet under a new ``output_dir/shard=N``, and return a DataFrame that reads them back.

    Rows keep their columns and gain ``shard`` and ``slot``, the zero-based position in the shard; input columns
    with these names are replaced. With fewer rows than shards, the last shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    records = docs.select(
        _row_identity(docs), record_size().alias("size"), struct("*").alias("row")
    )
    key_counts = store(
        records.groupBy("identity", "size").agg(count("*").alias("repeats")),
        "shuffle-census",
    )
    totals = key_counts.rows.agg(
        F.sum("repeats"), F.sum(col("repeats") * col("size")), F.max("repeats")
    ).first()
    row_count, total_bytes, max_repeats = (total or 0 for total in totals)
    num_buckets = max(num_shards, total_bytes // bucket_bytes + 1)

    def assign_buckets(distinct_rows: DataFrame) -> DataFrame:
        row_hash = xxhash64(lit(seed), "identity", "repeat")
        return repeat_rows(distinct_rows, "repeats").withColumn(
            "bucket", pmod(row_hash, lit(num_buckets)).cast("int")
        )

    bucket_counts = stored(
        assign_buckets(key_counts.rows).groupBy("bucket").count(), "shuffle-buckets"
    )
    bucket_offsets = with_prefix_sums(bucket_counts, [], ["bucket"], "count")
    deduplicated = (
        _deduplicate_with_counts(records, key_counts.rows)
        if max_repeats > 1
        else records.withColumn("repeats", lit(1))
    )
    shuffled = map_cogroups(
        assign_buckets(deduplicated)
        .select("bucket", "identity.*", "row")
        .repartitionById(num_buckets, "bucket"),
        bucket_offsets.repartitionById(num_buckets, "bucket"),
        ["bucket"],
        partial(_shuffle_bucket, seed),
        records.select("row", lit(0).cast("long").alias("position"))
        .schema.toNullable()
        .toDDL(),
    )
    sharded = shuffled.select("row.*", *_shard_and_slot(row_count, num_shards))

    output_path = StoragePath(spark, output_dir)
    with default_settings(spark, PARQUET_SETTINGS):
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(str(output_path))
    key_counts.release()
    return spark.read.schema(sharded.schema).parquet(output_path.literal)


def fisher_yates(size: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(size)``."""
    permutation = list(range(size))
    for i, j in enumerate(rng.integers(np.arange(size), size).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _row_identity(docs: DataFrame) -> Column:
    columns = [col(f"`{name.replace('`', '``')}`") for name in docs.columns]
    content_hash = xxhash64(
        *(column.isNull() for column in columns),
        *(column.cast("string") for column in columns),
    )
    return struct(col("doc_id").alias("doc_id"), content_hash.alias("content")).alias(
        "identity"
    )


def _deduplicate_with_counts(records: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Return each distinct row with its count in ``repeats``. Only rows that have duplicates are aggregated."""
    duplicate_counts = key_counts.filter("repeats > 1").select("identity", "repeats")
    with_counts = join_lookup(
        records,
        duplicate_counts,
        ["identity"],
        96,
        census=key_counts.withColumnRenamed("repeats", "count"),
    )
    unique_rows = with_counts.filter(isnull("repeats")).withColumn("repeats", lit(1))
    return unique_rows.unionByName(
        with_counts.filter(isnotnull("repeats")).dropDuplicates(["repeats", "identity"])
    )


def _shuffle_bucket(seed: int, records: pa.Table, start: pa.Table) -> list:
    # Input order is nondeterministic, so sort before shuffling to make retried tasks produce the same output.
    sort_keys = records.select(["doc_id", "content"]).append_column(
        "index", [np.arange(len(records))]
    )
    sorted_indices = sort_keys.sort_by(
        [("content", "ascending"), ("doc_id", "ascending")]
    )["index"].to_numpy()
    rng = np.random.default_rng([seed % 2**64, start["bucket"][0].as_py()])
    shuffled_rows = records["row"].take(sorted_indices[fisher_yates(len(records), rng)])
    return [shuffled_rows, start["prefix_sum"][0].as_py() + np.arange(len(records))]


def _shard_and_slot(row_count: int, num_shards: int) -> tuple[Column, Column]:
    """Split global positions into contiguous shards. The first ``row_count % num_shards`` shards get one extra row."""
    base_size, num_larger_shards = divmod(row_count, num_shards)
    in_larger_shard = col("position") < num_larger_shards * (base_size + 1)
    position = when(in_larger_shard, col("position")).otherwise(
        col("position") - num_larger_shards
    )
    shard_size = when(in_larger_shard, base_size + 1).otherwise(base_size)
    return call_function("div", position, shard_size).cast("int").alias("shard"), (
        position % shard_size
    ).alias("slot")
