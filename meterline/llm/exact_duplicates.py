"""Exact deduplication through an extendible-hash index on shared files. Only built-in functions.

Texts are equal if they are identical without their ASCII white space. A text's key is the start of its
SHA-256, and a directory maps the leading bits of a key to a bucket. While a bucket has too many keys, the
directory doubles and that bucket splits. Tasks own ranges of buckets. They compare the bytes of texts
with the same key, and chain those that differ, so no result rests on a hash.

A text whose key no other row has cannot be a copy, and its bytes never enter the index.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    conv,
    count,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    regexp_replace,
    row_number,
    sha2,
    shiftright,
    struct,
    substring,
    when,
)

from meterline.llm.frames import (
    WHITE_SPACE,
    join_salted,
    select_kept_documents,
    join_lookup,
    row_key,
    store,
    stored,
    text_or_empty,
)
from meterline.operators.columns import with_columns_once

KEY_BITS = 60
BUCKET_KEYS = 1024

# The rows of a more frequent key are merged where they lie, before they travel to the key's owner.
_HOT_KEY_ROWS = 64
_ENTRY_COLUMNS = ["bucket", "key", "content"]


@dataclass(frozen=True)
class HashIndex:
    """The index of a corpus, as tables on shared storage.

    ``directory`` has a row for each ``slot``, a value of the first ``global_depth`` bits of a key, with its
    ``bucket`` and that bucket's ``local_depth``. A bucket is named by the least key of its range.
    ``chains`` has a row for each distinct text: its bucket, key and ``link`` in the key's chain.
    ``probes`` has a row for each document, with what it takes to find its text in the chains.
    """

    global_depth: int
    directory: DataFrame
    chains: DataFrame
    probes: DataFrame

    def groups(self) -> DataFrame:
        """``doc_id, keep_id, group_size, kept, text_sha256, row_key`` for each indexed row.

        Of equal texts, the row with the most code points in its original text stays, and then the one
        with the least id. Repeated rows count in ``group_size`` and are all reported as kept or not.
        """
        found = join_salted(self.probes, self.chains, _ENTRY_COLUMNS, "inner")
        return found.select(
            "row_key.doc_id",
            col("keeper.row_key.doc_id").alias("keep_id"),
            "group_size",
            (col("row_key") == col("keeper.row_key")).alias("kept"),
            "text_sha256",
            "row_key",
        )


def build_index(
    docs: DataFrame, bucket_keys: int = BUCKET_KEYS, key_bits: int = KEY_BITS
) -> HashIndex:
    """Index all documents, with at most ``bucket_keys`` keys of ``key_bits`` bits in a bucket."""
    if bucket_keys < 1 or not 1 <= key_bits <= KEY_BITS:
        raise ValueError(
            f"a bucket holds at least one key, and a key has 1 to {KEY_BITS} bits"
        )
    keyed = _hash_texts(docs, key_bits)
    keys = store(keyed.groupBy("key").agg(count("*").alias("key_rows")), "index-keys")
    global_depth, directory = _grow_directory(keys.rows, bucket_keys, key_bits)

    slot = shiftright("key", key_bits - global_depth)
    census = keys.rows.select("key", slot.alias("slot"), col("key_rows").alias("count"))
    counted = join_lookup(
        keyed, keys.rows.filter("key_rows > 1"), ["key"], 16, census=census
    )
    slotted = counted.withColumns(
        {"content": when(isnotnull("key_rows"), col("content")), "slot": slot}
    )
    probes = join_lookup(
        slotted, directory.select("slot", "bucket"), ["slot"], 16, "inner", census
    )
    probes = stored(probes.drop("slot"), "index-probes")
    keys.release()
    return HashIndex(
        global_depth,
        directory,
        stored(_build_collision_chains(probes), "index-chains"),
        probes,
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts. Null, empty and blank texts form one group."""
    return select_kept_documents(docs, build_index(docs).groups())


def _hash_texts(docs: DataFrame, key_bits: int) -> DataFrame:
    content = regexp_replace(text_or_empty(), f"[{WHITE_SPACE}]+", "").cast("binary")
    texts = with_columns_once(docs.select("doc_id", "text"), {"content": content})
    hashed = with_columns_once(texts, {"text_sha256": sha2("content", 256)})
    leading_bits = conv(substring("text_sha256", 1, KEY_BITS // 4), 16, 10).cast("long")
    key = shiftright(leading_bits, KEY_BITS - key_bits)
    return hashed.select(
        row_key(),
        length(text_or_empty()).alias("length"),
        "content",
        "text_sha256",
        key.alias("key"),
    )


def _grow_directory(
    keys: DataFrame, bucket_keys: int, key_bits: int
) -> tuple[int, DataFrame]:
    """Double the directory until no bucket is overfull, starting where it cannot yet hold all keys."""
    depth = max(keys.count() // bucket_keys, 1).bit_length() - 1
    directory = keys.sparkSession.range(1 << depth).select(
        col("id").alias("slot"), lit(depth).alias("local_depth")
    )
    while True:
        loads = keys.groupBy(shiftright("key", key_bits - depth).alias("slot")).count()
        overfull = stored(loads.filter(col("count") > bucket_keys), "index-overfull")
        if overfull.isEmpty():
            break
        # Both halves of a slot keep pointing at its bucket, unless that bucket splits and so gains a bit.
        halves = array(col("slot") * 2, col("slot") * 2 + 1)
        local_depth = col("local_depth") + isnotnull("count").cast("int")
        directory = directory.join(overfull, "slot", "left").select(
            explode(halves).alias("slot"), local_depth.alias("local_depth")
        )
        depth += 1
    bucket = expr(
        f"shiftleft(shiftright(slot, {depth} - local_depth), {key_bits} - local_depth)"
    )
    return depth, stored(directory.withColumn("bucket", bucket), "index-directory")


def _build_collision_chains(probes: DataFrame) -> DataFrame:
    def merge_equal_bytes(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*_ENTRY_COLUMNS).agg(
            F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
        )

    keeper = struct((-col("length")).alias("shortness"), "row_key")
    entry = [
        *_ENTRY_COLUMNS,
        keeper.alias("keeper"),
        lit(1).cast("long").alias("group_size"),
    ]
    is_hot = coalesce("key_rows", lit(1)) > _HOT_KEY_ROWS
    entries = (
        probes.filter(~is_hot)
        .select(*entry)
        .unionByName(merge_equal_bytes(probes.filter(is_hot).select(*entry)))
    )
    owned = merge_equal_bytes(entries.repartitionByRange("bucket"))
    return owned.withColumn(
        "link",
        row_number().over(Window.partitionBy("bucket", "key").orderBy("content")),
    )
