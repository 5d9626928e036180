"""Finding and removing benchmark passages in training documents. Only built-in functions.

The hashes of the benchmark's word windows are broadcast. Documents are scanned where they lie, window
by window, and a matching hash counts only if the words are equal too. Only the hits are shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z in lower case. An item
with fewer words than a window is one window, and an item without words has none. An item with a null
id contaminates documents without being listed, and a repeated id is listed once.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    greatest,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from meterline.llm.frames import (
    estimate_hash_table_bytes,
    let,
    join_sparse_lookup,
    repeat_rows,
    row_key,
    stored,
    text_or_empty,
)
from meterline.operators.columns import with_columns_once

WINDOW_WORDS = 10
WINDOW_SET_BYTES = 256 << 20

# ASCII other than letters and digits, for a regular expression's class.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    set_bytes: int = WINDOW_SET_BYTES,
) -> DataFrame:
    """``doc_id, n_words, hit_words, item_ids`` for each row.

    ``benchmark`` has ``item_id`` and ``text``. ``hit_words`` are the sorted positions, from 0, of the words
    inside any occurrence of a window, and ``item_ids`` the sorted items with such a window. No broadcast
    exceeds about ``set_bytes``: a larger benchmark is split by hash, and each part gets its own scan.
    """
    findings = repeat_rows(
        _match_benchmark_ngrams(docs, benchmark, window_words, set_bytes), "repeats"
    )
    return findings.select("row_key.doc_id", "n_words", "hit_words", "item_ids")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    set_bytes: int = WINDOW_SET_BYTES,
) -> DataFrame:
    """The documents without any benchmark window."""
    hit = _find_contaminated_rows(docs, benchmark, window_words, set_bytes).select(
        "row_key", lit(True).alias("is_hit")
    )
    return join_sparse_lookup(docs, hit, 96).filter(isnull("is_hit")).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    set_bytes: int = WINDOW_SET_BYTES,
) -> DataFrame:
    """All documents, with each hit word and the separators after it cut from ``text``."""
    hit = _find_contaminated_rows(docs, benchmark, window_words, set_bytes)
    joined = join_sparse_lookup(docs, hit, 96 + 4 * size("hit_words"))
    text = col("row.text")

    def without_hits(pieces: Column) -> Column:
        kept = array_except(sequence(lit(0), size(pieces) - 1), "hit_words")
        return array_join(transform(kept, lambda position: pieces[position]), "")

    lead = regexp_extract(text, rf"\A[{_SEPARATORS}]*", 0)
    rest = let(
        regexp_extract_all(text, lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0),
        without_hits,
    )
    cleaned = when(isnull("hit_words"), text).otherwise(concat(lead, rest))
    return joined.select(col("row").withField("text", cleaned).alias("row")).select(
        "row.*"
    )


def _find_contaminated_rows(
    docs: DataFrame, benchmark: DataFrame, window_words: int, set_bytes: int
) -> DataFrame:
    findings = _match_benchmark_ngrams(docs, benchmark, window_words, set_bytes)
    return stored(
        findings.filter(size("hit_words") > 0).select("row_key", "hit_words"),
        "contaminated",
    )


def _match_benchmark_ngrams(
    docs: DataFrame, benchmark: DataFrame, window_words: int, set_bytes: int
) -> DataFrame:
    windows = stored(_windows(benchmark, window_words), "benchmark-windows")
    row_bytes = octet_length(to_json(struct("window", "items"))) + 16 * (
        size("window") + size("items")
    )
    parts = estimate_hash_table_bytes(windows, row_bytes) // set_bytes + 1
    scans = (
        _scan(docs, windows.filter(pmod("window_hash", lit(parts)) == part))
        for part in range(parts)
    )
    hits = reduce(
        DataFrame.unionByName, (stored(scan, "benchmark-hits") for scan in scans)
    )
    per_text = hits.groupBy("row_key", "n_words").agg(
        (count_if("opens_text") / parts).cast("long").alias("repeats"),
        collect_set("span").alias("spans"),
        collect_set("items").alias("items"),
    )
    positions = flatten(
        transform("spans", lambda span: sequence(span["first"], span["last"]))
    )
    return per_text.select(
        "row_key",
        "repeats",
        "n_words",
        sort_array(array_distinct(positions)).alias("hit_words"),
        sort_array(array_distinct(flatten("items"))).alias("item_ids"),
    )


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each distinct ``window`` with its hash and the ``items`` that hold it."""
    items = with_columns_once(
        benchmark.select("item_id", "text"), {"words": _tokenize_words()}
    ).filter(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    window = F.slice("words", col("start"), window_words).alias("window")
    windows = (
        items.withColumn("start", explode(starts)).select("item_id", window).distinct()
    )
    grouped = windows.groupBy("window").agg(
        sort_array(collect_list("item_id")).alias("items")
    )
    return grouped.withColumn("window_hash", xxhash64("window"))


def _scan(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """A row for each verified hit, and one that ``opens_text`` for each document.

    The first word of a position tells which window lengths, if any, are worth hashing there.
    """
    lengths = windows.groupBy(xxhash64(col("window")[0]).alias("word_hash")).agg(
        collect_set(size("window")).alias("lengths")
    )
    texts = with_columns_once(
        docs.select("doc_id", "text"),
        {"row_key": row_key(), "words": _tokenize_words()},
    )
    here = F.slice("words", col("position") + 1, col("length"))
    probed = (
        texts.select(
            "row_key", "words", posexplode_outer("words").alias("position", "word")
        )
        .join(broadcast(lengths), xxhash64("word") == col("word_hash"), "left")
        .select(
            "row_key",
            "words",
            "position",
            posexplode_outer("lengths").alias("attempt", "length"),
        )
        .join(broadcast(windows), xxhash64(here) == col("window_hash"), "left")
    )
    is_hit = isnotnull("window") & (here == col("window"))
    opens_text = (coalesce("position", lit(0)) == 0) & (
        coalesce("attempt", lit(0)) == 0
    )
    span = struct(
        col("position").alias("first"),
        (col("position") + col("length") - 1).alias("last"),
    )
    return probed.filter(is_hit | opens_text).select(
        "row_key",
        size("words").cast("long").alias("n_words"),
        opens_text.alias("opens_text"),
        when(is_hit, span).alias("span"),
        when(is_hit, col("items")).alias("items"),
    )


def _tokenize_words() -> Column:
    lowered = translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
    return array_remove(split(lowered, f"[{_SEPARATORS}]+"), "")
