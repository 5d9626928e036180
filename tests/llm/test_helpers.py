"""Tests for word splitting, chunking, block packing, prefix sums, joins and connected components."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, spark_partition_id, when

from meterline.llm import frames, packed, tasks
from meterline.llm.components import connected_components
from meterline.llm.tasks import filter_texts, text_chunks
from meterline.llm.words import hash_strings, unique_with_inverse, split_words
from meterline.operators.groups import join_groups
from meterline.schemas import make_schema
from tests.llm.samples import collect_multiset, make_text_array, words_of
from tests.samples import make_df, collect_rows

TEXTS = st.lists(st.none() | st.text("aZÉ🚕. \t\n\v\x1c\u00a0"), max_size=6)


@settings(max_examples=200)
@given(TEXTS)
def test_split_words_matches_regex_tokens_and_spans(texts):
    words = split_words(make_text_array(texts))
    strings = words.strings.to_pylist()
    indices = np.arange(len(words.strings))
    assert [
        strings[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == list(map(words_of, texts))
    spans = zip(words.owners, *words.char_spans(indices, indices))
    assert [
        words_of(texts[text_index][start:end])[0] for text_index, start, end in spans
    ] == strings


def test_hash_covers_entire_string_and_ignores_adjacent_values():
    strings = list(
        {
            "a" * prefix_len + char + "a" * suffix_len
            for prefix_len in range(40)
            for suffix_len in range(40)
            for char in "ab\0"
        }
    )
    hashes = hash_strings(pa.array(strings))
    assert len(set(hashes)) == len(strings)
    assert list(hash_strings(pa.array(strings[::-1])[1:])) == list(hashes[::-1][1:])


@given(st.lists(st.integers(0, 9) | st.integers(0, 2**63 - 1)))
@settings(max_examples=200)
def test_unique_with_inverse_reconstructs_input(numbers):
    values, inverse = unique_with_inverse(np.array(numbers, np.int64))
    assert (values.tolist(), values[inverse].tolist()) == (
        sorted(set(numbers)),
        numbers,
    )


def test_text_chunks_preserves_rows_and_splits_at_size_threshold():
    texts = ["x" * size for size in (10, 5_000, 0, 400, 400, 400, 90_000, 1)]
    batches = pa.table({"text": texts}).to_batches(3)
    chunks = [chunk["text"].to_pylist() for chunk in text_chunks(batches, 1_500)]
    assert sum(chunks, []) == texts
    assert [len(chunk) for chunk in chunks] == [2, 3, 2, 1]


def test_filter_texts_preserves_column_types_and_values(spark):
    extra_columns = [
        "timestamp_micros(id) AS `a.b`",
        "map(id, array(1.5)) AS column_0",
        "named_struct('n', id) AS nested",
    ]
    df = spark.range(0, 6, 1, 2).selectExpr(
        "IF(id = 0, NULL, string(id)) AS text", *extra_columns
    )
    filtered_df = filter_texts(
        df,
        lambda chunk: np.array([text != "3" for text in chunk["text"].to_pylist()]),
        1,
    )
    assert filtered_df.dtypes == df.dtypes
    assert filtered_df.collect() == df.filter("text IS DISTINCT FROM '3'").collect()


def test_worker_cache_evicts_objects_unused_by_last_task():
    cached = tasks.get_or_create_cached(object)
    tasks._release_memory()
    assert tasks.get_or_create_cached(object) is cached
    tasks._release_memory()
    tasks._release_memory()
    assert tasks.get_or_create_cached(object) is not cached


def test_pack_unpack_round_trip():
    strings = pa.array(["skipped", "", "é 🚕", ""], pa.large_string())
    for size in (3, 1, 0):
        block = [
            strings[1:],
            np.array([-1, 2**62, 0]),
            np.array([0.1, np.inf, -0.0]),
            np.array([True, False, True]),
        ]
        block = [column[:size] for column in block]
        unpacked = packed.unpack(packed.pack(block))
        assert [column.tolist() for column in unpacked] == [
            column.tolist() for column in block
        ]


def test_prefix_sums_accumulate_per_group_across_partitions(spark, with_settings):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3_000).select(
        "id", when(col("id") % 10 == 0, "rare").alias("group"), col("id").alias("n")
    )
    actual = collect_rows(
        frames.with_prefix_sums(df, ["group"], ["id"], "n"), "group", "id", "prefix_sum"
    )
    for group in (None, "rare"):
        ids = [row_id for name, row_id, _ in actual if name == group]
        assert [total for name, _, total in actual if name == group] == [
            0,
            *accumulate(ids[:-1]),
        ]
    assert len(actual) == 3_000


def test_broadcast_hint_depends_on_measured_size(spark):
    def has_broadcast_hint(row_bytes):
        return (
            "broadcast"
            in frames.broadcast_if_small(spark.range(1_000), row_bytes)
            ._jdf.logicalPlan()
            .toString()
        )

    assert has_broadcast_hint(8) and not has_broadcast_hint(
        frames.BROADCAST_BYTES // 1_000
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, without_broadcasts, how):
    rare_hot_unmatched_or_null_key = (
        "CASE id % 4 WHEN 0 THEN id WHEN 1 THEN 3 WHEN 2 THEN -1 END AS k"
    )
    df = spark.range(0, 600, 1, 6).selectExpr("id", rare_hot_unmatched_or_null_key)
    lookup_df = spark.range(300).selectExpr("nullif(id, 0) AS k", "-id AS value")
    assert collect_multiset(
        frames.join_lookup(df, lookup_df, ["k"], 16, how)
    ) == collect_multiset(join_groups(df, lookup_df, ["k"], how))


def test_salted_join_spreads_identical_hot_key_rows_across_partitions(
    spark, without_broadcasts, with_settings
):
    with_settings({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(0, 3_200, 1, 32).selectExpr("IF(id % 10 = 0, id, 1) AS k")
    joined_df = frames.join_salted(skewed_df, spark.range(3_200).toDF("k"), ["k"])
    partition_sizes = collect_multiset(
        joined_df.select(spark_partition_id().alias("task"))
    ).values()
    assert sum(partition_sizes) == 3_200 and max(partition_sizes) < 3_200 / 3


@pytest.mark.parametrize("bits", [1 << 15, 64], ids=["roomy bitmap", "crowded bitmap"])
def test_sparse_lookup_is_exact_and_shuffles_only_bitmap_matches(
    spark, without_broadcasts, monkeypatch, bits
):
    docs_df = spark.range(0, 900, 1, 4).selectExpr(
        "IF(id % 3 = 0, 7, id) AS doc_id", "'text' AS text"
    )
    lookup_df = (
        docs_df.filter("doc_id % 50 = 7")
        .distinct()
        .select(frames.row_key(), col("doc_id").alias("value"))
    )
    original_join = frames.join_salted
    false_positive_counts = []

    def join_spy(df, *args):
        false_positive_counts.append(df.filter("row.doc_id % 50 != 7").count())
        return original_join(df, *args)

    for name, value in {
        "join_salted": join_spy,
        "_BITMAP_BITS": bits,
        "_BITMAPS": 2,
    }.items():
        monkeypatch.setattr(frames, name, value)
    actual = collect_multiset(
        frames.join_sparse_lookup(docs_df, lookup_df, 16), "row.doc_id", "value"
    )
    assert actual == collect_multiset(
        docs_df.selectExpr("doc_id", "IF(doc_id % 50 = 7, doc_id, NULL)")
    )
    (false_positives,) = false_positive_counts
    assert 0 < false_positives < 120 if bits == 64 else false_positives < 3


def test_select_kept_documents_shuffles_each_side_once(spark, with_settings, capsys):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    frames.select_kept_documents(
        docs_df, docs_df.select(frames.row_key(), expr("doc_id > 3 AS kept"))
    ).explain()
    expected_exchanges = 2
    assert capsys.readouterr().out.count("Exchange ") == expected_exchanges


def test_connected_components_of_permuted_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(1, 65), 64)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (901, 900),
        (901, 900),
    ]
    edges_df = make_df(
        spark,
        [(max(edge), min(edge)) for edge in edges],
        make_schema(node="long", root="long"),
    )
    expected = [
        *((node, 1) for node in range(2, 65)),
        *((node, 100) for node in [*range(101, 400), 500]),
        (901, 900),
    ]
    assert collect_rows(connected_components(edges_df)) == expected
