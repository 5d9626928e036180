"""Tests for benchmark decontamination, using synthetic benchmark items."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from meterline.llm import decontamination
from meterline.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tests.llm.samples import (
    ITEM,
    EDGE_CASE_DOCS,
    Doc,
    collect_docs,
    documents,
    generate_text,
    words_of,
)
from tests.samples import make_df

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
QUESTION = generate_text("question", 25).split()
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[5:15])),
    (9, "Short, and É-asy?"),
    (3, "zebra"),
    (None, "nameless item"),
    (4, "?!"),
    (5, None),
    (6, "la " * 10),
]
DOCS = [
    *EDGE_CASE_DOCS,
    Doc(20, f"Before: {', '.join(QUESTION[3:16]).upper()}. After"),
    Doc(21, " ".join(QUESTION[:9] + ["other"] + QUESTION[10:19])),
    Doc(22, "--short AND É asy; short and é asy"),
    Doc(23, "zebra"),
    Doc(23, "zebra"),
    Doc(23, "zebras are not hit"),
    Doc(None, "a nameless_item"),
    Doc(24, "la " * 3_000 + generate_text("long", 30_000) + " ZEBRA"),
]


def reference_overlap(text):
    words = words_of(text, WORD_PATTERN)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = words_of(item_text, WORD_PATTERN)
        width = min(len(item_words), 10)
        windows = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
            if width
        }
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + width]) in windows
        ):
            hit_positions |= set(range(start, start + width))
            item_ids.add(item_id)
    return len(words), tuple(sorted(hit_positions)), tuple(sorted(item_ids - {None}))


@pytest.mark.parametrize("set_bytes", [1 << 20, 3_000], ids=["one set", "several sets"])
def test_find_contamination_matches_reference(spark, set_bytes):
    rows = find_contamination(
        documents(spark, DOCS),
        make_df(spark, BENCHMARK_ITEMS, ITEM),
        set_bytes=set_bytes,
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, tuple(row.hit_words), tuple(row.item_ids))
        for row in rows
    )
    assert actual == Counter((doc.doc_id, *reference_overlap(doc.text)) for doc in DOCS)


def test_hash_collision_is_not_reported_as_contamination(spark, monkeypatch):
    original_windows = decontamination._windows

    def colliding_windows(*args):
        return original_windows(*args).withColumn(
            "window_hash", xxhash64(lit(["same", "hash"]))
        )

    monkeypatch.setattr(decontamination, "_windows", colliding_windows)
    result_df = find_contamination(
        documents(spark, [Doc(1, "same hash")]),
        make_df(spark, [(1, "same words")], ITEM),
    )
    assert result_df.first().hit_words == []


def test_drops_only_contaminated_rows(spark):
    actual = collect_docs(
        drop_contaminated(documents(spark, DOCS), make_df(spark, BENCHMARK_ITEMS, ITEM))
    )
    assert actual == Counter(doc for doc in DOCS if not reference_overlap(doc.text)[1])


def test_drops_only_contaminated_rows_without_broadcast(spark, without_broadcasts):
    actual = collect_docs(
        drop_contaminated(documents(spark, DOCS), make_df(spark, BENCHMARK_ITEMS, ITEM))
    )
    assert actual == Counter(doc for doc in DOCS if not reference_overlap(doc.text)[1])


def test_removes_contaminated_spans_and_preserves_other_text(spark):
    cleaned = collect_docs(
        remove_contaminated_spans(
            documents(spark, DOCS), make_df(spark, BENCHMARK_ITEMS, ITEM)
        )
    )
    changed = [
        Doc(20, "Before: After"),
        Doc(22, "--short and é asy"),
        Doc(23, ""),
        Doc(23, ""),
        Doc(None, "a "),
    ]
    unchanged = [doc for doc in DOCS if not reference_overlap(doc.text)[1]]
    assert cleaned == Counter(
        [*unchanged, *changed, Doc(24, generate_text("long", 30_000) + " ")]
    )


def test_handles_empty_benchmark_or_corpus(spark):
    assert collect_docs(
        drop_contaminated(documents(spark, DOCS), make_df(spark, [], ITEM))
    ) == Counter(DOCS)
    assert (
        find_contamination(
            documents(spark, []), make_df(spark, BENCHMARK_ITEMS, ITEM)
        ).collect()
        == []
    )
