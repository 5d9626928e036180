"""Tests for exact deduplication and its extendible hash index."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from meterline.llm.exact_duplicates import build_index, drop_exact_duplicates
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    Doc,
    collect_multiset,
    collect_docs,
    documents,
    id_order,
    generate_text,
)

DOCS = [
    *EDGE_CASE_DOCS,
    *(Doc(100 + i, generate_text(i % 150, 8) + " " * (i % 4)) for i in range(300)),
    *(Doc(900 - i, "a hot text") for i in range(200)),
    Doc(None, "a hot text"),
    Doc(1_000, "a\u00a0hot\u00a0text"),
]


def reference_duplicate_groups():
    groups = defaultdict(list)
    for doc in DOCS:
        groups[re.sub(r"[\x20\x09-\x0D]", "", doc.text or "")].append(doc)
    return {
        text: sorted(docs, key=lambda d: (-len(d.text or ""), id_order(d.doc_id)))
        for text, docs in groups.items()
    }


@pytest.mark.parametrize("key_bits", [60, 5], ids=["long keys", "colliding keys"])
def test_index_matches_reference_groups_and_respects_bucket_capacity(spark, key_bits):
    index = build_index(documents(spark, DOCS), bucket_keys=12, key_bits=key_bits)
    assert collect_multiset(index.groups().drop("row_key")) == Counter(
        (
            doc.doc_id,
            docs[0].doc_id,
            len(docs),
            doc == docs[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, docs in reference_duplicate_groups().items()
        for doc in docs
    )

    slots = sorted(index.directory.collect())
    chains = index.chains.collect()
    assert [row.slot for row in slots] == list(range(2**index.global_depth))
    pointer_counts = Counter((row.bucket, row.local_depth) for row in slots)
    assert all(
        count == 2 ** (index.global_depth - depth)
        for (_, depth), count in pointer_counts.items()
    )
    assert all(
        slots[row.key >> (key_bits - index.global_depth)].bucket == row.bucket
        for row in chains
    )
    assert max(Counter(row.bucket for row in chains if row.link == 1).values()) <= 12
    assert len(chains) == len(reference_duplicate_groups())
    if key_bits == 5:
        assert max(row.link for row in chains) > 1
    else:
        assert len({depth for _, depth in pointer_counts}) > 1
        assert all((row.content is None) == (row.group_size == 1) for row in chains)


def test_keeps_one_row_per_duplicate_group(spark):
    deduplicated = collect_docs(
        drop_exact_duplicates(documents(spark, [*DOCS, DOCS[-1]]))
    )
    assert deduplicated == Counter(
        docs[0] for docs in reference_duplicate_groups().values()
    )


def test_keeps_one_row_per_duplicate_group_without_broadcast(spark, without_broadcasts):
    deduplicated = collect_docs(drop_exact_duplicates(documents(spark, DOCS)))
    assert deduplicated == Counter(
        docs[0] for docs in reference_duplicate_groups().values()
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_docs(drop_exact_duplicates(documents(spark, [])))
