"""Tests for similarity sketches and near-duplicate clustering."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from meterline.llm import near_duplicates
from meterline.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from meterline.llm.shingles import SimilarityConfig, build_adjacency_matrix, sketch_sets
from meterline.llm.words import sizes_to_bounds
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    Doc,
    collect_multiset,
    collect_docs,
    documents,
    replace_random_words,
    id_order,
    generate_text,
    make_text_array,
    words_of,
)


def get_shingles(text):
    words = words_of(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def reference_clusters(docs, threshold_percent):
    """Cluster by pairwise Jaccard similarity and return a multiset of (doc ID, shingle count, minimum ID in cluster)."""
    shingle_sets = [get_shingles(doc.text) for doc in docs]
    clusters = [{index} for index in range(len(docs))]
    for i, j in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = clusters[i] | clusters[j]
            for index in merged:
                clusters[index] = merged
    component_ids = [
        min((docs[index].doc_id for index in cluster), key=id_order)
        for cluster in clusters
    ]
    return Counter(
        zip((doc.doc_id for doc in docs), map(len, shingle_sets), component_ids)
    )


def make_near_duplicate_docs():
    """Build near-duplicates with increasing edit counts, plus a chain of successive edits with dissimilar endpoints."""
    texts = [
        replace_random_words(generate_text(seed, 120), (seed, edits), edits // 2)
        for seed in range(8)
        for edits in range(10)
    ]
    texts.append(generate_text("chain", 200))
    for step in range(12):
        texts.append(replace_random_words(texts[-1], step, 2))
    return [Doc(1_000 - 7 * i % 101, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize(("size", "shared"), [(2, 1), (30, 20), (3_000, 2_700)])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size, shared):
    n_pairs = 200
    sketch_size = 64
    jaccard = shared / (2 * size - shared)
    unions = np.random.default_rng(1).integers(
        0, 2**64, (n_pairs, 2 * size - shared), np.uint64
    )
    elements = np.concatenate([unions[:, :size], unions[:, -size:]]).ravel()
    sketches = sketch_sets(elements, sizes_to_bounds([size] * 2 * n_pairs), sketch_size)
    assert sketches.max() >> 32 < 2 * sketch_size
    estimates = (sketches[:n_pairs] == sketches[n_pairs:]).mean(axis=1)
    assert estimates.mean() == pytest.approx(jaccard, abs=0.015)
    assert estimates.var() <= 1.25 * jaccard * (1 - jaccard) / sketch_size


def test_similarity_threshold_is_inclusive():
    words = [f"w{i}" for i in range(24)]
    texts = make_text_array([" ".join(words[:length]) for length in (24, 21, 20)])
    assert build_adjacency_matrix(texts, SimilarityConfig(85))[0].tolist() == [
        True,
        True,
        False,
    ]
    assert build_adjacency_matrix(texts, SimilarityConfig(80))[0].tolist() == [
        True,
        True,
        True,
    ]


def test_clusters_match_all_pairs_reference(spark):
    docs = [
        *make_near_duplicate_docs(),
        *EDGE_CASE_DOCS,
        Doc(50, replace_random_words(generate_text("long", 60_000), 1, 300)),
    ]
    clusters_df = find_near_duplicates(documents(spark, docs), SimilarityConfig(85))
    assert collect_multiset(
        clusters_df, "doc_id", "n_shingles", "component_id"
    ) == reference_clusters(docs, 85)


def test_clusters_match_reference_without_broadcast(spark, without_broadcasts):
    docs = [
        *make_near_duplicate_docs(),
        *(Doc(i, generate_text("copied", 30) if i % 2 else "") for i in range(80)),
    ]
    clusters_df = find_near_duplicates(documents(spark, docs))
    assert collect_multiset(
        clusters_df, "doc_id", "n_shingles", "component_id"
    ) == reference_clusters(docs, 80)


@pytest.mark.parametrize("joins", ["broadcast", "salted"])
def test_oversized_groups_cluster_correctly_with_bounded_tile_size(
    spark, monkeypatch, request, joins
):
    if joins == "salted":
        request.getfixturevalue("without_broadcasts")
    base_text = generate_text("crowd", 150)
    shared_passage = generate_text("passage", 80)
    texts = [replace_random_words(base_text, i, 2 + i % 3) for i in range(120)]
    texts += [
        replace_random_words(text, f"again{i}", 1) for i, text in enumerate(texts[::4])
    ]
    texts += [f"{shared_passage} {generate_text(i, i // 2)}" for i in range(100)]
    docs = [
        Doc(i, text)
        for i, text in enumerate([*texts, *[generate_text("copied", 30)] * 120])
    ]
    original_connect_tile = near_duplicates._connect_tile

    def connect_tile_with_size_check(similarity, tile):
        assert len(tile) <= 50
        return original_connect_tile(similarity, tile)

    monkeypatch.setattr(near_duplicates, "_connect_tile", connect_tile_with_size_check)
    clusters_df = find_near_duplicates(documents(spark, docs), block_texts=8)
    assert collect_multiset(
        clusters_df, "doc_id", "n_shingles", "component_id"
    ) == reference_clusters(docs, 80)


def test_keeps_one_row_per_cluster_and_all_texts_without_words(spark):
    deduplicated = collect_docs(
        drop_near_duplicates(
            documents(spark, [*EDGE_CASE_DOCS, EDGE_CASE_DOCS[-1], Doc(4, "One")])
        )
    )
    retained_variants = {doc for doc in deduplicated if doc.doc_id == 4}
    assert len(retained_variants) == 1
    assert deduplicated == Counter(
        {doc for doc in EDGE_CASE_DOCS if doc.doc_id not in (4, 5, 10)}
        | retained_variants
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_docs(drop_near_duplicates(documents(spark, [])))
