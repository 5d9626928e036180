"""Tests for source mixing with systematic sampling."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from meterline.llm.mixing import (
    MixConfig,
    cycling_weights,
    fixed_weights,
    mix_documents,
    plan_mix,
    with_source_targets,
)
from meterline.schemas import make_schema
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    Doc,
    collect_multiset,
    collect_docs,
    documents,
    words_of,
)
from tests.samples import make_df


def reference_reallocation(sizes, weights, budget, max_epochs=3):
    capped = set()
    while True:
        remaining_budget = budget - sum(max_epochs * sizes[source] for source in capped)
        budget_per_weight = remaining_budget / (
            sum(weights[source] for source in sizes.keys() - capped) or 1
        )
        targets = {
            name: (
                max_epochs * size
                if name in capped
                else budget_per_weight * weights[name]
            )
            for name, size in sizes.items()
        }
        over_cap = {
            source
            for source, target in targets.items()
            if target > max_epochs * sizes[source]
        }
        if not over_cap:
            return targets
        capped |= over_cap


def make_skewed_corpus():
    rng = random.Random(2)
    sources = ["hot"] * 1_500 + ["B", "a", "é", None] * 150 + ["tiny"] * 4
    return [
        Doc(i, "w " * int(rng.lognormvariate(3, 1) + 1), None, name)
        for i, name in enumerate(sources)
    ]


@pytest.mark.parametrize("fraction", [0.3, 2.0, 5.0])
def test_targets_match_iterative_reallocation(spark, fraction):
    rng = random.Random(fraction)
    sizes = {f"s{i}": int(rng.lognormvariate(6, 2)) for i in range(20)} | {
        "empty": 0,
        None: 40,
    }
    weights = {source: rng.choice([0, 1, 2.5, 7]) for source in sizes}
    sources_df = make_df(
        spark, list(sizes.items()), make_schema(source="string", source_size="long")
    )
    actual = {
        row.source: row.target
        for row in with_source_targets(
            sources_df, MixConfig(fixed_weights(weights), fraction)
        ).collect()
    }
    assert actual == pytest.approx(
        reference_reallocation(sizes, weights, fraction * sum(sizes.values()))
    )


def test_cycling_weights_follow_global_source_order_across_partitions(
    spark, with_settings
):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    sizes = {
        name: int(rng.lognormvariate(6, 2))
        for name in [*(f"host{i:04d}" for i in range(2_000)), None]
    }
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sizes)}
    sources_df = make_df(
        spark,
        rng.sample(list(sizes.items()), len(sizes)),
        make_schema(source="string", source_size="long"),
    )
    actual = {
        row.source: row.target
        for row in with_source_targets(
            sources_df, MixConfig(cycling_weights())
        ).collect()
    }
    assert actual == pytest.approx(
        reference_reallocation(sizes, weights, sum(sizes.values()))
    )


def test_mix_plan_is_unchanged_without_broadcast(spark, request):
    docs_df = documents(spark, make_skewed_corpus())
    config = MixConfig(cycling_weights())
    broadcast_result = collect_multiset(plan_mix(docs_df, config))
    request.getfixturevalue("without_broadcasts")
    assert collect_multiset(plan_mix(docs_df, config)) == broadcast_result


def test_upsamples_heavily_duplicated_rows_without_broadcast(spark, without_broadcasts):
    docs = [*(Doc(i, "a b") for i in range(1, 60)), *[Doc(0, "repeated")] * 40]
    assert collect_docs(
        mix_documents(documents(spark, docs), MixConfig(lit(1), fraction=2))
    ) == Counter(docs * 2)


def test_per_source_target_error_is_bounded_by_largest_document(spark):
    rows = plan_mix(
        documents(spark, make_skewed_corpus()), MixConfig(cycling_weights())
    ).collect()
    sizes = {row.source: row.source_size for row in rows}
    targets = reference_reallocation(
        sizes,
        {"B": 1, "a": 2, "hot": 3, "tiny": 1, "é": 2, None: 3},
        sum(sizes.values()),
    )
    for source, target in targets.items():
        source_rows, rate = [
            row for row in rows if row.source == source
        ], target / sizes[source]
        assert source_rows[0].target == pytest.approx(target)
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        } & {0, 1, 2, 3}


def test_sampling_depends_on_seed_but_not_partitioning(spark, with_settings):
    def collect_sample(partitions, seed):
        docs_df = documents(spark, make_skewed_corpus(), partitions)
        return collect_multiset(
            plan_mix(docs_df, MixConfig(lit(1), seed=seed)), "doc_id", "copies"
        )

    baseline = collect_sample(1, seed=0)
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert baseline == collect_sample(5, seed=0) != collect_sample(5, seed=1)


def test_edge_case_document_counts_match_mix_plan(spark):
    docs_df = documents(spark, EDGE_CASE_DOCS)
    config = MixConfig(cycling_weights(), fraction=2)
    plan = plan_mix(docs_df, config).collect()
    sizes = Counter((doc.doc_id, len(words_of(doc.text))) for doc in EDGE_CASE_DOCS)
    assert Counter((row.doc_id, row.size) for row in plan) == sizes
    planned = Counter((row.doc_id, row.size) for row in plan for _ in range(row.copies))
    emitted = collect_docs(mix_documents(docs_df, config))
    assert (
        Counter((doc.doc_id, len(words_of(doc.text))) for doc in emitted.elements())
        == planned
    )
    assert set(emitted) == {doc for doc in EDGE_CASE_DOCS if words_of(doc.text)}


def test_empty_input_returns_no_rows(spark):
    assert not collect_docs(
        mix_documents(documents(spark, []), MixConfig(cycling_weights()))
    )
