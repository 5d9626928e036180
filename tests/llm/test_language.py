"""Tests for the conditional random field (CRF) and language identification, using three synthetic languages."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from meterline.llm import crf, language
from meterline.llm.language import (
    LanguageModel,
    TrainingConfig,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    SYLLABLES,
    Doc,
    collect_multiset,
    collect_docs,
    documents,
    generate_text,
)

LABELLED_DOCS = [
    Doc(i, generate_text(i, 50, lang), lang)
    for i, lang in enumerate([*SYLLABLES] * 20 + ["aa"] * 100)
]


def has_letter(doc):
    return any(map(str.isalpha, doc.text or ""))


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, [*LABELLED_DOCS, *EDGE_CASE_DOCS]))


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    potentials = rng.random((3, 6))
    transitions = rng.random((3, 3))
    expected = np.zeros((3, 6))
    for labels in map(list, product(range(3), repeat=6)):
        expected[labels, range(6)] += (
            potentials[labels, range(6)].prod()
            * transitions[labels[:-1], labels[1:]].prod()
        )
    actual = crf.marginals(
        np.tile(potentials, 100), transitions, np.arange(600) % 6 == 0
    )
    np.testing.assert_allclose(actual, np.tile(expected / expected.sum(axis=0), 100))


def test_marginals_propagate_evidence_across_lanes_of_long_sequence():
    potentials = np.ones((2, 1_000))
    switch_prob = 1e-4
    potentials[:, 0] = [1, 1e-12]
    actual = crf.marginals(
        potentials,
        np.array([[1 - switch_prob, switch_prob], [switch_prob, 1 - switch_prob]]),
        np.arange(1_000) == 0,
    )
    np.testing.assert_allclose(
        actual[0], (1 + (1 - 2 * switch_prob) ** np.arange(1_000)) / 2
    )


def test_identifies_unseen_short_texts_regardless_of_input_label(spark, model):
    expected_langs = [*SYLLABLES] * 100
    docs = [
        Doc(i, generate_text(f"new {i}", 4, lang), "cc")
        for i, lang in enumerate(expected_langs)
    ]
    rows = sorted(identify_languages(documents(spark, docs), model).collect())
    assert (
        np.mean(
            [
                row.lang_pred == lang
                for row, lang in zip(rows, expected_langs, strict=True)
            ]
        )
        >= 0.99
    )
    assert (
        np.diag(model.transitions).min()
        > 3 * model.transitions[~np.eye(3, dtype=bool)].max()
    )


def test_segments_code_switched_text_at_language_boundaries(spark, model):
    segments = [
        (generate_text("switch", n_words, lang), lang)
        for n_words, lang in [(10, "cc"), (24, "bb"), (6, "aa")]
    ]
    text = "🚕 " + ", 42; ".join(segment for segment, _ in segments)
    (row,) = identify_languages(documents(spark, [Doc(1, text)]), model).collect()
    assert [(text[start:end], lang) for start, end, lang in row.segments] == segments
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.6, abs=0.02))


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions_df = identify_languages(documents(spark, EDGE_CASE_DOCS), model)
    assert collect_multiset(
        predictions_df.select(
            "doc_id", col("lang_pred") != "und", col("score").between(0.3, 1)
        )
    ) == Counter(
        (doc.doc_id, has_letter(doc), has_letter(doc)) for doc in EDGE_CASE_DOCS
    )


def test_filter_drops_mixed_and_non_target_languages(spark, model):
    expected = [
        Doc(1, generate_text(1, 30), None),
        Doc(1, generate_text(1, 30), None),
        Doc(None, generate_text(2, 30, "bb")),
    ]
    rejected = [
        Doc(1, None),
        Doc(3, generate_text(3, 30, "cc")),
        Doc(4, " ".join(generate_text(4, 30, lang) for lang in SYLLABLES)),
    ]
    assert collect_docs(
        filter_by_language(documents(spark, expected + rejected), model, ["aa", "bb"])
    ) == Counter(expected)


def test_filter_matches_predictions_and_avoids_shuffle(spark, model, tmp_path, capsys):
    documents(spark, EDGE_CASE_DOCS).write.parquet(str(tmp_path / "docs"))
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    filtered_df = filter_by_language(docs_df, model, min_score=0.6)
    assert collect_multiset(filtered_df, "doc_id") == collect_multiset(
        identify_languages(docs_df, model).filter("score >= 0.6"), "doc_id"
    )
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("MapInArrow") == 1


def test_training_is_independent_of_partitioning(spark, model):
    retrained_model = train_language_model(
        documents(spark, [*EDGE_CASE_DOCS, *LABELLED_DOCS[::-1]], partitions=7)
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_duplicates_do_not_affect_training_sample(spark, monkeypatch):
    samples, original_sample = [], language._sample

    def sample_spy(*args):
        samples.append(original_sample(*args))
        return samples[-1]

    monkeypatch.setattr(language, "_sample", sample_spy)
    duplicates = [next(doc for doc in LABELLED_DOCS if doc.lang == "cc")] * 5_000
    for docs in (LABELLED_DOCS, LABELLED_DOCS + duplicates):
        assert train_language_model(
            documents(spark, docs), TrainingConfig(sample_rows=30)
        ).languages == [*SYLLABLES]
    assert samples[0] == samples[1]


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(spark, tmp_path / "model.parquet")
    docs_df = documents(spark, LABELLED_DOCS)
    loaded_model = LanguageModel.load(spark, tmp_path / "model.parquet")
    assert sorted(identify_languages(docs_df, loaded_model).collect()) == sorted(
        identify_languages(docs_df, model).collect()
    )


def test_empty_model_keeps_all_texts_with_letters(spark):
    empty_model = train_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), empty_model).collect() == []
    assert collect_docs(
        filter_by_language(documents(spark, EDGE_CASE_DOCS), empty_model)
    ) == Counter(filter(has_letter, EDGE_CASE_DOCS))


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(
            documents(spark, LABELLED_DOCS), TrainingConfig(max_languages=2)
        )
