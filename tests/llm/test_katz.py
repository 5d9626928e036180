"""Tests for the Katz backoff model against a pure Python reference implementation."""

import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit, pmod

from meterline.llm import katz
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    id_order,
    generate_text,
    words_of,
)

START, END, UNKNOWN = "START", "END", "UNKNOWN"


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for history, word in (event for text in texts for event in self.events(text)):
            for length in range(order):
                self.after[history[len(history) - length :]][word] += 1
        self.discounts = []
        for length in range(order):
            count_of_counts = Counter(
                count
                for context, counts in self.after.items()
                if len(context) == length
                for count in counts.values()
            )
            self.discounts.append(
                dict(
                    enumerate(
                        katz.good_turing_discounts(
                            [count_of_counts[r] for r in range(1, 7)]
                        ),
                        1,
                    )
                )
            )
        self.seen, self.backoff = cache(self.seen), cache(self.backoff)

    def events(self, text):
        tokens = [*[START] * (self.order - 1), *words_of(text), END]
        return [
            (tuple(tokens[end - self.order + 1 : end]), tokens[end])
            for end in range(self.order - 1, len(tokens))
        ]

    def seen(self, history):
        counts = self.after.get(history, Counter())
        discounted = {
            word: count * self.discounts[len(history)].get(count, 1)
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        return {word: count / total for word, count in discounted.items()}

    def backoff(self, history):
        lower_order_mass = (
            sum(self.probability(history[1:], word) for word in self.seen(history))
            if history
            else 0
        )
        return (1 - sum(self.seen(history).values())) / (1 - lower_order_mass)

    def probability(self, history, word):
        if word in self.seen(history):
            return self.seen(history)[word]
        return self.backoff(history) * (
            self.probability(history[1:], word) if history else 1
        )

    def score(self, text):
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


def collect_scores(scores_df):
    return [
        row.score
        for row in sorted(
            scores_df.collect(), key=lambda row: (id_order(row.doc_id), row.score)
        )
    ]


def reference_scores(model, docs):
    return [
        score
        for _, score in sorted(
            (id_order(doc.doc_id), model.score(doc.text)) for doc in docs
        )
    ]


def test_good_turing_discounted_mass_equals_singleton_count():
    count_of_counts = [2_018_046, 449_721, 188_933, 105_668, 68_379, 48_190]
    discounts = katz.good_turing_discounts(count_of_counts)
    assert discounts[0] == pytest.approx(0.353, abs=0.001)
    assert sum(
        (1 - factor) * r * count_of_counts[r - 1]
        for r, factor in enumerate(discounts, 1)
    ) == pytest.approx(count_of_counts[0])
    assert len(katz.good_turing_discounts([*count_of_counts[:5], 200_000])) == 4
    assert katz.good_turing_discounts([3, 0, 0, 0, 0, 0]) == [0.5]


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_across_blocks_and_shards(spark, order):
    docs = [
        *EDGE_CASE_DOCS,
        *(Doc(n, generate_text(n, n % 90)) for n in range(100, 400)),
        *[Doc(99, "always this way")] * 9,
    ]
    corpus = katz.tokenize_corpus(
        documents(spark, docs), pmod("doc_id", lit(5)) != 1, 30_000, 10_000
    )
    reference = ReferenceKatzModel(
        [doc.text for doc in docs if doc.doc_id is not None and doc.doc_id % 5 != 1],
        order,
    )
    assert corpus.shards > 5
    assert collect_scores(katz.fit(corpus, order).score(corpus)) == pytest.approx(
        reference_scores(reference, docs), rel=1e-9
    )
    for history in [
        (START, START),
        ("always", "this"),
        ("ka", "ri"),
        (UNKNOWN, "ka"),
        (UNKNOWN, UNKNOWN),
    ]:
        history = history[3 - order :]
        assert sum(
            reference.probability(history, word)
            for word in [*reference.after[()], UNKNOWN]
        ) == pytest.approx(1)


def test_multi_hop_count_routing_matches_reference_and_weights_are_normalised(spark):
    docs = [Doc(n, generate_text(n, 50)) for n in range(120)]
    corpus = katz.tokenize_corpus(
        documents(spark, docs),
        col("doc_id") >= 20,
        block_bytes=5_000,
        shard_entries=500,
    )
    model = katz.fit(corpus, fan_out=3)
    assert model.counts[0].routing.onward.span > 1
    reference = ReferenceKatzModel([doc.text for doc in docs[20:]], 2)
    assert collect_scores(model.score(corpus)) == pytest.approx(
        reference_scores(reference, docs), rel=1e-9
    )

    unigram_probs = {
        row.ngram: row.discounted / model.levels[0].tokens
        for row in model.ngrams(1).collect()
    }
    discounted_totals = Counter()
    lower_order_mass = Counter()
    for row in model.ngrams(2).collect():
        history, word = row.ngram.split()
        discounted_totals[history] += row.discounted
        lower_order_mass[history] += unigram_probs[word]
    probability_sums = [
        discounted_totals[context] / total + backoff * (1 - lower_order_mass[context])
        for context, total, backoff in model.backoffs(1).collect()
    ]
    assert probability_sums == pytest.approx([1] * len(discounted_totals), rel=1e-12)


def test_saved_model_scores_larger_corpus(spark, tmp_path):
    train_docs, eval_docs = (
        [Doc(n, generate_text(n, 40)) for n in ids]
        for ids in (range(20), range(10, 300))
    )
    katz.fit(katz.tokenize_corpus(documents(spark, train_docs))).save(
        tmp_path / "model"
    )
    corpus = katz.tokenize_corpus(
        documents(spark, eval_docs), block_bytes=10_000, shard_entries=1_000
    )
    scores_df = katz.KatzModel.load(spark, tmp_path / "model").score(corpus)
    assert collect_scores(scores_df) == pytest.approx(
        reference_scores(
            ReferenceKatzModel([doc.text for doc in train_docs], 2), eval_docs
        ),
        rel=1e-9,
    )


def test_gibberish_scores_lowest_when_unseen_words_share_probability_mass(spark):
    docs = [
        *(Doc(n, generate_text(n, 60)) for n in range(2, 40)),
        Doc(0, generate_text("new", 60)),
        Doc(1, generate_text("new", 60, "cc")),
    ]
    corpus = katz.tokenize_corpus(documents(spark, docs), learn=col("doc_id") > 1)
    in_domain_score, gibberish_score, *train_scores = collect_scores(
        katz.fit(corpus, order=1).score(corpus, unseen_words=10_000)
    )
    assert gibberish_score < min(in_domain_score, *train_scores)


@pytest.mark.parametrize(
    "docs", [[], EDGE_CASE_DOCS[:6]], ids=["no rows", "all held out"]
)
def test_scores_are_zero_without_training_data(spark, docs):
    corpus = katz.tokenize_corpus(documents(spark, docs), learn=False)
    rows = katz.fit(corpus).score(corpus).collect()
    assert [(row.n_known, row.unigram_score, row.score) for row in rows] == [
        (0, 0, 0)
    ] * len(docs)
