"""PII identifiers and the terms that disclose them. All people, addresses and numbers are synthetic."""

import math
import random
import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.llm.identifiers import find_identifiers, passes_luhn
from meterline.llm.privacy import (
    PrivacyPolicy,
    find_private_spans,
    find_disclosing_terms,
    sanitise,
)
from meterline.schemas import make_schema
from tests.llm.samples import EDGE_CASE_DOCS, Doc, collect_docs, documents
from tests.samples import make_df

CARD_NUMBER = "4111 1111-1111 1111"
REFERENCE_PII_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 9 <= len(digits) <= 15),
}
FRAGMENTS = [
    *"a@.+-_ (é٣",
    "b@c.de",
    "1.2.",
    "0255",
    "256.",
    "10.0.0.1",
    "+1 (555) 010",
    "0199",
    CARD_NUMBER,
]


def make_pii_docs():
    """Build a corpus with a surname that always co-occurs with one email, a town that usually does, and neutral words."""
    texts = [
        f"Note n{n}: the Zorblat of Yxville writes from Ann@example.test"
        for n in range(5)
    ]
    texts += ["the road to Yxville", "the hills of Yxville"]
    texts += ["the copied quux of bob@example.test"] * 5
    texts += [f"the note of n{n} writes from afar" for n in range(200)]
    return [Doc(100 + i, text) for i, text in enumerate(texts)]


@settings(max_examples=2_000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_identifiers_match_reference_regexes(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    assert [mention[:3] for mention in find_identifiers(text)] == expected


def test_luhn_accepts_only_correct_check_digit():
    assert [passes_luhn(f"7992739871{digit}") for digit in range(10)] == [
        digit == 3 for digit in range(10)
    ]


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "a@", "+1", "1.1.1x"])
def test_long_partial_matches_take_linear_time(unit):
    start_time = time.process_time()
    assert find_identifiers(unit * 200_000 + " @") == []
    assert time.process_time() - start_time < 5


def test_disclosure_is_fraction_of_entity_information_content(spark):
    docs = make_pii_docs()
    actual = {
        row.term: row[1:]
        for row in find_disclosing_terms(documents(spark, docs)).collect()
    }
    town_disclosure = 1 + math.log(5 / 7) / math.log(len(docs) / 5)
    assert actual == {
        "zorblat": (pytest.approx(1), ""),
        "yxville": (pytest.approx(town_disclosure), "[WORD]"),
    }


def test_disclosure_uses_document_level_cooccurrence(spark):
    body = " ".join(f"w{n}" for n in range(100))
    pii_docs = [Doc(n, f"Dear Zorblat, n{n} {body} ann@example.test") for n in range(5)]
    docs = [*pii_docs, *(Doc(100 + n, f"Dear reader, n{n} {body}") for n in range(50))]
    changed_docs = collect_docs(sanitise(documents(spark, docs))) - Counter(docs)
    assert changed_docs == Counter(
        Doc(n, f"Dear , n{n} {body} [EMAIL]") for n in range(5)
    )


def test_min_passages_counts_only_distinct_passages(spark):
    texts = ["Zorblat wrote from ann@example.test", "ask Zorblat at ann@example.test"]
    texts += ["the copied quux of bob@example.test"] * 5 + [
        f"note n{n}" for n in range(20)
    ]
    terms_df = find_disclosing_terms(
        documents(spark, [Doc(i, text) for i, text in enumerate(texts)])
    )
    assert {row.term: row.disclosure for row in terms_df.collect()} == {
        "zorblat": pytest.approx(1)
    }


def test_each_term_in_email_list_gets_its_max_disclosure(spark):
    texts = [f"ask name{n} at box{n}@example.test" for n in range(6)]
    texts += [
        " ".join(f"entry{n} {text}" for n, text in enumerate(texts)),
        *["ask at home"] * 20,
    ]
    docs_df = documents(spark, [Doc(i, text) for i, text in enumerate(texts)])
    actual = {
        row.term: row.disclosure
        for row in find_disclosing_terms(
            docs_df, PrivacyPolicy(min_passages=1)
        ).collect()
    }
    assert actual == {
        f"{word}{n}": pytest.approx(1) for word in ("entry", "name") for n in range(6)
    }


def test_disclosure_scores_match_brute_force_reference(spark):
    rng, policy, rows = random.Random(1), PrivacyPolicy(generalise_at=0.5), []
    for _ in range(150):
        owners = {int(rng.expovariate(0.2)) for _ in range(rng.randint(0, 2))}
        words = [
            f"name{owner}"
            for owner in [*owners, rng.randrange(200)]
            if rng.random() < 0.8
        ]
        words += [f"w{int(rng.expovariate(0.01))}" for _ in range(60)]
        rows.append(
            (
                tuple(words),
                [
                    f"{mailbox}{owner}@example.test"
                    for owner in owners
                    for mailbox in ("home", "work")
                ],
            )
        )
    rows += [
        *rng.choices(rows, k=40),
        *((words, emails[:1]) for words, emails in rows[:20]),
    ]
    doc_freq = Counter(word for words, _ in rows for word in set(words))
    expected = {}
    for email in {email for _, emails in rows for email in emails}:
        entity_docs = [words for words, emails in rows if email in emails]
        for term, cooccurrences in Counter(
            word for words in entity_docs for word in set(words)
        ).items():
            score = 1 + math.log(cooccurrences / doc_freq[term]) / math.log(
                len(rows) / len(entity_docs)
            )
            if (
                score >= policy.generalise_at
                and sum(term in words for words in set(entity_docs))
                >= policy.min_passages
            ):
                expected[term] = max(score, expected.get(term, 0))
    docs_df = documents(
        spark,
        [Doc(n, " ".join([*words, *emails])) for n, (words, emails) in enumerate(rows)],
    )
    assert len(expected) > 20
    assert {
        row.term: row.disclosure
        for row in find_disclosing_terms(docs_df, policy).collect()
    } == pytest.approx(expected)


def test_spans_use_code_point_offsets_and_all_rows_are_returned(spark):
    text = f"🚕 Zorblat +1 (555) 010-0199, {CARD_NUMBER} é 10.0.0.1 ann@example.test"
    docs = [*EDGE_CASE_DOCS, Doc(None, text), Doc(None, text), Doc(20, "Zorblat alone")]
    terms_df = make_df(
        spark,
        [("zorblat", ""), ("example", "")],
        make_schema(term="string", replacement="string"),
    )
    rows = find_private_spans(documents(spark, docs), terms_df).collect()
    assert Counter(row.doc_id for row in rows) == Counter(doc.doc_id for doc in docs)
    expected = [
        ("email", "ann@example.test"),
        ("ip", "10.0.0.1"),
        ("card", CARD_NUMBER),
        ("phone", "+1 (555) 010-0199"),
    ]
    actual = [
        [(span.kind, text[span.start : span.end]) for span in row.spans]
        for row in rows
        if row.spans
    ]
    assert actual == [[*expected, ("term", "Zorblat")]] * 2


def test_sanitise_removes_or_generalises_terms_and_preserves_clean_documents(spark):
    docs = [
        *make_pii_docs(),
        *EDGE_CASE_DOCS,
        Doc(20, "Call +1 10.0.0.1 555 0199 about the Blue Flu"),
    ]
    taxonomy_df = make_df(
        spark,
        [("Yxville", "a town"), ("Yxville", "Zorblat")],
        make_schema(term="string", broader="string"),
    )
    sanitised_docs = collect_docs(
        sanitise(
            documents(spark, docs),
            PrivacyPolicy(protected_phrases=["blue flu"]),
            taxonomy_df,
        )
    )
    assert sanitised_docs.total() == len(docs)
    assert {doc.text for doc in sanitised_docs - Counter(docs)} == {
        *(f"Note n{n}: the  of a town writes from [EMAIL]" for n in range(5)),
        "the copied quux of [EMAIL]",
        "Call [PHONE] about the [PHRASE]",
    }


def test_sanitise_redacts_same_terms_without_broadcasts(spark, without_broadcasts):
    sanitised_docs = collect_docs(sanitise(documents(spark, make_pii_docs())))
    assert sanitised_docs.total() == len(make_pii_docs())
    assert {doc.text for doc in sanitised_docs - Counter(make_pii_docs())} == {
        *(f"Note n{n}: the  of [WORD] writes from [EMAIL]" for n in range(5)),
        "the copied quux of [EMAIL]",
    }


def test_strict_policy_also_redacts_documents_without_the_entity(spark):
    texts = {
        doc.text
        for doc in collect_docs(
            sanitise(documents(spark, make_pii_docs()), PrivacyPolicy(everywhere=True))
        )
    }
    assert "the road to [WORD]" in texts


@pytest.mark.parametrize("count", [0, 4], ids=["no rows", "an entity in every row"])
def test_no_terms_are_redacted_without_information_content(spark, count):
    docs_df = documents(
        spark, [Doc(n, f"Zorblat n{n} ann@example.test") for n in range(count)]
    )
    assert collect_docs(sanitise(docs_df)) == Counter(
        Doc(n, f"Zorblat n{n} [EMAIL]") for n in range(count)
    )
