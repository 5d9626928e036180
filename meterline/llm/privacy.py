"""Redact personal data, and the terms that disclose it, using information-theoretic sanitisation.

The protected entities are the direct identifiers in the texts and any phrases listed in the policy.
Masking them is not enough if a nearby name or street reveals the same information. Following Sánchez and Batet
(2016), the fraction of an entity's information that a term discloses is estimated from the whole corpus::

    disclosure(entity, term) = PMI(entity; term) / IC(entity) = log(p(entity | term) / p(entity)) / -log p(entity)

The score is 0 for a term that is independent of the entity, and 1 for one that never occurs without it. Terms
that reach the lower threshold are generalised, and those that reach the upper threshold are removed.

Terms are lowercase words without ASCII punctuation. Probabilities are fractions of rows, including duplicates.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    lower,
    octet_length,
    size,
    sort_array,
    struct,
    try_divide,
    upper,
    when,
    xxhash64,
)

from meterline.llm import identifiers
from meterline.llm.frames import (
    ROW_KEY_TYPE,
    join_lookup,
    join_sparse_lookup,
    repeat_rows,
    row_key,
    store,
    stored,
    text_or_empty,
)
from meterline.llm.identifiers import Mention
from meterline.llm.tasks import Columns, map_texts, distribute_library
from meterline.llm.words import partial_term_counts, split_terms

SPAN_KINDS = (*identifiers.IDENTIFIER_TYPES, "phrase", "term")


@dataclass(frozen=True)
class PrivacyPolicy:
    """Settings for protected entities and disclosure thresholds.

    A term co-occurs with an entity if both are in the same document, at any distance. A pair must co-occur in
    at least ``min_passages`` distinct passages; otherwise any rare word in a single text or its duplicates would
    appear to disclose the entity. A passage is the sequence of all terms in a document outside its mentions.
    Only documents that mention a protected entity are modified, unless ``everywhere`` is set.
    """

    generalise_at: float = 0.8
    remove_at: float = 0.95
    min_passages: int = 2
    protected_phrases: Sequence[str] = ()
    everywhere: bool = False

    def mentions(self, text: str) -> list[Mention]:
        detected = identifiers.find_identifiers(text)
        if self.protected_phrases:
            phrase_pattern = "|".join(
                map(re.escape, sorted(self.protected_phrases, key=len, reverse=True))
            )
            matches = re.finditer(
                rf"(?<!\w)(?:{phrase_pattern})(?!\w)", text, re.IGNORECASE
            )
            detected += [
                Mention("phrase", *match.span(), match[0].lower()) for match in matches
            ]
        return detected


def find_disclosing_terms(
    docs: DataFrame,
    policy: PrivacyPolicy = PrivacyPolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Return each ``term`` that reaches the policy's lower threshold, with its maximum ``disclosure`` and ``replacement``.

    ``taxonomy`` maps a ``term`` to a ``broader`` one, which is used unless it is also a disclosing term. The
    fallback is ``[NUMBER]`` or ``[WORD]``. Terms to be removed have an empty replacement. An entity
    that appears in every document carries no information, so no term discloses it.
    """
    texts = docs.select(text_or_empty().alias("text"))
    schema = "passage binary, entities array<binary>, terms array<string>"
    contexts = store(
        map_texts(texts, partial(_extract_contexts, policy), schema), "entity-contexts"
    )
    total_docs = docs.count()
    passages = _candidate_entities(contexts.rows, policy, total_docs)
    candidates = _candidate_terms(docs, contexts.rows, passages, policy, total_docs)
    contexts.release()

    pairs = join_lookup(
        candidates, passages, ["passage"], 64 * (size("entities") + 1), "inner"
    )
    pairs = pairs.select("term", "with_term", inline(_entities_to_score())).filter(
        _can_reach_threshold(policy, total_docs)
    )
    pairs = pairs.groupBy("entity", "with_entity", "term", "with_term")
    pairs = pairs.agg(F.sum("copies").alias("together"), count("*").alias("passages"))
    supported_pairs = pairs.filter(col("passages") >= policy.min_passages)
    terms = supported_pairs.groupBy("term").agg(
        F.max(_disclosure_score(col("together"), total_docs)).alias("disclosure")
    )
    terms = stored(
        terms.filter(col("disclosure") >= policy.generalise_at), "revealing-terms"
    )
    return _with_replacements(terms, policy, taxonomy)


def find_private_spans(
    docs: DataFrame, terms: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row, given the output of ``find_disclosing_terms``. No text is shuffled.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``replacement``. Spans
    are sorted by kind in ``SPAN_KINDS`` order, then by start. Spans of different identifiers can overlap.
    """
    return repeat_rows(_detect_spans(docs, terms, policy), "repeats").select(
        "row_key.doc_id", "spans"
    )


def sanitise(
    docs: DataFrame,
    policy: PrivacyPolicy = PrivacyPolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Return all documents with the private spans in ``text`` redacted. Overlapping spans get a single replacement."""
    spans = _detect_spans(docs, find_disclosing_terms(docs, policy, taxonomy), policy)
    spans = stored(spans.filter(size("spans") > 0).drop("repeats"), "private-spans")
    joined = join_sparse_lookup(docs, spans, 96 * (size("spans") + 1))

    @arrow_udf("string")
    def redact_texts(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_replace_spans, texts.to_pylist(), span_lists.to_pylist()), texts.type
        )

    distribute_library(docs.sparkSession)
    return joined.select(
        col("row").withField("text", redact_texts("row.text", "spans")).alias("row")
    ).select("row.*")


def _disclosure_score(cooccurrences: Column, total_docs: int) -> Column:
    """Compute a pair's disclosure from its co-occurrence count and the ``with_entity`` and ``with_term`` document counts."""
    information_content = log(lit(total_docs) / col("with_entity"))
    return try_divide(
        log(cooccurrences / col("with_term")) + information_content, information_content
    )


def _can_reach_threshold(policy: PrivacyPolicy, total_docs: int) -> Column:
    """Return whether a pair would reach the threshold if the rarer of the two always co-occurred with the other."""
    return (
        _disclosure_score(least("with_entity", "with_term"), total_docs)
        >= policy.generalise_at
    )


def _entities_to_score() -> Column:
    """Select the ``entities`` of a passage that are needed to compute a term's maximum disclosure.

    If the copies that mention the first entity account for all of the term's documents, its disclosure is 1 and no
    other entity can raise it. This avoids pairing words found only in an address list with every address in it.
    """
    first_entity = col("entities")[0]
    return when(
        first_entity["copies"] == col("with_term"), array(first_entity)
    ).otherwise(col("entities"))


def _candidate_entities(
    contexts: DataFrame, policy: PrivacyPolicy, total_docs: int
) -> DataFrame:
    """Return each ``passage`` with the ``entities`` a term may disclose, as ``copies, entity, with_entity``, descending.

    Entities that occur in exactly the same documents have the same counts with every term, so one representative
    is kept. Otherwise, versions of an address list would produce a cross product of its addresses and words.
    """
    entity_passages = contexts.select(
        "passage", explode("entities").alias("entity")
    ).groupBy("entity", "passage")
    entity_passages = stored(
        entity_passages.agg(count("*").alias("copies")), "entity-passages"
    )
    fingerprint = struct(
        *(bit_xor(xxhash64(lit(seed), "passage", "copies")) for seed in range(2))
    )
    entities = entity_passages.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        count("*").alias("passages"),
        fingerprint.alias("fingerprint"),
    )
    entities = entities.filter(
        (col("passages") >= policy.min_passages) & (col("with_entity") < total_docs)
    )
    entities = entities.groupBy("fingerprint", "with_entity").agg(
        F.min("entity").alias("entity")
    )
    with_counts = join_lookup(
        entity_passages,
        stored(entities.drop("fingerprint"), "entity-counts"),
        ["entity"],
        48,
        "inner",
    )
    sorted_entities = sort_array(
        collect_list(struct("copies", "entity", "with_entity")), asc=False
    )
    return stored(
        with_counts.groupBy("passage").agg(sorted_entities.alias("entities")),
        "candidate-entities",
    )


def _candidate_terms(
    docs: DataFrame,
    contexts: DataFrame,
    passages: DataFrame,
    policy: PrivacyPolicy,
    total_docs: int,
) -> DataFrame:
    """Return ``passage, term, with_term`` for terms that, given their counts, could disclose an entity in their passage.

    A term that is too common to disclose the passage's most frequent entity is also too common for the others.
    """
    max_entity_counts = passages.select(
        "passage", array_max("entities.with_entity").alias("with_entity")
    )
    passage_terms = join_lookup(
        contexts.select("passage", "terms"), max_entity_counts, ["passage"], 48, "inner"
    )
    passage_terms = store(passage_terms.dropDuplicates(["passage"]), "passage-terms")
    terms = passage_terms.rows.select(
        "passage", "with_entity", explode("terms").alias("term")
    )

    term_counts = (
        partial_term_counts(docs, lit(None))
        .groupBy("term")
        .agg(F.sum("documents").alias("with_term"))
    )
    term_counts = stored(
        term_counts.filter(col("with_term") >= policy.min_passages), "term-counts"
    )
    with_counts = join_lookup(
        terms, term_counts, ["term"], 2 * octet_length("term") + 32, "inner"
    )
    candidates = stored(
        with_counts.filter(_can_reach_threshold(policy, total_docs)).drop(
            "with_entity"
        ),
        "candidate-terms",
    )
    passage_terms.release()
    return candidates


def _with_replacements(
    terms: DataFrame, policy: PrivacyPolicy, taxonomy: DataFrame | None
) -> DataFrame:
    generalised = when(col("term").rlike("^[0-9]+$"), "[NUMBER]").otherwise("[WORD]")
    if taxonomy is not None:
        mappings = taxonomy.select(lower("term").alias("narrow"), "broader")
        safe_mappings = mappings.join(
            terms, lower("broader") == col("term"), "left_anti"
        )
        broader_terms = safe_mappings.groupBy(col("narrow").alias("term")).agg(
            F.min("broader").alias("broader")
        )
        terms = terms.join(broader_terms, "term", "left")
        generalised = coalesce("broader", generalised)
    replacement = when(col("disclosure") >= policy.remove_at, "").otherwise(generalised)
    return terms.select("term", "disclosure", replacement.alias("replacement"))


def _detect_spans(
    docs: DataFrame, terms: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    schema = f"row_key {ROW_KEY_TYPE}, kind string, start long, end long, term string"
    occurrences = map_texts(
        docs.select(row_key(), text_or_empty().alias("text")),
        partial(_extract_occurrences, policy),
        schema,
    )
    joined = join_lookup(
        occurrences,
        terms,
        ["term"],
        2 * octet_length("term") + octet_length("replacement"),
    )
    private_occurrences = joined.filter(isnull("term") | isnotnull("replacement"))

    replacement = coalesce("replacement", concat(lit("["), upper("kind"), lit("]")))
    span = struct("kind", "start", "end", replacement.alias("replacement"))
    ranked_span = struct(
        array_position(lit(list(SPAN_KINDS)), col("kind")).alias("rank"),
        span.alias("span"),
    )
    return private_occurrences.groupBy("row_key").agg(
        count_if(isnull("kind")).alias("repeats"),
        sort_array(collect_set(when(isnotnull("kind"), ranked_span)))["span"].alias(
            "spans"
        ),
    )


@dataclass(frozen=True)
class _ParsedText:
    """The entity mentions in a text, plus the terms outside those mentions and their offsets."""

    row: int
    mentions: list[Mention]
    terms: pa.Array
    starts: np.ndarray
    ends: np.ndarray


def _parse_texts(
    policy: PrivacyPolicy, texts: pa.ChunkedArray, every_text: bool
) -> Iterator[_ParsedText]:
    mentions = [policy.mentions(text) for text in texts.to_pylist()]
    rows = np.flatnonzero(
        [bool(text_mentions) or every_text for text_mentions in mentions]
    )
    words, terms, term_indices = split_terms(texts.take(rows))
    word_indices = np.arange(len(term_indices))
    all_starts, all_ends = words.char_spans(word_indices, word_indices)
    for row, first, end in zip(rows, words.bounds, words.bounds[1:]):
        starts = all_starts[first:end]
        ends = all_ends[first:end]
        keep_mask = np.ones(end - first, bool)
        for mention in mentions[row]:
            keep_mask[
                np.searchsorted(ends, mention.start, "right") : np.searchsorted(
                    starts, mention.end
                )
            ] = False
        yield _ParsedText(
            row,
            mentions[row],
            terms.take(term_indices[first:end][keep_mask]),
            starts[keep_mask],
            ends[keep_mask],
        )


def _extract_contexts(policy: PrivacyPolicy, chunk: pa.Table) -> Columns:
    """Return the passage hash, entity hashes and distinct terms of each text that contains a mention."""
    passages, entity_lists, term_lists = [], [], []
    for parsed in _parse_texts(policy, chunk["text"], every_text=False):
        terms = parsed.terms.to_pylist()
        entities = dict.fromkeys(
            f"{mention.kind}:{mention.entity}" for mention in parsed.mentions
        )
        passages.append(xxhash.xxh3_128_digest(" ".join(terms).encode()))
        entity_lists.append(
            [xxhash.xxh3_128_digest(entity.encode()) for entity in entities]
        )
        term_lists.append(list(dict.fromkeys(terms)))
    return [passages, entity_lists, term_lists]


def _extract_occurrences(policy: PrivacyPolicy, chunk: pa.Table) -> Columns:
    """Emit a marker row with a null kind per text, plus a row per mention and per term that may need redaction."""
    span_schema = pa.schema(
        {"row": pa.int64(), "kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
    )
    tables = [
        span_schema.append(pa.field("term", pa.large_string())).empty_table(),
        pa.table({"row": np.arange(len(chunk))}),
    ]
    for parsed in _parse_texts(policy, chunk["text"], policy.everywhere):
        mentions = [
            {"row": parsed.row, **mention._asdict()} for mention in parsed.mentions
        ]
        num_terms = len(parsed.terms)
        term_columns = [
            np.full(num_terms, parsed.row),
            pa.repeat("term", num_terms),
            parsed.starts,
            parsed.ends,
            parsed.terms,
        ]
        tables += [
            pa.Table.from_pylist(mentions, span_schema),
            pa.table(term_columns, schema=tables[0].schema),
        ]
    occurrences = pa.concat_tables(tables, promote_options="default").combine_chunks()
    return [chunk["row_key"].take(occurrences["row"]), *occurrences.columns[1:]]


def _replace_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], span["replacement"]]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
