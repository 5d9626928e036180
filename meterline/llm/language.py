"""Document-level and word-level language identification with a linear-chain CRF.

A word's features are its prefixes, suffixes, character n-grams and membership in each language's lexicon.
Documents have a single label, so training splices runs of their words into synthetic code-switched
sequences to learn the transitions. Forward-backward computes per-word language probabilities, and each
document is assigned the language with the highest expected share of its words.

Text is split on ASCII whitespace and punctuation. Tokens without a letter are ignored.
"""

import io
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_distinct,
    create_map,
    greatest,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from meterline.llm import crf
from meterline.llm.frames import ROW_KEY_TYPE, row_key, store, text_or_empty
from meterline.llm.tasks import CHUNK_BYTES, Columns, filter_texts, map_texts
from meterline.llm.words import (
    Words,
    sizes_to_bounds,
    hash_strings,
    bounds_to_run_ids,
    partial_term_counts,
    split_terms,
)
from meterline.storage.paths import PathLike, StoragePath

UNDETERMINED = "und"
MIN_SCORE = 0.4

_FEATURE_BITS = 17
_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 4
_MAX_LEXICON_WORD_LENGTH = 40
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MEAN_RUN_WORDS, _RUNS_PER_SEQUENCE = 20, 4
# Memory budget for a chunk's word features, expressed as an equivalent number of extra languages.
_FEATURE_ROOM = 12
_PREDICTIONS_SCHEMA = (
    f"row_key {ROW_KEY_TYPE}, n_words long, lang_pred string, score double, "
    "segments array<struct<start:long,end:long,lang:string>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings, including limits on the data collected to the driver.

    The CRF is trained on one random excerpt of ``excerpt_chars`` characters from each of at most ``sample_rows``
    labelled texts, roughly balanced across languages. Lexicons are built from all labelled documents. A word
    needs at least ``1 / lexicon_words`` of its language's counts, which caps a lexicon at ``lexicon_words`` entries.
    """

    sample_rows: int = 2000
    excerpt_chars: int = 400
    lexicon_words: int = 10_000
    max_languages: int = 256
    steps: int = 40
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model: per-language lexicons and feature weights, plus transition potentials."""

    languages: Sequence[str]
    lexicons: Sequence[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    def save(self, spark: SparkSession, file: PathLike) -> None:
        """Write a new Parquet file with one row per language."""
        arrays = {
            "lexicons": self.lexicons,
            "weights": self.weights,
            "transitions": self.transitions,
        }
        columns = {"languages": self.languages} | {
            name: [row.tolist() for row in arrays[name]] for name in arrays
        }
        buffer = io.BytesIO()
        pq.write_table(pa.table(columns), buffer)
        StoragePath(spark, file).write_bytes(buffer.getvalue())

    @staticmethod
    def load(spark: SparkSession, file: PathLike) -> "LanguageModel":
        columns = pq.read_table(
            io.BytesIO(StoragePath(spark, file).read_bytes())
        ).to_pydict()
        lexicons = [pa.array(words, pa.large_string()) for words in columns["lexicons"]]
        weights = np.array(columns["weights"], np.float32)
        return LanguageModel(
            columns["languages"], lexicons, weights, np.array(columns["transitions"])
        )


def train_language_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on the ``text`` of rows with a non-null ``lang``. Return an empty model if there are no training words."""
    labelled = docs.select(col("lang").cast("string").alias("lang"), "text").dropna()
    text_counts = labelled.groupBy("lang").agg(count_distinct(xxhash64("text")))
    sizes = dict(text_counts.limit(training.max_languages + 1).collect())
    if len(sizes) > training.max_languages:
        raise ValueError(
            f"there are more than {training.max_languages} languages; raise max_languages"
        )
    sample = _sample(labelled, sizes, training)
    words, terms, term_ids, positions = _extract_words_with_letters(
        pa.array([text for _, text in sample], pa.string())
    )
    if not len(positions):
        return LanguageModel([], [], np.zeros((0, 0)), np.zeros((0, 0)))

    languages = sorted({language for language, _ in sample})
    lexicons = _build_lexicons(labelled, languages, training.lexicon_words)
    excerpt_ids = words.owners[positions]
    labels = np.array([languages.index(language) for language, _ in sample])[
        excerpt_ids
    ]
    order, starts = _splice_excerpts(excerpt_ids, np.random.default_rng(training.seed))
    shape = (len(languages), (1 << _FEATURE_BITS) + len(languages))
    crf_params = crf.train(
        _extract_features(terms, lexicons),
        term_ids[order],
        labels[order],
        starts,
        shape,
        training.steps,
    )
    return LanguageModel(languages, lexicons, *crf_params)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_words, lang_pred, score, segments, row_key`` for each row, predicting from its text only.

    ``score`` is the expected share of words in ``lang_pred``; ties go to the first language in code point order.
    ``segments`` are runs of words with the same ``lang``, with code point offsets ``start`` and ``end`` (exclusive).
    If the text has no letters or the model has no languages, the prediction is ``und`` with score 0.
    """
    texts = docs.select(row_key(), text_or_empty().alias("text"))
    predictions = map_texts(
        texts,
        partial(_predict_with_row_key, model),
        _PREDICTIONS_SCHEMA,
        _chunk_bytes(model),
    )
    return predictions.select(
        "row_key.doc_id", "n_words", "lang_pred", "score", "segments", "row_key"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep documents whose predicted language scores at least ``min_score`` and is in ``languages``, if given.

    An empty model makes no predictions and drops only texts without letters. Rows are filtered within their
    partitions, so there is no shuffle. Materialize the result if it is used more than once.
    """
    predicate = partial(
        _language_filter_mask, model, list(languages or model.languages), min_score
    )
    return filter_texts(docs, predicate, _chunk_bytes(model))


def _chunk_bytes(model: LanguageModel) -> int:
    """Return a chunk size that bounds memory use, as forward-backward stores several values per word and language."""
    return 2 * CHUNK_BYTES // (len(model.languages) + _FEATURE_ROOM)


def _sample(
    labelled: DataFrame, sizes: dict[str, int], training: TrainingConfig
) -> list[tuple[str, str]]:
    """Collect a sample of (language, excerpt) pairs, stratified by language.

    Duplicate texts share a sampling hash and count once, both here and in ``sizes``.
    """
    if not sizes:
        return []
    sample_hash = pmod(xxhash64(lit(training.seed), "text"), lit(1 << 40))
    stratum_size = create_map(
        *(lit(value) for entry in sizes.items() for value in entry)
    )[col("lang")]
    start = (
        sample_hash % greatest(F.length("text") - training.excerpt_chars + 1, lit(1))
        + 1
    )
    excerpts = labelled.select(
        (sample_hash / (1 << 40) * stratum_size).alias("rank"),
        "lang",
        col("text")
        .substr(start.cast("int"), lit(training.excerpt_chars))
        .alias("excerpt"),
    )
    sampled = excerpts.filter(
        col("rank") < training.sample_rows / len(sizes)
    ).distinct()
    return [
        (row.lang, row.excerpt)
        for row in sampled.orderBy(*sampled.columns)
        .limit(training.sample_rows)
        .collect()
    ]


def _build_lexicons(
    labelled: DataFrame, languages: Sequence[str], max_words: int
) -> list[pa.Array]:
    counts = (
        partial_term_counts(labelled, col("lang"))
        .groupBy("group", "term")
        .agg(F.sum("documents").alias("n"))
    )
    # Words found in only one or two documents would make the CRF overfit to its training texts.
    counts = store(
        counts.filter((col("n") > 2) & (F.length("term") <= _MAX_LEXICON_WORD_LENGTH)),
        "word-counts",
    )
    totals = counts.rows.groupBy("group").agg(F.sum("n").alias("total"))
    frequent_terms = counts.rows.join(broadcast(totals), "group").filter(
        col("n") * max_words >= col("total")
    )
    terms_by_language = dict(
        frequent_terms.groupBy("group").agg(sort_array(collect_list("term"))).collect()
    )
    counts.release()
    return [
        pa.array(terms_by_language.get(language, []), pa.large_string())
        for language in languages
    ]


def _splice_excerpts(
    excerpt_ids: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Splice random runs of the excerpts into sequences. Return the word permutation and a sequence-start mask."""
    is_excerpt_start = np.diff(excerpt_ids, prepend=-1) != 0
    is_run_start = is_excerpt_start | (
        rng.random(len(excerpt_ids)) < 1 / _MEAN_RUN_WORDS
    )
    shuffled_run_ids = rng.permutation(is_run_start.sum())[np.cumsum(is_run_start) - 1]
    order = np.argsort(shuffled_run_ids, kind="stable")
    return (
        order,
        np.diff(shuffled_run_ids[order] // _RUNS_PER_SEQUENCE, prepend=-1) != 0,
    )


def _extract_words_with_letters(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[Words, pa.Array, np.ndarray, np.ndarray]:
    """Return all words, the distinct terms, and the term ID and position of each word that contains a letter."""
    words, terms, term_ids = split_terms(texts)
    has_letter = pc.utf8_is_alpha(terms).to_numpy(zero_copy_only=False).copy()
    non_alpha_ids = np.flatnonzero(~has_letter)
    has_letter[non_alpha_ids] = [
        any(map(str.isalpha, term)) for term in terms.take(non_alpha_ids).to_pylist()
    ]
    positions = np.flatnonzero(has_letter[term_ids])
    return words, terms, term_ids[positions], positions


def _extract_features(terms: pa.Array, lexicons: Sequence[pa.Array]) -> crf.Features:
    """Build hashed n-gram, affix and lexicon-word features, followed by one membership feature per lexicon."""
    joined = pc.binary_join(
        pa.LargeListArray.from_arrays([0, len(terms)], terms), pa.scalar("", terms.type)
    )
    code_points = np.frombuffer(joined[0].as_py().encode("utf-32-le"), np.uint32)
    bounds = sizes_to_bounds(pc.utf8_length(terms).to_numpy())
    char_term_ids = bounds_to_run_ids(bounds)
    remaining_chars = bounds[1:][char_term_ids] - np.arange(len(code_points))
    pairs = []

    def add_hashed_features(
        term_ids: np.ndarray, hashes: np.ndarray, namespace: int
    ) -> None:
        pairs.append(
            (
                term_ids,
                (hashes + np.uint32(namespace)) * _HASH_MULTIPLIER
                >> np.uint32(32 - _FEATURE_BITS),
            )
        )

    ngram_hashes = np.zeros(len(code_points), np.uint32)
    for length in range(1, _LONGEST_AFFIX + 1):
        ngram_hashes = (
            ngram_hashes ^ np.roll(code_points, 1 - length)
        ) * _HASH_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> np.uint32(15)
        if length <= _LONGEST_NGRAM:
            in_bounds = remaining_chars >= length
            add_hashed_features(char_term_ids[in_bounds], ngram_hashes[in_bounds], 0)
        eligible_ids = np.flatnonzero(np.diff(bounds) >= length)
        add_hashed_features(eligible_ids, ngram_hashes[bounds[eligible_ids]], 1)
        add_hashed_features(
            eligible_ids, ngram_hashes[bounds[eligible_ids + 1] - length], 2
        )
    for lexicon_index, lexicon in enumerate(lexicons):
        matched_ids = np.flatnonzero(
            pc.is_in(terms, lexicon).to_numpy(zero_copy_only=False)
        )
        add_hashed_features(
            matched_ids, hash_strings(terms.take(matched_ids)).astype(np.uint32), 3
        )
        pairs.append(
            (
                matched_ids,
                np.full(len(matched_ids), (1 << _FEATURE_BITS) + lexicon_index),
            )
        )
    return crf.Features(
        len(terms), *(np.concatenate(column, dtype=np.int64) for column in zip(*pairs))
    )


def _predict_with_row_key(model: LanguageModel, chunk: pa.Table) -> Columns:
    return [chunk["row_key"], *_predict(model, chunk)]


def _language_filter_mask(
    model: LanguageModel, languages: list[str], min_score: float, chunk: pa.Table
) -> np.ndarray:
    n_words, predicted, scores, _ = _predict(model, chunk)
    if not model.languages:
        return n_words > 0
    return (
        (n_words > 0)
        & (scores >= min_score)
        & np.isin(np.array(predicted, object), languages)
    )


def _predict(model: LanguageModel, chunk: pa.Table) -> Columns:
    words, terms, term_ids, positions = _extract_words_with_letters(chunk["text"])
    text_ids = words.owners[positions]
    n_words = np.bincount(text_ids, minlength=len(chunk))
    if not model.languages or not len(positions):
        return [
            n_words,
            [UNDETERMINED] * len(chunk),
            np.zeros(len(chunk)),
            [[]] * len(chunk),
        ]

    starts = np.diff(text_ids, prepend=-1) != 0
    potentials = (
        _extract_features(terms, model.lexicons)
        .potentials(model.weights)
        .take(term_ids, axis=1)
    )
    marginals = crf.marginals(potentials, model.transitions, starts)
    shares = np.stack(
        [np.bincount(text_ids, row, len(chunk)) for row in marginals]
    ) / np.maximum(n_words, 1)
    shares = shares.round(9)
    names = pa.array([*model.languages, UNDETERMINED])
    predicted = names.take(
        np.where(n_words > 0, shares.argmax(axis=0), len(model.languages))
    )

    labels = marginals.argmax(axis=0)
    run_starts = np.flatnonzero(starts | (np.diff(labels, prepend=-1) != 0))
    spans = words.char_spans(
        positions[run_starts], positions[np.append(run_starts[1:], len(labels)) - 1]
    )
    runs = pa.StructArray.from_arrays(
        [*spans, names.take(labels[run_starts])], ["start", "end", "lang"]
    )
    segments = pa.LargeListArray.from_arrays(
        np.searchsorted(text_ids[run_starts], np.arange(len(chunk) + 1)), runs
    )
    return [n_words, predicted, shares.max(axis=0), segments]
