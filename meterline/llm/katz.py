"""Train a Katz backoff language model on a corpus and use it to score documents.

Text is split on ASCII whitespace, ASCII letters are lowercased, and an end token is appended to each
document. Let ``c`` be the count of an n-gram, ``d`` its Good-Turing discount and ``h'`` the history
``h`` without its first word::

    p(w | h) = d(c) * c(h w) / total(h)      if h w was seen
             = backoff(h) * p(w | h')        otherwise

``backoff(h)`` redistributes exactly the discounted mass to unseen words, so every distribution sums to 1
over the vocabulary plus a single unknown-word class. If all counts of a history are too high to be
discounted, its total is incremented by one to reserve some mass. N-grams are never pruned.

The counts and histories of each order are hash-partitioned tables on shared storage. Only a few
count-of-counts statistics are collected to the driver.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from meterline.llm import packed
from meterline.llm.frames import text_or_empty
from meterline.llm.packed import (
    BLOCK_SCHEMA,
    FAN_OUT,
    SHARD_ENTRIES,
    Block,
    Lookup,
    Routing,
    ShardedTable,
)
from meterline.llm.tasks import Columns, map_texts
from meterline.llm.words import (
    sizes_to_bounds,
    distinct,
    unique_with_inverse,
    split_words,
)
from meterline.storage.paths import PathLike, StoragePath
from meterline.storage.scratch import ScratchTable

ORDER = 2
BLOCK_BYTES = 8 << 20
# Counts above this threshold are reliable without discounting.
MAX_DISCOUNTED_COUNT = 5

# Tokenization lowercases ASCII letters, so these sentinels cannot collide with real tokens.
_START, _END = "<S>", "</S>"
_SCORES_SCHEMA = "doc_id long, learned boolean, n_tokens long, n_known long, unigram_score double, score double"


@dataclass(frozen=True)
class Corpus:
    """Tokenized documents materialized as blocks, each with its own vocabulary."""

    table: ScratchTable
    n_tokens: int
    shard_entries: int

    @property
    def blocks(self) -> DataFrame:
        return self.table.rows.select("block", "columns")

    @property
    def shards(self) -> int:
        """Number of shards needed to limit each to roughly ``shard_entries`` entries from this corpus."""
        return packed.required_shard_count(self.n_tokens, self.shard_entries)


@dataclass(frozen=True)
class NgramStats:
    """Statistics for one n-gram order: total and distinct counts, discounts, and the count mass they remove."""

    tokens: int
    types: int
    discounts: Sequence[float]
    freed: float

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        factors = np.array([1.0, *self.discounts, 1.0])
        return counts * factors[np.minimum(counts, len(factors) - 1).astype(np.int64)]


@dataclass(frozen=True)
class KatzModel:
    """Katz backoff model stored in sharded tables.

    For each (k+1)-gram, ``counts[k]`` holds its count and ``histories[k]`` its total and backoff weight as a history.
    """

    levels: Sequence[NgramStats]
    counts: Sequence[ShardedTable]
    histories: Sequence[ShardedTable]

    def score(self, corpus: Corpus, unseen_words: int = 1) -> DataFrame:
        """Return ``doc_id, learned, n_tokens, n_known, unigram_score, score`` for each row of the corpus.

        ``score`` is the log10 probability of the text, including its end token. ``n_known`` counts the tokens
        seen in training. ``unigram_score`` is a baseline from a unigram model with add-0.5 smoothing.
        A model trained on no data scores every text 0.

        The unknown-word probability is split evenly across ``unseen_words`` words. A value of 1 is standard for
        comparing models but overrates gibberish; to rank texts by quality, use roughly the training token count.
        """
        lookups = [
            *(
                Lookup(table, partial(_ngram_keys, range(k, -1, -1)))
                for k, table in enumerate(self.counts)
            ),
            *(
                Lookup(table, partial(_ngram_keys, range(k + 1, 0, -1)))
                for k, table in enumerate(self.histories)
            ),
        ]
        score_fn = partial(_score_block, self.levels)
        scores = packed.map_with_lookups(
            corpus.blocks, lookups, corpus.shards, score_fn, _SCORES_SCHEMA, "lm-scores"
        ).rows
        unknown_tokens = col("n_tokens") - col("n_known")
        return scores.withColumn(
            "score", col("score") - unknown_tokens * math.log10(unseen_words)
        )

    def ngrams(self, order: int) -> DataFrame:
        """Return each ``ngram`` of the given order with its raw ``count`` and ``discounted`` count."""
        level = self.levels[order - 1]
        schema = "ngram string, count long, discounted double"
        return packed.map_blocks(
            self.counts[order - 1].blocks,
            lambda block: [*block, level.discounted(block[1])],
            schema,
        )

    def backoffs(self, order: int) -> DataFrame:
        """Return each ``history`` of ``order`` words with its ``total`` and ``backoff`` weight."""
        return packed.map_blocks(
            self.histories[order - 1].blocks,
            list,
            "history string, total double, backoff double",
        )

    def save(self, folder: PathLike) -> None:
        """Save the model to a new folder. The metadata file is written last and acts as the commit marker."""
        target = StoragePath(self.counts[0].blocks.sparkSession, folder)
        for name, tables in (("counts", self.counts), ("histories", self.histories)):
            for order, table in enumerate(tables, 1):
                packed.write_blocks(table.blocks, str(target / name / f"order={order}"))
        metadata = {
            "routing": asdict(self.counts[0].routing),
            "levels": [asdict(level) for level in self.levels],
        }
        (target / "model.json").write_bytes(json.dumps(metadata).encode())

    @staticmethod
    def load(spark: SparkSession, folder: PathLike) -> KatzModel:
        source = StoragePath(spark, folder)
        metadata = json.loads((source / "model.json").read_bytes())
        routing = Routing(**metadata["routing"])
        levels = [NgramStats(**level) for level in metadata["levels"]]

        def read_tables(name: str, n_orders: int, width: int) -> list[ShardedTable]:
            paths = (
                (source / name / f"order={order + 1}").literal
                for order in range(n_orders)
            )
            return [
                ShardedTable(
                    spark.read.schema(BLOCK_SCHEMA).parquet(path), routing, width
                )
                for path in paths
            ]

        return KatzModel(
            levels,
            read_tables("counts", len(levels), 1),
            read_tables("histories", len(levels) - 1, 2),
        )


def tokenize_corpus(
    docs: DataFrame,
    learn: Column | bool = True,
    block_bytes: int = BLOCK_BYTES,
    shard_entries: int = SHARD_ENTRIES,
) -> Corpus:
    """Tokenize documents in one pass. ``fit`` trains on rows where ``learn`` is true; ``score`` uses all rows."""
    is_training = coalesce(lit(learn), lit(False)).alias("learned")
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        is_training,
        text_or_empty().alias("text"),
    )
    blocks = map_texts(
        texts, _tokenize, "n_tokens long, columns array<binary>", block_bytes
    )
    table = packed.store_blocks(
        blocks.withColumn("block", monotonically_increasing_id()), "lm-corpus"
    )
    return Corpus(
        table, table.rows.agg(F.sum("n_tokens")).first()[0] or 0, shard_entries
    )


def fit(corpus: Corpus, order: int = ORDER, fan_out: int = FAN_OUT) -> KatzModel:
    """Train a model on n-grams of up to ``order`` words. The cost of each order is linear in the corpus size."""
    if order < 1:
        raise ValueError("the order must be at least 1")
    model = KatzModel([], [], [])
    routing = Routing(corpus.shards, fan_out)
    for length in range(1, order + 1):
        partial_counts = packed.map_blocks(
            corpus.blocks, partial(_count_block, length, routing), BLOCK_SCHEMA
        )
        total_counts = packed.sum_by_key(
            partial_counts, routing, _as_block, BLOCK_SCHEMA
        )
        counts = ShardedTable(
            packed.store_blocks(total_counts, "lm-counts").rows, routing, 1
        )
        level = _compute_ngram_stats(counts)
        histories = (
            [_compute_history_weights(counts, level, model)] if length > 1 else []
        )
        model = KatzModel(
            [*model.levels, level],
            [*model.counts, counts],
            [*model.histories, *histories],
        )
    return model


def good_turing_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Compute Katz discount factors for counts 1, 2, ... from the number of n-grams seen once, twice, etc.

    The discount cutoff is lowered until all factors lie in (0, 1]. If no cutoff works, as in a tiny
    corpus, only singletons are discounted, by a factor of 0.5.
    """
    n = [0, *counts_of_counts]
    for cutoff in range(len(n) - 2, 1, -1):
        if all(n[1 : cutoff + 2]) and (tail := (cutoff + 1) * n[cutoff + 1] / n[1]) < 1:
            factors = [
                ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail)
                for r in range(1, cutoff + 1)
            ]
            if all(0 < factor <= 1 for factor in factors):
                return factors
    return [0.5]


def _compute_ngram_stats(counts: ShardedTable) -> NgramStats:
    def build_histogram(block: Block) -> Columns:
        occurrences = block[1]
        bins = np.minimum(occurrences, MAX_DISCOUNTED_COUNT + 2)
        types = np.bincount(bins)
        return [
            np.arange(len(types)),
            types,
            np.bincount(bins, occurrences).astype(np.int64),
        ]

    partials = packed.map_blocks(
        counts.blocks, build_histogram, "class long, types long, tokens long"
    )
    histogram = (
        partials.groupBy("class")
        .agg(F.sum("types").alias("types"), F.sum("tokens").alias("tokens"))
        .collect()
    )
    types = {row["class"]: row.types for row in histogram}
    discounts = good_turing_discounts(
        [types.get(count, 0) for count in range(1, MAX_DISCOUNTED_COUNT + 2)]
    )
    discount_mass = sum(
        (1 - factor) * count * types.get(count, 0)
        for count, factor in enumerate(discounts, 1)
    )
    return NgramStats(
        sum(row.tokens for row in histogram),
        sum(types.values()),
        discounts,
        discount_mass,
    )


def _compute_history_weights(
    counts: ShardedTable, level: NgramStats, lower: KatzModel
) -> ShardedTable:
    """Compute the total and backoff weight for each history of the n-grams in ``counts``."""
    lookups = [Lookup(lower.counts[-1], lambda block: _drop_first_word(block[0])[0])]
    if lower.histories:
        lookups.append(
            Lookup(
                lower.histories[-1],
                lambda block: _drop_last_word(_drop_first_word(block[0])[0])[0],
            )
        )
    routing = counts.routing
    sum_fn = partial(_history_sums, level, lower.levels[-1], routing)
    sums = packed.map_with_lookups(
        counts.blocks, lookups, routing.shards, sum_fn, BLOCK_SCHEMA, "lm-history-sums"
    )
    weights = packed.store_blocks(
        packed.sum_by_key(sums.rows, routing, _backoff_weights, BLOCK_SCHEMA),
        "lm-histories",
    )
    sums.release()
    return ShardedTable(weights.rows, routing, 2)


def _history_sums(
    level: NgramStats,
    lower: NgramStats,
    routing: Routing,
    block: Block,
    answers: list[np.ndarray],
) -> Columns:
    """Sum the counts, discount mass and lower-order probabilities of the seen words for each history."""
    ngrams, counts = block
    suffixes, suffix_ids = _drop_first_word(ngrams)
    if len(answers) > 1:
        lower_totals = answers[1][0][_drop_last_word(suffixes)[1]]
    else:
        lower_totals, _ = _total_and_unseen_mass(lower.tokens, lower.freed)
    lower_order_prob = (lower.discounted(answers[0][0]) / lower_totals)[suffix_ids]
    histories, history_ids = _drop_last_word(ngrams)
    measures = (counts, counts - level.discounted(counts), lower_order_prob)
    return packed.partition_entries(
        [histories, *(np.bincount(history_ids, measure) for measure in measures)],
        routing,
    )


def _backoff_weights(shard: int, sums: Block) -> Columns:
    histories, count, discount_mass, lower_seen_mass = sums
    total, unseen_mass = _total_and_unseen_mass(count, discount_mass)
    return _as_block(shard, [histories, total, unseen_mass / (1 - lower_seen_mass)])


def _total_and_unseen_mass(
    count: np.ndarray | int, discount_mass: np.ndarray | float
) -> tuple:
    """Return a history's denominator and the probability mass reserved for unseen words."""
    pseudocount = discount_mass == 0
    return count + pseudocount, (discount_mass + pseudocount) / (count + pseudocount)


def _score_block(
    levels: Sequence[NgramStats], block: Block, answers: list[np.ndarray]
) -> Columns:
    _, _, lengths, is_training, doc_ids, id_is_null = block
    unigrams = levels[0]
    word_counts = answers[0][0][_token_ngram_indices([0], block)]

    def compute_probability(order: int) -> np.ndarray:
        if order == 1:
            total, unseen_mass = _total_and_unseen_mass(unigrams.tokens, unigrams.freed)
            return np.where(
                word_counts > 0, unigrams.discounted(word_counts) / total, unseen_mass
            )
        lower_order_prob = compute_probability(order - 1)
        counts = answers[order - 1][0][
            _token_ngram_indices(range(order - 1, -1, -1), block)
        ]
        total, backoff = answers[len(levels) + order - 2][
            :, _token_ngram_indices(range(order - 1, 0, -1), block)
        ]
        seen_prob = levels[order - 1].discounted(counts) / np.maximum(total, 1)
        return np.where(
            counts > 0, seen_prob, np.where(total > 0, backoff, 1) * lower_order_prob
        )

    smoothed_prob = (word_counts + 0.5) / (unigrams.tokens + 0.5 * (unigrams.types + 1))
    per_token = (
        (word_counts > 0).astype(np.int64),
        np.log10(smoothed_prob),
        np.log10(compute_probability(len(levels))),
    )
    sums = (
        np.add.reduceat(values, sizes_to_bounds(lengths)[:-1]) for values in per_token
    )
    return [pa.array(doc_ids, mask=id_is_null), is_training, lengths, *sums]


def _tokenize(chunk: pa.Table) -> Columns:
    """Tokenize a chunk into one block: vocabulary (start and end tokens first), token IDs and document metadata."""
    words = split_words(chunk["text"])
    vocabulary, word_ids = distinct(words.strings)
    vocabulary = pa.concat_arrays(
        [pa.array([_START, _END], vocabulary.type), vocabulary]
    )
    tokens = np.insert(word_ids + 2, words.bounds[1:], 1).astype(np.int32)
    doc_ids = chunk["doc_id"]
    doc_columns = (
        column.to_numpy()
        for column in (chunk["learned"], doc_ids.fill_null(0), doc_ids.is_null())
    )
    return [
        [len(tokens)],
        [packed.pack([vocabulary, tokens, np.diff(words.bounds) + 1, *doc_columns])],
    ]


def _count_block(length: int, routing: Routing, block: Block) -> Columns:
    vocabulary, _, lengths, is_training, *_ = block
    words, ngram_ids = _extract_ngrams(range(length - 1, -1, -1), block)
    counts = np.bincount(ngram_ids[np.repeat(is_training, lengths)])
    seen = np.flatnonzero(counts)
    return packed.partition_entries(
        [
            _join_ngram_words(vocabulary, [column[seen] for column in words]),
            counts[seen],
        ],
        routing,
    )


def _ngram_keys(distances: Sequence[int], block: Block) -> pa.Array:
    return _join_ngram_words(block[0], _extract_ngrams(distances, block)[0])


def _token_ngram_indices(distances: Sequence[int], block: Block) -> np.ndarray:
    return _extract_ngrams(distances, block)[1]


def _extract_ngrams(
    distances: Sequence[int], block: Block
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the distinct n-grams at the lags in ``distances`` (a column per word) and each token's n-gram index."""
    vocab_size = len(block[0])
    words, ngram_ids = [np.arange(vocab_size)], _lag_words(distances[0], block)
    for distance in distances[1:]:
        pair_keys, ngram_ids = unique_with_inverse(
            ngram_ids.astype(np.int64) * vocab_size + _lag_words(distance, block)
        )
        prefix_ids = pair_keys // vocab_size
        words = [
            *(column[prefix_ids] for column in words),
            pair_keys - prefix_ids * vocab_size,
        ]
    return words, ngram_ids


def _lag_words(distance: int, block: Block) -> np.ndarray:
    """Return the word ID ``distance`` positions before each token, padding each document with the start token."""
    _, words, lengths, *_ = block
    for _ in range(distance):
        words = np.roll(words, 1)
        words[sizes_to_bounds(lengths)[:-1]] = 0
    return words


def _join_ngram_words(vocabulary: pa.Array, words: Sequence[np.ndarray]) -> pa.Array:
    return pc.binary_join_element_wise(
        *map(vocabulary.take, words), pa.scalar(" ", vocabulary.type)
    )


def _drop_first_word(ngrams: pa.Array) -> tuple[pa.Array, np.ndarray]:
    parts = pc.split_pattern(ngrams, " ", max_splits=1).flatten()
    return distinct(parts.take(np.arange(1, len(parts), 2)))


def _drop_last_word(ngrams: pa.Array) -> tuple[pa.Array, np.ndarray]:
    parts = pc.split_pattern(ngrams, " ", max_splits=1, reverse=True).flatten()
    return distinct(parts.take(np.arange(0, len(parts), 2)))


def _as_block(shard: int, entries: Block) -> Columns:
    return [[shard], [packed.pack(entries)]]
