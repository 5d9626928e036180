"""Word shingling, similarity sketches and exact Jaccard comparison for a chunk of texts."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from meterline.llm.words import (
    sizes_to_bounds,
    distinct,
    hash_strings,
    bounds_to_run_ids,
    concat_ranges,
    mix64,
    sorted_distinct,
    split_words,
)

_EMPTY_BIN = np.iinfo(np.uint64).max
_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(0xFFFFFFFF)
_MATRIX_COLUMNS = 8192


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection with locality-sensitive hashing (LSH).

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent`` percent. The sketch uses enough bands of ``band_rows`` coordinates that a pair exactly at the
    threshold is missed with probability at most ``miss_rate``. That probability drops sharply for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.band_rows) < 1:
            raise ValueError(
                "percent must be from 1 to 100, and shingles and bands cannot be empty"
            )

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate) / math.log(band_miss_prob))
            if band_miss_prob
            else 1
        )


def hash_shingle_sets(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's distinct shingles, and the per-text bounds."""
    words = split_words(texts)
    columns, bounds = _shingle_columns(
        hash_strings(words.strings), words.bounds, shingle_words
    )
    hashes = np.zeros(bounds[-1], np.uint64)
    for column in columns:
        hashes = mix64(hashes ^ column)
    shingle_sets = [
        sorted_distinct(hashes[start:end]) for start, end in zip(bounds, bounds[1:])
    ]
    return np.concatenate(shingle_sets), sizes_to_bounds(
        [len(shingle_set) for shingle_set in shingle_sets]
    )


def sketch_sets(elements: np.ndarray, bounds: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute a fast similarity sketch (Dahlgaard, Knudsen and Thorup, 2017) of ``num_bins`` coordinates per set.

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from the
    earliest round that hits it. A set is done once all its bins are filled. The last ``num_bins`` rounds assign
    all elements to each bin in turn, which guarantees that every bin of a non-empty set is filled. Two sketches
    match in a coordinate with probability equal to the sets' Jaccard similarity, and the fraction of matching
    coordinates satisfies the same Chernoff bounds as independent MinHash values.
    """
    sketches = np.full((len(bounds) - 1, num_bins), _EMPTY_BIN)
    active_sets = np.flatnonzero(np.diff(bounds))
    set_sizes = np.diff(bounds)[active_sets]
    row_starts = np.repeat(active_sets * num_bins, set_sizes)
    for i, seed in enumerate(mix64(np.arange(2 * num_bins, dtype=np.uint64))):
        if not len(active_sets):
            break
        hashes = mix64(elements ^ seed)
        bins = (
            ((hashes >> _HALF_BITS) * np.uint64(num_bins) >> _HALF_BITS).view(np.int64)
            if i < num_bins
            else i - num_bins
        )
        np.minimum.at(
            sketches.ravel(),
            row_starts + bins,
            (hashes & _LOW_HALF_MASK) | np.uint64(i << 32),
        )
        has_empty_bins = sketches[active_sets].max(axis=1) == _EMPTY_BIN
        if not has_empty_bins.all():
            elements = elements[np.repeat(has_empty_bins, set_sizes)]
            active_sets = active_sets[has_empty_bins]
            set_sizes = set_sizes[has_empty_bins]
            row_starts = np.repeat(active_sets * num_bins, set_sizes)
    return sketches


def band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Return each sketch's LSH bucket keys: a signed 64-bit hash of each band's index and coordinates."""
    keys = np.tile(mix64(np.arange(num_bands, dtype=np.uint64)), (len(sketches), 1))
    for coordinates in np.split(sketches, sketches.shape[1] // num_bands, axis=1):
        keys = mix64(keys ^ coordinates)
    return keys.view(np.int64)


def build_adjacency_matrix(
    texts: pa.ChunkedArray, config: SimilarityConfig
) -> np.ndarray:
    """Return a square boolean matrix marking the text pairs that meet the Jaccard similarity threshold.

    The result is exact: shingles are compared by their words, not by hashes.
    """
    words = split_words(texts)
    word_ids = (distinct(words.strings)[1] + 1).astype(np.uint32)
    columns, bounds = _shingle_columns(word_ids, words.bounds, config.shingle_words)
    buffer = pa.py_buffer(np.stack(columns, axis=1))
    shingles, inverse = distinct(
        pa.Array.from_buffers(pa.binary(4 * len(columns)), bounds[-1], [None, buffer])
    )
    shingle_ids, text_ids = np.divmod(
        sorted_distinct(inverse * len(texts) + bounds_to_run_ids(bounds)), len(texts)
    )
    set_sizes = np.bincount(text_ids, minlength=len(texts))

    is_shared = np.bincount(shingle_ids, minlength=len(shingles)) > 1
    text_ids = text_ids[is_shared[shingle_ids]]
    col_ids = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    intersection_sizes = np.zeros((len(texts), len(texts)), np.int64)
    for first_col in range(0, is_shared.sum(), _MATRIX_COLUMNS):
        start, end = np.searchsorted(col_ids, [first_col, first_col + _MATRIX_COLUMNS])
        incidence = np.zeros((len(texts), col_ids[end - 1] - first_col + 1), np.float32)
        incidence[text_ids[start:end], col_ids[start:end] - first_col] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection_sizes, set_sizes)
    union_sizes = set_sizes[:, None] + set_sizes - intersection_sizes
    return (intersection_sizes > 0) & (
        100 * intersection_sizes >= config.percent * union_sizes
    )


def _shingle_columns(
    words: np.ndarray, bounds: np.ndarray, shingle_words: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the shingles as one array per word position, and the per-text shingle bounds.

    A non-empty text with fewer than ``shingle_words`` words produces a single zero-padded shingle.
    """
    word_counts = np.diff(bounds)
    padding = np.maximum(shingle_words - word_counts, 0)
    padded = np.insert(words, np.repeat(bounds[1:], padding), 0)
    shingle_counts = np.where(
        word_counts > 0, word_counts + padding - shingle_words + 1, 0
    )
    starts = concat_ranges(sizes_to_bounds(word_counts + padding)[:-1], shingle_counts)
    return [
        padded[offset:][starts] for offset in range(shingle_words)
    ], sizes_to_bounds(shingle_counts)
