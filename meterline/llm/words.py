"""Vectorized word splitting, hashing and counting on UTF-8 bytes."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame

from meterline.llm.frames import text_or_empty
from meterline.llm.tasks import CHUNK_BYTES, map_texts

SPACES = string.whitespace.encode()
SPACES_AND_PUNCTUATION = SPACES + string.punctuation.encode()

_ASCII_LOWER = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# Longer strings are rare, and faster to hash individually.
_SHORT_STRING_BYTES = 64
_HASH_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened in order. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    strings: pa.Array
    bounds: np.ndarray
    _data: np.ndarray
    _text_offsets: np.ndarray
    _starts: np.ndarray
    _ends: np.ndarray

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return bounds_to_run_ids(self.bounds)

    def char_spans(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts of ``first_words`` and ends of ``last_words``, as code point offsets within their texts."""
        continuation_offsets = np.flatnonzero((self._data & 0xC0) == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        base = to_char_offsets(self._text_offsets)[self.owners[first_words]]
        return (
            to_char_offsets(self._starts[first_words]) - base,
            to_char_offsets(self._ends[last_words]) - base,
        )


def split_words(texts: pa.Array | pa.ChunkedArray, separators: bytes = SPACES) -> Words:
    """Split texts into words on the ASCII ``separators``, lowercasing ASCII letters only."""
    data, offsets = strings_to_bytes(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    strings = strings_from_bytes(
        raw.translate(_ASCII_LOWER, separators), sizes_to_bounds(ends - starts)
    )
    return Words(strings, np.searchsorted(starts, offsets), data, offsets, starts, ends)


def split_terms(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[Words, pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and punctuation.

    Return the words, the distinct lowercase terms, and each word's index into the terms.
    """
    words = split_words(texts, SPACES_AND_PUNCTUATION)
    unique_words, word_ids = distinct(words.strings)
    terms, word_id_to_term_id = distinct(pc.utf8_lower(unique_words))
    return words, terms, word_id_to_term_id[word_ids]


def partial_term_counts(docs: DataFrame, group_col: Column) -> DataFrame:
    """Return per-chunk ``group, term, documents`` counts that sum to each term's document frequency in a group."""
    texts_df = docs.select(
        group_col.cast("string").alias("group"), text_or_empty().alias("text")
    )
    return map_texts(
        texts_df,
        _count_terms,
        "group string, term string, documents long",
        2 * CHUNK_BYTES,
    )


def distinct(values: pa.Array | np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values in order of appearance and the indices into them."""
    encoded = pc.dictionary_encode(values, null_encoding="encode")
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[_is_run_start(sorted_values)]


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values of a non-negative integer array, and the inverse indices.

    When a value and its index can be packed into one integer, a direct sort is several times faster than an argsort.
    """
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(values, return_inverse=True)
    packed = np.sort(values << index_bits | np.arange(len(values)))
    sorted_values = packed >> index_bits
    is_first = _is_run_start(sorted_values)
    inverse = np.empty(len(values), np.int32)
    inverse[packed & ((1 << index_bits) - 1)] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_values[is_first], inverse


def sizes_to_bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to bounds: the start offset of each run, followed by the end offset of the last."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def bounds_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def strings_to_bytes(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and the per-string bounds. Nulls are treated as empty strings."""
    strings = strings.cast(pa.large_string())
    strings = strings.fill_null("") if strings.null_count else strings
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_bytes(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a string array from bytes and bounds. This is the inverse of ``strings_to_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string. Short strings are hashed in vectorized eight-byte steps."""
    batch_starts = range(0, max(len(strings), 1), _HASH_BATCH_SIZE)
    return np.concatenate(
        [
            _hash_batch(strings[start : start + _HASH_BATCH_SIZE])
            for start in batch_starts
        ]
    )


def _hash_batch(strings: pa.Array) -> np.ndarray:
    data, offsets = strings_to_bytes(strings)
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = np.diff(offsets)
    hashes = mix64(lengths.astype(np.uint64))
    for index in np.flatnonzero(lengths > _SHORT_STRING_BYTES):
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[offsets[index] : offsets[index + 1]]
        )
    active = np.flatnonzero(lengths <= _SHORT_STRING_BYTES)
    positions = offsets[active]
    remaining_bytes = lengths[active]
    while len(active):
        blocks = (
            uint64_windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[active] = mix64(hashes[active] ^ blocks)
        pending = np.flatnonzero(remaining_bytes > 8)
        active = active[pending]
        positions = positions[pending] + 8
        remaining_bytes = remaining_bytes[pending] - 8
    return hashes


def _is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return is_first


def _count_terms(chunk: pa.Table) -> list:
    words, terms, word_to_term = split_terms(chunk["text"])
    groups, text_to_group = distinct(chunk["group"].combine_chunks())
    stride = max(len(terms), 1)
    text_ids, term_ids = np.divmod(
        sorted_distinct(words.owners * stride + word_to_term), stride
    )
    group_term_keys, doc_counts = np.unique(
        text_to_group[text_ids] * stride + term_ids, return_counts=True
    )
    return [
        groups.take(group_term_keys // stride),
        terms.take(group_term_keys % stride),
        doc_counts,
    ]
