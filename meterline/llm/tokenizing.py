"""Batch tokenization with the ``tokenizers`` library.

Words repeat heavily in a corpus, and the library would tokenize every occurrence from scratch. Byte-level
BPE never merges across certain boundaries, so texts are split there, each distinct piece is encoded once,
and the results are cached per worker. The token ids are identical to those from encoding the whole text.
Texts are not split for any other type of tokenizer.
"""

import json
import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meterline.llm.tasks import get_or_create_cached
from meterline.llm.words import distinct, strings_to_bytes, strings_from_bytes

_CACHE_SCHEMA = pa.schema({"piece": pa.large_string(), "ids": pa.list_(pa.uint32())})
_MAX_CACHE_BYTES = 48 << 20
_PIECES_PER_CALL = 2048

_SPACE = 1
_PUNCTUATION = 2
_ALPHANUMERIC = 3
_NON_ASCII = 4
_BYTE_CLASSES = bytes(
    _SPACE * (chr(byte) in string.whitespace)
    + _PUNCTUATION * (chr(byte) in string.punctuation)
    + _ALPHANUMERIC * (chr(byte) in string.ascii_letters + string.digits)
    + _NON_ASCII * (byte > 127)
    for byte in range(256)
)


class Encoder:
    """Encodes whole texts without adding special tokens, truncating or padding.

    Special token strings in the input are treated as ordinary text unless ``parse_special_tokens`` is set.
    """

    def __init__(self, definition: str, parse_special_tokens: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = not parse_special_tokens
        self._added_tokens = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._can_cut = _is_plain_byte_level(json.loads(definition))
        self._memory = _CACHE_SCHEMA.empty_table()

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the per-text bounds."""
        data, offsets = strings_to_bytes(texts)
        is_split = (
            self._safe_cuts(data, offsets)
            if self._can_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        pieces, piece_indices = distinct(strings_from_bytes(data, splits))
        encoded = self._encode_pieces(pieces).take(piece_indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            np.searchsorted(splits, offsets)
        ].astype(np.int64)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct pieces, tokenizing cache misses and adding them to the cache."""
        cache = (
            self._memory
            if self._memory.nbytes <= _MAX_CACHE_BYTES
            else _CACHE_SCHEMA.empty_table()
        )
        row_to_piece = pc.index_in(cache["piece"], pieces).fill_null(-1).to_numpy()
        piece_to_row = np.full(len(pieces), -1)
        piece_to_row[row_to_piece[row_to_piece >= 0]] = np.flatnonzero(
            row_to_piece >= 0
        )
        cache_misses = np.flatnonzero(piece_to_row < 0)
        piece_to_row[cache_misses] = len(cache) + np.arange(len(cache_misses))
        self._memory = pa.concat_tables(
            [cache, self._ask_library(pieces.take(cache_misses))]
        )
        return self._memory["ids"].take(piece_to_row).combine_chunks()

    def _ask_library(self, pieces: pa.Array) -> pa.Table:
        def encode_batch(batch: pa.Array) -> pa.RecordBatch:
            texts = batch.to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            return pa.record_batch(
                [batch, [encoding.ids for encoding in encodings]], _CACHE_SCHEMA
            )

        batches = (
            pieces[start : start + _PIECES_PER_CALL]
            for start in range(0, len(pieces), _PIECES_PER_CALL)
        )
        return pa.Table.from_batches(
            map(encode_batch, batches), _CACHE_SCHEMA
        ).combine_chunks()

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: whitespace after non-whitespace, or punctuation after an alphanumeric."""
        raw = data.tobytes()
        byte_classes = np.frombuffer(raw.translate(_BYTE_CLASSES), np.uint8)
        before = byte_classes[:-1]
        after = byte_classes[1:]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = ((before > _SPACE) & (after == _SPACE)) | (
            (before == _ALPHANUMERIC) & (after == _PUNCTUATION)
        )
        # Avoid splitting after non-ASCII whitespace, which always starts with one of these UTF-8 lead bytes.
        is_split[np.flatnonzero(data == 0xC2) + 2] = False
        is_split[np.flatnonzero((data >= 0xE1) & (data <= 0xE3)) + 3] = False
        for token in self._added_tokens:
            end = 0
            while (match_pos := raw.find(token, end)) >= 0:
                text_idx = np.searchsorted(offsets, match_pos, "right") - 1
                end = offsets[text_idx + 1]
                is_split[offsets[text_idx] : end] = False
        return is_split


def get_worker_encoder(definition: str, parse_special_tokens: bool) -> Encoder:
    """Return the encoder shared by a Python worker's tasks. It defaults to one thread, as each task gets one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return get_or_create_cached(Encoder, definition, parse_special_tokens)


def max_token_id(definition: str) -> int:
    return max(Tokenizer.from_str(definition).get_vocab().values())


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = config.get("normalizer") or pre_tokenizer.get(
        "add_prefix_space", True
    )
    return bool(splits_words and not alters_text and not config["model"].get("dropout"))
