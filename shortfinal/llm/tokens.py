"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shortfinal.llm.columns import explode_structs
from shortfinal.llm.texts import (
    is_space,
    map_texts,
    lengths_to_offsets,
    raw_bytes,
    struct_array,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 600_000
_WORDS_PER_CALL = 200
_PIECES_SCHEMA = "array<struct<piece int, start long, length long, ids binary>>"


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str | Path, eos_token_id: int, max_length: int
) -> DataFrame:
    """Return one row per document piece, adding ``piece, start, length, ids``, without a shuffle.

    Each text is encoded without adding special tokens, then ``eos_token_id`` is appended, so a null
    or empty text yields only that id. Only documents longer than ``max_length`` are split: the
    first piece holds the remainder and the rest are full length. ``start`` is the piece's token
    offset in the document, and ``ids`` holds little-endian unsigned 32-bit integers.

    ``tokenizer_file`` is a ``tokenizers`` JSON file. It is only needed on the driver.
    """
    encoder = _CachingEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder.encode(texts)
        return _split_into_pieces(
            np.insert(ids, offsets[1:], eos_token_id), np.diff(offsets) + 1, max_length
        )

    return explode_structs(docs, map_texts("text", _PIECES_SCHEMA, tokenize_batch))


def _split_into_pieces(
    ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.Array:
    piece_counts = -(-doc_lengths // max_length)
    doc_offsets = lengths_to_offsets(piece_counts)
    piece_lengths = np.full(doc_offsets[-1], max_length, np.int64)
    piece_lengths[doc_offsets[:-1]] = doc_lengths - (piece_counts - 1) * max_length
    piece_offsets = lengths_to_offsets(piece_lengths)
    first_piece_indices = np.repeat(doc_offsets[:-1], piece_counts)
    buffers = [
        None,
        pa.py_buffer((piece_offsets * TOKEN_ID_DTYPE.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    pieces = struct_array(
        piece=(np.arange(len(piece_lengths)) - first_piece_indices).astype(np.int32),
        start=piece_offsets[:-1] - piece_offsets[first_piece_indices],
        length=piece_lengths,
        ids=pa.Array.from_buffers(pa.binary(), len(piece_lengths), buffers),
    )
    return pa.ListArray.from_arrays(doc_offsets.astype(np.int32), pieces)


class _CachingEncoder:
    """A tokenizer wrapper that loads once per task and caches token ids per word where possible.

    In plain byte-level BPE, a token never spans a non-whitespace character and the whitespace after
    it. Texts can be split there into words that keep their leading whitespace, and most words in a
    corpus repeat. Other tokenizers encode whole texts without caching.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self.by_word = _is_plain_byte_level(json.loads(definition))
        self.tokenizer: Tokenizer | None = None
        self.token_bytes = np.empty(0, np.int64)
        self.remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text within them."""
        if self.tokenizer is None:
            self._load()
        if not self.by_word:
            return self._encode_whole(texts.to_pylist())
        words, text_offsets = _pretokenize(texts)
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.remembered) > MAX_CACHED_WORDS:
            self.remembered.clear()
        self._remember([word for word in distinct_words if word not in self.remembered])
        ids_per_word = pa.array(
            list(map(self.remembered.get, distinct_words)), pa.binary()
        )
        data, offsets = raw_bytes(ids_per_word.take(encoded.indices))
        return (
            data.view(TOKEN_ID_DTYPE),
            offsets[text_offsets] // TOKEN_ID_DTYPE.itemsize,
        )

    def _load(self) -> None:
        self.tokenizer = Tokenizer.from_str(self.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text per call so the library doesn't start threads that compete with Spark tasks.
        encode = self.tokenizer.encode_batch_fast
        ids = [
            np.array(encode([t], add_special_tokens=False)[0].ids, TOKEN_ID_DTYPE)
            for t in texts
        ]
        return np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *ids]), lengths_to_offsets(
            list(map(len, ids))
        )

    def _remember(self, words: list[str]) -> None:
        """Encode and cache new words, batching those whose boundaries survive concatenation."""
        batchable, unbatchable = [], []
        for word in words:
            (
                batchable
                if word[0] in " \n" and not word[-1].isspace()
                else unbatchable
            ).append(word)
        batch_starts = range(0, len(batchable), _WORDS_PER_CALL)
        batches = [
            "".join(batchable[start : start + _WORDS_PER_CALL])
            for start in batch_starts
        ]
        ids, _ = self._encode_whole(batches + unbatchable)
        _, word_offsets = raw_bytes(pa.array(batchable + unbatchable, pa.string()))
        boundaries = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]), word_offsets
        )
        data, boundaries = (
            ids.tobytes(),
            (boundaries * TOKEN_ID_DTYPE.itemsize).tolist(),
        )
        ids_per_word = (
            data[start:end] for start, end in zip(boundaries, boundaries[1:])
        )
        self.remembered.update(zip(batchable + unbatchable, ids_per_word))


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(_is_single_word(token) for token in config.get("added_tokens", []))
    )


def _is_single_word(token: dict) -> bool:
    content = token["content"]
    matches_whitespace = (
        token["lstrip"] or token["rstrip"] or content.split() != [content]
    )
    return content.isascii() and not matches_whitespace


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split where whitespace follows non-whitespace, returning the words and per-text offsets."""
    data, offsets = raw_bytes(texts)
    is_whitespace = is_space(data)
    # In UTF-8, non-ASCII whitespace is two bytes with lead byte C2, or three with lead byte E1 to E3.
    may_end_whitespace = is_whitespace.copy()
    may_end_whitespace[1:] |= data[:-1] == 0xC2
    may_end_whitespace[2:] |= data[:-2] - np.uint8(0xE1) < 3
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] & ~may_end_whitespace[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.string(), len(boundaries) - 1, buffers)
    return words, np.searchsorted(boundaries, offsets)
