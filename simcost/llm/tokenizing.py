"""Batch tokenization with the `tokenizers` library.

The `token_ids` column packs a document's ids into one binary value of little-endian uint32s, which
Spark transfers much faster than an array. Decode it with `numpy.frombuffer(value, TOKEN_DTYPE)`.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from simcost.llm.corpus import doc_id, map_batches, valid_utf8_text
from simcost.llm.ragged import Ragged, rebatch_by_size
from simcost.llm.words import WHITESPACE_TO_SPACE, WHITESPACE, translate

TOKEN_DTYPE = np.dtype("<u4")
TOKENS_SCHEMA = "doc_id long, token_ids binary"
BATCH_BYTES = 4 << 20

_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_BYTES = 32

# Pipeline of a tokenizer that lowercases, drops whitespace and encodes each word independently.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_PUNCTUATION = ",.!?:;#$%&*"
_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
_IS_PUNCTUATION = bytes(chr(byte) in _PUNCTUATION for byte in range(256))
# Lowercase Latin-1 letters in UTF-8, which the pipeline above neither splits nor normalizes.
_PLAIN_WORD = re.compile(rb" ?((?:[a-z]++|\xc3[\x9f-\xb6\xb8-\xbf])++)")


def _byte_alphabet() -> list[str]:
    code_points = count(256)
    return [
        chr(b if chr(b).isprintable() and b != 0x20 else next(code_points))
        for b in range(256)
    ]


# Byte-to-character mapping for byte-level vocabularies: printable non-space bytes map to
# themselves, and the rest to consecutive code points from U+0100.
BYTE_ALPHABET = _byte_alphabet()


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path to `filename` in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], filename))


def split_texts(
    texts: Ragged, is_chunk_start: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split before each marked byte. Return dictionary-encoded chunks and per-text offsets."""
    is_boundary = np.append(is_chunk_start, True)
    is_boundary[texts.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    chunks = Ragged(texts.values, bounds).to_binary().dictionary_encode()
    return chunks, np.searchsorted(bounds, texts.offsets)


@dataclass(frozen=True)
class DocumentEncoder:
    """A tokenizer's JSON definition and end-of-document token id, serialized with the job."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> DocumentEncoder:
        return cls(Path(path).read_text("utf-8"), end_id)

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text and append `end_id`. No other special tokens, truncation or padding."""
        ids = _load_tokenizer(self.definition).encode(texts)
        return Ragged.from_lengths(
            np.insert(ids.values, ids.ends, self.end_id), ids.lengths + 1
        )


def tokenize(docs: DataFrame, encoder: DocumentEncoder) -> DataFrame:
    """Return `doc_id` and `token_ids` for every row, preserving order and partitioning."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", BATCH_BYTES):
            ids = encoder.encode(batch["text"]).to_binary()
            yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": ids})

    return map_batches(
        docs.select(doc_id(), valid_utf8_text()), encode_partition, TOKENS_SCHEMA
    )


class _FullTextTokenizer:
    """Encodes each text in a single call. Works with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> Ragged:
        encodings = (
            self._tokenizer.encode(t.as_py(), add_special_tokens=False) for t in texts
        )
        packed = [
            np.array(encoding.ids, TOKEN_DTYPE).tobytes() for encoding in encodings
        ]
        return Ragged.from_binary(pa.array(packed, pa.binary()), TOKEN_DTYPE)


class _CachedWordTokenizer:
    """Encodes each distinct word in a batch once and keeps the results in a bounded cache."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Ragged:
        words, offsets = _wordwise_chunks(Ragged.from_binary(texts))
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        encoded_words = [
            self._ask(word) if ids is None else ids
            for word, ids in zip(unique_words, map(self._known.get, unique_words))
        ]
        ids = pa.array(encoded_words, pa.binary()).take(words.indices)
        return Ragged.from_binary(ids, TOKEN_DTYPE).merge_rows(offsets)

    def _ask(self, word: bytes) -> bytes:
        if match := _PLAIN_WORD.fullmatch(word):
            byte_level_word = match[1].decode("latin-1").translate(BYTE_ALPHABET)
            ids = [token.id for token in self._model.tokenize(byte_level_word)]
        else:
            ids = self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        # Frequent words tend to appear early, so the cache needs no eviction.
        if len(self._known) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_BYTES:
            self._known[word] = packed
        return packed


def _wordwise_chunks(texts: Ragged) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split at safe token boundaries: before whitespace and between a letter and punctuation.

    An uppercase letter followed by an ASCII character is lowercased, as the tokenizer would do,
    unless it could be part of a special token. Both steps only improve chunk deduplication.
    """
    data = translate(texts, WHITESPACE_TO_SPACE).values.copy()
    is_letter = translate(texts, _IS_LETTER).values.view(bool)
    is_punctuation = translate(texts, _IS_PUNCTUATION).values.view(bool)
    is_chunk_start = data == 0x20
    is_chunk_start[1:] |= is_letter[:-1] & is_punctuation[1:]
    uppercase_positions = np.flatnonzero(
        is_letter[:-1] & (data[:-1] < 0x60) & (data[1:] < 0x80)
    )
    case_sensitive_rows = texts.row_at(np.flatnonzero(data == ord("<")))
    data[
        uppercase_positions[
            ~np.isin(texts.row_at(uppercase_positions), case_sensitive_rows)
        ]
    ] |= 0x20
    return split_texts(texts.with_values(data), is_chunk_start)


def _is_wordwise(spec: dict) -> bool:
    return (
        (spec["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (spec["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRETOKENIZERS
        and not spec["model"].get("dropout")
        and all(
            token["content"].startswith("<")
            and not set(token["content"]) & set(WHITESPACE + _PUNCTUATION)
            and not token["single_word"]
            for token in spec["added_tokens"]
        )
    )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> _FullTextTokenizer | _CachedWordTokenizer:
    """Load the tokenizer, cached per Python worker for reuse across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _CachedWordTokenizer
        if _is_wordwise(json.loads(definition))
        else _FullTextTokenizer
    )(tokenizer)
