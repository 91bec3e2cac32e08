"""Byte-level BPE encoding and decoding of a corpus, without a shuffle.

Each task processes its partition in batches of a few megabytes, deduplicates the pre-tokens in a
batch, and applies the BPE merges to all of them at once using a `PairIndex`. Token ids match those
of the `tokenizers` library.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers

from simcost.llm.corpus import doc_id, map_batches, spread, valid_utf8_text
from simcost.llm.pair_index import Merges, PairIndex
from simcost.llm.ragged import Ragged, lengths_to_offsets, run_offsets, rebatch_by_size
from simcost.llm.tokenizing import (
    BYTE_ALPHABET,
    TOKEN_DTYPE,
    TOKENS_SCHEMA,
    split_texts,
)
from simcost.llm.words import NON_WHITESPACE_MASK, translate

_INDEX_BYTES = 8 << 20
_DECODE_BYTES = 1 << 20


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE vocabulary. `spellings` maps each token id to its bytes."""

    byte_ids: np.ndarray
    merges: Merges
    spellings: Ragged
    special_ids: dict[str, int]
    piece_pattern: str

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Load a vocabulary in the JSON format of the `tokenizers` library."""
        spec = json.loads(Path(path).read_text("utf-8"))
        _require_plain_byte_bpe(spec)
        vocab = spec["model"]["vocab"]
        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        to_latin1 = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}
        id_to_bytes = {
            i: token.translate(to_latin1).encode("latin-1")
            for token, i in vocab.items()
        }
        id_to_bytes |= {i: token.encode() for token, i in special_ids.items()}
        return cls(
            np.array([vocab[char] for char in BYTE_ALPHABET], np.int32),
            Merges.from_triples([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]),
            Ragged.from_binary(
                pa.array([id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)])
            ),
            special_ids,
            _pretokenizer_pattern(),
        )

    def encode(self, texts: Ragged) -> Ragged:
        chunks, chunk_offsets = split_texts(texts, _is_chunk_start(texts))
        pretokens, pretoken_offsets = self._split(chunks.dictionary.cast(pa.string()))
        ids_per_pretoken = self._merge(pretokens.dictionary)
        ids_per_chunk = ids_per_pretoken.take(pretokens.indices).merge_rows(
            pretoken_offsets
        )
        return ids_per_chunk.take(chunks.indices).merge_rows(chunk_offsets)

    def decode(self, token_ids: Ragged) -> pa.Array:
        """Decode token ids, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        clipped_ids = np.minimum(token_ids.values, len(self.spellings) - 1)
        text_bytes = self.spellings.take(clipped_ids).merge_rows(token_ids.offsets)
        return pa.array(
            [str(row, "utf-8", "replace") for row in text_bytes], pa.string()
        )

    def _split(self, chunks: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all pre-tokens and per-chunk offsets. Merges never cross pre-token boundaries."""
        find_pretokens = re.compile(self.piece_pattern).findall
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        split_on_specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        ).split

        def pretokenize(chunk: str) -> list[str]:
            parts = split_on_specials(chunk)
            if len(parts) == 1:
                return find_pretokens(chunk)
            return [
                *chain(
                    *([p] if i % 2 else find_pretokens(p) for i, p in enumerate(parts))
                )
            ]

        pretokens = [pa.array([], pa.string())]
        counts = []
        for start in range(0, len(chunks), 512):
            batch_pretokens = list(
                map(
                    pretokenize, chunks.slice(start, 512).to_numpy(zero_copy_only=False)
                )
            )
            counts.extend(map(len, batch_pretokens))
            pretokens.append(
                pa.array(chain.from_iterable(batch_pretokens), pa.string())
            )
        return pa.concat_arrays(pretokens).dictionary_encode(), lengths_to_offsets(
            np.array(counts, np.int64)
        )

    def _merge(self, pretokens: pa.Array) -> Ragged:
        pretoken_bytes = Ragged.from_binary(pretokens)
        symbols = self.byte_ids[pretoken_bytes.values]
        keep_mask = np.ones(len(pretoken_bytes.values), bool)
        for special_token, special_id in self.special_ids.items():
            if (row := pretokens.index(special_token).as_py()) >= 0:
                symbols[pretoken_bytes.starts[row]] = special_id
                keep_mask[pretoken_bytes.starts[row] + 1 : pretoken_bytes.ends[row]] = (
                    False
                )
        merged = PairIndex(
            pretoken_bytes.with_values(symbols).select(keep_mask), self.merges
        ).merge_all()
        return merged.with_values(merged.values.astype(TOKEN_DTYPE))


def encode_documents(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Return `doc_id` and `token_ids` (little-endian 32-bit integers) for every row.

    Null or empty text produces no tokens. Special token strings in the text map to their ids.
    Rows are encoded independently, so duplicate rows and null `doc_id` values are preserved.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _INDEX_BYTES):
            token_ids = vocabulary.encode(Ragged.from_binary(batch["text"]))
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": token_ids.to_binary()}
            )
            yield from rebatch_by_size([encoded], "token_ids", _DECODE_BYTES)

    return map_batches(
        spread(docs).select(doc_id(), valid_utf8_text()), encode_batches, TOKENS_SCHEMA
    )


def decode_documents(encoded: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Return `doc_id`, `token_ids` and decoded `text`, keeping special tokens. Null becomes ''."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "token_ids", _DECODE_BYTES):
            token_ids = Ragged.from_binary(
                batch["token_ids"].fill_null(b""), TOKEN_DTYPE
            )
            yield batch.append_column("text", vocabulary.decode(token_ids))

    return map_batches(
        encoded.select(doc_id(), "token_ids"),
        decode_batches,
        f"{TOKENS_SCHEMA}, text string",
    )


def _is_chunk_start(texts: Ragged) -> np.ndarray:
    """Flag whitespace after a known non-whitespace character, which always starts a pre-token."""
    data = texts.values
    is_non_space = translate(texts, NON_WHITESPACE_MASK).values.view(bool)
    ends_non_space_char = is_non_space & (data < 0x80)
    # No character from U+00C0 to U+07FF is whitespace.
    ends_non_space_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    is_start = np.zeros(len(data), bool)
    is_start[1:] = ends_non_space_char[:-1] & ~is_non_space[1:]
    return is_start


@cache
def _pretokenizer_pattern() -> str:
    """Build the pre-tokenizer regex.

    It matches contractions, then runs of letters, digits or symbols with an optional leading
    space, then whitespace.
    """
    letter, digit, space = map(_character_class, (r"\p{L}", r"\p{N}", r"\s"))
    return (
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def _character_class(name: str) -> str:
    """Expand a character class into the code point ranges that `tokenizers` matches.

    Explicit ranges are needed because regex engines differ in Unicode version.
    """
    class_filter = normalizers.Replace(Regex(f"[^{name}]+"), "")
    blocks = (
        range(start, start + 0x800)
        for start in range(0, 0x110000, 0x800)
        if start != 0xD800
    )
    matched_chars = "".join(
        class_filter.normalize_str("".join(map(chr, block))) for block in blocks
    )
    code_points = np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")
    runs = Ragged(code_points, run_offsets(code_points - np.arange(len(code_points))))
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)


def _require_plain_byte_bpe(spec: dict) -> None:
    model = spec["model"]
    pretokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pretokenizer.get("type"), spec["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pretokenizer["add_prefix_space"]
        or not pretokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]
        )
    ):
        raise ValueError(
            "Only byte-level BPE without normalising or affixes is supported"
        )
