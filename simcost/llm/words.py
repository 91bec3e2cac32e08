"""Vectorized word splitting and hashing for UTF-8 texts, without allocating a string per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from simcost.llm.hashing import CACHE_VALUES, hash_spans
from simcost.llm.ragged import Ragged, concatenate

# A word is a maximal run of characters other than these delimiters.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Lookup tables for `translate`, indexed by byte.
NON_WHITESPACE_MASK = bytes(chr(byte) not in WHITESPACE for byte in range(256))
WHITESPACE_TO_SPACE = bytes(
    0x20 if chr(byte) in WHITESPACE else byte for byte in range(256)
)
ASCII_LOWER = bytes(range(256)).lower()


def translate(texts: Ragged, table: bytes) -> Ragged:
    return texts.with_values(
        np.frombuffer(texts.values.tobytes().translate(table), np.uint8)
    )


@dataclass(frozen=True)
class WordOffsets:
    """Byte spans of all words in the flat text buffer, and the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def find_runs(mask: Ragged) -> WordOffsets:
    """Find the maximal runs of true values within each row."""
    in_run = mask.values
    continues_run = np.zeros(len(in_run) + 1, bool)
    np.logical_and(in_run[1:], in_run[:-1], out=continues_run[1:-1])
    continues_run[mask.offsets] = False
    starts = np.flatnonzero(in_run & ~continues_run[:-1])
    ends = np.flatnonzero(in_run & ~continues_run[1:]) + 1
    return WordOffsets(starts, ends, np.searchsorted(starts, mask.offsets))


def find_words(texts: Ragged, word_bytes: bytes = NON_WHITESPACE_MASK) -> WordOffsets:
    return find_runs(texts.with_values(translate(texts, word_bytes).values.view(bool)))


def hash_words(texts: Ragged, word_bytes: bytes = NON_WHITESPACE_MASK) -> Ragged:
    """Return the 64-bit hashes of each text's words."""

    def hash_batch(batch: Ragged) -> Ragged:
        words = find_words(batch, word_bytes)
        hashes = hash_spans(batch.values, words.starts, words.ends - words.starts)
        return Ragged(hashes, words.offsets)

    return concatenate(map(hash_batch, texts.parts(2 * CACHE_VALUES)), np.uint64)


def split_words_with_trailing_space(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return one row per word, with a trailing space, and the row offsets of each text."""
    data = np.insert(translate(texts, WHITESPACE_TO_SPACE).values, texts.ends, 0x20)
    keep_mask = data != 0x20
    keep_mask[1:] |= data[:-1] != 0x20
    normalized = Ragged.from_lengths(data, texts.lengths + 1).select(keep_mask)
    bounds = np.append(0, np.flatnonzero(normalized.values == 0x20) + 1)
    return Ragged(normalized.values, bounds), np.searchsorted(
        bounds, normalized.offsets
    )


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size`, true inside any span. Spans may overlap or be unsorted."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    clipped_starts = np.maximum(starts, np.append(0, max_ends)[:-1])
    edges = np.concatenate(
        [[0], np.column_stack([clipped_starts, max_ends]).ravel(), [size]]
    )
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))
