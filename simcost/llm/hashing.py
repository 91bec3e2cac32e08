"""Vectorised hashing of byte spans and sliding windows, deterministic across processes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from simcost.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# Values per batch, small enough for a batch and its temporary arrays to fit in the CPU cache.
CACHE_VALUES = 1 << 16

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)

_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_A
    mixed ^= mixed >> 27
    mixed *= _MIX_B
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each full byte span, reading eight bytes at a time."""
    padded = np.append(data, np.zeros(8, np.uint8))
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    hashes = mix64(lanes[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    lane_counts = (lengths[long_spans] - 1) // 8
    lane_offsets = 8 * concat_ranges(1, lane_counts)
    lane_lengths = np.minimum(
        np.repeat(lengths[long_spans], lane_counts) - lane_offsets, 8
    )
    tail_hashes = mix64(
        lanes[np.repeat(starts[long_spans], lane_counts) + lane_offsets]
        & _PREFIX_MASKS[lane_lengths]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_hashes + lane_offsets.view(np.uint64)),
        lengths_to_offsets(lane_counts)[:-1],
    )
    return mix64(hashes + lengths.astype(np.uint64))


def reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values in log(width) steps. Operands may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine pairs of well-mixed 32- or 64-bit unsigned integers into order-sensitive hashes."""
    combined = first * _MIX_A.astype(first.dtype)
    combined ^= combined >> (4 * first.itemsize - 1)
    combined *= _MIX_B.astype(first.dtype)
    combined += second
    return combined


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` well-mixed symbols."""
    return reduce_windows(symbols, width, chain)


def is_window_start(rows: Ragged, width: int) -> np.ndarray:
    """Return a mask of the positions that start a full window of `width` values within their row."""
    tail_lengths = np.minimum(rows.lengths, width - 1)
    is_start = np.ones(len(rows.values), bool)
    is_start[concat_ranges(rows.ends - tail_lengths, tail_lengths)] = False
    return is_start


def row_window_hashes(symbols: Ragged, width: int) -> Ragged:
    """Hash each row's sliding windows in order. Rows shorter than `width` produce no hashes."""
    hashes = window_hashes(symbols.values, width)
    is_start = is_window_start(symbols, width)[: len(hashes)]
    return Ragged.from_lengths(
        hashes[is_start], np.maximum(symbols.lengths - width + 1, 0)
    )


def shingles(symbols: Ragged, width: int) -> Ragged:
    """Like `row_window_hashes`, but zero-pad short non-empty rows to produce one shingle."""
    lengths = symbols.lengths
    pad_lengths = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    if pad_lengths.any():
        padded = np.insert(symbols.values, np.repeat(symbols.ends, pad_lengths), 0)
        symbols = Ragged.from_lengths(padded, lengths + pad_lengths)
    return row_window_hashes(symbols, width)
