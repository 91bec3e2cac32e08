"""Find maximal repeats across many short strings using an enhanced suffix array.

Follows Abouelhoda, Kurtz and Ohlebusch (2004). Suffixes with a common prefix form an LCP (longest
common prefix) interval of the suffix array. The intervals nest as a tree, which is traversed
bottom-up in a single stack-based pass. Each interval is a right-maximal repeat. It is also
left-maximal if its suffixes are not all preceded by the same byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from simcost.llm.hashing import hash_spans
from simcost.llm.ragged import Ragged, is_run_start, concat_ranges

_SORT_BYTES = 16 << 20


@dataclass(frozen=True)
class EnhancedSuffixArray:
    """A suffix array with its LCP array (`shared`) and the byte before each suffix (`preceding`).
    A suffix at the start of a string gets a unique negative sentinel instead of a byte.
    """

    suffixes: np.ndarray
    shared: np.ndarray
    preceding: np.ndarray


@dataclass(frozen=True)
class Repeats:
    """Repeat `i` is `lengths[i]` bytes long and starts at each position in `occurrences[i]`."""

    lengths: np.ndarray
    occurrences: Ragged


def sort_suffixes(strings: Ragged, suffixes: np.ndarray) -> EnhancedSuffixArray:
    """Build the enhanced suffix array for the given positions. Suffixes stop at string ends."""
    rows = strings.row_at(suffixes)
    lengths = strings.ends[rows] - suffixes
    max_length = int(strings.lengths.max())
    stride = 2 * max_length + 4
    padded = np.zeros((len(strings), stride), np.uint8)
    padded[np.arange(stride) < strings.lengths[:, None]] = strings.values
    keys = sliding_window_view(padded, max_length + 4, axis=1)[
        rows, suffixes - strings.starts[rows]
    ]
    # End each sort key with the suffix length to distinguish padding from real zero bytes.
    keys[:, -4:] = lengths.astype(">u4").view(np.uint8).reshape(-1, 4)
    order = np.argsort(keys.view(f"S{max_length + 4}").ravel())
    keys = keys[order]
    suffixes = suffixes[order]
    lengths = lengths[order]

    mismatches = keys[1:] != keys[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    at_start = suffixes == strings.starts[rows[order]]
    preceding = np.where(
        at_start, -1 - np.arange(len(order)), strings.values[suffixes - 1]
    )
    return EnhancedSuffixArray(suffixes, np.append(0, lcp), preceding)


def lcp_intervals(lcp: list[int]) -> Iterator[tuple[int, int, int]]:
    """Yield (prefix length, start index, stop index) for each LCP interval in post-order."""
    stack = [(0, 0)]
    for index, length in enumerate([*lcp, 0]):
        start = index - 1
        while length < stack[-1][0]:
            interval_lcp, start = stack.pop()
            yield interval_lcp, start, index
        if length > stack[-1][0]:
            stack.append((length, start))


def left_diverse_intervals(
    suffix_array: EnhancedSuffixArray, min_length: int
) -> Repeats:
    """Return the maximal repeats of at least `min_length` bytes, with all their occurrences."""
    lcp = np.where(suffix_array.shared >= min_length, suffix_array.shared, 0)
    left_changes = is_run_start(suffix_array.preceding) & (lcp > 0)
    # Skip subtrees whose suffixes all have the same preceding byte: they have no maximal repeats.
    subtree_ids = np.cumsum(lcp == 0)
    scan_mask = np.isin(subtree_ids, subtree_ids[left_changes], kind="table")
    intervals = np.array(list(lcp_intervals(lcp[scan_mask].tolist())), np.int64)
    lengths, starts, stops = intervals.reshape(-1, 3).T
    cumulative_changes = np.cumsum(left_changes[scan_mask])
    is_diverse = cumulative_changes[stops - 1] > cumulative_changes[starts]
    counts = (stops - starts)[is_diverse]
    occurrences = suffix_array.suffixes[scan_mask][
        concat_ranges(starts[is_diverse], counts)
    ]
    return Repeats(lengths[is_diverse], Ragged.from_lengths(occurrences, counts))


def find_repeats(
    strings: Ragged, suffixes: np.ndarray, min_length: int
) -> Iterator[Repeats]:
    """Yield maximal repeats, hash-partitioning `suffixes` by prefix to limit sort memory."""
    n_partitions = -(-len(suffixes) * int(strings.lengths.max()) // _SORT_BYTES)
    prefix_lengths = np.full(len(suffixes), min(min_length, 8))
    partition_ids = hash_spans(strings.values, suffixes, prefix_lengths) % np.uint64(
        n_partitions
    )
    for partition_id in np.unique(partition_ids):
        yield left_diverse_intervals(
            sort_suffixes(strings, suffixes[partition_ids == partition_id]), min_length
        )
