"""Vectorised byte-pair encoding (BPE) merges using an index of token pair positions."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from simcost.llm.ragged import Ragged, run_offsets

_TOMBSTONE = -1


@dataclass(frozen=True)
class Merges:
    """BPE merge table. Rule `rank` replaces (`left[rank]`, `right[rank]`) with `merged[rank]`."""

    left: np.ndarray
    right: np.ndarray
    merged: np.ndarray
    sorted_pairs: np.ndarray
    sorted_ranks: np.ndarray

    @classmethod
    def from_triples(cls, triples: list[tuple[int, int, int]]) -> Merges:
        left, right, merged = np.array(triples, np.int32).reshape(-1, 3).T
        pairs = np.append(_pair_keys(left, right), np.iinfo(np.int64).max)
        ranks = np.argsort(pairs)
        return cls(left, right, merged, pairs[ranks], ranks)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class PairIndex:
    """Index of mergeable pair positions, with each word stored as a doubly linked list of tokens.

    Pending merges are applied in ascending rank order, with one vectorised step per rank. Each
    step indexes the new pairs it creates. Invalidated pairs are deleted lazily: their entries stay
    in the index and are skipped when their rank is processed.
    """

    def __init__(self, words: Ragged, merges: Merges) -> None:
        num_tokens = len(words.values)
        self._words = words
        self._merges = merges
        # Position `num_tokens` is a sentinel node that precedes and follows every word.
        self._tokens = np.append(words.values.astype(np.int32), np.int32(_TOMBSTONE))
        self._after = np.arange(1, num_tokens + 2, dtype=np.int32)
        self._before = np.arange(-1, num_tokens, dtype=np.int32)
        self._after[words.offsets - 1] = num_tokens
        self._before[words.offsets] = num_tokens
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        for start in range(0, num_tokens, 1 << 18):
            self._file(np.arange(start, min(start + (1 << 18), num_tokens)))

    def merge_all(self) -> Ragged:
        """Apply merges until none remain and return each word's tokens."""
        while self._active:
            self._apply(heapq.heappop(self._active))
        tokens = self._tokens[:-1]
        return self._words.with_values(tokens).select(tokens != _TOMBSTONE)

    def _file(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs starting at `positions` by merge rank."""
        pairs = _pair_keys(
            self._tokens[positions], self._tokens[self._after[positions]]
        )
        indices = self._merges.sorted_pairs.searchsorted(pairs)
        is_mergeable = self._merges.sorted_pairs[indices] == pairs
        entries = (
            self._merges.sorted_ranks[indices[is_mergeable]] << 32
            | positions[is_mergeable]
        )
        if not len(entries):
            return
        entries.sort()
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        offsets = run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if rank not in self._positions:
                heapq.heappush(self._active, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])

    def _apply(self, rank: int) -> None:
        tokens, successors = self._tokens, self._after
        left = self._merges.left[rank]
        right = self._merges.right[rank]
        left_pos = np.concatenate(self._positions.pop(rank), dtype=np.intp)
        left_pos = left_pos[
            (tokens[left_pos] == left) & (tokens[successors[left_pos]] == right)
        ]
        if not len(left_pos):
            return
        if left == right:
            left_pos = self._without_overlaps(np.sort(left_pos))
        right_pos = successors[left_pos]
        next_pos = successors[right_pos]
        tokens[right_pos] = _TOMBSTONE
        # When two merges are adjacent, only the left one indexes the new pair between them.
        prev_pos = self._before[left_pos]
        prev_pos = prev_pos[tokens[prev_pos] != _TOMBSTONE]
        tokens[left_pos] = self._merges.merged[rank]
        successors[left_pos] = next_pos
        self._before[next_pos] = left_pos
        self._file(np.concatenate([prev_pos, left_pos]))

    def _without_overlaps(self, left_pos: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs from left to right in each run of identical tokens."""
        indices = np.arange(len(left_pos))
        is_run_start = np.append(True, self._after[left_pos[:-1]] != left_pos[1:])
        return left_pos[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]
