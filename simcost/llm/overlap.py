"""Exact Jaccard similarity on full shingle sets."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from simcost.llm.ragged import Ragged, is_run_start, run_offsets

_MATRIX_CELLS = 1 << 21
# For up to this many query sets, binary searching each one is cheaper than sorting all elements.
_FEW_SETS_THRESHOLD = 8


@dataclass(frozen=True)
class Similarity:
    """Match texts whose shingle sets have a Jaccard similarity of at least `percent` / 100."""

    shingles: Callable[[pa.Array], Ragged]
    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must lie between 1 and 100")

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the distinct 64-bit shingle hashes of each text in ascending order."""
        hashes = self.shingles(texts)
        for row in hashes:
            row.sort()
        is_first = is_run_start(hashes.values)
        is_first[hashes.starts[hashes.lengths > 0]] = True
        return hashes.select(is_first)

    def reached(
        self, overlap_sizes: np.ndarray, summed_sizes: np.ndarray
    ) -> np.ndarray:
        return (100 + self.percent) * overlap_sizes >= self.percent * summed_sizes

    def of_pairs(self, left_texts: pa.Array, right_texts: pa.Array) -> np.ndarray:
        """Return a boolean mask of the element-wise pairs that meet the similarity threshold."""
        encoded = pa.concat_arrays([left_texts, right_texts]).dictionary_encode()
        sets = self.sets(encoded.dictionary)
        pairs = encoded.indices.to_numpy().reshape(2, -1)
        rows = list(sets)
        merged = (
            np.sort(np.concatenate((rows[a], rows[b]))) for a, b in pairs.T.tolist()
        )
        overlap_sizes = np.array(
            [np.count_nonzero(hashes[1:] == hashes[:-1]) for hashes in merged]
        )
        return self.reached(overlap_sizes, sets.lengths[pairs].sum(axis=0))

    def within(self, sets: Ragged, num_queries: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices (i, j) of similar sets, where i < `num_queries` and i < j."""
        sizes = sets.lengths
        return np.nonzero(
            self.reached(
                intersection_sizes(sets, num_queries), sizes[:num_queries, None] + sizes
            )
        )


def intersection_sizes(sets: Ragged, num_queries: int) -> np.ndarray:
    """Return the intersection size of each of the first `num_queries` sets with each later set.

    Each set must be sorted and non-empty.
    """
    if num_queries > _FEW_SETS_THRESHOLD:
        return np.triu(_intersection_sizes_by_element(sets, num_queries), 1)
    queries = sets.between(0, num_queries)
    matches = [
        query.take(query.searchsorted(sets.values), mode="clip") == sets.values
        for query in queries
    ]
    return np.triu(np.add.reduceat(matches, sets.starts, axis=1, dtype=np.int64), 1)


def _intersection_sizes_by_element(sets: Ragged, num_queries: int) -> np.ndarray:
    """Compute intersection sizes using an inverted index.

    Frequent elements are counted by matrix multiplication and rare ones by enumerating pairs.
    """
    order = np.argsort(sets.values)
    postings = Ragged(sets.owners()[order], run_offsets(sets.values[order]))
    frequencies = postings.lengths * (
        np.minimum.reduceat(postings.values, postings.starts) < num_queries
    )
    rare_limit = max(len(sets) // 64, 1)
    counts = np.zeros((num_queries, len(sets)), np.int64)

    frequent = postings.take(np.flatnonzero(frequencies > rare_limit))
    chunk_size = _MATRIX_CELLS // len(sets) + 1
    for start in range(0, len(frequent), chunk_size):
        chunk = frequent.between(start, start + chunk_size)
        incidence = np.zeros((len(sets), len(chunk)), np.float32)
        incidence[chunk.values, chunk.owners()] = 1
        counts += (incidence[:num_queries] @ incidence.T).astype(np.int32)

    if rare_limit > 1:
        rare = postings.take(
            np.flatnonzero((frequencies > 1) & (frequencies <= rare_limit))
        )
        positions = np.arange(len(rare.values))
        ends = np.repeat(rare.ends, rare.lengths)
        for distance in range(1, rare_limit):
            positions = positions[positions + distance < ends[positions]]
            pairs = np.sort(
                [rare.values[positions], rare.values[positions + distance]], axis=0
            )
            pairs = pairs[:, pairs[0] < num_queries]
            np.add.at(counts.ravel(), pairs[0] * len(sets) + pairs[1], 1)
    return counts
