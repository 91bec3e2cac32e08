"""Vectorised MinHash signatures, LSH band keys and SetSketch."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from simcost.llm.hashing import CACHE_VALUES, mix64
from simcost.llm.ragged import Ragged

REGISTER = np.dtype("<u2")
_EMPTY_SET_SENTINEL = np.iinfo(np.uint32).max
_LIKELIHOOD_STEPS = 100


def minhash_signatures(sets: Ragged, num_perm: int) -> np.ndarray:
    """Compute each set's MinHash signature using `num_perm` permutations.

    Set elements must already be well-mixed hashes.
    """
    multipliers = mix64(np.arange(num_perm)).astype(np.uint32) | 1
    signatures = np.full((len(sets), num_perm), _EMPTY_SET_SENTINEL, np.uint32)
    row_offset = 0
    for chunk in sets.parts(2 * CACHE_VALUES):
        nonempty_rows = np.flatnonzero(chunk.lengths)
        elements = chunk.values.astype(np.uint32) | 1
        starts = chunk.starts[nonempty_rows]
        min_hashes = np.empty((num_perm, len(nonempty_rows)), np.uint32)
        for multiplier, row in zip(multipliers, min_hashes):
            elements *= multiplier
            np.minimum.reduceat(elements, starts, out=row)
        signatures[row_offset + nonempty_rows] = min_hashes.T
        row_offset += len(chunk)
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into `num_bands` equal bands and hash each band to a 64-bit key."""
    weights = (mix64(np.arange(signatures.shape[1])) | 1).reshape(num_bands, -1)
    return mix64(
        np.einsum("sbr,br->sb", signatures.reshape(-1, *weights.shape), weights)
    )


@dataclass(frozen=True)
class SetSketch:
    """SetSketch (Ertl, 2021) for estimating cardinality and Jaccard similarity.

    Each element is mapped to one exponential random variable per register, with the given `rate`.
    A register stores the minimum, quantised to a power of `base`. Sketches merge by element-wise
    maximum, and the fraction of matching registers approximates the Jaccard similarity.
    """

    size: int = 200
    base: float = 1.001
    rate: float = 20.0

    def registers(self, sets: Ragged) -> np.ndarray:
        """Return one row of registers per set. Empty sets yield all zeros."""
        signatures = minhash_signatures(sets, self.size)
        exponential = -np.log1p((signatures + 0.5) / -(2.0**32)) / self.rate
        levels = np.floor(1 - np.log(exponential) / np.log(self.base))
        levels[sets.lengths == 0] = 0
        return levels.clip(0, np.iinfo(REGISTER).max).astype(REGISTER)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the registers for the union of the sketched sets."""
        return np.maximum(left, right)

    def cardinality(self, registers: np.ndarray) -> np.ndarray:
        total = np.exp(registers * -np.log(self.base)).sum(axis=1)
        return self.size * (1 - 1 / self.base) / (self.rate * np.log(self.base) * total)

    def jaccard(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> np.ndarray:
        """Estimate each pair's Jaccard similarity by maximum likelihood, using the set sizes and
        the counts of registers that compare greater, less and equal."""
        num_greater = (left > right).sum(axis=1, keepdims=True)
        num_less = (left < right).sum(axis=1, keepdims=True)
        u = (left_sizes / (left_sizes + right_sizes))[:, None]
        v = 1 - u
        jaccard_grid = np.minimum(u / v, v / u) * np.linspace(
            0, 1, _LIKELIHOOD_STEPS + 1
        )
        p_greater = self._exceeds(u - v * jaccard_grid)
        p_less = self._exceeds(v - u * jaccard_grid)
        log_likelihood = (
            num_greater * _safe_log(p_greater)
            + num_less * _safe_log(p_less)
            + (self.size - num_greater - num_less) * _safe_log(1 - p_greater - p_less)
        )
        return jaccard_grid[np.arange(len(u)), log_likelihood.argmax(axis=1)]

    def _exceeds(self, exclusive_fraction: np.ndarray) -> np.ndarray:
        """Return the probability that one set's register exceeds the other's.

        `exclusive_fraction` is the fraction of the union found only in that set.
        """
        return -np.log1p(-exclusive_fraction * (self.base - 1) / self.base) / np.log(
            self.base
        )


def _safe_log(probability: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(probability, 1e-12))
