"""Split texts into overlapping segments so that identical byte windows hash to the same bucket."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from simcost.llm.hashing import CACHE_VALUES, reduce_windows, mix64, window_hashes
from simcost.llm.ragged import Ragged, distinct, is_run_start, concat_ranges

_BYTE_SYMBOLS = mix64(np.arange(256))
_POSITION_MASK = np.uint64((1 << 24) - 1)


@dataclass(frozen=True)
class Segments:
    """Byte ranges in the flattened texts. `periodic` flags segments whose minimizer repeats."""

    starts: np.ndarray
    ends: np.ndarray
    buckets: np.ndarray
    periodic: np.ndarray

    def where(self, mask: np.ndarray) -> Segments:
        return Segments(
            self.starts[mask], self.ends[mask], self.buckets[mask], self.periodic[mask]
        )

    def spell(self, texts: Ragged) -> pa.Array:
        data = texts.values.tobytes()
        spans = zip(self.starts.tolist(), self.ends.tolist())
        return pa.array(
            (data[start:end] for start, end in spans), pa.binary(), size=len(self.ends)
        )


@dataclass(frozen=True)
class Segmenter:
    """Partitions sliding windows of `width` bytes into buckets by minimizer.

    A window contains `reach` substrings of `width - reach + 1` bytes; its minimizer (anchor) is the
    one with the smallest hash, and depends only on the window's content. Up to `reach` consecutive
    windows with the same minimizer form a segment, and the minimizer determines its bucket.
    """

    width: int
    reach: int

    @classmethod
    def for_width(cls, width: int) -> Segmenter:
        return cls(width, width - width // 3)

    def finer(self) -> Segmenter:
        """Return a segmenter with longer minimizers, which are shared by fewer windows.

        When `reach` is 1, only identical windows share a minimizer.
        """
        return replace(self, reach=max(self.reach // 12, 1))

    def cut(self, texts: Ragged) -> Segments:
        """Segment `texts` so each window is in exactly one segment and no segment spans texts."""
        change_points, minimizers = self._anchor_changes(texts.values)
        has_window = texts.lengths >= self.width
        stops = texts.ends - self.width + 1
        bounds = distinct(
            np.concatenate([change_points, texts.starts[has_window], stops[has_window]])
        )
        rows = texts.row_at(bounds[:-1])
        in_text = bounds[:-1] < stops[rows]
        span_starts = bounds[:-1][in_text]
        span_ends = bounds[1:][in_text]
        rows = rows[in_text]
        minimizers = minimizers[
            np.searchsorted(change_points, span_starts, "right") - 1
        ]

        first_span = np.flatnonzero(is_run_start(minimizers) | is_run_start(rows))
        last_span = np.append(first_span, len(span_starts))[1:] - 1
        segment_counts = -(
            (span_starts[first_span] - span_ends[last_span]) // self.reach
        )
        run_ids = np.repeat(np.arange(len(first_span)), segment_counts)
        starts = span_starts[first_span][run_ids] + self.reach * concat_ranges(
            0, segment_counts
        )
        ends = (
            np.minimum(starts + self.reach, span_ends[last_span][run_ids])
            + self.width
            - 1
        )
        return Segments(
            starts,
            ends,
            mix64(minimizers[first_span])[run_ids],
            (last_span > first_span)[run_ids],
        )

    def _anchor_changes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window offsets where the minimizer position changes, and its hash at each."""
        change_points = [np.zeros(0, np.int64)]
        minimizers = [np.zeros(0, np.uint64)]
        prev_position = -1
        positions = np.arange(CACHE_VALUES // 2 + self.reach, dtype=np.uint64)
        for chunk_start in range(0, len(data) - self.width + 1, CACHE_VALUES // 2):
            chunk = data[chunk_start : chunk_start + CACHE_VALUES // 2 + self.width - 1]
            hashes = window_hashes(
                _BYTE_SYMBOLS.take(chunk), self.width - self.reach + 1
            )
            packed_keys = hashes & ~_POSITION_MASK | positions[: len(hashes)]
            min_keys = reduce_windows(packed_keys, self.reach, np.minimum)
            run_starts = np.flatnonzero(is_run_start(min_keys))
            min_positions = (min_keys[run_starts] & _POSITION_MASK).view(np.int64)
            is_new = chunk_start + min_positions != prev_position
            change_points.append(chunk_start + run_starts[is_new])
            minimizers.append(hashes[min_positions[is_new]])
            prev_position = chunk_start + min_positions[-1]
        return np.concatenate(change_points), np.concatenate(minimizers)
