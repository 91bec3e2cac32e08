"""Ragged arrays stored as flat NumPy values and offsets, with conversion to and from Arrow."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

# Assumed per-row overhead, so that batch size is bounded even when all texts are empty.
ROW_BYTES = 64

# Freeing a block this large raises glibc's mmap threshold, so smaller temporary arrays reuse memory
# instead of returning it to the kernel and page-faulting it back in. The block is never accessed.
np.empty(31 << 20, np.uint8)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by `len(values)`."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row `i` is `values[offsets[i]:offsets[i + 1]]` and `offsets[0]` is 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Ragged:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> Ragged:
        """Convert an Arrow string or binary column, reinterpreting its bytes as `dtype`."""
        array = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        if not len(array):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def ends(self) -> np.ndarray:
        return self.offsets[1:]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def with_values(self, values: np.ndarray) -> Ragged:
        return Ragged(values, self.offsets)

    def between(self, start: int, stop: int) -> Ragged:
        offsets = self.offsets[start : stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def parts(self, chunk_size: int) -> Iterator[Ragged]:
        """Yield row-aligned chunks of about `chunk_size` values, so temporaries fit in cache."""
        for start, stop in pairwise(run_offsets(self.starts // chunk_size).tolist()):
            yield self.between(start, stop)

    def take(self, indices: np.ndarray | pa.Array) -> Ragged:
        return Ragged.from_binary(self.to_binary().take(indices), self.values.dtype)

    def select(self, mask: np.ndarray) -> Ragged:
        """Keep the values where `mask` is true, preserving the number of rows."""
        new_lengths = np.zeros(len(self), np.int64)
        non_empty = self.lengths > 0
        new_lengths[non_empty] = np.add.reduceat(
            mask, self.starts[non_empty], dtype=np.int32
        )
        return Ragged.from_lengths(self.values[mask], new_lengths)

    def merge_rows(self, row_offsets: np.ndarray) -> Ragged:
        """Merge each range of rows delimited by `row_offsets` into a single row."""
        return Ragged(self.values, self.offsets[row_offsets])

    def to_binary(self) -> pa.Array:
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_text(self) -> pa.Array:
        return self.to_binary().view(pa.string())


def concatenate(arrays: Iterable[Ragged], dtype: DTypeLike) -> Ragged:
    arrays = [Ragged(np.empty(0, dtype), np.zeros(1, np.int64)), *arrays]
    return Ragged.from_lengths(
        np.concatenate([array.values for array in arrays]),
        np.concatenate([array.lengths for array in arrays]),
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, flushing as soon as `column` plus per-row overhead reaches `target_bytes`."""
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffer.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], target_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans batches. Input must be sorted by the numeric `keys`."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        last_group_start = int(group_offsets(batch, *keys)[-2])
        if last_group_start or (
            buffer and any(buffer[-1][key][-1] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)


def group_offsets(batch: pa.RecordBatch, *keys: str) -> np.ndarray:
    is_group_start = np.any(
        [is_run_start(batch[key].to_numpy()) for key in keys], axis=0
    )
    return np.append(np.flatnonzero(is_group_start), len(batch))
