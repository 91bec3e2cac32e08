"""Variable-byte encoding of 32-bit integers, with separate control and data streams.

Each value uses one to four little-endian data bytes. Each control byte stores `length - 1` for
four values, two bits each, with the first value in the lowest bits. This is the Stream VByte
layout (Lemire, Kurz and Rupp, 2018). Data bytes have no continuation bit, so decoding needs only a
table lookup and a gather, with no per-value loop.
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.arange(0, 8, 2)
# Lookup table from a control byte to its four value lengths, packed into one uint32.
_LENGTHS = (
    ((np.arange(256)[:, None] >> _SHIFTS & 3) + 1).astype(np.uint8).view("<u4").ravel()
)
_VALUE_MASKS = np.array([(1 << 8 * length) - 1 for length in range(5)], "<u4")
_USED_BYTES = _VALUE_MASKS[1:] & 0x01010101
_SLICE_SIZE = 1 << 16


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode `values` and return the control and data streams."""
    values = np.ascontiguousarray(values, "<u4")
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    for bits in (8, 16, 24):
        codes[: len(values)] += values >= 1 << bits
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = []
    for start in range(0, len(values), _SLICE_SIZE):
        chunk = values[start : start + _SLICE_SIZE]
        byte_mask = _USED_BYTES.take(codes[start : start + len(chunk)]).view(bool)
        data.append(chunk.view(np.uint8).compress(byte_mask))
    return control.tobytes(), b"".join(data)


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode `count` values from the control and data streams."""
    lengths = _LENGTHS.take(np.frombuffer(control, np.uint8)).view(np.uint8)[:count]
    if len(lengths) != count or lengths.sum() != len(data):
        raise ValueError("The control bytes do not describe the data bytes")
    uint32_view = np.ndarray(len(data) + 1, "<u4", data + bytes(4), strides=1)
    values, offset = np.empty(count, "<u4"), 0
    for start in range(0, count, _SLICE_SIZE):
        chunk_lengths = lengths[start : start + _SLICE_SIZE].astype(np.intp)
        ends = offset + np.cumsum(chunk_lengths)
        values[start : start + _SLICE_SIZE] = (
            uint32_view[ends - chunk_lengths] & _VALUE_MASKS[chunk_lengths]
        )
        offset = ends[-1]
    return values
