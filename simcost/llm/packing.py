"""Pack tokenised documents into training sequences with low padding overhead.

Documents longer than the sequence length are split into full sequences and a remainder. The
remainders in each batch (a few thousand adjacent documents) are bin-packed into sequences of
similar length by multiway differencing. The longest remainders are split further only if the
result needs too much padding. Tokenisation and packing run in the same task, so tokens are never
shuffled and a task retry replaces only whole sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simcost.llm.corpus import checkpoint, doc_id, map_batches, spread, valid_utf8_text
from simcost.llm.differencing import partition_into_windows
from simcost.llm.ragged import (
    Ragged,
    distinct,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_size,
)
from simcost.llm.tokenizing import BATCH_BYTES, TOKEN_DTYPE, DocumentEncoder

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " padded_length long, token_ids binary"
)
# Each packing attempt limits remainder pieces to the capacity divided by the next value here.
_PARTS = (1, 2, 4, 8, 16)


@dataclass(frozen=True)
class _PackedPieces:
    """Document pieces in sequence order, with their source row indices and token start offsets."""

    ids: Ragged
    rows: np.ndarray
    starts: np.ndarray
    pieces_per_sequence: np.ndarray


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = 2048,
    max_padding: float = 0.02,
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most `capacity` tokens.

    Returns one row per document piece with `doc_id`, `start` (token offset in the document),
    `length`, `doc_tokens`, `sequence_id` (unique but not consecutive), `offset` (position in the
    sequence, contiguous from 0), `token_ids` and `padded_length` (the sequence length if it is a
    power of two, otherwise `capacity`). Remainders are split only if the padding ratio would
    otherwise exceed `max_padding`.

    Every token belongs to exactly one piece. Null or empty text yields only the end-of-document
    token. All rows are packed, including duplicates and rows with a null ID. Pieces of equal
    length are assigned in row order.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_count = 0
        for batch in rebatch_by_size(batches, "text", BATCH_BYTES):
            token_ids = encoder.encode(batch["text"])
            packed = _pack(token_ids, capacity, max_padding)
            sequences = packed.ids.merge_rows(
                lengths_to_offsets(packed.pieces_per_sequence)
            )
            seq_indices = np.repeat(
                np.arange(len(sequences)), packed.pieces_per_sequence
            )
            seq_lengths = sequences.lengths
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(packed.rows),
                    "start": packed.starts,
                    "length": packed.ids.lengths,
                    "doc_tokens": token_ids.lengths[packed.rows],
                    "sequence_id": (batch["task"][0].as_py() << 32)
                    + sequence_count
                    + seq_indices,
                    "offset": packed.ids.starts - sequences.starts[seq_indices],
                    "padded_length": np.where(
                        seq_lengths & (seq_lengths - 1), capacity, seq_lengths
                    )[seq_indices],
                    "token_ids": packed.ids.to_binary(),
                }
            )
            sequence_count += len(sequences)

    texts = spread(docs).select(
        doc_id(), valid_utf8_text(), F.spark_partition_id().alias("task")
    )
    return map_batches(texts, pack_batches, _PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence with padded `token_ids` and its pieces' `doc_ids` and `lengths`.

    The pieces are checkpointed first because a retried packing task may receive rows in a
    different order, and the shuffle could then mix sequences from different attempts.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    token_bytes = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padding = F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes())
    padded_byte_length = (F.col("padded_length") * TOKEN_DTYPE.itemsize).cast("int")
    return (
        checkpoint(pieces)
        .groupBy("sequence_id", "padded_length")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(token_bytes, padded_byte_length, padding).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _pack(token_ids: Ragged, capacity: int, max_padding: float) -> _PackedPieces:
    max_sequences = ceil(len(token_ids.values) / (capacity * (1 - max_padding)))
    for divisor in _PARTS:
        packed = _pack_pieces(token_ids, capacity, max(capacity // divisor, 1))
        if len(packed.pieces_per_sequence) <= max_sequences:
            break
    return packed


def _pack_pieces(
    token_ids: Ragged, capacity: int, max_remainder_length: int
) -> _PackedPieces:
    def get_split_offsets(
        starts: np.ndarray, lengths: np.ndarray, step: int
    ) -> np.ndarray:
        counts = lengths // step
        return np.repeat(starts, counts) + step * concat_ranges(1, counts)

    remainders = token_ids.lengths % capacity
    split_offsets = [
        get_split_offsets(token_ids.starts, token_ids.lengths, capacity),
        get_split_offsets(
            token_ids.ends - remainders, remainders, max_remainder_length
        ),
    ]
    pieces = Ragged(
        token_ids.values, distinct(np.concatenate([token_ids.offsets, *split_offsets]))
    )
    full_indices = np.flatnonzero(pieces.lengths == capacity)
    partial_indices = np.flatnonzero(pieces.lengths < capacity)
    windows = partition_into_windows(pieces.lengths[partial_indices].tolist(), capacity)
    order = np.concatenate(
        [full_indices, partial_indices[list(chain.from_iterable(windows))]]
    )
    rows = token_ids.row_at(pieces.starts[order])
    pieces_per_sequence = np.array(
        [1] * len(full_indices) + [len(window) for window in windows]
    )
    return _PackedPieces(
        pieces.take(order),
        rows,
        pieces.starts[order] - token_ids.starts[rows],
        pieces_per_sequence,
    )
