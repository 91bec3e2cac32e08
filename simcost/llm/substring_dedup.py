"""Remove word windows (n-grams) that already occur in an earlier document.

Almost all windows in a corpus are unique, and grouping them all would shuffle 13 times the text
size at the default width. A count-min sketch first selects candidate duplicates. A second pass
groups only those by exact text to find the first document containing each. Each block emits a
distinct window once, so even a passage present in every document costs one entry per block.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from simcost.llm.blocks import (
    BLOCK_BYTES,
    Block,
    Blocks,
    Columns,
    addresses,
    group_by_shard,
    pack,
    map_shards,
    unpack,
)
from simcost.llm.corpus import checkpoint
from simcost.llm.count_min import KEYS_PER_SHARD, CountMin, is_in
from simcost.llm.hashing import row_window_hashes
from simcost.llm.ragged import Ragged
from simcost.llm.words import (
    covered,
    find_words,
    hash_words,
    split_words_with_trailing_space,
)

_BYTES_PER_WORD = 6
# Bytes of text per shard in the exact grouping pass, if every window were a candidate.
_GROUPING_BYTES = 96 << 20
_MAX_DOC_ID = np.iinfo(np.int64).max


def remove_repeated_windows(
    docs: DataFrame,
    width: int = 13,
    keep_layout: bool = False,
    block_bytes: int = BLOCK_BYTES,
    cells_per_key: float = 4.0,
) -> DataFrame:
    """Remove every window of `width` words that also occurs in a document with a smaller ID.

    Adds `n_words` (before removal) and `n_removed`, and replaces `text` with the remaining words,
    joined by single spaces or, with `keep_layout`, followed by their original whitespace.

    Windows are matched against the original input. No words are removed from texts shorter than
    `width` words. Rows with the same ID, including duplicate rows, are not deduplicated against
    each other, and null IDs sort last. `block_bytes` and the sketch's `cells_per_key` only affect
    performance.
    """
    if width < 1:
        raise ValueError("width must be positive")
    blocks = Blocks(docs, block_bytes)
    sketch_shards = blocks.shard_count(
        blocks.text_bytes // _BYTES_PER_WORD, KEYS_PER_SHARD
    )
    sketch = CountMin(sketch_shards, cells_per_key=cells_per_key)
    estimates = sketch.estimate(
        blocks, lambda block: _window_hashes(block, width).values
    )
    shards = blocks.shard_count(width * blocks.text_bytes, _GROUPING_BYTES)
    candidates = blocks.answer(
        checkpoint(estimates),
        partial(_emit_candidates, sketch, shards, width),
        "shard int, block int, spellings binary, windows binary, first_ids binary, recurs binary",
    )
    first_occurrences = map_shards(
        candidates,
        _find_first_occurrences,
        "block int, windows binary, first_ids binary",
    )
    deduplicate_block = partial(_remove_block_windows, width, keep_layout)
    return blocks.rewrite(
        first_occurrences,
        deduplicate_block,
        "text string, n_words long, n_removed long",
    )


class _Windows:
    """The sliding word windows of a block, indexed sequentially."""

    def __init__(self, block: Block, width: int) -> None:
        self.width = width
        self.hashes = _window_hashes(block, width)
        self.words, self.word_offsets = split_words_with_trailing_space(block.texts)
        self._doc_ids = block.doc_ids.fill_null(_MAX_DOC_ID).to_numpy()

    def doc_ids(self, indices: np.ndarray) -> np.ndarray:
        return self._doc_ids[self.hashes.row_at(indices)]

    def first_words(self, indices: np.ndarray) -> np.ndarray:
        return (
            indices
            + (self.word_offsets - self.hashes.offsets)[self.hashes.row_at(indices)]
        )

    def spell(self, indices: np.ndarray) -> pa.Array:
        text = self.words.values.tobytes()
        first_words = self.first_words(indices)
        starts = self.words.offsets[first_words]
        ends = self.words.offsets[first_words + self.width]
        window_texts = (
            text[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        )
        return pa.array(window_texts, pa.binary(), size=len(indices))


def _window_hashes(block: Block, width: int) -> Ragged:
    return row_window_hashes(hash_words(block.texts), width)


def _emit_candidates(
    sketch: CountMin, shards: int, width: int, block: Block, estimates: pa.Table
) -> Columns:
    """Emit the block's distinct candidate windows, grouped by shard.

    Each includes its first document ID and whether it recurs in a later document of this block.
    """
    windows = _Windows(block, width)
    candidates = np.flatnonzero(sketch.may_repeat(windows.hashes.values, estimates))
    encoded = windows.spell(candidates).dictionary_encode()
    first_idx, last_idx = np.full((2, len(encoded.dictionary)), [[_MAX_DOC_ID], [0]])
    np.minimum.at(first_idx, encoded.indices.to_numpy(), candidates)
    np.maximum.at(last_idx, encoded.indices.to_numpy(), candidates)

    shard_keys = addresses(windows.hashes.values[first_idx], shards) >> 32 << 32
    order = np.argsort(shard_keys, kind="stable")
    shard_ids, entries = group_by_shard(shard_keys[order])
    first_ids = windows.doc_ids(first_idx[order])
    last_ids = windows.doc_ids(last_idx[order])
    window_texts = Ragged.from_binary(encoded.dictionary.take(order))
    lines = window_texts.with_values(window_texts.values.copy())
    lines.values[lines.ends - 1] = ord("\n")
    compress = zstandard.ZstdCompressor(level=5).compress
    return {
        "shard": shard_ids,
        "block": [block.number] * len(shard_ids),
        "spellings": [compress(text) for text in lines.merge_rows(entries.offsets)],
        "windows": pack(entries.with_values(first_idx[order])),
        "first_ids": pack(entries.with_values(first_ids)),
        "recurs": entries.with_values(last_ids > first_ids).to_binary(),
    }


def _find_first_occurrences(candidates: pa.Table) -> Columns:
    """Return each block's duplicate windows and the ID of the first document containing each."""
    decompress = zstandard.ZstdDecompressor().decompress
    text = np.frombuffer(
        b"".join(map(decompress, candidates["spellings"].to_pylist())), np.uint8
    )
    lines = Ragged(text, np.append(0, np.flatnonzero(text == ord("\n")) + 1))
    groups = lines.to_binary().dictionary_encode().indices.to_numpy()
    local_first_ids = unpack(candidates["first_ids"]).values.view(np.int64)
    first_ids = np.full(len(groups), _MAX_DOC_ID)
    np.minimum.at(first_ids, groups, local_first_ids)

    is_duplicate = (local_first_ids > first_ids[groups]) | Ragged.from_binary(
        candidates["recurs"], bool
    ).values
    windows = unpack(candidates["windows"]).select(is_duplicate)
    non_empty = np.flatnonzero(windows.lengths)
    return {
        "block": candidates["block"].take(non_empty),
        "windows": pack(windows.take(non_empty)),
        "first_ids": pack(
            windows.with_values(first_ids[groups[is_duplicate]]).take(non_empty)
        ),
    }


def _remove_block_windows(
    width: int, keep_layout: bool, block: Block, firsts: pa.Table
) -> Columns:
    windows = _Windows(block, width)
    duplicate_idx = unpack(firsts["windows"]).values.view(np.int64)
    first_ids = pa.array(unpack(firsts["first_ids"]).values.view(np.int64))
    candidates = np.flatnonzero(
        is_in(windows.hashes.values, windows.hashes.values[duplicate_idx])
    )
    matches = pc.index_in(windows.spell(candidates), windows.spell(duplicate_idx))
    is_duplicate = (
        windows.doc_ids(candidates)
        > first_ids.take(matches).fill_null(_MAX_DOC_ID).to_numpy()
    )

    starts = windows.first_words(candidates[is_duplicate])
    is_removed = covered(len(windows.words), starts, starts + width)
    kept_idx = np.flatnonzero(~is_removed)
    kept_offsets = np.searchsorted(kept_idx, windows.word_offsets)
    if keep_layout:
        text = _remove_words(block.texts, is_removed).to_text()
    else:
        text = pc.ascii_rtrim(
            windows.words.take(kept_idx).merge_rows(kept_offsets).to_text(), " "
        )
    n_words = np.diff(windows.word_offsets)
    return {
        "text": text,
        "n_words": n_words,
        "n_removed": n_words - np.diff(kept_offsets),
    }


def _remove_words(texts: Ragged, is_removed: np.ndarray) -> Ragged:
    """Remove the words flagged in `is_removed`, along with their trailing whitespace."""
    starts = find_words(texts).starts
    next_starts = np.append(starts, len(texts.values))[1:][is_removed]
    ends = np.minimum(next_starts, texts.ends[texts.row_at(starts[is_removed])])
    return texts.select(~covered(len(texts.values), starts[is_removed], ends))
