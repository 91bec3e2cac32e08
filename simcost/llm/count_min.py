"""A corpus-wide count-min sketch for finding candidate duplicate keys.

The sketch must grow with the corpus to keep the false positive rate low, so it is sharded rather
than broadcast or collected. A key's address determines its shard and its cell in each sketch row.
Each block emits a sparse local sketch of addresses with counts that saturate at two. Each shard
sums the sketches from all blocks and returns one bit per address, set if its minimum count is at
least two. Counts can only be overestimated, so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from simcost.llm.blocks import (
    Block,
    Blocks,
    Columns,
    addresses,
    group_by_shard,
    pack_sorted,
    map_shards,
    unpack_sorted,
)
from simcost.llm.hashing import mix64
from simcost.llm.ragged import Ragged, concat_ranges

KEYS_PER_SHARD = 750_000


@dataclass(frozen=True)
class CountMin:
    """A sharded count-min sketch. The default dimensions give a false positive rate of about 1%."""

    shards: int
    depth: int = 3
    cells_per_key: float = 4.0

    def estimate(
        self, blocks: Blocks, extract_keys: Callable[[Block], np.ndarray]
    ) -> DataFrame:
        """Compute duplicate-candidate bitmaps for each block's 64-bit keys, for use in `may_repeat`."""
        sketches = blocks.send(
            lambda block: self.sketch(block.number, extract_keys(block)),
            "shard int, block int, addresses binary",
        )
        return map_shards(sketches, self.merge, "shard int, block int, repeated binary")

    def may_repeat(self, keys: np.ndarray, estimates: pa.Table) -> np.ndarray:
        _, shard_addresses = self._counted(keys)
        bitmaps = Ragged.from_binary(estimates.sort_by("shard")["repeated"])
        flags = np.unpackbits(bitmaps.values)[
            concat_ranges(8 * bitmaps.starts, shard_addresses.lengths)
        ]
        return is_in(
            addresses(keys, self.shards), shard_addresses.values[flags.view(bool)]
        )

    def sketch(self, block_number: int, keys: np.ndarray) -> Columns:
        shard_ids, shard_addresses = self._counted(keys)
        return {
            "shard": shard_ids,
            "block": [block_number] * len(shard_ids),
            "addresses": pack_sorted(shard_addresses),
        }

    def merge(self, sketches: pa.Table) -> Columns:
        """Merge all block sketches for one shard, one sketch row at a time."""
        entries = unpack_sorted(sketches["addresses"])
        width = max(int(self.cells_per_key * len(entries.values)), 1)
        is_candidate = np.ones(len(entries.values), bool)
        counts = np.empty(width, np.uint32)
        for multiplier in mix64(np.arange(self.depth)) | 1:
            cells = entries.values * multiplier
            cells >>= 32
            cells *= np.uint64(width)
            cells >>= 32
            counts.fill(0)
            np.add.at(counts, cells.view(np.int64), np.uint32(1))
            is_candidate &= counts[cells.view(np.int64)] > 1
        bitmaps = [
            np.packbits(flags).tobytes() for flags in entries.with_values(is_candidate)
        ]
        return {
            "shard": sketches["shard"],
            "block": sketches["block"],
            "repeated": bitmaps,
        }

    def _counted(self, keys: np.ndarray) -> tuple[np.ndarray, Ragged]:
        """Group a block's addresses by shard. Each appears once or twice to encode its capped count."""
        sorted_addresses = np.sort(addresses(keys, self.shards))
        return group_by_shard(sorted_addresses[is_first_two_in_run(sorted_addresses)])


def is_first_two_in_run(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first two occurrences of each value in a sorted array."""
    mask = np.ones(len(sorted_values), bool)
    mask[2:] = sorted_values[2:] != sorted_values[:-2]
    return mask


def is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )
