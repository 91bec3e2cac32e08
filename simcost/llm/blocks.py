"""Multi-pass corpus processing that exchanges compressed messages without reshuffling the text.

Documents are hash-partitioned by id and text into blocks of a few megabytes, and each block is
sorted deterministically. A block number and an offset then identify a position in the corpus,
regardless of id values or task retries. Each pass emits one row per block and destination rather
than one per window, and Spark reuses the single text shuffle within a query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from simcost.llm.corpus import (
    columns_except,
    core_count,
    doc_id,
    prepare_workers,
    text_bytes,
    text_or_empty,
)
from simcost.llm.ragged import Ragged, run_offsets

BLOCK_BYTES = 4 << 20

# Maps output column names to their values.
Columns = dict[str, object]


@dataclass(frozen=True)
class Block:
    number: int
    doc_ids: pa.ChunkedArray
    texts: Ragged


class Blocks:
    """Documents partitioned into blocks. Messages are rows routed by their `block` column."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        prepare_workers(docs.sparkSession)
        self.text_bytes = text_bytes(docs)
        self._cores = core_count(docs.sparkSession)
        num_blocks = self.shard_count(self.text_bytes, block_bytes)
        self._rows = docs.select(
            F.pmod(F.xxhash64(doc_id(), text_or_empty()), F.lit(num_blocks))
            .cast("int")
            .alias("block"),
            doc_id(),
            text_or_empty(),
            F.struct(*columns_except(docs, ["text"])).alias("others"),
        )

    def shard_count(self, total_size: int, shard_size: int) -> int:
        return max(-(-total_size // shard_size), self._cores)

    def send(self, func: Callable[[Block], Columns], schema: str) -> DataFrame:
        """Apply `func` to each block and return the resulting rows."""
        make_table = make_table_factory(StructType.fromDDL(schema))
        blocks = self._rows.groupBy("block")
        return blocks.applyInArrow(
            lambda rows: make_table(func(_build_block(_sort_documents(rows)))), schema
        )

    def answer(
        self,
        messages: DataFrame,
        func: Callable[[Block, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with its messages, apply `func` and return the resulting rows."""
        make_table = make_table_factory(StructType.fromDDL(schema))
        cogrouped = self._rows.groupBy("block").cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, block_messages: make_table(
                func(_build_block(_sort_documents(rows)), block_messages)
            ),
            schema,
        )

    def rewrite(
        self,
        messages: DataFrame,
        func: Callable[[Block, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Return every document with its text replaced by the columns that `func` computes."""
        result_schema = StructType.fromDDL(schema)
        full_schema = StructType([*result_schema, self._rows.schema["others"]])
        make_table = make_table_factory(full_schema)

        def rewrite_block(rows: pa.Table, block_messages: pa.Table) -> pa.Table:
            rows = _sort_documents(rows)
            return make_table(
                {**func(_build_block(rows), block_messages), "others": rows["others"]}
            )

        cogrouped = self._rows.groupBy("block").cogroup(messages.groupBy("block"))
        passthrough_names = [
            name
            for name in full_schema["others"].dataType.names
            if name.lower() not in result_schema.names
        ]
        passthrough_cols = [
            F.col("others")[name].alias(name) for name in passthrough_names
        ]
        return cogrouped.applyInArrow(rewrite_block, full_schema).select(
            *passthrough_cols, *result_schema.names
        )


def map_shards(
    messages: DataFrame, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group messages by `shard` and apply `func` to each group."""
    make_table = make_table_factory(StructType.fromDDL(schema))
    return messages.groupBy("shard").applyInArrow(
        lambda shard_messages: make_table(func(shard_messages)), schema
    )


def make_table_factory(schema: StructType) -> Callable[[Columns], pa.Table]:
    arrow_schema = to_arrow_schema(schema)
    return lambda columns: pa.Table.from_pydict(columns, arrow_schema)


def addresses(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map well-mixed 64-bit keys to addresses: shard id in the high 32 bits, key bits in the low."""
    return ((keys >> 32) * np.uint64(num_shards) >> 32 << 32) | (keys & 0xFFFFFFFF)


def group_by_shard(sorted_addresses: np.ndarray) -> tuple[np.ndarray, Ragged]:
    """Return the distinct shard ids and the addresses in each shard."""
    shard_ids = sorted_addresses >> 32
    grouped = Ragged(sorted_addresses, run_offsets(shard_ids))
    return shard_ids[grouped.starts].astype(np.int32), grouped


def pack(rows: Iterable[np.ndarray]) -> list[bytes]:
    """Byte-shuffle and compress 64-bit integers, so that unused bits take almost no space."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        compress(row.view(np.uint8).reshape(-1, 8).T.copy().ravel()) for row in rows
    ]


def unpack(packed: pa.ChunkedArray) -> Ragged:
    decompress = zstandard.ZstdDecompressor().decompress
    planes = [
        np.frombuffer(decompress(row), np.uint8).reshape(8, -1)
        for row in packed.to_pylist()
    ]
    values = np.empty((sum(row.shape[1] for row in planes), 8), np.uint8)
    rows = Ragged.from_lengths(
        values, np.array([row.shape[1] for row in planes], np.int64)
    )
    for target, source in zip(rows, planes):
        for plane in range(8):
            target[:, plane] = source[plane]
    return rows.with_values(values.view(np.uint64).ravel())


def pack_sorted(rows: Iterable[np.ndarray]) -> list[bytes]:
    return pack(np.diff(row, prepend=np.uint64(0)) for row in rows)


def unpack_sorted(packed: pa.ChunkedArray) -> Ragged:
    rows = unpack(packed)
    for row in rows:
        np.cumsum(row, out=row)
    return rows


def _sort_documents(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _build_block(rows: pa.Table) -> Block:
    return Block(
        rows["block"][0].as_py(), rows["doc_id"], Ragged.from_binary(rows["text"])
    )
