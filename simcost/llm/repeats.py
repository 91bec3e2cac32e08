"""Find and remove long repeated byte strings using suffix arrays.

A single task cannot build a suffix array for the whole corpus, so suffixes are partitioned into
buckets that co-locate equal prefixes (see `Segmenter`), and each bucket gets its own suffix array.

1. Segments whose bucket key occurs only once contain no repeats and are dropped before the shuffle.
2. Identical segments are aggregated into one row, regardless of the number of copies.
3. Buckets with too many distinct segments are split recursively using longer minimizers.
4. The LCP interval tree of each suffix array yields the maximal repeats and all their occurrences.

Suffixes are truncated at the end of their segment. A repeat longer than a segment is therefore
reported as a chain of overlapping repeats that together cover exactly the same bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simcost.llm.blocks import BLOCK_BYTES, Block, Blocks, Columns
from simcost.llm.corpus import checkpoint, checkpoint_result, map_batches
from simcost.llm.count_min import KEYS_PER_SHARD, CountMin
from simcost.llm.ragged import (
    Ragged,
    group_offsets,
    concat_ranges,
    rebatch_by_size,
    rebatch_by_group,
)
from simcost.llm.segments import Segmenter
from simcost.llm.suffix_array import Repeats, find_repeats
from simcost.llm.words import covered, find_runs
from simcost.operators.skew import get_shuffle_partitions

# A bucket is split when it exceeds the mean segment count per partition, clamped to this range.
BUCKET_SEGMENTS = (1_000, 20_000)

_ID_BYTES = 16
_SCAN_BYTES = 96 << 10

# Converts the repeats found in a batch of segments into output starts, lengths and repeat IDs.
RepeatReporter = Callable[
    [Ragged, Iterator[Repeats]], Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]
]


def remove_repeats(
    docs: DataFrame,
    min_length: int = 200,
    block_bytes: int = BLOCK_BYTES,
    bucket_segments: tuple[int, int] = BUCKET_SEGMENTS,
) -> DataFrame:
    """Remove all occurrences of every repeated substring of at least `min_length` UTF-8 bytes.

    Replaces `text` with `n_bytes`, `removed` (start and length of each removed span) and
    `kept_bytes`, which is binary because a span may end mid-character. Matches may overlap or occur
    within one document, but never cross document boundaries. Texts shorter than `min_length` are
    unchanged. IDs are ignored, so duplicate rows count as repeats of each other. `block_bytes` and
    `bucket_segments` only affect performance.
    """
    blocks = Blocks(docs, block_bytes)
    runs = checkpoint_result(
        docs.sparkSession,
        lambda: _search_blocks(blocks, min_length, _covered_runs, bucket_segments),
    )
    schema = "n_bytes long, removed array<struct<start: long, length: long>>, kept_bytes binary"
    return blocks.rewrite(runs.drop("repeat_id"), _remove_runs, schema)


def maximal_repeats(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Return `repeat_id`, `length`, `doc_id` and `start` for each occurrence of a maximal repeat.

    These are the repeats that `remove_repeats` removes. Lengths and start offsets are in bytes.
    """

    def map_to_documents(block: Block, found: pa.Table) -> Columns:
        starts = found["start"].to_numpy()
        rows = block.texts.row_at(starts)
        return {
            "repeat_id": found["repeat_id"],
            "length": found["length"],
            "doc_id": block.doc_ids.take(rows),
            "start": starts - block.texts.starts[rows],
        }

    blocks = Blocks(docs.select("doc_id", "text"))
    matches = checkpoint_result(
        docs.sparkSession,
        lambda: _search_blocks(blocks, min_length, _occurrences, BUCKET_SEGMENTS),
    )
    return blocks.answer(
        matches,
        map_to_documents,
        "repeat_id binary, length long, doc_id long, start long",
    )


def _search_blocks(
    blocks: Blocks, min_length: int, reporter: RepeatReporter, limits: tuple[int, int]
) -> DataFrame:
    if min_length < 1:
        raise ValueError("min_length must be positive")
    segmenter = Segmenter.for_width(min_length)
    sketch = CountMin(
        blocks.shard_count(2 * blocks.text_bytes // segmenter.reach, KEYS_PER_SHARD)
    )

    def emit_candidates(block: Block, estimates: pa.Table) -> Columns:
        segments = segmenter.cut(block.texts)
        segments = segments.where(
            sketch.may_repeat(segments.buckets, estimates) | segments.periodic
        )
        return {
            "source": np.full(len(segments.starts), block.number, np.int32),
            "start": segments.starts,
            "bucket": segments.buckets.view(np.int64),
            "bytes": segments.spell(block.texts),
        }

    estimates = sketch.estimate(
        blocks, lambda block: segmenter.cut(block.texts).buckets
    )
    schema = "source int, start long, bucket long, bytes binary"
    segments = blocks.answer(estimates, emit_candidates, schema).withColumn(
        "copies", F.lit(1)
    )
    matches = _search_segments(segments, segmenter, reporter, limits)
    return matches.withColumnRenamed("source", "block")


def _search_segments(
    segments: DataFrame,
    segmenter: Segmenter,
    reporter: RepeatReporter,
    limits: tuple[int, int],
) -> DataFrame:
    """Return the repeats emitted by `reporter`, with offsets into each segment's `source`."""
    segments = checkpoint(segments)
    distinct_df = checkpoint(
        segments.groupBy("bucket", "bytes").agg(F.sum("copies").alias("copies"))
    )
    limit = int(
        np.clip(
            distinct_df.count() // get_shuffle_partitions(segments.sparkSession),
            *limits,
        )
    )
    skewed_buckets = checkpoint(
        distinct_df.groupBy("bucket").count().where(F.col("count") > limit)
    )
    distinct_df = distinct_df.withColumn("source", _segment_id())
    if segmenter.reach == 1 or skewed_buckets.isEmpty():
        matches = _scan(distinct_df, segmenter.width, reporter)
    else:
        subsegments = _resegment(
            distinct_df.join(skewed_buckets, "bucket", "semi"), segmenter.finer()
        )
        matches = _scan(
            distinct_df.join(skewed_buckets, "bucket", "anti"),
            segmenter.width,
            reporter,
        ).union(_search_segments(subsegments, segmenter.finer(), reporter, limits))
    segment_offsets = segments.select(
        "source", F.col("start").alias("origin"), _segment_id().alias("segment")
    )
    return segment_offsets.join(
        matches.withColumnRenamed("source", "segment"), "segment"
    ).select("source", F.expr("origin + start").alias("start"), "length", "repeat_id")


def _segment_id() -> Column:
    return F.substring(F.unhex(F.sha2("bytes", 256)), 1, _ID_BYTES)


def _resegment(segments: DataFrame, segmenter: Segmenter) -> DataFrame:
    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "bytes", _SCAN_BYTES):
            texts = Ragged.from_binary(batch["bytes"])
            subsegments = segmenter.cut(texts)
            rows = texts.row_at(subsegments.starts)
            yield pa.record_batch(
                {
                    "source": batch["source"].take(rows),
                    "start": subsegments.starts - texts.starts[rows],
                    "bucket": subsegments.buckets.view(np.int64),
                    "bytes": subsegments.spell(texts),
                    "copies": batch["copies"].take(rows),
                }
            )

    schema = "source binary, start long, bucket long, bytes binary, copies long"
    return map_batches(segments, split_segments, schema)


def _scan(segments: DataFrame, min_length: int, reporter: RepeatReporter) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(
            rebatch_by_size(batches, "bytes", _SCAN_BYTES), "bucket"
        ):
            strings = Ragged.from_binary(batch["bytes"])
            repeats = find_repeats(
                strings, _candidate_suffixes(batch, strings, min_length), min_length
            )
            for starts, lengths, repeat_ids in reporter(strings, repeats):
                rows = strings.row_at(starts)
                yield pa.record_batch(
                    {
                        "source": batch["source"].take(rows),
                        "start": starts - strings.starts[rows],
                        "length": lengths,
                        "repeat_id": repeat_ids,
                    }
                )

    partitioned_df = segments.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(
        partitioned_df,
        scan_partition,
        "source binary, start long, length long, repeat_id binary",
    )


def _candidate_suffixes(
    batch: pa.RecordBatch, strings: Ragged, min_length: int
) -> np.ndarray:
    """Return the start offsets of suffixes long enough to begin a repeat.

    Duplicates of a segment add only their first suffix, since the others are preceded by the same
    byte in every copy. If a bucket contains only copies of one segment, only that suffix is sorted.
    """
    has_duplicates = batch["copies"].to_numpy() > 1
    bucket_sizes = np.diff(group_offsets(batch, "bucket"))
    in_singleton_bucket = np.repeat(bucket_sizes == 1, bucket_sizes)
    counts = np.where(
        has_duplicates & in_singleton_bucket, 1, strings.lengths - min_length + 1
    )
    return np.append(
        concat_ranges(strings.starts, counts), strings.starts[has_duplicates]
    )


def _covered_runs(strings: Ragged, found: Iterator[Repeats]) -> Iterator[tuple]:
    is_repeated = np.zeros(len(strings.values), bool)
    for repeats in found:
        starts = repeats.occurrences.values
        ends = starts + np.repeat(repeats.lengths, repeats.occurrences.lengths)
        is_repeated |= covered(len(is_repeated), starts, ends)
    runs = find_runs(strings.with_values(is_repeated))
    yield runs.starts, runs.ends - runs.starts, pa.nulls(len(runs.starts), pa.binary())


def _occurrences(strings: Ragged, found: Iterator[Repeats]) -> Iterator[tuple]:
    for repeats in found:
        positions = repeats.occurrences
        substrings = (
            strings.values[pos[0] : pos[0] + n]
            for pos, n in zip(positions, repeats.lengths)
        )
        ids = pa.array(
            [hashlib.sha256(s).digest()[:_ID_BYTES] for s in substrings], pa.binary()
        )
        yield positions.values, repeats.lengths[positions.owners()], ids.take(
            positions.owners()
        )


def _remove_runs(block: Block, runs: pa.Table) -> Columns:
    texts = block.texts
    starts = runs["start"].to_numpy()
    is_repeated = covered(len(texts.values), starts, starts + runs["length"].to_numpy())
    removed = find_runs(texts.with_values(is_repeated))
    relative_starts = removed.starts - np.repeat(texts.starts, np.diff(removed.offsets))
    spans = pa.StructArray.from_arrays(
        [relative_starts, removed.ends - removed.starts], ["start", "length"]
    )
    return {
        "n_bytes": texts.lengths,
        "removed": pa.ListArray.from_arrays(removed.offsets, spans),
        "kept_bytes": texts.select(~is_repeated).to_binary(),
    }
