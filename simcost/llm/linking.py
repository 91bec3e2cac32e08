"""Cluster similar texts from LSH buckets without enumerating all candidate pairs.

Any two texts that share a bucket are either compared directly or connected transitively:

1. Each text is compared with the representative (smallest node ID) of each of its buckets. This
   resolves buckets of size two and connects a near-duplicate cluster of any size with a few
   comparisons per member.
2. If a bucket's remaining texts still span multiple components, it is split into tiles of bounded
   size. Each tile computes exact similarities and emits only edges that merge components. Pairs
   within the bucket's largest component are skipped.
3. Buckets that would need many tiles are first pruned of texts with too many unique shingles to
   reach the similarity threshold, such as texts that only share a quoted passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simcost.llm import blocks
from simcost.llm.components import (
    LINKS,
    connected_components,
    union_find,
    with_component,
)
from simcost.llm.corpus import checkpoint, core_count, with_hash_join_hint, map_batches
from simcost.llm.count_min import KEYS_PER_SHARD, is_first_two_in_run
from simcost.llm.hashing import mix64
from simcost.llm.overlap import Similarity
from simcost.llm.ragged import (
    group_offsets,
    is_run_start,
    run_offsets,
    rebatch_by_size,
    rebatch_by_group,
)

TILE_BYTES = 1 << 20

_TEXTS_PER_SLICE = 768
_MANY_SLICES_THRESHOLD = 4
_BATCH_BYTES = 64 << 10


def find_shared_buckets(
    nodes: DataFrame,
    num_rows: int,
    column: str,
    key_fn: Callable[[pa.Array], np.ndarray],
    num_bands: int,
) -> DataFrame:
    """Return (`bucket`, `node`) rows for every bucket with more than one distinct node.

    `key_fn` returns `num_bands` keys per value of `column`, and `nodes` may contain duplicates.
    Nearly all keys are unique, so they are packed into binary blocks for the shuffle. To avoid
    skew, each batch sends at most two members of a bucket to that bucket's shard, enough to detect
    a collision. Further members are flagged as shared and sent to an arbitrary shard.
    `num_rows`, the row count of `nodes`, determines the number of shards.
    """
    num_shards = max(
        -(-num_rows * num_bands // KEYS_PER_SHARD), core_count(nodes.sparkSession)
    )

    def shard_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, column, blocks.BLOCK_BYTES):
            batch = batch.take(
                np.unique(batch["node"].to_numpy(), return_index=True)[1]
            )
            buckets = blocks.addresses(key_fn(batch[column]).ravel(), num_shards)
            order = np.argsort(buckets)
            buckets = buckets[order]
            members = batch["node"].to_numpy()[order // num_bands]
            is_first_two = is_first_two_in_run(buckets)
            shard_ids, buckets_by_shard = blocks.group_by_shard(buckets[is_first_two])
            overflow_shard = (mix64(members[:1]) % np.uint64(num_shards)).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "shard": np.append(shard_ids, overflow_shard),
                    "shared": [False] * len(shard_ids) + [True],
                    "buckets": blocks.pack_sorted(
                        [*buckets_by_shard, buckets[~is_first_two]]
                    ),
                    "nodes": blocks.pack(
                        [
                            *buckets_by_shard.with_values(members[is_first_two]),
                            members[~is_first_two],
                        ]
                    ),
                }
            )

    def find_collisions(messages: pa.Table) -> blocks.Columns:
        buckets = blocks.unpack_sorted(messages["buckets"])
        is_shared = np.repeat(messages["shared"].to_numpy(), buckets.lengths)
        members = blocks.unpack(messages["nodes"]).values
        order = np.argsort(buckets.values)
        is_bucket_start = is_run_start(buckets.values[order])
        run_ids = np.cumsum(is_bucket_start)
        multi_node_runs = run_ids[is_run_start(members[order]) & ~is_bucket_start]
        is_shared[order[np.isin(run_ids, multi_node_runs, kind="table")]] = True
        return {
            "bucket": buckets.values[is_shared].view(np.int64),
            "node": members[is_shared].view(np.int64),
        }

    schema = "shard int, shared boolean, buckets binary, nodes binary"
    messages = map_batches(nodes.select("node", column), shard_buckets, schema)
    return checkpoint(
        blocks.map_shards(
            messages, find_collisions, "bucket long, node long"
        ).distinct()
    )


def cluster_similar_texts(
    members: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    prefilter: Callable[[DataFrame], DataFrame] | None = None,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return the connected components of similar `texts` (`node`, `text`) that share a bucket.

    The optional `prefilter` prunes candidate pairs (`node`, `other`) before joining their texts.
    """
    representatives = members.groupBy("bucket").agg(
        F.min("node").alias("other"), F.count("*").alias("size")
    )
    remaining_members = checkpoint(
        members.join(with_hash_join_hint(checkpoint(representatives)), "bucket").where(
            "node != other"
        )
    )
    pairs = remaining_members.select("node", "other").distinct()
    components = connected_components(
        _verify_pairs(prefilter(pairs) if prefilter else pairs, texts, similarity)
    )

    weight = F.greatest(F.octet_length("text"), F.lit(tile_bytes // _TEXTS_PER_SLICE))
    weights = texts.select("node", F.least(weight, F.lit(tile_bytes)).alias("weight"))
    unresolved = _mixed_bucket_members(
        remaining_members.where("size > 2").join(
            with_component(weights, components), "node"
        ),
        tile_bytes,
    )
    oversized = unresolved.where(F.col("rest_slices") > _MANY_SLICES_THRESHOLD)
    if not oversized.isEmpty():
        candidates = _filter_by_shared_shingles(
            texts.join(oversized.select("node").distinct(), "node"), similarity
        )
        filtered = _mixed_bucket_members(oversized.join(candidates, "node"), tile_bytes)
        unresolved = unresolved.where(
            F.col("rest_slices") <= _MANY_SLICES_THRESHOLD
        ).unionByName(filtered)
    if unresolved.isEmpty():
        return components
    return connected_components(
        components.union(_compare_tiles(unresolved, texts, similarity))
    )


def join_pair_attributes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join `nodes` to both sides of each pair, prefixing the `other` node's columns with `other_`."""
    other_nodes = nodes.toDF(
        *("other" if name == "node" else f"other_{name}" for name in nodes.columns)
    )
    return pairs.join(other_nodes, "other").join(nodes, "node")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
            is_similar = similarity.of_pairs(batch["text"], batch["other_text"])
            yield batch.select(["node", "other"]).filter(is_similar)

    return map_batches(join_pair_attributes(pairs, texts), verify_batches, LINKS)


def _mixed_bucket_members(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Return members of buckets that span multiple components, with slice counts for tiling.

    A bucket's `core` is its largest component by weight. Buckets with identical membership are
    deduplicated.
    """
    members = members.select("bucket", "node", "component", "weight")
    mixed_buckets = (
        members.groupBy("bucket", "component")
        .agg(
            F.sum("weight").alias("weight"),
            F.bit_xor(F.xxhash64("node")).alias("roster"),
        )
        .groupBy("bucket")
        .agg(
            F.max(F.struct("weight", "component")).alias("core"),
            F.sum("weight").alias("total"),
            F.bit_xor("roster").alias("roster"),
        )
        .where("total > core.weight")
        .groupBy("roster", "core", "total")
        .agg(F.min("bucket").alias("bucket"))
        .select(
            "bucket",
            F.col("core.component").alias("core"),
            F.ceil(F.col("core.weight") / tile_bytes).alias("core_slices"),
            F.ceil(F.expr("total - core.weight") / tile_bytes).alias("rest_slices"),
        )
    )
    return checkpoint(members.join(mixed_buckets, "bucket"))


def _filter_by_shared_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return nodes that share enough shingles with other texts to possibly reach the threshold."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", TILE_BYTES):
            shingle_sets = similarity.sets(batch["text"])
            order = np.argsort(shingle_sets.values)
            offsets = run_offsets(shingle_sets.values[order])
            unique_indices = order[offsets[:-1]]
            row_indices = shingle_sets.row_at(unique_indices)
            yield pa.record_batch(
                {
                    "shingle": shingle_sets.values[unique_indices].view(np.int64),
                    "holders": np.diff(offsets),
                    "node": batch["node"].take(row_indices),
                    "size": shingle_sets.lengths[row_indices],
                }
            )

    shingle_counts = map_batches(
        texts, count_shingles, "shingle long, holders long, node long, size long"
    )
    below_threshold = (
        shingle_counts.groupBy("shingle")
        .agg(
            F.sum("holders").alias("holders"),
            *(F.min(c).alias(c) for c in ("node", "size")),
        )
        .where("holders = 1")
        .groupBy("node", "size")
        .count()
        .where(f"100 * (size - count) < {similarity.percent} * size")
    )
    return checkpoint(texts.select("node").join(below_threshold, "node", "anti"))


def _compare_tiles(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare texts within each tile and return edges between matching components.

    A tile is a pair of slices from one bucket, at most one of which is from the core component.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(
            rebatch_by_size(batches, "text", _BATCH_BYTES), *tile_keys
        ):
            shingle_sets = similarity.sets(batch["text"])
            components = batch["component"].to_numpy()
            in_core = batch["in_core"].to_numpy(zero_copy_only=False)
            edges = []
            for start, stop in pairwise(group_offsets(batch, *tile_keys).tolist()):
                if num_non_core := np.count_nonzero(~in_core[start:stop]):
                    similar_pairs = similarity.within(
                        shingle_sets.between(start, stop), num_non_core
                    )
                    edges.append(components[start + np.array(similar_pairs)])
            if edges:
                yield union_find(*np.concatenate(edges, axis=1))

    tile_keys = ("bucket", "low", "high")
    tiled = (
        members.join(texts, "node")
        .withColumn("in_core", F.expr("component = core"))
        .withColumn(
            "slice",
            F.expr(
                "if(in_core, rest_slices + pmod(xxhash64(node), core_slices),"
                " pmod(xxhash64(node), rest_slices))"
            ),
        )
        .withColumn(
            "partner",
            F.expr(
                "explode(sequence(0, rest_slices - 1 + if(in_core, 0, core_slices)))"
            ),
        )
        .where("partner != slice")
        .selectExpr(
            *(
                "bucket",
                "least(slice, partner) AS low",
                "greatest(slice, partner) AS high",
            ),
            *("in_core", "component", "text"),
        )
    )
    return map_batches(
        tiled.repartition(*tile_keys).sortWithinPartitions(*tile_keys, "in_core"),
        compare_batches,
        LINKS,
    )
