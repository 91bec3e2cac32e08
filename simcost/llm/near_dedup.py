"""Near-duplicate document detection with SetSketch and LSH.

Each text is sketched from its word shingles, and exact duplicates are collapsed before the search.
Sketches that match in a band of registers become candidate pairs. Candidates are prefiltered by a
maximum-likelihood similarity estimate, then verified on their full shingle sets. With the default
40 bands of 5 registers, the false negative rate at exactly 80% similarity is about 1 in 8 million.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simcost.llm.components import LINKS, with_component
from simcost.llm.corpus import (
    checkpoint,
    checkpoint_result,
    doc_id,
    filter_kept_rows,
    with_hash_join_hint,
    map_batches,
    row_key,
    spread,
    text_or_empty,
)
from simcost.llm.hashing import shingles
from simcost.llm.linking import (
    TILE_BYTES,
    cluster_similar_texts,
    find_shared_buckets,
    join_pair_attributes,
)
from simcost.llm.minhash import REGISTER, SetSketch, band_keys
from simcost.llm.overlap import Similarity
from simcost.llm.ragged import Ragged, rebatch_by_size
from simcost.llm.words import ASCII_LOWER, hash_words, translate

_BATCH_BYTES = 1 << 20
# Skip verification when a pair's estimate is over this many standard errors below the threshold.
_SAFETY_MARGIN = 6


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and LSH parameters for document deduplication."""

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_registers: int = 5
    tile_bytes: int = TILE_BYTES

    @property
    def similarity(self) -> Similarity:
        return Similarity(
            partial(word_shingles, width=self.shingle_words), self.percent
        )

    @property
    def sketch(self) -> SetSketch:
        return SetSketch(self.bands * self.band_registers)

    def keys(self, registers: pa.Array) -> np.ndarray:
        """Return the LSH band keys of each sketch."""
        return band_keys(_unpack_registers(registers), self.bands)


def word_shingles(texts: pa.Array, width: int) -> Ragged:
    """Hash each window of `width` ASCII-lowercased words. A shorter text yields one shingle."""
    return shingles(
        hash_words(translate(Ragged.from_binary(texts), ASCII_LOWER)), width
    )


def near_duplicate_groups(
    docs: DataFrame, search: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest document ID in the row's connected component, and `kept` is true
    when it equals `doc_id`. Texts with no words have no shingles and never match. Duplicate rows
    get the same result. A row with a null ID is kept only if every ID in its component is null.
    """
    return _checkpointed_groups(docs, search).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, search: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return one unchanged copy of each row that `near_duplicate_groups` marks as `kept`."""
    return filter_kept_rows(docs, _checkpointed_groups(docs, search))


def _checkpointed_groups(docs: DataFrame, search: NearDedupConfig) -> DataFrame:
    return checkpoint_result(docs.sparkSession, lambda: _build_groups(docs, search))


def _build_groups(docs: DataFrame, search: NearDedupConfig) -> DataFrame:
    sketches = checkpoint(_sketch_documents(docs, search))
    nodes = checkpoint(
        sketches.where("n_shingles > 0")
        .groupBy("digest", "n_shingles", "registers")
        .agg(F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    bucket_members = find_shared_buckets(
        nodes, nodes.count(), "registers", search.keys, search.bands
    )
    candidates = nodes.select("row_key", "node").join(
        bucket_members.select("node").distinct(), "node"
    )
    texts = checkpoint(
        docs.select(row_key(), text_or_empty())
        .join(with_hash_join_hint(checkpoint(candidates)), "row_key")
        .dropDuplicates(["row_key"])
        .select("node", "text")
    )
    prefilter = partial(
        _filter_candidate_pairs, nodes.select("node", "n_shingles", "registers"), search
    )
    components = cluster_similar_texts(
        bucket_members, texts, search.similarity, prefilter, search.tile_bytes
    )

    node_components = with_component(
        nodes.select("node", "digest", "first_id"), components
    )
    min_doc_ids = node_components.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    digest_components = node_components.join(
        with_hash_join_hint(checkpoint(min_doc_ids)), "component"
    ).select("digest", "component_id")
    component_id = F.coalesce("component_id", "doc_id")
    return sketches.join(digest_components, "digest", "left").select(
        *("row_key", "doc_id", "n_shingles", component_id.alias("component_id")),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _sketch_documents(docs: DataFrame, search: NearDedupConfig) -> DataFrame:
    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
            shingle_sets = search.similarity.sets(batch["text"])
            registers = search.sketch.registers(shingle_sets)
            packed = Ragged.from_lengths(
                registers.ravel(), np.full(len(shingle_sets), search.sketch.size)
            )
            output_batch = batch.drop_columns("text").append_column(
                "n_shingles", shingle_sets.lengths
            )
            yield output_batch.append_column("registers", packed.to_binary())

    digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
    return map_batches(
        spread(docs).select(row_key(), doc_id(), digest, text_or_empty()),
        compute_sketches,
        "row_key string, doc_id long, digest binary, n_shingles long, registers binary",
    )


def _filter_candidate_pairs(
    sketches: DataFrame, search: NearDedupConfig, pairs: DataFrame
) -> DataFrame:
    threshold = search.percent / 100
    num_registers = search.sketch.size
    cutoff = (
        threshold
        - _SAFETY_MARGIN * sqrt(threshold * (1 - threshold) / num_registers)
        - 2 / num_registers
    )

    def filter_by_estimate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "registers", _BATCH_BYTES):
            estimates = search.sketch.jaccard(
                *(
                    _unpack_registers(batch[name])
                    for name in ("registers", "other_registers")
                ),
                *(
                    batch[name].to_numpy()
                    for name in ("n_shingles", "other_n_shingles")
                ),
            )
            yield batch.select(["node", "other"]).filter(estimates >= cutoff)

    return checkpoint(
        map_batches(join_pair_attributes(pairs, sketches), filter_by_estimate, LINKS)
    )


def _unpack_registers(registers: pa.Array) -> np.ndarray:
    return Ragged.from_binary(registers, REGISTER).values.reshape(len(registers), -1)
