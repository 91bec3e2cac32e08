"""Corpus-wide exact and near-duplicate line removal.

Exact duplicates are identified by a 128-bit hash. Near-duplicate candidates are found with MinHash
LSH over character shingles and verified by exact Jaccard similarity. Distributed union-find then
groups the matches into connected components. With the default 24 bands of 6 hashes, recall is
0.9993 for pairs at exactly 80% similarity and effectively 1 at 90%.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simcost.llm.corpus import (
    checkpoint,
    checkpoint_result,
    doc_id,
    with_hash_join_hint,
    row_key,
    spread,
    valid_utf8_text,
    with_results,
)
from simcost.llm.hashing import CACHE_VALUES, GOLDEN_GAMMA, shingles
from simcost.llm.linking import (
    TILE_BYTES,
    cluster_similar_texts,
    find_shared_buckets,
    join_pair_attributes,
)
from simcost.llm.minhash import band_keys, minhash_signatures
from simcost.llm.overlap import Similarity
from simcost.llm.ragged import Ragged
from simcost.llm.words import WHITESPACE

_RESULT_COLUMNS = ("text", "n_lines", "n_removed")
# Two 64-bit hashes form a line's key. Candidate generation uses only the first, as the node ID.
_LINE_KEY_COLUMNS = ["node", "check"]


@dataclass(frozen=True)
class LineDedupConfig:
    """Similarity threshold and LSH parameters for line deduplication."""

    shingle_chars: int = 7
    percent: int = 80
    bands: int = 24
    band_hashes: int = 6
    tile_bytes: int = TILE_BYTES // 2

    @property
    def similarity(self) -> Similarity:
        return Similarity(
            partial(character_shingles, width=self.shingle_chars), self.percent
        )

    def keys(self, lines: pa.Array) -> np.ndarray:
        """Return the LSH band keys of each line's MinHash signature."""
        chunks = (
            chunk.to_text()
            for chunk in Ragged.from_binary(lines).parts(2 * CACHE_VALUES)
        )
        shingle_sets = (
            character_shingles(chunk, self.shingle_chars, np.uint32) for chunk in chunks
        )
        signatures = (
            minhash_signatures(chunk, self.bands * self.band_hashes)
            for chunk in shingle_sets
        )
        return np.concatenate([band_keys(chunk, self.bands) for chunk in signatures])


def character_shingles(
    lines: pa.Array, width: int, dtype: DTypeLike = np.uint64
) -> Ragged:
    """Hash each window of `width` code points. A shorter line yields a single shingle."""
    text = str(Ragged.from_binary(lines).values, "utf-8")
    symbols = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(dtype)
    symbols += 1
    symbols *= GOLDEN_GAMMA.astype(dtype)
    return shingles(
        Ragged.from_lengths(symbols, pc.utf8_length(lines).to_numpy()), width
    )


def remove_duplicate_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Deduplicate lines, keeping each cluster's first occurrence by document ID and line number.

    Returns each row with `text` (the remaining lines), `n_lines` (the original line count) and
    `n_removed`. Text is split on line feeds and blank lines are always kept; an empty text counts
    as one blank line. Rows with the same ID and text are treated as one document and get the same
    result. Other rows that share an ID are ordered by text hash.
    """
    removals = checkpoint_result(
        docs.sparkSession, lambda: _find_lines_to_remove(docs, config)
    )
    lines = F.split(F.coalesce(F.col("doc.text").cast("string"), F.lit("")), "\n")
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    passthrough_cols = [
        F.col("doc")[c].alias(c)
        for c in docs.columns
        if c.lower() not in _RESULT_COLUMNS
    ]
    # A generator is evaluated once per row; a projection would be inlined into every later filter.
    result_cols = F.expr("""inline_outer(array(struct(
               array_join(
                   transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n]),
                   '\\n'
               ) AS text,
               bigint(size(lines)) AS n_lines,
               bigint(size(removed)) AS n_removed)))""")
    return (
        with_results(docs, removals)
        .select("doc", lines.alias("lines"), removed.alias("removed"))
        .select(*passthrough_cols, result_cols)
    )


def _find_lines_to_remove(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return the line numbers to remove for each `row_key`."""
    lines = _lines(docs)
    line_counts = checkpoint(lines.groupBy("node").count())
    total_lines = line_counts.select(F.sum("count")).first()[0] or 0
    bucket_members = find_shared_buckets(
        lines, total_lines, "text", config.keys, config.bands
    )
    candidates = checkpoint(
        _filter_candidate_lines(lines, line_counts.where("count > 1"), bucket_members)
    )
    texts = checkpoint(
        candidates.where("text IS NOT NULL").drop("place").dropDuplicates(["node"])
    )
    components = cluster_similar_texts(
        bucket_members, texts.drop("check"), config.similarity, None, config.tile_bytes
    )

    # Group clustered lines by their component root's key, and all other lines by their own key.
    root_keys = checkpoint(join_pair_attributes(components, texts.drop("text")))
    lines_with_root = candidates.join(
        with_hash_join_hint(root_keys), _LINE_KEY_COLUMNS, "left"
    ).selectExpr(
        "place",
        "coalesce(other, node) AS root",
        "coalesce(other_check, check) AS root_check",
    )
    first_occurrences = lines_with_root.groupBy("root", "root_check").agg(
        F.min("place").alias("keeper")
    )
    return (
        lines_with_root.join(
            with_hash_join_hint(checkpoint(first_occurrences)), ["root", "root_check"]
        )
        .where("place != keeper")
        .groupBy("place.row_key")
        .agg(F.collect_set("place.number").alias("removed"))
    )


def _filter_candidate_lines(
    lines: DataFrame, duplicates: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return lines whose node is in `duplicates` or `candidates`, with text only for candidates.

    Only this subset is worth checkpointing: re-splitting the corpus is cheaper than writing out
    every line.
    """
    selected_nodes = (
        candidates.selectExpr("node", "true AS compared")
        .union(duplicates.selectExpr("node", "false AS compared"))
        .groupBy("node")
        .agg(F.max("compared").alias("compared"))
    )
    return lines.join(
        with_hash_join_hint(checkpoint(selected_nodes)), "node"
    ).selectExpr("place", *_LINE_KEY_COLUMNS, "IF(compared, text, NULL) AS text")


def _lines(docs: DataFrame) -> DataFrame:
    """Return each non-blank line with its hash key and `place`, a corpus-order sort key."""
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("number", "text")
    sort_key = F.struct(
        F.isnull("doc_id").alias("nameless"), "doc_id", "row_key", "number"
    )
    key_cols = (
        F.xxhash64(F.lit(name), "text").alias(name) for name in _LINE_KEY_COLUMNS
    )
    return (
        spread(docs)
        .select(doc_id(), row_key(), valid_utf8_text())
        .select("doc_id", "row_key", exploded_lines)
        .where(F.ltrim("text", F.lit(WHITESPACE)) != "")
        .select(sort_key.alias("place"), *key_cols, "text")
    )
