"""Connected components using distributed union-find."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simcost.llm.corpus import checkpoint, map_batches

LINKS = "node long, other long"
LINKS_PER_TASK = 1_000_000


def union_find(src_nodes: np.ndarray, dst_nodes: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root, the smallest node in its component."""
    node_ids, endpoints = np.unique(
        np.concatenate([src_nodes, dst_nodes]), return_inverse=True
    )
    parent = np.arange(len(node_ids))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parent != np.arange(len(node_ids))
    return pa.record_batch(
        {"node": node_ids[is_non_root], "other": node_ids[parent[is_non_root]]}
    )


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each non-root `node` to its root (`other`), the smallest node in its component.

    Each iteration runs union-find on bounded batches of edges, producing one forest per batch. If
    a node has several roots, they are linked to the smallest, and pointer jumping then shortens
    every path. Iteration stops when the forests converge or the edges fit in one batch. Batches
    are combined only through aggregations and joins, so a huge component is never collected.
    """
    union_batches = partial(_union_find_batches, links_per_task)
    edges = checkpoint(edges.select("node", "other"))
    while edges.count() > links_per_task:
        forest = checkpoint(map_batches(edges, union_batches, LINKS))
        parents = checkpoint(forest.groupBy("node").agg(F.min("other").alias("parent")))
        grandparents = parents.select(
            F.col("node").alias("other"), F.col("parent").alias("above")
        )
        root_edges = (
            forest.join(parents, "node")
            .where("other != parent")
            .select(F.col("other").alias("node"), F.col("parent").alias("other"))
            .distinct()
        )
        if root_edges.isEmpty() and forest.join(grandparents, "other").isEmpty():
            return parents.withColumnRenamed("parent", "other")
        merged_edges = parents.withColumnRenamed("parent", "other").union(root_edges)
        next_parent = F.coalesce("above", "other").alias("other")
        edges = checkpoint(
            merged_edges.join(grandparents, "other", "left").select("node", next_parent)
        )
    return checkpoint(map_batches(edges.coalesce(1), union_batches, LINKS))


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add `component`, the smallest node id in each node's component (its own id if isolated)."""
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("other", "node")).drop("other")


def _union_find_batches(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def run_union_find(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        return union_find(
            *(column.to_numpy() for column in pa.concat_batches(buffered).columns)
        )

    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) > limit:
            yield run_union_find(buffered)
            buffered = []
    if buffered:
        yield run_union_find(buffered)
