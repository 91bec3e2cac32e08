"""Identity resolution for devices linked directly or transitively by SIM identifiers."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simcost.functions.text import is_placeholder
from simcost.operators.relational import union_all
from simcost.operators.skew import broadcast_if_small
from simcost.session import stage


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.selectExpr(f"node AS {column}", "label AS _label")
    relabelled = df.join(lookup, column, "left")
    return relabelled.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _contraction_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with a representative at most two hops away, for one contraction round.

    Nodes are ranked by hash. Each picks its minimum-hash neighbour, then takes the minimum-hash
    node in that neighbour's closed neighbourhood as its label. This collapses a star in one round
    and shrinks a path to about a third of its length.
    """
    nodes = stage(
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(
            F.expr(
                f"min(struct(xxhash64({seed}, neighbour) AS rank, neighbour AS id)) AS best"
            )
        )
        .selectExpr(
            "node",
            "best.id AS followed",
            f"least(best, struct(xxhash64({seed}, node) AS rank, node AS id)).id AS label",
        )
    )
    neighbour_labels = broadcast_if_small(nodes.selectExpr("node AS followed", "label"))
    return nodes.drop("label").join(neighbour_labels, "followed").drop("followed")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component `label` to each `node` of the undirected graph with edges (`a`, `b`).

    The graph is contracted until no edges remain. The number of iterations is logarithmic in the
    longest path length, and each runs on a smaller graph than the last.
    """
    levels = []
    remaining_edges = stage(edges.distinct())
    for seed in count():
        levels.append(_contraction_labels(remaining_edges, seed))
        contracted = _relabel(
            _relabel(remaining_edges, "a", levels[-1]), "b", levels[-1]
        )
        remaining_edges = stage(
            contracted.where("a != b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
        if remaining_edges.isEmpty():
            break

    labels = levels.pop()
    for level in reversed(levels):
        labels = _relabel(level, "label", labels)
    return labels.select("node", "label")


def sim_identity_clusters(
    products: DataFrame, sim_records: Iterable[DataFrame]
) -> DataFrame:
    """Return each device's cluster ID (the lowest IMEI in the cluster) and cluster size.

    Each row of `products` and `sim_records` adds an edge between its `imsi` and `iccid`, unless
    either is a placeholder. Only identifiers are nodes; devices are then mapped to a component
    through either of their identifiers.
    """
    node_cols = {
        endpoint: F.when(
            ~is_placeholder(id_col), F.expr(f"concat('{id_col}:', {id_col})")
        )
        for endpoint, id_col in (("a", "imsi"), ("b", "iccid"))
    }
    id_pairs = union_all(df.select("imsi", "iccid") for df in (products, *sim_records))
    components = connected_components(
        id_pairs.withColumns(node_cols).select("a", "b").dropna()
    )

    device_nodes = products.withColumns(node_cols).selectExpr(
        "product_imei", "coalesce(a, b, concat('imei:', product_imei)) AS label"
    )
    devices = stage(_relabel(device_nodes, "label", components))
    clusters = stage(
        devices.groupBy("label")
        .agg(F.expr("min(product_imei) AS lowest"), F.expr("count(*) AS devices"))
        .where("devices > 1")
    )
    return devices.join(broadcast_if_small(clusters), "label", "left").selectExpr(
        "product_imei",
        "coalesce(lowest, product_imei) AS cluster_id",
        "coalesce(devices, 1) AS cluster_devices",
    )
