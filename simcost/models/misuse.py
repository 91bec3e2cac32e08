"""Detect stolen or misused SIMs as traffic outliers within their peer groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simcost.functions.money import money_sums
from simcost.operators.skew import broadcast_if_small
from simcost.session import stage

_INVOICE_KEYS = ("supplier", "month")
_LABEL_COLUMNS = ("product", "state", "tariff")

# Peer group columns within an invoice, from the broadest level to the most specific.
PEER_LEVELS = ((), ("product", "state"), _LABEL_COLUMNS)

# Charges are compared on a log scale, in bins 5% wide. The offset keeps the log defined at zero.
_BINS_PER_UNIT = 20
_OFFSET = 0.1
_LOG_TRAFFIC_EXPR = (
    f"{_BINS_PER_UNIT} * ln(1 + double(greatest(traffic, 0)) / {_OFFSET})"
)

# Lower bound on a peer group's spread, so that a group of idle SIMs does not cause any nonzero
# traffic to be flagged.
_MIN_SPREAD = 0.75 * _BINS_PER_UNIT


def _compute_peer_stats(histogram: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Compute the size, median bin and spread of each group at one of the `PEER_LEVELS`."""
    group_cols = [*_INVOICE_KEYS, *label_cols]
    partition_clause = f"PARTITION BY {', '.join(group_cols)}"

    def quartile_expr(n: int) -> str:
        return f"min(band) FILTER (WHERE 4 * place >= {n} * peers)"

    return (
        histogram.groupBy(*group_cols, "band")
        .agg(F.expr("sum(count) AS n"))
        .selectExpr(
            "*",
            f"sum(n) OVER ({partition_clause} ORDER BY band) AS place",
            f"sum(n) OVER ({partition_clause}) AS peers",
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("max(peers) AS peers"),
            F.expr(f"{quartile_expr(2)} AS own_median"),
            # The interquartile range of a normal distribution is 1.349 standard deviations.
            F.expr(f"({quartile_expr(3)} - {quartile_expr(1)}) / 1.349D AS own_spread"),
        )
    )


def score_sim_misuse(
    itemised: DataFrame, half_weight_peers: int = 10, threshold: float = 3.5
) -> DataFrame:
    """Score every SIM's monthly data and SMS charges against those of its peers.

    `score` is the distance above the peer median in robust standard deviations, so a few stolen
    SIMs cannot mask each other. Each group's statistics are shrunk towards those of its parent:
    `own_weight` is 0.5 at `half_weight_peers` members and rises smoothly with group size. Quartiles
    come from a histogram whose size does not grow with the fleet.

    Returns one monthly row per SIM and matching device. SIMs without a device are expected to be
    idle and are compared with each other under their fallback labels.
    """
    group_cols = [*_INVOICE_KEYS, *_LABEL_COLUMNS]
    output_cols = [
        *_INVOICE_KEYS,
        "currency",
        "sim_key",
        "product_imei",
        "entity",
        *_LABEL_COLUMNS,
    ]
    charges = stage(
        itemised.withColumn("traffic", F.expr("coalesce(data, 0) + coalesce(sms, 0)"))
        .fillna("<unknown>", list(_LABEL_COLUMNS))
        .groupBy(*output_cols)
        .agg(*money_sums("traffic"))
    )
    histogram = stage(
        charges.groupBy(
            *group_cols, F.expr(f"int({_LOG_TRAFFIC_EXPR} + 0.5) AS band")
        ).count()
    )
    baselines = histogram.selectExpr(
        *group_cols, "double(NULL) AS median", "double(NULL) AS spread"
    ).distinct()
    for label_cols in PEER_LEVELS:
        blended_stats = {
            name: F.expr(
                f"coalesce({name} + own_weight * (own_{name} - {name}), own_{name})"
            )
            for name in ("median", "spread")
        }
        baselines = (
            baselines.select(*group_cols, *blended_stats)
            .join(
                _compute_peer_stats(histogram, label_cols),
                [*_INVOICE_KEYS, *label_cols],
            )
            .withColumn(
                "own_weight", F.expr(f"1 / (1 + pow({half_weight_peers} / peers, 2))")
            )
            .withColumns(blended_stats)
        )
    return (
        charges.join(broadcast_if_small(stage(baselines)), group_cols)
        .selectExpr(
            *(*output_cols, "traffic", "peers", "own_weight"),
            f"{_OFFSET}D * expm1(median / {_BINS_PER_UNIT}) AS peer_median",
            f"({_LOG_TRAFFIC_EXPR} - median) / greatest(spread, {_MIN_SPREAD}) AS score",
        )
        .withColumn("is_suspect", F.col("score") > threshold)
    )
