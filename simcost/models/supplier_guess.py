"""Impute the SIM supplier for devices whose installed SIM is unrecorded or ambiguous."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simcost.operators.registry import count_sims_per_device
from simcost.operators.skew import broadcast_if_small
from simcost.session import stage

# Pseudo-count, in devices, given to the naive Bayes prior when smoothing a feature combination.
_PRIOR_WEIGHT = 5


def predict_sim_supplier(products: DataFrame, sim_parts: DataFrame) -> DataFrame:
    """Predict each device's supplier from its product type and its IMSI or ICCID network prefix.

    The model is a smoothed frequency table: rare combinations shrink towards the naive Bayes
    estimate from their two features, and unseen features fall back to the fleet-wide prior. Devices
    with a known supplier whose IMEI ends in 0 or 1 are held out of training to measure accuracy.
    """
    known_suppliers = count_sims_per_device(sim_parts).where("sim_suppliers = 1")
    devices = stage(
        products.join(known_suppliers, "product_imei", "left").selectExpr(
            "product_imei",
            "sim AS known_sim",
            "sim IS NOT NULL AND right(product_imei, 1) IN ('0', '1') AS held_out",
            "coalesce(string(product_type_id), '') AS kind",
            # An IMSI starts with its country and network codes, an ICCID with its issuer number.
            """coalesce(regexp_substr(imsi, '^(?!00000)[0-9]{5}'),
                        regexp_substr(iccid, '^89[0-9]{5}'), '') AS network""",
        )
    )
    counts = stage(
        devices.groupBy(
            "kind", "network", F.expr("IF(held_out, NULL, known_sim) AS label")
        ).count()
    )
    label_counts = dict(counts.dropna().groupBy("label").sum("count").collect())
    output_cols = ["product_imei", "known_sim", "held_out"]
    if not label_counts:
        return devices.selectExpr(
            *output_cols, "string(NULL) AS guessed_sim", "double(NULL) AS confidence"
        )

    train_count = sum(label_counts.values())
    priors = F.create_map(
        *(
            F.lit(x)
            for label, n in label_counts.items()
            for x in (label, n / train_count)
        )
    )

    def conditional_prob_expr(feature: str) -> str:
        return (
            f"(sum(n) OVER (PARTITION BY {feature}, sim) + prior)"
            f" / (sum(n) OVER (PARTITION BY {feature}) + 1)"
        )

    feature_window = "OVER (PARTITION BY kind, network)"
    predictions = stage(
        counts.select("*", F.explode(priors).alias("sim", "prior"))
        .groupBy("kind", "network", "sim", "prior")
        .agg(F.expr("sum(IF(label = sim, count, 0)) AS n"))
        .withColumn(
            "odds",
            F.expr(
                f"{conditional_prob_expr('kind')} * {conditional_prob_expr('network')} / prior"
            ),
        )
        .withColumn(
            "smoothed",
            F.expr(f"n + {_PRIOR_WEIGHT} * odds / sum(odds) {feature_window}"),
        )
        .withColumn(
            "confidence", F.expr(f"round(smoothed / sum(smoothed) {feature_window}, 9)")
        )
        .groupBy("kind", "network")
        .agg(F.expr("max(struct(confidence, sim)) AS best"))
    )
    return devices.join(
        broadcast_if_small(predictions), ["kind", "network"]
    ).selectExpr(*output_cols, "best.sim AS guessed_sim", "best.confidence")
