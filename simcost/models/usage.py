"""SIM usage models: segmentation and dormancy prediction."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simcost.functions.dates import month_index
from simcost.session import stage

# Dormancy model features. `before` is last month's usage and `usual` the recent geometric mean.
_USAGE_DROP_EXPR = "ln(least(greatest(coalesce(before / usage, 1), 0.05), 20))"
_BELOW_BASELINE_EXPR = "ln(least(greatest(coalesce(usual / usage, 1), 0.05), 20))"
_DORMANCY_FEATURES = {
    "fall": _USAGE_DROP_EXPR,
    "sharp_fall": f"least(greatest({_USAGE_DROP_EXPR}, 0.4), 1.2)",
    "far_below_usual": f"least(greatest({_BELOW_BASELINE_EXPR}, 0.4), 1.2)",
    "was_idle": "double(coalesce(before <= 0, false))",
    "idle_share": "coalesce(idle_share, 0)",
}


def cluster_sims_by_usage(wl_lines: DataFrame, num_segments: int = 4) -> DataFrame:
    """Cluster SIMs by k-means on log-scaled monthly data and SMS. Segment 0 uses the least data."""
    sims = stage(
        wl_lines.where("ctn IS NOT NULL")
        .groupBy("supplier", "ctn")
        .agg(
            F.expr(
                "double(sum(greatest(gprs_usage, 0))) / count(DISTINCT invoice_month) AS mean_mb"
            ),
            F.expr(
                "sum(greatest(sms_usage, 0)) / count(DISTINCT invoice_month) AS mean_sms"
            ),
        )
    )
    if sims.isEmpty():
        return sims.withColumn("segment", F.lit(0))

    feature_vector = array_to_vector(F.expr("array(log1p(mean_mb), log1p(mean_sms))"))
    features_df = sims.select(feature_vector.alias("features"))
    centroids = (
        KMeans(k=num_segments, seed=0, tol=1e-4, maxIter=200)
        .fit(features_df)
        .clusterCenters()
    )
    distances = ", ".join(
        f"struct(hypot(log1p(mean_mb) - {x}D, log1p(mean_sms) - {y}D) AS distance, {i} AS segment)"
        for i, (x, y) in enumerate(sorted(centroid.tolist() for centroid in centroids))
    )
    return sims.withColumn("segment", F.expr(f"array_min(array({distances})).segment"))


def build_dormancy_features(wl_lines: DataFrame) -> DataFrame:
    """Build features for each month in which a SIM used data, from that month and earlier ones.

    `went_idle` indicates no data usage in the next month; it is null if that month has no lines.
    """
    sim_window = Window.partitionBy("supplier", "ctn").orderBy("index")
    trailing_window = sim_window.rangeBetween(-6, -1)
    window_cols = {
        "before": F.max("usage").over(sim_window.rangeBetween(-1, -1)),
        "after": F.max("usage").over(sim_window.rangeBetween(1, 1)),
        "usual": F.exp(
            F.avg(F.expr("IF(usage > 0, ln(usage), NULL)")).over(trailing_window)
        ),
        "idle_share": F.avg(F.expr("double(usage <= 0)")).over(trailing_window),
    }
    return (
        wl_lines.where("ctn IS NOT NULL")
        .groupBy("supplier", "ctn", F.col("invoice_month").alias("month"))
        .agg(F.expr("double(coalesce(sum(gprs_usage), 0)) AS usage"))
        .withColumn("index", month_index("month"))
        .withColumns(window_cols)
        .where("usage > 0")
        .selectExpr(
            "supplier",
            "ctn",
            "month",
            "after <= 0 AS went_idle",
            f"array({', '.join(_DORMANCY_FEATURES.values())}) AS features",
        )
    )


def predict_dormancy_risk(wl_lines: DataFrame, score_from: date) -> DataFrame:
    """Predict the `risk` that an active SIM uses no data next month, from `score_from` onwards.

    A logistic regression is trained on the earlier months. Rows whose outcome is not yet known,
    such as the latest month's, are the actionable predictions.
    """
    features_df = stage(build_dormancy_features(wl_lines))
    train_df = features_df.where(
        f"month < DATE '{score_from}' AND went_idle IS NOT NULL"
    ).select(
        array_to_vector("features").alias("features"),
        F.expr("double(went_idle) AS label"),
    )
    train_count, idle_count = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < idle_count < train_count:
        model = LogisticRegression(regParam=0.01, maxIter=50).fit(train_df)
        # Round the coefficients, as their last digits vary with task completion order.
        terms = [
            f"{weight:.5f}D * features[{i}]"
            for i, weight in enumerate(model.coefficients)
        ]
        risk = F.expr(f"1 / (1 + exp(-({model.intercept:.5f}D + {' + '.join(terms)})))")
    else:
        risk = F.expr("1 / (1 + exp(-features[0]))")
    return (
        features_df.where(f"month >= DATE '{score_from}'")
        .withColumn("risk", risk)
        .drop("features")
    )
