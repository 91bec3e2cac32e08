"""Approximate counts and quantiles using mergeable sketches to avoid shuffling raw rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simcost.config import Calendar
from simcost.functions.dates import start_of_day, start_of_month
from simcost.operators.relational import union_all
from simcost.operators.snapshot import filter_valid_changes
from simcost.session import stage

# 2 ** 14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Tracking this many devices keeps a count's error below 0.03% of the month's changes.
_TRACKED_DEVICES = 10_000
_MERGE_FAN_IN = 256


def _distinct_sketch(column: str) -> Column:
    # Hash the values first: the HLL sketch ignores empty strings, which must be counted here.
    hashed = F.expr(f"IF({column} IS NULL, NULL, xxhash64({column}))")
    return F.hll_sketch_agg(hashed, _HLL_BITS).alias("sketch")


def approx_billed_sims(billed_lines: DataFrame) -> DataFrame:
    """Estimate each supplier's monthly and cumulative distinct SIM counts from `billed_lines`."""
    window = Window.partitionBy("supplier").orderBy("month")
    return (
        billed_lines.groupBy("supplier", "month")
        .agg(F.expr("count(*) AS line_count"), _distinct_sketch("sim_key"))
        .withColumns(
            {
                "month_sims": F.hll_sketch_estimate("sketch"),
                "sims_to_date": F.hll_sketch_estimate(
                    F.hll_union_agg("sketch").over(window)
                ),
            }
        )
        .drop("sketch")
    )


def approx_charge_quantiles(sim_charges: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of per-SIM totals on each invoice.

    The sketch uses doubles, so a second pass recovers the exact decimal total for each estimate.
    """
    totals = stage(sim_charges.select("supplier", "month", "total"))
    quantiles = F.percentile_approx(
        F.expr("double(total)"), [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    estimates = totals.groupBy("supplier", "month").agg(quantiles.alias("q"))
    quantile_aggs = (
        F.expr(f"min(total) FILTER (WHERE double(total) = q[{index}]) AS {name}")
        for index, name in enumerate(("p50", "p90", "p99"))
    )
    # Safe to broadcast: one row per supplier and month.
    joined_df = totals.join(F.broadcast(estimates), ["supplier", "month"])
    return joined_df.groupBy("supplier", "month").agg(
        F.expr("count(*) AS sims"), *quantile_aggs
    )


def approx_noisy_devices(states: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return devices estimated to have sent more than `min_share` of a month's state changes."""
    if min_share * _TRACKED_DEVICES < 10:
        raise ValueError(
            f"The sketch cannot resolve a share below {10 / _TRACKED_DEVICES}."
        )
    # Fewer devices than this can exceed the threshold, even if every count is overestimated.
    top_k = int(2 / min_share)
    # These sketches are large, so merge them in two stages instead of in one task per month.
    merge_bucket = (F.spark_partition_id() % _MERGE_FAN_IN).alias("branch")
    return (
        filter_valid_changes(states)
        .select(
            start_of_month("created_at").alias("month"), merge_bucket, "product_imei"
        )
        .groupBy("month", "branch")
        .agg(
            F.expr("count(*) AS changes"),
            F.expr(
                f"approx_top_k_accumulate(product_imei, {_TRACKED_DEVICES}) AS sketch"
            ),
        )
        .groupBy("month")
        .agg(
            F.expr("sum(changes) AS month_changes"),
            F.expr(f"approx_top_k_combine(sketch, {_TRACKED_DEVICES}) AS sketch"),
        )
        .selectExpr(
            "month", "month_changes", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .where(F.col("count") > min_share * F.col("month_changes"))
        .selectExpr(
            "month", "item AS product_imei", "count AS changes", "month_changes"
        )
    )


def approx_reporting_devices(
    states: DataFrame, calendar: Calendar, days: int = 30
) -> DataFrame:
    """Estimate distinct reporting devices per day and over a `days`-day window ending that day."""
    start, end = calendar.first, calendar.end
    created = F.col("created_at")
    sketches = (
        filter_valid_changes(states)
        .where(
            (created >= start_of_day(start - timedelta(days - 1)))
            & (created < start_of_day(end))
        )
        .groupBy(created.cast("date").alias("reported"))
        .agg(_distinct_sketch("product_imei"))
        .withColumn("age", F.expr(f"explode(sequence(0, {days - 1}))"))
        .selectExpr("reported + age AS day", "age", "sketch")
        .where(f"day >= DATE '{start}' AND day < DATE '{end}'")
    )
    date_spine = states.sparkSession.range(
        (end - start).days, numPartitions=1
    ).selectExpr(f"DATE '{start}' + int(id) AS day")
    return (
        union_all([sketches, date_spine])
        .groupBy("day")
        .agg(
            F.expr("max(IF(age = 0, hll_sketch_estimate(sketch), 0)) AS day_devices"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS trailing_devices"),
        )
    )
