"""Device ownership history: transfers, overlaps and gaps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simcost.config import Calendar
from simcost.functions.dates import previous_instant, start_of_day, month_index
from simcost.operators.skew import SplitWindow, explode_range
from simcost.operators.temporal import merge_spans, month_run_id, with_covered_until
from simcost.session import stage

_MAX_TIMESTAMP = "TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'"


def device_history_periods(snapshot: DataFrame, calendar: Calendar) -> DataFrame:
    """Build SCD Type 2 history by merging consecutive months with the same owner, SIM and state."""
    period_keys = ["product_imei", "entity", "sim", "state"]
    version_window = Window.partitionBy("product_imei").orderBy("first_month")
    return (
        # Repartition by device so both windows and the aggregation share one shuffle.
        snapshot.repartition("product_imei")
        .withColumn("run", month_run_id(period_keys))
        .groupBy(*period_keys, "run")
        .agg(F.expr("min(month) AS first_month"), F.expr("max(month) AS last_month"))
        .withColumn("version", F.row_number().over(version_window))
        .selectExpr(
            "product_imei",
            "version",
            "first_month",
            "last_month",
            "entity",
            "sim",
            "state",
            f"last_month = DATE '{calendar.last}' AS is_current",
        )
    )


def ownership_transfers(owned_devices: DataFrame, calendar: Calendar) -> DataFrame:
    """Count the devices that entered, left, stayed or changed owner from one month to the next."""
    device_window = "PARTITION BY product_imei ORDER BY month"
    return (
        owned_devices.selectExpr(
            "month",
            "entity",
            f"lag(month) OVER ({device_window}) <=> add_months(month, -1) AS was_here",
            f"lead(month) OVER ({device_window}) <=> add_months(month, 1) AS stays_on",
            f"lag(entity) OVER ({device_window}) AS earlier_entity",
        )
        .selectExpr("""inline(array(
                 struct(month,
                        CASE WHEN NOT was_here THEN 'entered'
                             WHEN earlier_entity <=> entity THEN 'stayed'
                             ELSE 'transferred' END AS movement,
                        IF(was_here, earlier_entity, NULL) AS from_entity,
                        entity AS to_entity),
                 struct(IF(stays_on, NULL, add_months(month, 1)) AS month,
                        'left' AS movement,
                        entity AS from_entity,
                        string(NULL) AS to_entity)))""")
        .where(f"month > DATE '{calendar.first}' AND month <= DATE '{calendar.last}'")
        .groupBy("month", "movement", "from_entity", "to_entity")
        .agg(F.expr("count(*) AS devices"))
    )


def ownership_gaps(links: DataFrame) -> DataFrame:
    """Find gaps between a device's ownership intervals and count the month ends in each gap."""
    spans = links.selectExpr(
        "product_imei",
        "date_added AS start",
        f"coalesce(date_removed, {_MAX_TIMESTAMP}) AS end",
    ).where("product_imei IS NOT NULL AND end > start")
    window = SplitWindow(spans, ["product_imei"], ["start"])
    return (
        with_covered_until(spans, ["product_imei"], window)
        .where("start > covered_until")
        .selectExpr("product_imei", "covered_until AS gap_start", "start AS gap_end")
        .withColumn(
            "month_ends",
            month_index("gap_end") - month_index(previous_instant("gap_start")),
        )
    )


def ownership_overlaps(links: DataFrame, as_of: date) -> DataFrame:
    """Find all maximal intervals before `as_of` in which two owners held the same device.

    A sweep line numbers each device's ownership intervals by start time. The intervals that overlap
    a given one and start no earlier form a contiguous range, up to the count of starts before its
    end. Only overlapping pairs are generated, regardless of how many intervals a device has.
    """
    spans = links.where("product_imei IS NOT NULL AND entity_id IS NOT NULL").select(
        "product_imei",
        "entity_id",
        F.col("date_added").alias("start"),
        F.least("date_removed", start_of_day(as_of)).alias("end"),
    )

    def explode_endpoints(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", "stack(2, start, 1, end, 0) AS (moment, is_start)")

    # Ends sort before starts, so adjacent intervals do not count as overlapping.
    sweep = SplitWindow(
        explode_endpoints(spans), ["product_imei"], ["moment", "is_start", "entity_id"]
    )
    merged_spans = merge_spans(spans, ["product_imei", "entity_id"])
    if sweep.is_split:
        merged_spans = stage(merged_spans)
    numbered = stage(
        sweep.running_sum(explode_endpoints(merged_spans), "starts", "is_start")
        .groupBy("product_imei", "entity_id", "start", "end")
        .agg(F.expr("min(starts) AS number"), F.expr("max(starts) AS last_overlapping"))
    )
    earlier_spans = explode_range(
        numbered, "other", F.col("number") + 1, F.col("last_overlapping")
    )
    return (
        earlier_spans.selectExpr(
            "product_imei",
            "other AS number",
            "entity_id AS earlier_id",
            "end AS earlier_end",
        )
        .join(numbered, ["product_imei", "number"])
        .selectExpr(
            "product_imei",
            "least(earlier_id, entity_id) AS entity_id_a",
            "greatest(earlier_id, entity_id) AS entity_id_b",
            "start AS overlap_start",
            "least(earlier_end, end) AS overlap_end",
        )
    )
