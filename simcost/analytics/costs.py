"""Aggregations of attributed charges by owner and by device. Currencies are never mixed."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simcost.config import Calendar
from simcost.functions.dates import start_of_day, month_index
from simcost.functions.money import COSTS, MONEY, money_sum, money_sums
from simcost.operators.skew import SplitWindow, broadcast_if_small
from simcost.operators.temporal import expand_months, merge_spans, split_by_month
from simcost.session import stage

ACTIVE_STATE = "Active"


def cost_rollup(itemised: DataFrame) -> DataFrame:
    """Cube yearly cost by supplier, owner and product; a null dimension marks a subtotal."""
    base_keys = ["currency", "year"]
    dimensions = ["supplier", "entity", "product"]
    grouping_sets = [
        [*base_keys, *dims]
        for size in range(4)
        for dims in combinations(dimensions, size)
    ]
    # Pre-aggregate per device and year before rows are expanded into the eight grouping sets.
    device_years = (
        itemised.withColumn("year", F.year("month"))
        .groupBy(*base_keys, *dimensions, "product_imei")
        .agg(*money_sums(*COSTS))
    )
    return device_years.groupingSets(grouping_sets, *base_keys, *dimensions).agg(
        F.expr("count(DISTINCT product_imei) AS devices"), *money_sums(*COSTS)
    )


def owner_monthly_totals(itemised: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the monthly `total` per owner and currency, zero-filled after the first billed month."""
    month_window = Window.partitionBy("entity", "currency").orderBy("billed_in")
    billed = (
        itemised.withColumnRenamed("month", "billed_in")
        .groupBy("entity", "currency", "billed_in")
        .agg(*money_sums("total"))
        .withColumn("billed_next", F.lead("billed_in").over(month_window))
    )
    months = expand_months(
        billed, month_index("billed_in"), month_index("billed_next") - 1, calendar
    )
    return months.selectExpr(
        "entity", "currency", "month", "IF(month = billed_in, total, 0) AS total"
    )


def owner_cost_trend(itemised: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each owner's monthly total, month-over-month change, YTD total and cost share."""
    owner_window = "PARTITION BY entity, currency ORDER BY month"
    ytd_window = "PARTITION BY entity, currency, year(month) ORDER BY month"
    month_window = "PARTITION BY currency, month"
    return owner_monthly_totals(itemised, calendar).selectExpr(
        "*",
        f"CAST(total - lag(total) OVER ({owner_window}) AS {MONEY}) AS change",
        f"CAST(sum(total) OVER ({ytd_window}) AS {MONEY}) AS year_to_date",
        f"lag(total, 12) OVER ({owner_window}) AS year_ago",
        f"try_divide(double(total), double(sum(total) OVER ({month_window}))) AS share",
    )


def device_cost_distribution(itemised: DataFrame) -> DataFrame:
    """Compute the mean, exact median, 95th percentile and maximum monthly cost per device.

    Percentiles use a cumulative histogram, so no task has to hold a whole group in memory.
    """
    group_keys = ["currency", "month", "product", "state"]
    histogram = stage(
        itemised.where("product_imei IS NOT NULL")
        .groupBy(*group_keys, "product_imei")
        .agg(money_sum("total").alias("cost"))
        .groupBy(*group_keys, "cost")
        .count()
    )
    group_sizes = stage(
        histogram.groupBy(*group_keys).agg(F.expr("sum(count) AS devices"))
    )
    return (
        SplitWindow(histogram, group_keys, ["cost"])
        .running_sum(histogram, "place", "count")
        .join(broadcast_if_small(group_sizes), group_keys)
        .groupBy(*group_keys, "devices")
        .agg(
            F.expr("double(sum(cost * count)) / sum(count) AS mean_cost"),
            F.expr("min(cost) FILTER (WHERE 2 * place >= devices) AS median_cost"),
            F.expr("min(cost) FILTER (WHERE 100 * place >= 95 * devices) AS p95_cost"),
            F.expr("max(cost) AS max_cost"),
        )
    )


def top_cost_devices(itemised: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most expensive devices per owner and month, breaking ties by lowest IMEI.

    Spark also applies the limit before the shuffle, so few rows are shuffled even for large owners.
    """
    group_keys = ["entity", "currency", "month"]
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("total"), "product_imei"
    )
    return (
        itemised.where("product_imei IS NOT NULL")
        .groupBy(*group_keys, "product_imei")
        .agg(*money_sums(*COSTS))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .selectExpr(*group_keys, "place", "product_imei", *COSTS)
    )


def device_lifetime_cost(itemised: DataFrame) -> DataFrame:
    """Compute lifetime cost per device and currency, and the portion incurred while inactive."""
    inactive_cost = F.when(F.col("state") != ACTIVE_STATE, F.col("total"))
    recency_key = "-unix_date(month) AS age"
    # A device has one owner per month, so the calendar bounds all three collect_set results.
    return (
        itemised.where("product_imei IS NOT NULL")
        .groupBy("product_imei", "currency")
        .agg(
            F.expr("min(month) AS first_month"),
            F.expr("max(month) AS last_month"),
            F.expr("bigint(size(collect_set(month))) AS billed_months"),
            F.expr("bigint(size(collect_set(supplier))) AS suppliers"),
            F.expr("bigint(size(collect_set(entity))) AS owners"),
            F.expr(f"min(struct({recency_key}, entity)).entity AS last_entity"),
            F.expr(f"min(struct({recency_key}, state)).state AS last_state"),
            *money_sums(*COSTS),
            money_sum(inactive_cost).alias("inactive_total"),
        )
    )


def prorated_owner_cost(
    itemised: DataFrame, links: DataFrame, calendar: Calendar
) -> DataFrame:
    """Prorate each device's monthly cost across its owners by ownership duration.

    Cost with no owner during the month is assigned to a null `entity_id`.
    """
    device_keys = ["month", "product_imei"]
    spans = links.where("product_imei IS NOT NULL AND entity_id IS NOT NULL").select(
        "product_imei",
        "entity_id",
        F.col("date_added").alias("start"),
        F.least("date_removed", start_of_day(calendar.end)).alias("end"),
    )
    shares = (
        split_by_month(merge_spans(spans, ["product_imei", "entity_id"]), calendar)
        .groupBy(*device_keys, "entity_id")
        .agg(F.expr("double(sum(micros)) AS held"))
        .withColumn(
            "share",
            F.col("held") / F.sum("held").over(Window.partitionBy(*device_keys)),
        )
    )
    return (
        itemised.groupBy(*device_keys, "currency")
        .agg(*money_sums("total"))
        # Avoid a broadcast: Spark's size estimate for `shares` ignores the expansion by month.
        .join(shares.hint("merge"), device_keys, "left")
        .groupBy("month", "currency", "entity_id")
        .agg(F.expr("sum(double(total) * coalesce(share, 1)) AS cost"))
    )
