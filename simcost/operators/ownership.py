"""Resolve the owner of each device at each month end.

A *candidate* is an active ownership link paired with one of the device's SIM fittings. Only
`join_links_to_sim_parts` produces these rows; other operators count them as links times fittings.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simcost.config import Calendar, Rules
from simcost.functions.dates import (
    previous_instant,
    start_of_day,
    month_from_index,
    month_index,
)
from simcost.functions.text import is_not_in, translate_value
from simcost.operators.registry import count_sims_per_device
from simcost.operators.skew import salted_left_join
from simcost.operators.temporal import expand_months

# Sentinel end date for open-ended links.
OPEN_END_DATE = date(2100, 12, 31)

# The number of months encoded in one bigint bitmask.
_MONTHS_PER_BLOCK = 60


def exclude_entities(links: DataFrame, entity_names: Iterable[str]) -> DataFrame:
    """Drop links to the named owners. Links with a null owner name are kept."""
    return links.where(is_not_in("entity", entity_names))


def _with_active_range(links: DataFrame) -> DataFrame:
    """Add the index of the `first` and `last` month whose end lies strictly inside each link."""
    removed_at = F.coalesce("date_removed", start_of_day(OPEN_END_DATE))
    return links.where(
        "product_imei IS NOT NULL AND date_added IS NOT NULL"
    ).withColumns(
        {
            "first": month_index("date_added"),
            "last": month_index(previous_instant(removed_at)) - 1,
        }
    )


def expand_active_links(links: DataFrame, calendar: Calendar) -> DataFrame:
    """Explode each link into one row per `month` that ends strictly within its validity period.

    An ownership transfer exactly at a month end therefore leaves that month without an owner.
    """
    ranges = _with_active_range(links)
    return expand_months(ranges, F.col("first"), F.col("last"), calendar).drop(
        "first", "last"
    )


def join_links_to_sim_parts(
    links: DataFrame, sim_parts: DataFrame, hot_devices: DataFrame | None = None
) -> DataFrame:
    """Left join each link to its device's SIM fittings; `sim` is null if there are none."""
    fittings = sim_parts.select("product_imei", "sim")
    return salted_left_join(links, fittings, ["product_imei"], hot_devices)


def find_multi_owner_devices(
    active_links: DataFrame, sim_parts: DataFrame
) -> DataFrame:
    """Return the (month, device) pairs that have more than one candidate."""
    owners = active_links.groupBy("month", "product_imei").agg(
        F.expr("count(*) AS links"),
        F.expr("count(DISTINCT entity_id) AS owners"),
        F.expr("sort_array(collect_set(entity)) AS entities"),
    )
    return (
        owners.join(count_sims_per_device(sim_parts), "product_imei", "left")
        .selectExpr(
            "month",
            "product_imei",
            "links * coalesce(fittings, 1) AS candidates",
            "owners",
            "coalesce(sim_suppliers, 0) AS sim_suppliers",
            "entities",
        )
        .where("candidates > 1")
    )


def _with_month_bitmask(links: DataFrame, calendar: Calendar) -> DataFrame:
    """Return one row per link and overlapping calendar `block`, with an active `months` bitmask."""
    blocks = f"sequence(first - first % {_MONTHS_PER_BLOCK}, last, {_MONTHS_PER_BLOCK})"
    bitmask = f"(1L << least(last + 1 - block, {_MONTHS_PER_BLOCK})) - (1L << greatest(first - block, 0))"
    return (
        _with_active_range(links)
        .selectExpr(
            "* EXCEPT (first, last)",
            f"greatest(first, {calendar.first_index}) - {calendar.first_index} AS first",
            f"least(last, {calendar.last_index}) - {calendar.first_index} AS last",
        )
        .selectExpr("*", f"explode(IF(first <= last, {blocks}, NULL)) AS block")
        .selectExpr("* EXCEPT (first, last)", f"{bitmask} AS months")
    )


def resolve_owner(
    links: DataFrame, sim_parts: DataFrame, calendar: Calendar, rules: Rules
) -> DataFrame:
    """Resolve ownership to at most one (`entity`, `sim`) per month and device.

    The business rule removes low-priority owners in order while multiple candidates remain, then
    selects the latest link. Equivalently, links are ranked by owner tier and then recency, and each
    is assigned the months that no higher-ranked link covers. A low-priority tier with multiple
    candidates is dropped entirely, leaving no owner, unless `rules.keep_last_resort` is set.

    Months are encoded as bitmasks until owners are resolved, which avoids shuffling one row per
    link and month. Links with the same active months are aggregated first, so a device's window
    size is bounded by the calendar regardless of its link count.
    """
    tiers = {
        name: tier for tier, name in enumerate(dict.fromkeys(rules.low_priority_owners))
    }
    default_tier = len(tiers)
    tier = (
        F.coalesce(translate_value("entity", tiers), F.lit(default_tier))
        if tiers
        else F.lit(0)
    )
    link_groups = (
        _with_month_bitmask(links.withColumn("tier", tier), calendar)
        .groupBy("product_imei", "block", "tier", "months")
        .agg(
            F.expr("count(*) AS links"),
            # Bitwise NOT reverses the id order without overflow, and null still sorts lowest.
            F.expr("max(struct(date_added, ~entity_id AS id_rank, entity)) AS newest"),
        )
        .repartition("product_imei")
        .join(count_sims_per_device(sim_parts), "product_imei", "left")
    )

    # `sim` is constant per device; including it lets supplier filters push down past the windows.
    device_partition = "PARTITION BY product_imei, sim, block"
    rank_window = f"{device_partition} ORDER BY tier DESC, newest DESC, months"
    over_preceding = (
        f"OVER ({rank_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    link_groups = link_groups.withColumn(
        "taken", F.expr(f"coalesce(bit_or(months) {over_preceding}, 0)")
    )
    if not rules.keep_last_resort:
        # If links in a tier overlap, the lower-ranked one has the shared months set in `taken`.
        conflict_mask = "IF(links > 1 OR fittings > 1, months, months & taken)"
        tier_conflict_mask = f"bit_or({conflict_mask}) OVER ({device_partition}, tier)"
        link_groups = link_groups.withColumn(
            "taken", F.expr(f"IF(tier < {default_tier}, {tier_conflict_mask}, taken)")
        )

    return (
        link_groups.selectExpr(
            "product_imei", "newest.entity", "sim", "block", "months & ~taken AS won"
        )
        .withColumn(
            "bit",
            F.expr(
                f"explode(sequence(0, {min(_MONTHS_PER_BLOCK, len(calendar.months))}))"
            ),
        )
        .where("getbit(won, bit) = 1")
        .withColumn(
            "month", month_from_index(F.expr(f"{calendar.first_index} + block + bit"))
        )
        .selectExpr("month", "product_imei", "entity", "sim")
    )
