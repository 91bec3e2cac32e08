"""Resolve names from the registry's lookup tables and identify the SIMs fitted in each device."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simcost.functions.sims import classify_sim_supplier
from simcost.operators.skew import broadcast_if_small

SIM_CATEGORY = 32

# Maps each lookup table to its (foreign key column, output name column).
LOOKUPS = {
    "entity": ("entity_id", "entity"),
    "product_type": ("product_type_id", "product"),
    "state_type": ("current_state_type", "state"),
    "part_type": ("part_type_id", "part_type"),
}


def _lookup(names: DataFrame, lookup: str, *extra_cols: str) -> DataFrame:
    key_col, name_col = LOOKUPS[lookup]
    lookup_df = broadcast_if_small(names).where(f"ref_table = '{lookup}'")
    return lookup_df.selectExpr(
        f"ref_id AS {key_col}", f"ref_name AS {name_col}", *extra_cols
    )


def with_name(df: DataFrame, names: DataFrame, lookup: str) -> DataFrame:
    """Left join one of the `LOOKUPS` to add its name column, which is null for unmatched ids."""
    key_col, _ = LOOKUPS[lookup]
    return df.join(_lookup(names, lookup), key_col, "left")


def classify_sim_parts(
    parts: DataFrame, names: DataFrame, category: int = SIM_CATEGORY
) -> DataFrame:
    """Return all SIM parts, fitted or spare, with their `part_type` and supplier (`sim`)."""
    sim_types = (
        _lookup(names, "part_type", "part_type_category")
        .where(F.col("part_type_category") == category)
        .withColumn("sim", classify_sim_supplier("part_type"))
    )
    return parts.join(sim_types, "part_type_id").selectExpr(
        "part_id", "part_type", "sim"
    )


def get_device_sim_parts(
    part_links: DataFrame, parts: DataFrame, names: DataFrame
) -> DataFrame:
    """Return one (`part_id`, `product_imei`, `sim`) row per SIM fitting, including duplicates."""
    fittings = part_links.join(classify_sim_parts(parts, names), "part_id")
    return fittings.selectExpr("part_id", "product_imei", "sim")


def count_sims_per_device(sim_parts: DataFrame) -> DataFrame:
    """Count SIM `fittings` and distinct `sim_suppliers` per device, and take the minimum `sim`."""
    return sim_parts.groupBy("product_imei").agg(
        F.expr("count(*) AS fittings"),
        F.expr("CAST(size(collect_set(sim)) AS bigint) AS sim_suppliers"),
        F.expr("min(sim) AS sim"),
    )
