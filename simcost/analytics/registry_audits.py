"""Data quality audits for the device registry and for devices missing from reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simcost.functions.text import is_not_in, is_placeholder, translate_value
from simcost.operators.registry import LOOKUPS
from simcost.operators.relational import union_all
from simcost.session import stage
from simcost.sources.tables import Tables
from simcost.suppliers import SUPPLIERS

# (table, foreign key column, referenced table or lookup)
FOREIGN_KEYS = (
    ("product_states", "product_imei", "products"),
    ("product_entity_linker", "product_imei", "products"),
    ("part_product_linker", "product_imei", "products"),
    ("part_product_linker", "part_id", "part_records"),
    ("products", "product_type_id", "product_type"),
    ("product_states", "current_state_type", "state_type"),
    ("product_entity_linker", "entity_id", "entity"),
    ("part_records", "part_type_id", "part_type"),
)


def profile_tables(dataframes: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null count and exact distinct count for each table and column."""

    def profile_table(table: str) -> DataFrame:
        column_stats_sql = ", ".join(
            f"""struct('{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
                       count(*) - count({column}) AS null_count,
                       count(DISTINCT {column}) AS distinct_count)"""
            for column in dataframes[table].columns
        )
        stats_df = dataframes[table].selectExpr(f"array({column_stats_sql}) AS columns")
        return stats_df.select(F.inline("columns"))

    return union_all(map(profile_table, dataframes))


def registry_integrity_audit(tables: Tables) -> DataFrame:
    """Count the null and orphaned values of each foreign key in `FOREIGN_KEYS`."""

    def audit_foreign_key(table: str, column: str, ref_table: str) -> DataFrame:
        if ref_table in LOOKUPS:
            lookup_df = tables["registry_names"].where(f"ref_table = '{ref_table}'")
            ref_keys = lookup_df.selectExpr("ref_id AS known")
        else:
            ref_keys = tables[ref_table].selectExpr(f"{column} AS known")
        # Pre-aggregate to one row per key so that hot keys cannot skew the join.
        key_counts = (
            tables[table].selectExpr(f"{column} AS value").groupBy("value").count()
        )
        is_orphan = "value IS NOT NULL AND known IS NULL"
        return key_counts.join(ref_keys, F.expr("value = known"), "left").selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            "coalesce(sum(count), 0) AS row_count",
            "coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS null_rows",
            f"coalesce(sum(count) FILTER (WHERE {is_orphan}), 0) AS orphan_rows",
            f"count_if({is_orphan}) AS orphan_values",
        )

    return union_all(audit_foreign_key(*foreign_key) for foreign_key in FOREIGN_KEYS)


def snapshot_dropouts(
    active_links: DataFrame,
    owners: DataFrame,
    products: DataFrame,
    excluded_owners: Iterable[str],
) -> DataFrame:
    """Return devices linked to an owner at month end but missing from the snapshot, with a `reason`.

    `active_links` must still include the links to `excluded_owners`.
    """
    join_keys = ["month", "product_imei"]
    linked_devices = active_links.groupBy(*join_keys).agg(
        F.expr("count(*) AS active_links"),
        F.bool_or(is_not_in("entity", excluded_owners)).alias("eligible"),
    )
    return (
        linked_devices.join(
            owners.selectExpr(*join_keys, "true AS owned"), join_keys, "left"
        )
        .join(
            products.selectExpr("product_imei", "true AS known"), "product_imei", "left"
        )
        .selectExpr(
            *join_keys,
            """CASE WHEN NOT eligible THEN 'excluded_owner'
                    WHEN owned IS NULL THEN 'demoted'
                    WHEN known IS NULL THEN 'unknown_device' END AS reason""",
            "active_links",
        )
        .where("reason IS NOT NULL")
    )


def unbilled_devices(snapshot: DataFrame, itemised: DataFrame) -> DataFrame:
    """Return devices with no charges in a month for which their SIM supplier issued an invoice."""
    billed_devices = stage(
        itemised.select("month", "supplier", "product_imei").distinct()
    )
    # Safe to broadcast: at most one row per supplier and month.
    invoiced_months = F.broadcast(
        billed_devices.selectExpr("month", "supplier AS sim").distinct()
    )
    identifier = translate_value(
        "sim", {s.name: F.col(s.matched_by) for s in SUPPLIERS}
    )
    return (
        snapshot.join(invoiced_months, ["month", "sim"], "left_semi")
        .join(billed_devices.hint("merge"), ["month", "product_imei"], "left_anti")
        .withColumn(
            "reason",
            F.when(is_placeholder(identifier), "no_identifier").otherwise("no_charge"),
        )
        .selectExpr(
            "month", "product_imei", "sim", "entity", "product", "state", "reason"
        )
    )
