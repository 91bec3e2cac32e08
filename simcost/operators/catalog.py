"""Supplier catalogs of SIMs, their tariffs and available invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simcost.functions.sims import derive_ctn
from simcost.operators.skew import broadcast_if_small, find_hot_keys, salted_left_join
from simcost.suppliers import INTELLIGENT, WL

# The network that identifies Intelligent SIMs in the WL list.
INTELLIGENT_NETWORK = "intelligent"

_LIST_COLUMNS = ("iccid", "id", "imsi", "msisdn", "status", "workflow_status")


def build_sim_tariff_catalog(sims: DataFrame, details: DataFrame) -> DataFrame:
    """Join listed SIMs to their details and add `ctn`. SIMs without details are dropped."""
    tariffs = details.selectExpr("iccid", "tariff_name", "mno_account")
    return (
        sims.selectExpr(*_LIST_COLUMNS)
        .join(tariffs, "iccid")
        .withColumn("ctn", derive_ctn())
    )


def filter_network_sims(
    sims: DataFrame, network: str = INTELLIGENT_NETWORK
) -> DataFrame:
    return sims.where(F.col("mno_account") == network)


def expand_catalog_by_supplier(
    catalog: DataFrame, network: str = INTELLIGENT_NETWORK
) -> DataFrame:
    """List every SIM under WL, and those on `network` under Intelligent as well."""
    supplier_names = F.when(
        F.col("mno_account") == network, F.lit([WL.name, INTELLIGENT.name])
    ).otherwise(F.lit([WL.name]))
    return catalog.select(F.explode(supplier_names).alias("supplier"), "*")


def get_billed_tariffs(sims: DataFrame, details: DataFrame) -> DataFrame:
    """Return the catalog's distinct (`supplier`, `ctn`, `tariff_name`) combinations.

    Both sides are deduplicated before the join, so a SIM fetched k times yields one row, not k^2.
    """
    identifiers = sims.select("iccid", "imsi", "msisdn").distinct()
    tariffs = details.select("iccid", "tariff_name", "mno_account").distinct()
    catalog = identifiers.join(tariffs, "iccid").withColumn("ctn", derive_ctn())
    return (
        expand_catalog_by_supplier(catalog)
        .select("supplier", "ctn", "tariff_name")
        .dropna()
        .distinct()
    )


def attach_tariff(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join WL and Intelligent lines to every SIM with the same `supplier` and `ctn`.

    The catalog is scanned twice, so it should be materialised.
    """
    sims = catalog.selectExpr(
        "supplier",
        "ctn",
        "imsi",
        "iccid",
        "tariff_name AS tariff",
        "status",
        "mno_account",
    )
    if (hot_keys := find_hot_keys(sims, "ctn")) is not None:
        return salted_left_join(lines, sims, ["supplier", "ctn"], hot_keys)
    return lines.join(broadcast_if_small(sims), ["supplier", "ctn"], "left")


def deduplicate_invoices(listed_invoices: DataFrame) -> DataFrame:
    """Keep the first listed invoice for each supplier and month, regardless of its day."""
    return (
        listed_invoices.where("invref IS NOT NULL AND month IS NOT NULL")
        .groupBy("supplier", "month")
        .agg(F.expr("min(struct(response_id, position, invref)) AS first"))
        .select("supplier", "month", "first.*")
    )


def build_invoice_catalog(listed_invoices: DataFrame) -> DataFrame:
    """Add a `chosen` flag marking the invoices retained by deduplication."""
    chosen_invoices = deduplicate_invoices(listed_invoices).selectExpr(
        "response_id", "position", "true AS chosen"
    )
    # Safe to broadcast: at most one row per supplier and month.
    flagged_invoices = listed_invoices.join(
        F.broadcast(chosen_invoices), ["response_id", "position"], "left"
    )
    return flagged_invoices.selectExpr(
        *listed_invoices.columns, "chosen IS NOT NULL AS chosen"
    )


def find_new_invoices(
    listed_invoices: DataFrame, existing_invoices: DataFrame
) -> DataFrame:
    """Return deduplicated invoices whose (`supplier`, `month`) is not in `existing_invoices`."""
    new_invoices = deduplicate_invoices(listed_invoices).join(
        existing_invoices.distinct(), ["supplier", "month"], "left_anti"
    )
    return new_invoices.select("supplier", "month", "invref")
