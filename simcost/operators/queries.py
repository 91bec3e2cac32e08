"""Standalone queries for each cost attribution step, for tracing a figure back to its source.

Every function takes a Spark session and the directory containing the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simcost.config import DEFAULT_CALENDAR, Calendar
from simcost.functions.money import money_sum
from simcost.functions.text import translate_value
from simcost.operators import (
    aeris,
    attribution,
    catalog,
    charges,
    eseye,
    ownership,
    registry,
    relational,
    snapshot,
    vodafone,
    wl,
)
from simcost.operators.skew import find_hot_keys
from simcost.plans.costing import Costing
from simcost.plans.invoices import list_unreadable_charges
from simcost.session import stage, create_work_folder
from simcost.sources import invoice_files, responses
from simcost.sources.tables import Tables
from simcost.suppliers import SUPPLIERS, VODAFONE, WL_LAYOUT


def classify_sim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all SIM parts, fitted or spare, with the supplier derived from the part type."""
    tables = Tables(spark, data_dir)
    return registry.classify_sim_parts(tables["part_records"], tables["registry_names"])


def device_sim_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per SIM fitting (a link between a SIM part and a device)."""
    return Costing(Tables(spark, data_dir)).sim_parts


def exclude_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ownership links with owner names, excluding links to umbrella entities."""
    return Costing(Tables(spark, data_dir)).owner_links


def link_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ownership link to its device's SIM fittings."""
    tables = Tables(spark, data_dir)
    costing = Costing(tables)
    hot_devices = find_hot_keys(tables["part_product_linker"], "product_imei")
    return ownership.join_links_to_sim_parts(
        costing.owner_links, costing.sim_parts, hot_devices
    )


def links_active_at(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return one row per ownership link and month end at which it was active."""
    links = Tables(spark, data_dir)["product_entity_linker"]
    return ownership.expand_active_links(links, calendar)


def active_owner_links(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the ownership candidates for each device at each month end."""
    active = ownership.expand_active_links(link_candidates(spark, data_dir), calendar)
    return active.selectExpr(
        "month", "product_imei", "entity_id", "entity", "sim", "date_added"
    )


def multi_owner_devices(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Find devices with conflicting ownership or SIM records at a month end, for data cleanup."""
    costing = Costing(Tables(spark, data_dir), calendar)
    return ownership.find_multi_owner_devices(costing.active_links, costing.sim_parts)


def resolve_owner(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the resolved owner of each device at each month end."""
    return Costing(Tables(spark, data_dir), calendar).owners


def enrich_devices(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each month's owned devices with their identifiers and product."""
    return Costing(Tables(spark, data_dir), calendar).owned_devices


def state_as_of(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each month's owned devices with their latest state change as of month end."""
    tables = Tables(spark, data_dir)
    return snapshot.join_state_as_of(
        Costing(tables, calendar).owners, tables["product_states"], calendar
    )


def month_end_states(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the state of every reporting device, owned or not, at each month end."""
    tables = Tables(spark, data_dir)
    states = snapshot.get_month_end_states(tables["product_states"], calendar)
    return registry.with_name(
        states, tables["registry_names"], "state_type"
    ).selectExpr(
        "month", "product_imei", "state_id", "current_state_type", "state", "created_at"
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently received state change for each device."""
    states = Tables(spark, data_dir)["product_states"].where("product_imei IS NOT NULL")
    return relational.get_latest_per_key(states, ["product_imei"], ["state_id"])


def supplier_slice(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the devices that each supplier's charges can match, with their join key."""
    return attribution.expand_devices_by_supplier(
        Costing(Tables(spark, data_dir), calendar).snapshot, SUPPLIERS
    )


def sim_tariff_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tariff, network and billing number of each listed WL SIM that has details."""
    api_responses = Tables(spark, data_dir)["api_responses"]
    return catalog.build_sim_tariff_catalog(
        responses.parse_wl_sim_list(api_responses),
        responses.parse_sim_tariff_details(api_responses),
    )


def filter_network_sims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the WL list to SIMs on the Intelligent network."""
    return catalog.filter_network_sims(sim_tariff_catalog(spark, data_dir))


def attach_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join WL and Intelligent invoice lines to the SIM catalog on billing number."""
    tables = Tables(spark, data_dir)
    return catalog.attach_tariff(
        wl.compute_line_charges(tables["wl_lines"]), Costing(tables).catalog
    )


def new_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices that suppliers list for months with no stored lines."""
    tables = Tables(spark, data_dir)
    stored_months = charges.get_invoice_months({WL_LAYOUT: tables.lines(WL_LAYOUT)})
    return catalog.find_new_invoices(
        responses.parse_invoice_list(tables["api_responses"]), stored_months
    )


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Aeris lines with the standard column names shared by all suppliers."""
    return aeris.standardise_column_names(Tables(spark, data_dir)["aeris_lines"])


def billable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Aeris lines, excluding provisioning and trial lines."""
    return aeris.filter_billable_lines(Tables(spark, data_dir)["aeris_lines"])


def aeris_sim_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter, clean and aggregate Aeris lines to one row per SIM and month."""
    return aeris.sim_charges(Tables(spark, data_dir)["aeris_lines"])


def consolidate_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Eseye lines per SIM, month and item type."""
    return eseye.consolidate_by_item(
        eseye.clean_lines(Tables(spark, data_dir)["eseye_lines"])
    )


def pivot_item_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot Eseye items to one row per SIM and month, with columns for each cost component."""
    return eseye.pivot_item_charges(consolidate_by_item(spark, data_dir))


def align_cost_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Eseye rental, data and SMS charges separately, then join them on month and SIM."""
    lines = eseye.clean_lines(Tables(spark, data_dir)["eseye_lines"])
    component = translate_value("item_ref", eseye.COMPONENTS).alias("component")
    amounts = stage(
        lines.where(
            F.col("iccid").isNotNull() & F.col("item_ref").isin(*eseye.COMPONENTS)
        )
        .groupBy("month", "iccid", component)
        .agg(money_sum("amount").alias("amount")),
        partition_by=["component"],
    )
    component_dfs = (
        amounts.where(F.col("component") == name).selectExpr(
            "month", "iccid", f"amount AS {name}"
        )
        for name in ("rental", "data", "sms")
    )
    return relational.align_cost_components(component_dfs, ["month", "iccid"])


def eseye_sim_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Eseye SIM's monthly amounts, quantities and rates for service, data and SMS."""
    return eseye.sim_charges(Tables(spark, data_dir)["eseye_lines"])


def drop_incomplete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop Vodafone lines that are missing a product, SIM or usage type."""
    return vodafone.drop_incomplete_lines(Tables(spark, data_dir)["vodafone_lines"])


def consolidate_by_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Vodafone lines per SIM, month and usage type."""
    return vodafone.consolidate_by_usage(
        vodafone.clean_lines(Tables(spark, data_dir)["vodafone_lines"])
    )


def first_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single tariff reported for each Vodafone SIM and month."""
    lines = vodafone.clean_lines(Tables(spark, data_dir)["vodafone_lines"])
    return lines.groupBy("month", "imsi").agg(vodafone.first_tariff())


def vodafone_sim_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly rental, data and SMS per Vodafone SIM; list unparseable charges separately."""
    lines = Tables(spark, data_dir)["vodafone_lines"]
    list_unreadable_charges(lines, create_work_folder(spark, "charges"))
    return vodafone.sim_charges(lines)


def replace_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the Vodafone lines after upserting incoming invoices by invoice month."""
    tables = Tables(spark, data_dir)
    inbox = tables["invoice_inbox"]
    validated = invoice_files.validate_lines(
        inbox, invoice_files.validate_headers(inbox)
    )
    incoming = stage(
        invoice_files.good_lines(validated, VODAFONE.layout).drop(
            "file_path", "line_no", "supplier"
        )
    )
    months = F.broadcast(incoming.select("invoice_month").distinct())
    return relational.replace_by_key(
        tables["vodafone_lines"].drop("line_id"), months, incoming
    )


def sim_monthly_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all five suppliers' invoices to one row per SIM and month."""
    return charges.sim_monthly_charges(Tables(spark, data_dir).all_lines())


def sim_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SIM's monthly data usage (MB), sent messages, usage charges and tariff."""
    return Costing(Tables(spark, data_dir)).usage


def attribute_charges(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Join Vodafone charges to their devices, without filling in missing labels."""
    costing = Costing(Tables(spark, data_dir), calendar)
    return attribution.attribute_charges(
        costing.charges([VODAFONE]), costing.devices, [VODAFONE]
    )


def cost_summary(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the summary report data, with `month` as a date, without writing the reports."""
    return Costing(Tables(spark, data_dir), calendar).summary
