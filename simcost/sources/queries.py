"""Predefined queries over the raw inputs. Each takes a Spark session and the input data directory.

Output and quarantined records are written to a new folder from `create_work_folder`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from simcost.analytics.registry_audits import profile_tables
from simcost.operators import catalog
from simcost.operators.charges import get_invoice_months
from simcost.plans.invoices import load_delivery, validate_delivery
from simcost.plans.refresh import load_or_build_eseye_sims, extract_registry, set_aside
from simcost.session import create_work_folder
from simcost.sources import responses
from simcost.sources.invoice_files import describe_delivery
from simcost.sources.tables import Tables
from simcost.suppliers import (
    AERIS_LAYOUT,
    ESEYE_LAYOUT,
    VODAFONE_LAYOUT,
    WL_LAYOUT,
    InvoiceLayout,
)


def registry_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export devices, states, ownership and names as JSON, then read back and profile them."""
    table_names = [
        "products",
        "product_states",
        "product_entity_linker",
        "registry_names",
    ]
    return profile_tables(
        extract_registry(
            Tables(spark, data_dir), create_work_folder(spark, "extract"), table_names
        )
    )


def export_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ownership links as CSV with a header and read them back."""
    table_name = "product_entity_linker"
    folder = create_work_folder(spark, "extract")
    return extract_registry(Tables(spark, data_dir), folder, [table_name], "csv")[
        table_name
    ]


def wl_sim_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per SIM in the saved WL lists, quarantining unparseable responses."""
    responses_df = Tables(spark, data_dir)["api_responses"]
    set_aside(responses_df, create_work_folder(spark, "sims"), "sim_list")
    return responses.parse_wl_sim_list(responses_df)


def sim_tariff_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse tariff and network from the SIM detail responses, quarantining unparseable ones."""
    responses_df = Tables(spark, data_dir)["api_responses"]
    set_aside(responses_df, create_work_folder(spark, "sims"), "sim_details")
    return responses.parse_sim_tariff_details(responses_df)


def eseye_sim_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the provisioned Eseye SIMs, quarantining unparseable response pages."""
    return load_or_build_eseye_sims(
        Tables(spark, data_dir), create_work_folder(spark, "sims")
    )


def invoice_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invoices available from suppliers, flagging the one selected for each month."""
    return catalog.build_invoice_catalog(
        responses.parse_invoice_list(Tables(spark, data_dir)["api_responses"])
    )


def discover_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which delivered files are invoices and whether their month is already stored."""
    tables = Tables(spark, data_dir)
    return describe_delivery(
        tables["invoice_inbox"], get_invoice_months(tables.all_lines())
    )


def validate_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered invoice against its layout, quarantining invalid records."""
    return validate_delivery(
        Tables(spark, data_dir)["invoice_inbox"], create_work_folder(spark, "delivery")
    )


def _load_invoice_files(
    spark: SparkSession, data_dir: str, layout: InvoiceLayout
) -> DataFrame:
    inbox_df = Tables(spark, data_dir)["invoice_inbox"]
    return load_delivery(inbox_df, create_work_folder(spark, "delivery"), [layout])[
        layout
    ]


def load_wl_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered WL and Intelligent invoices as typed lines."""
    return _load_invoice_files(spark, data_dir, WL_LAYOUT)


def load_aeris_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered Aeris invoices as typed lines, without stripping wrapper characters."""
    return _load_invoice_files(spark, data_dir, AERIS_LAYOUT).drop("supplier")


def load_eseye_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered Eseye invoices as typed lines, skipping their title rows."""
    return _load_invoice_files(spark, data_dir, ESEYE_LAYOUT).drop("supplier")


def load_vodafone_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered Vodafone invoices, keeping their charges as strings."""
    return _load_invoice_files(spark, data_dir, VODAFONE_LAYOUT).drop("supplier")
