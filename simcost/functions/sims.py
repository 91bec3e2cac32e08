"""Column expressions for SIM attributes from the registry and supplier records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from simcost.functions.text import as_column, translate_value

# Maps registry part type names to suppliers.
SIM_PART_SUPPLIERS = {
    "Aeris SIM": "Aeris",
    "Eseye Embedded SIM": "Eseye",
    "Wireless Logic Intelligent Solution SIM": "Intelligent",
    "Vodafone SIM": "Vodafone",
}
DEFAULT_SIM_SUPPLIER = "WL"

# SIMs on this network are billed by IMSI rather than MSISDN.
NETWORK_BILLED_BY_IMSI = "Vodafone Global"

# Default tariff and network for a SIM with no active connection.
NO_TARIFF = "INACTIVE"
NO_NETWORK = "N/A"

# Schema of the tariff and network fields in a SIM detail record.
CONNECTION_MEMBERS = (
    "active_connection struct<customer_tariff: struct<name: variant>>, "
    "mno_account struct<mno: struct<name: variant>>"
)


def classify_sim_supplier(part_type_name: Column | str) -> Column:
    """Map a SIM part type to its supplier, using the default for unknown or null names."""
    return F.coalesce(
        translate_value(part_type_name, SIM_PART_SUPPLIERS), F.lit(DEFAULT_SIM_SUPPLIER)
    )


def derive_ctn(
    network_col: str = "mno_account", imsi_col: str = "imsi", msisdn_col: str = "msisdn"
) -> Column:
    """Return the billing number (CTN) that identifies a WL or Intelligent SIM on invoices."""
    return F.when(
        F.col(network_col) == NETWORK_BILLED_BY_IMSI, F.col(imsi_col)
    ).otherwise(F.col(msisdn_col))


def extract_tariff(details: Column | str) -> dict[str, Column]:
    """Extract `tariff_name` and `mno_account` from SIM details parsed with `CONNECTION_MEMBERS`.

    If either field is missing, both use their defaults. A name that is present but null stays null.
    """
    tariff = as_column(details)["active_connection"]["customer_tariff"]["name"]
    network = as_column(details)["mno_account"]["mno"]["name"]
    is_connected = tariff.isNotNull() & network.isNotNull()
    return {
        "tariff_name": F.when(is_connected, tariff.cast("string")).otherwise(NO_TARIFF),
        "mno_account": F.when(is_connected, network.cast("string")).otherwise(
            NO_NETWORK
        ),
    }
