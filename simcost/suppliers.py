"""The five suppliers and their four invoice layouts, described as data."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

TEXT = "string"
AMOUNT = "decimal(18,6)"
COUNT = "bigint"


class InvoiceColumn(NamedTuple):
    """One invoice column: our name for it, its CSV header and its type."""

    name: str
    header: str
    type: str


@dataclass(frozen=True)
class InvoiceLayout:
    """The columns that an invoice file must have, and the line on which its header stands."""

    table: str
    cells: tuple[InvoiceColumn, ...]
    header_line: int = 1

    @property
    def ddl(self) -> str:
        return ", ".join(f"{cell.name} {cell.type}" for cell in self.cells)

    @property
    def suppliers(self) -> list[str]:
        return [supplier.name for supplier in SUPPLIERS if supplier.layout == self]


WL_LAYOUT = InvoiceLayout(
    "wl_lines",
    (
        InvoiceColumn("ctn", "ctn", TEXT),
        InvoiceColumn("rental", "rental", AMOUNT),
        InvoiceColumn("gprs", "gprs", AMOUNT),
        InvoiceColumn("gprs_usage", "gprs_usage", AMOUNT),
        InvoiceColumn("gprsroam", "gprsroam", AMOUNT),
        InvoiceColumn("sms", "sms", AMOUNT),
        InvoiceColumn("sms_usage", "sms_usage", COUNT),
        InvoiceColumn("smsroam", "smsroam", AMOUNT),
        InvoiceColumn("nettotal", "nettotal", AMOUNT),
    ),
)

AERIS_LAYOUT = InvoiceLayout(
    "aeris_lines",
    (
        InvoiceColumn("imsi", "IMSI", TEXT),
        InvoiceColumn("iccid", "ICCID", TEXT),
        InvoiceColumn("rate_plan_name", "RATE PLAN NAME", TEXT),
        InvoiceColumn("pool_name", "POOL NAME", TEXT),
        InvoiceColumn("home_zone", "HOME ZONE", TEXT),
        InvoiceColumn("zone_name", "ZONE_NAME", TEXT),
        InvoiceColumn("bill_status", "BILL STATUS", TEXT),
        InvoiceColumn("total_device_charges", "TOTAL DEVICE CHARGES", AMOUNT),
        InvoiceColumn("total_monthly_charges", "TOTAL MONTHLY CHARGES", AMOUNT),
        InvoiceColumn(
            "bill_total_traffic_charges", "BILL TOTAL TRAFFIC CHARGES", AMOUNT
        ),
        InvoiceColumn(
            "bill_sms_mt_traffic_charges", "BILL SMS MT TRAFFIC CHARGES", AMOUNT
        ),
        InvoiceColumn(
            "bill_sms_mo_traffic_charges", "BILL SMS MO TRAFFIC CHARGES", AMOUNT
        ),
        InvoiceColumn("bill_pkt_kb", "BILL PKT KB", AMOUNT),
        InvoiceColumn("bill_sms_mt_msgs", "BILL SMS MT MSGS", COUNT),
        InvoiceColumn("bill_sms_mo_msgs", "BILL SMS MO MSGS", COUNT),
    ),
)

ESEYE_LAYOUT = InvoiceLayout(
    "eseye_lines",
    (
        InvoiceColumn("item_ref", "ItemRef", TEXT),
        InvoiceColumn("iccid", "ICCID", TEXT),
        InvoiceColumn("package_id", "PackageID", TEXT),
        InvoiceColumn("quantity", "Quantity", AMOUNT),
        InvoiceColumn("currency", "Currency", TEXT),
        InvoiceColumn("rate", "Rate", AMOUNT),
        InvoiceColumn("amount", "Amount", AMOUNT),
    ),
    header_line=2,
)

VODAFONE_LAYOUT = InvoiceLayout(
    "vodafone_lines",
    (
        InvoiceColumn("imsi", "IMSI", TEXT),
        InvoiceColumn("tariff_name", "TARIFF NAME", TEXT),
        InvoiceColumn("product", "PRODUCT", TEXT),
        InvoiceColumn("usage_type_desc", "USAGE TYPE DESC", TEXT),
        InvoiceColumn("net_charge", "NET CHARGE", TEXT),
    ),
)

LAYOUTS = (WL_LAYOUT, AERIS_LAYOUT, ESEYE_LAYOUT, VODAFONE_LAYOUT)

# Invoice lines by layout. Each frame has `supplier`, `invoice_month`, `line_id` and the cells.
InvoiceLines = dict[InvoiceLayout, DataFrame]


class FallbackLabels(NamedTuple):
    """What a report shows in place of a missing label; None leaves it null."""

    entity: str
    product: str
    state: str
    tariff: str | None = None


DELETED_LABELS = FallbackLabels("Product not in registry", "<deleted>", "<deleted>")
SPARE_LABELS = FallbackLabels("Unassigned spare part", "<spare part>", "<spare_part>")


@dataclass(frozen=True)
class Supplier:
    """How one supplier's charges find their device.

    Attributes:
        billed_by: The identifier that names a SIM on the invoice.
        matched_by: The identifier that ties a charge to a device.
        own_devices_only: Whether only devices recorded with this supplier's SIM can match.
    """

    name: str
    currency: str
    layout: InvoiceLayout
    billed_by: str
    matched_by: str
    fallback: FallbackLabels
    own_devices_only: bool = True


WL = Supplier("WL", "GBP", WL_LAYOUT, "ctn", "imsi", DELETED_LABELS)
INTELLIGENT = Supplier("Intelligent", "USD", WL_LAYOUT, "ctn", "iccid", SPARE_LABELS)
AERIS = Supplier("Aeris", "GBP", AERIS_LAYOUT, "imsi", "imsi", SPARE_LABELS)
ESEYE = Supplier(
    "Eseye", "USD", ESEYE_LAYOUT, "iccid", "iccid", SPARE_LABELS._replace(tariff="SMS")
)
VODAFONE = Supplier(
    "Vodafone",
    "GBP",
    VODAFONE_LAYOUT,
    "imsi",
    "imsi",
    DELETED_LABELS._replace(tariff="<deleted>"),
    own_devices_only=False,
)

SUPPLIERS = (WL, INTELLIGENT, AERIS, ESEYE, VODAFONE)
SUPPLIER_NAMES = tuple(supplier.name for supplier in SUPPLIERS)


def get_suppliers_by_name(names: Iterable[str]) -> list[Supplier]:
    """Look suppliers up by exact name, refusing any that is unknown."""
    wanted = set(names)
    if unknown := sorted(wanted - set(SUPPLIER_NAMES)):
        raise ValueError(
            f"Unknown supplier: {', '.join(unknown)}. Choose from {', '.join(SUPPLIER_NAMES)}."
        )
    return [supplier for supplier in SUPPLIERS if supplier.name in wanted]
