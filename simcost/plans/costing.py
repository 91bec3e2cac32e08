"""Build attributed charges from the input tables in a single plan for all months and suppliers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simcost.config import DEFAULT_CALENDAR, DEFAULT_RULES, Calendar, Rules
from simcost.functions.money import COSTS, currency_of
from simcost.operators import aeris, eseye, vodafone, wl
from simcost.operators.attribution import (
    DeviceSnapshots,
    attribute_charges,
    fill_missing_labels,
)
from simcost.operators.catalog import (
    attach_tariff,
    get_billed_tariffs,
    expand_catalog_by_supplier,
    build_sim_tariff_catalog,
)
from simcost.operators.ownership import (
    exclude_entities,
    expand_active_links,
    resolve_owner,
)
from simcost.operators.registry import get_device_sim_parts, with_name
from simcost.operators.relational import union_all
from simcost.operators.skew import find_hot_keys
from simcost.operators.snapshot import build_device_snapshot, enrich_devices
from simcost.operators.summary import cost_summary
from simcost.operators.temporal import within
from simcost.operators.usage import compute_sim_monthly_usage
from simcost.session import run_concurrently, stage
from simcost.sources.responses import parse_sim_tariff_details, parse_wl_sim_list
from simcost.sources.tables import Tables
from simcost.suppliers import (
    AERIS,
    AERIS_LAYOUT,
    ESEYE,
    ESEYE_LAYOUT,
    INTELLIGENT,
    LAYOUTS,
    SUPPLIERS,
    VODAFONE,
    WL,
    WL_LAYOUT,
    InvoiceLayout,
    Supplier,
)

_DEVICE_COLUMNS = ("product_imei", "entity", "product", "state")
_WL_DETAIL_COLUMNS = (
    "tariff",
    "status",
    "mno_account",
    "sim",
    *_DEVICE_COLUMNS,
    *COSTS,
    "data_usage",
    "sms_usage",
)

# The columns of each supplier's itemised report, after month and supplier.
ITEMISED_COLUMNS = {
    WL: ("line_id", "ctn", "imsi", "iccid", *_WL_DETAIL_COLUMNS),
    INTELLIGENT: ("line_id", "ctn", "iccid", *_WL_DETAIL_COLUMNS),
    AERIS: (*aeris.SIM_COLUMNS, "sim", *_DEVICE_COLUMNS),
    ESEYE: ("iccid", "item_ref", "tariff", *_DEVICE_COLUMNS, *COSTS),
    VODAFONE: ("imsi", "iccid", "tariff", "sim", *_DEVICE_COLUMNS, *COSTS),
}
COMMON_COLUMNS = (
    "month",
    "supplier",
    "currency",
    "sim_key",
    "iccid",
    "tariff",
    *_DEVICE_COLUMNS,
    *COSTS,
)


def build_catalog(responses: DataFrame) -> DataFrame:
    """Build the WL and Intelligent SIM catalog with tariff, network and billing number."""
    sims = build_sim_tariff_catalog(
        parse_wl_sim_list(responses), parse_sim_tariff_details(responses)
    )
    return expand_catalog_by_supplier(sims)


@dataclass(frozen=True, eq=False)
class Costing:
    """Cost attribution pipeline over a set of tables. Each step reads only the tables it needs.

    Attributes:
        saved_snapshot: Month-end snapshots to use instead of building them from the registry.
        saved_catalog: A SIM catalog to use instead of building it from the API responses.
        with_states: If false, device states are null, which avoids scanning the largest table
            when the result does not depend on them.
        packed_snapshot: `saved_snapshot` in `pack_months` format, which is cheaper to join.
        due: The months to attribute for each supplier. Defaults to the whole calendar.
    """

    tables: Tables
    calendar: Calendar = DEFAULT_CALENDAR
    rules: Rules = DEFAULT_RULES
    saved_snapshot: DataFrame | None = None
    saved_catalog: DataFrame | None = None
    with_states: bool = True
    packed_snapshot: DataFrame | None = None
    due: Mapping[Supplier, Sequence[date]] | None = None

    @cached_property
    def sim_parts(self) -> DataFrame:
        tables = self.tables
        return get_device_sim_parts(
            tables["part_product_linker"],
            tables["part_records"],
            tables["registry_names"],
        )

    @cached_property
    def named_links(self) -> DataFrame:
        tables = self.tables
        return with_name(
            tables["product_entity_linker"], tables["registry_names"], "entity"
        )

    @cached_property
    def owner_links(self) -> DataFrame:
        """Device-entity links eligible for ownership, with excluded owners filtered out."""
        return exclude_entities(self.named_links, self.rules.excluded_owners)

    @cached_property
    def active_links(self) -> DataFrame:
        return expand_active_links(self.owner_links, self.calendar)

    @cached_property
    def owners(self) -> DataFrame:
        return resolve_owner(
            self.owner_links, self.sim_parts, self.calendar, self.rules
        )

    @cached_property
    def owned_devices(self) -> DataFrame:
        return enrich_devices(
            self.owners, self.tables["products"], self.tables["registry_names"]
        )

    @cached_property
    def snapshot(self) -> DataFrame:
        if self.saved_snapshot is not None:
            return self.saved_snapshot
        if not self.with_states:
            return self.owned_devices.withColumn("state", F.lit(None).cast("string"))
        states = self.tables["product_states"]
        names = self.tables["registry_names"]
        return build_device_snapshot(self.owned_devices, states, names, self.calendar)

    @cached_property
    def catalog(self) -> DataFrame:
        if self.saved_catalog is not None:
            return self.saved_catalog
        return stage(build_catalog(self.tables["api_responses"]))

    @cached_property
    def tariffs(self) -> DataFrame:
        responses = self.tables["api_responses"]
        return get_billed_tariffs(
            parse_wl_sim_list(responses), parse_sim_tariff_details(responses)
        )

    @cached_property
    def usage(self) -> DataFrame:
        volumes = self.tables["vodafone_volumes"]
        return compute_sim_monthly_usage(self.tables.all_lines(), self.tariffs, volumes)

    @cached_property
    def devices(self) -> DeviceSnapshots:
        """The device snapshot and its skewed join keys, for use in attribution."""
        if self.saved_snapshot is not None:
            hot_keys = find_hot_keys(self.snapshot, "imsi", "iccid", per=["month"])
            if self.packed_snapshot is not None:
                return DeviceSnapshots(self.packed_snapshot, hot_keys, packed=True)
            return DeviceSnapshots(self.snapshot, hot_keys)
        hot_keys = find_hot_keys(self.tables["products"], "imsi", "iccid")
        return DeviceSnapshots(
            self.snapshot if hot_keys is None else stage(self.snapshot), hot_keys
        )

    def charges(self, suppliers: Sequence[Supplier] = SUPPLIERS) -> DataFrame:
        """Return the charges from `suppliers` within the calendar, with tariff and identifiers."""
        layouts = {supplier.layout for supplier in suppliers}
        supplier_names = [supplier.name for supplier in suppliers]
        return union_all(
            self._charges(layout, supplier_names)
            for layout in LAYOUTS
            if layout in layouts
        )

    def attribute(self, charges: DataFrame, suppliers: Sequence[Supplier]) -> DataFrame:
        """Add device, owner, product and state to the `charges` of `suppliers`."""
        attributed = attribute_charges(charges, self.devices, suppliers, self.due)
        if VODAFONE in suppliers:
            # Vodafone invoices have no ICCID, so use the matched device's ICCID.
            invoice_iccid = "iccid" if "iccid" in charges.columns else "NULL"
            iccid = F.expr(
                f"IF(supplier = '{VODAFONE.name}', device_iccid, {invoice_iccid})"
            )
            attributed = attributed.withColumn("iccid", iccid)
        return fill_missing_labels(attributed, suppliers)

    def attributed(self, suppliers: Sequence[Supplier]) -> DataFrame:
        """Return attributed charges for `suppliers` with all of their itemised report columns."""
        columns = dict.fromkeys(name for s in suppliers for name in ITEMISED_COLUMNS[s])
        return self._attributed(suppliers).selectExpr("month", "supplier", *columns)

    def itemise(
        self, supplier: Supplier, attributed: DataFrame | None = None
    ) -> DataFrame:
        """Return a supplier's itemised report, reusing `attributed` rows if provided."""
        if attributed is None:
            return self.attributed([supplier])
        supplier_charges = attributed.where(F.col("supplier") == supplier.name)
        return supplier_charges.selectExpr(
            "month", "supplier", *ITEMISED_COLUMNS[supplier]
        )

    @cached_property
    def itemised(self) -> DataFrame:
        """The itemised reports of all suppliers, projected to their common columns."""
        attributed = self._attributed(SUPPLIERS)
        return attributed.withColumn("currency", currency_of()).selectExpr(
            *COMMON_COLUMNS
        )

    @cached_property
    def summary(self) -> DataFrame:
        return cost_summary(self.itemised, self.rules.keep_null_keys)

    def spanning(self, months: Sequence[date]) -> Costing:
        """Return a copy restricted to the date range covering `months`."""
        calendar = Calendar.spanning(months) if months else self.calendar
        snapshot = self.saved_snapshot
        filtered_snapshot = (
            None if snapshot is None else snapshot.where(within(calendar))
        )
        return replace(self, calendar=calendar, saved_snapshot=filtered_snapshot)

    def _attributed(self, suppliers: Sequence[Supplier]) -> DataFrame:
        # Build both join inputs concurrently, as each samples and may stage its own table.
        tasks = [lambda: self.charges(suppliers), lambda: self.devices]
        charges, _ = run_concurrently(self.tables.spark, tasks)
        return self.attribute(charges, suppliers)

    def _charges(self, layout: InvoiceLayout, supplier_names: list[str]) -> DataFrame:
        lines = self.tables[layout.table].where(within(self.calendar, "invoice_month"))
        if layout == WL_LAYOUT:
            charges = wl.compute_line_charges(
                lines.where(F.col("supplier").isin(supplier_names))
            )
            return attach_tariff(charges, self.catalog).selectExpr(
                "*", "ctn AS sim_key"
            )
        if layout == AERIS_LAYOUT:
            supplier = AERIS
            charges = aeris.sim_charges(lines, self.rules.clean_first)
        elif layout == ESEYE_LAYOUT:
            item_ref_expr = f"IF(rental IS NULL, NULL, '{eseye.SERVICE}') AS item_ref"
            supplier = ESEYE
            charges = eseye.sim_charges(lines).selectExpr("*", item_ref_expr)
        else:
            supplier = VODAFONE
            charges = vodafone.sim_charges(lines)
        return charges.selectExpr(
            "*", f"'{supplier.name}' AS supplier", f"{supplier.billed_by} AS sim_key"
        )
