"""Billing job that writes all pending itemised and summary reports."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simcost.config import DEFAULT_RULES, Calendar, Rules
from simcost.functions.dates import file_names
from simcost.operators.charges import get_invoice_months, with_line_ids
from simcost.operators.relational import replace_by_key, union_all, anti_join_null_safe
from simcost.operators.summary import cost_summary
from simcost.operators.temporal import is_in_dates, build_month_spine, within
from simcost.plans.costing import Costing
from simcost.plans.invoices import (
    INVOICE_KEYS,
    load_delivered_lines,
    land_new_invoices,
    list_unreadable_charges,
    create_supplier_month_df,
)
from simcost.plans.refresh import (
    load_or_build_eseye_sims,
    open_snapshot_store,
    load_or_build_sim_catalog,
    update_snapshots,
)
from simcost.session import run_concurrently, stage
from simcost.sources.invoice_files import filter_by_file_name, read_inbox
from simcost.sources.publishing import ReportPublisher
from simcost.sources.reports import SupplierMonth, ReportStore, report_figures
from simcost.sources.tables import Tables
from simcost.suppliers import (
    ESEYE,
    SUPPLIER_NAMES,
    VODAFONE,
    WL_LAYOUT,
    InvoiceLines,
    Supplier,
    get_suppliers_by_name,
)

log = logging.getLogger(__name__)


def build_report_worklist(
    invoiced: DataFrame,
    completed: DataFrame,
    calendar: Calendar,
    suppliers: Sequence[str] = SUPPLIER_NAMES,
) -> DataFrame:
    """Return the report `status` and file names for each supplier and completed month.

    `invoiced` lists the (`supplier`, `month`) pairs with an invoice, `completed` those with a summary.
    """
    supplier_months = build_month_spine(invoiced.sparkSession, calendar).withColumn(
        "supplier", F.explode(F.lit(list(suppliers)).cast("array<string>"))
    )
    statuses = (
        union_all(
            [
                invoiced.selectExpr("*", "false AS done"),
                completed.selectExpr("*", "true AS done"),
            ]
        )
        .groupBy("supplier", "month")
        .agg(F.expr("IF(max(done), 'done', 'pending') AS status"))
    )
    return (
        supplier_months.join(statuses, ["supplier", "month"], "left")
        .selectExpr(
            "month", "month_end", "supplier", "coalesce(status, 'no_invoice') AS status"
        )
        .withColumns(file_names("month", "supplier"))
    )


def find_pending_reports(
    invoiced: DataFrame,
    completed: DataFrame,
    calendar: Calendar,
    suppliers: Sequence[str] = SUPPLIER_NAMES,
) -> DataFrame:
    """Return the (`supplier`, `month`) pairs in the calendar with an invoice but no summary."""
    in_scope = invoiced.where(
        within(calendar) & F.col("supplier").isin(list(suppliers))
    )
    return in_scope.distinct().join(completed, ["supplier", "month"], "left_anti")


def write_itemised(
    costing: Costing,
    folder: str,
    months: Mapping[Supplier, Sequence[date]],
    attributed: DataFrame | None = None,
    compressed: bool = False,
) -> None:
    """Write each supplier's itemised report for its `months`, from `attributed` rows if given.

    Vodafone lines with a non-numeric charge are also written to a quarantine table in `folder`.
    """
    reports = ReportStore(costing.tables.spark, folder, compressed)
    writes = []
    for supplier, report_months in months.items():
        itemised = costing.itemise(supplier, attributed).where(
            is_in_dates("month", report_months)
        )
        writes.append(
            partial(reports.write_itemised, supplier, itemised, report_months)
        )
        if supplier == VODAFONE:
            lines = costing.tables[supplier.layout.table].where(
                is_in_dates("invoice_month", report_months)
            )
            writes.append(
                partial(list_unreadable_charges, lines, folder, report_months)
            )
    run_concurrently(costing.tables.spark, writes)


def compute_delivery_digests(delivered: InvoiceLines) -> dict[SupplierMonth, str]:
    """Compute a digest per delivered invoice to detect changes in line content or order."""
    line_hash = F.expr("xxhash64(to_json(struct(*))) AS hash")
    hashes = (lines.select(*INVOICE_KEYS, line_hash) for lines in delivered.values())
    digest = F.expr("concat(count(*), ':', bit_xor(hash))")
    digests = union_all(hashes).groupBy(*INVOICE_KEYS).agg(digest).collect()
    return {(supplier, month): digest for supplier, month, digest in digests}


class BillingRun:
    """A resumable billing run that tracks progress solely through its output folder.

    A supplier-month is complete once its summary is written, and summaries are written last.
    Rerunning therefore recovers from a failure at any step and skips completed supplier-months.
    """

    def __init__(
        self,
        tables: Tables,
        folder: str,
        suppliers: Iterable[str],
        calendar: Calendar,
        rules: Rules = DEFAULT_RULES,
        redo: Iterable[SupplierMonth] = (),
        compressed: bool = False,
    ) -> None:
        selected_suppliers = get_suppliers_by_name(suppliers)
        if not selected_suppliers:
            raise ValueError("Name at least one supplier.")
        self.reports = ReportStore(tables.spark, folder, compressed)
        self._spark = tables.spark
        self._tables = tables
        self._folder = folder
        self._calendar = calendar
        self._rules = rules
        self._redo = set(redo)
        self._write_itemised = partial(write_itemised, compressed=compressed)
        self._names = [supplier.name for supplier in selected_suppliers]
        self._lines = tables.all_lines(
            supplier.layout for supplier in selected_suppliers
        )
        self._deliveries: dict[SupplierMonth, str] = {}
        self.number = self.reports.begin_run()

    def land(self) -> None:
        """Ingest invoices that are listed by suppliers but missing from the line tables."""
        if WL_LAYOUT in self._lines:
            landed = {WL_LAYOUT: land_new_invoices(self._tables, self._folder)}
            landed_lines = with_line_ids(landed, "response_id", "position")[WL_LAYOUT]
            self._lines[WL_LAYOUT] = self._lines[WL_LAYOUT].unionByName(landed_lines)

    def receive(self, inbox: DataFrame | str, reissue: bool = False) -> None:
        """Ingest delivered invoices for supplier-months that have none or need reprocessing.

        `inbox` is a table of text lines or a folder of files. Other invoices in it are not parsed.
        With `reissue`, all are ingested, and a completed supplier-month is reprocessed unless its
        report was built from identical lines.
        """
        existing = anti_join_null_safe(
            get_invoice_months(self._lines),
            create_supplier_month_df(self._spark, self._redo),
        )
        exclusions = (
            (existing.limit(0), existing.limit(0))
            if reissue
            else (existing, self._done())
        )
        worklist = build_report_worklist(*exclusions, self._calendar, self._names)
        invoice_names = [
            row.invoice_name
            for row in worklist.where("status = 'no_invoice'").collect()
        ]
        if not invoice_names:
            return
        if isinstance(inbox, str):
            delivered = load_delivered_lines(
                read_inbox(self._spark, inbox, invoice_names), self._folder
            )
        else:
            delivered = load_delivered_lines(
                filter_by_file_name(inbox, invoice_names), self._folder
            )

        self._deliveries = compute_delivery_digests(delivered)
        report_metadata = self.reports.summary_table.notes()
        self._redo |= {
            supplier_month
            for supplier_month, digest in self._deliveries.items()
            if digest != report_metadata.get(supplier_month, {}).get("delivery")
        }
        delivered_keys = F.broadcast(
            create_supplier_month_df(self._spark, self._deliveries).toDF(*INVOICE_KEYS)
        )
        for layout, lines in self._lines.items():
            self._lines[layout] = replace_by_key(
                lines, delivered_keys, delivered[layout]
            )

    def outstanding(self) -> list[SupplierMonth]:
        """Return the invoiced supplier-months that are incomplete or marked for reprocessing."""
        invoiced = get_invoice_months(self._lines)
        pending = find_pending_reports(
            invoiced, self._done(), self._calendar, self._names
        )
        return sorted(map(tuple, pending.collect()))

    def prepare(
        self, refresh_sims: bool = True, refresh_snapshots: Iterable[date] = ()
    ) -> Costing:
        """Refresh the saved snapshots and SIM lists, and return a `Costing` that uses them."""
        tables, folder = self._tables, self._folder

        def prepare_snapshots() -> DataFrame | None:
            store = update_snapshots(
                tables, folder, self._calendar, self._rules, refresh_snapshots
            )
            return store.read() if store.exists() else None

        def prepare_sim_lists() -> DataFrame | None:
            if ESEYE.name in self._names:
                load_or_build_eseye_sims(tables, folder, refresh_sims)
            return (
                load_or_build_sim_catalog(tables, folder, refresh_sims)
                if WL_LAYOUT in self._lines
                else None
            )

        snapshot, catalog = run_concurrently(
            self._spark, [prepare_snapshots, prepare_sim_lists]
        )
        return Costing(tables, self._calendar, self._rules, snapshot, catalog)

    def itemise(
        self, costing: Costing, supplier_months: Sequence[SupplierMonth]
    ) -> None:
        """Write itemised reports for `supplier_months`, overwriting any from an interrupted run."""
        costing = self._narrowed(costing, supplier_months)
        months = _group_months_by_supplier(supplier_months)
        self._write_itemised(costing, self._folder, months)

    def report(
        self, costing: Costing, supplier_months: Sequence[SupplierMonth]
    ) -> None:
        """Stage the attributed charges once, then write itemised and summary reports from them."""
        log.info("%d reports are outstanding", len(supplier_months))
        if not supplier_months:
            return
        costing = self._narrowed(costing, supplier_months)
        months = _group_months_by_supplier(supplier_months)
        attributed = stage(
            costing.attributed(list(months)), ["supplier"], compression="zstd"
        )

        def summarise() -> tuple[DataFrame, dict[SupplierMonth, dict]]:
            summary = stage(cost_summary(attributed, self._rules.keep_null_keys))
            return summary, report_figures(summary, "summary")

        write = partial(self._write_itemised, costing, self._folder, months, attributed)
        collect_metrics = partial(report_figures, attributed, "itemised")
        _, itemised_metrics, (summary, summary_metrics) = run_concurrently(
            self._spark, [write, collect_metrics, summarise]
        )
        report_metadata = {
            supplier_month: {
                "run": self.number,
                "delivery": self._deliveries.get(supplier_month),
            }
            | itemised_metrics.get(supplier_month, {})
            | summary_metrics.get(supplier_month, {})
            for supplier_month in supplier_months
        }
        self.reports.write_summaries(summary, supplier_months, report_metadata)

    def _narrowed(
        self, costing: Costing, supplier_months: Sequence[SupplierMonth]
    ) -> Costing:
        tables = self._tables.with_lines(self._lines)
        months = [month for _, month in supplier_months]
        packed = (
            open_snapshot_store(self._spark, self._folder).packed(months)
            if months
            else None
        )
        months_by_supplier = _group_months_by_supplier(supplier_months)
        return replace(
            costing, tables=tables, packed_snapshot=packed, due=months_by_supplier
        ).spanning(months)

    def _done(self) -> DataFrame:
        return create_supplier_month_df(self._spark, self.reports.done() - self._redo)


def _group_months_by_supplier(
    supplier_months: Sequence[SupplierMonth],
) -> dict[Supplier, list[date]]:
    return {
        supplier: [month for name, month in supplier_months if name == supplier.name]
        for supplier in get_suppliers_by_name(name for name, _ in supplier_months)
    }


def run_billing(
    tables: Tables,
    folder: str,
    suppliers: Iterable[str],
    start: date,
    as_of: date | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
    land: bool = True,
    inbox: DataFrame | str | None = None,
    refresh_sims: bool = True,
    refresh_snapshots: Iterable[date] = (),
    redo: Iterable[SupplierMonth] = (),
    reissue: bool = False,
    publish: str | None = None,
) -> ReportStore:
    """Write all pending reports for the completed months between `start` and `as_of`.

    Args:
        tables: The registry, stored invoice lines and supplier API responses.
        folder: Directory where reports, snapshots and SIM lists are persisted between runs.
        as_of: The run date. Defaults to today.
        land: Whether to first ingest invoices listed by suppliers but missing from the tables.
        inbox: Delivered invoices, as a table or a folder, for supplier-months with no lines yet.
        refresh_sims: Whether to rebuild the SIM lists even if they already exist.
        refresh_snapshots: Snapshot months to rebuild, e.g. after the registry or `rules` change.
        redo: Completed supplier-months to reprocess, using their delivered invoice if available.
        reissue: Whether every new or changed invoice in `inbox` replaces what was billed before.
        publish: Directory to publish reports and snapshots to, using their standard file names.
            Published files are uncompressed CSV; when set, the reports in `folder` are gzipped.
    """
    calendar = Calendar(start, as_of or date.today())
    run = BillingRun(
        tables, folder, suppliers, calendar, rules, redo, compressed=bool(publish)
    )

    def ingest_invoices() -> list[SupplierMonth]:
        if land:
            run.land()
        if inbox is not None:
            run.receive(inbox, reissue)
        return run.outstanding()

    prepare = partial(run.prepare, refresh_sims, refresh_snapshots)
    pending, costing = run_concurrently(tables.spark, [ingest_invoices, prepare])
    run.report(costing, pending)
    if publish:
        snapshots = open_snapshot_store(tables.spark, folder)
        for path in ReportPublisher(tables.spark, publish).publish(
            run.reports, snapshots
        ):
            log.info("Published %s", path)
    return run.reports
