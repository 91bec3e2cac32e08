"""End-to-end pipeline jobs.

Each job takes a Spark session and the input data directory, writes to a new folder from
`create_work_folder`, and returns the output it wrote.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from simcost.analytics.closing import owner_adjustments
from simcost.config import CLOSING_CALENDAR, DEFAULT_CALENDAR, Calendar
from simcost.functions.dates import month_label
from simcost.plans import invoices
from simcost.plans.billing import run_billing, write_itemised
from simcost.plans.costing import Costing
from simcost.plans.refresh import load_or_build_sim_catalog, update_snapshots
from simcost.session import stage, create_work_folder
from simcost.sources.extracts import export_table, scan_extract
from simcost.sources.publishing import SUMMARY, ReportPublisher
from simcost.sources.reports import ReportStore, export_snapshot, read_with_positions
from simcost.sources.store import SavedTable
from simcost.sources.tables import Tables
from simcost.suppliers import (
    AERIS,
    ESEYE,
    INTELLIGENT,
    SUPPLIER_NAMES,
    VODAFONE,
    WL,
    Supplier,
)

# This invoice was stored before its month ended and was later withdrawn by the supplier.
WITHDRAWN_INVOICES = [(VODAFONE.name, date(2016, 1, 1))]


def billing_run(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Ingest new invoices, write all reports and return row counts and totals by supplier-month."""
    tables = Tables(spark, data_dir)
    folder = create_work_folder(spark, "billing")
    reports = run_billing(
        tables, folder, SUPPLIER_NAMES, calendar.start, calendar.as_of
    )
    return reports.describe().drop("written_by")


def billing_late_invoices(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Bill stored invoices, then late arrivals from the inbox; `written_by` identifies the run."""
    tables = Tables(spark, data_dir)
    folder = create_work_folder(spark, "billing")
    billing_args = (tables, folder, SUPPLIER_NAMES, calendar.start, calendar.as_of)
    run_billing(*billing_args, land=False)
    reports = run_billing(
        *billing_args, land=False, inbox=tables["invoice_inbox"], refresh_sims=False
    )
    return reports.summaries("written_by")


def billing_publish(
    spark: SparkSession, data_dir: str, calendar: Calendar = CLOSING_CALENDAR
) -> DataFrame:
    """Run billing, publish all reports and snapshots, and return statistics per published path."""
    tables = Tables(spark, data_dir)
    folder = create_work_folder(spark, "billing")
    target = f"{folder}/published"
    run_billing(
        tables, folder, SUPPLIER_NAMES, calendar.start, calendar.as_of, publish=target
    )
    return ReportPublisher(spark, target).describe()


def billing_reissue(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Publish reports, reissue for new or corrected invoices, and return adjustments per owner."""
    tables = Tables(spark, data_dir)
    folder = create_work_folder(spark, "billing")
    target = f"{folder}/published"
    period = (calendar.start, calendar.as_of)
    bill_and_publish = partial(
        run_billing, tables, folder, SUPPLIER_NAMES, *period, land=False, publish=target
    )
    publisher = ReportPublisher(spark, target)
    bill_and_publish()
    previous_summaries_df = stage(publisher.summaries())
    # The delivery stays in the inbox, so the run after the reissue receives the same files again.
    for _ in range(2):
        bill_and_publish(
            inbox=tables["invoice_inbox"], reissue=True, refresh_sims=False
        )
    summary_listing_df = publisher.listing().where(f"kind = '{SUMMARY}'")
    return owner_adjustments(
        previous_summaries_df, publisher.summaries(), summary_listing_df
    )


def summary_report(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Aggregate each supplier's monthly charges by owner, product, device state and tariff."""
    reports = ReportStore(spark, create_work_folder(spark, "reports"))
    reports.write_summaries(Costing(Tables(spark, data_dir), calendar).summary)
    return reports.summaries()


def _itemise(
    spark: SparkSession, data_dir: str, supplier: Supplier, calendar: Calendar
) -> DataFrame:
    costing = Costing(Tables(spark, data_dir), calendar)
    folder = create_work_folder(spark, "reports")
    write_itemised(costing, folder, {supplier: calendar.months})
    return ReportStore(spark, folder).itemised(supplier)


def itemise_wl(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each WL invoice line with its tariff, and its device and owner matched by IMSI."""
    return _itemise(spark, data_dir, WL, calendar)


def itemise_intelligent(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each Intelligent line with its tariff, and its device and owner matched by SIM."""
    return _itemise(spark, data_dir, INTELLIGENT, calendar)


def itemise_aeris(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return monthly charges for each Aeris SIM, with its device and owner."""
    return _itemise(spark, data_dir, AERIS, calendar)


def itemise_eseye(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return monthly charges for each Eseye SIM, with its device and owner."""
    return _itemise(spark, data_dir, ESEYE, calendar)


def itemise_vodafone(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return monthly charges for each Vodafone SIM, with its device and owner.

    Devices are matched regardless of which SIM the registry records for them.
    """
    return _itemise(spark, data_dir, VODAFONE, calendar)


def itemised_charges(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Write all suppliers' attributed charges to one table partitioned by supplier and month."""
    partition_cols = ["supplier", "month"]
    table = SavedTable(spark, create_work_folder(spark, "charges"), partition_cols)
    itemised_df = Costing(Tables(spark, data_dir), calendar).itemised
    return table.replace(itemised_df.hint("rebalance", *partition_cols)).read()


def device_sim_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the supplier of each SIM installed in a device as JSON records."""
    device_sims_df = Costing(Tables(spark, data_dir)).sim_parts.drop("part_id")
    extract_path = export_table(device_sims_df, create_work_folder(spark, "extract"))
    return scan_extract(spark, extract_path, "product_imei string, sim string")


def device_snapshot(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Build month-end snapshots of each device's owner, SIM supplier, product and state."""
    folder = create_work_folder(spark, "snapshots")
    return update_snapshots(Tables(spark, data_dir), folder, calendar).read()


def device_snapshot_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build snapshots as of mid-2015, add the remaining months at year end, then rebuild March."""
    tables = Tables(spark, data_dir)
    folder = create_work_folder(spark, "snapshots")
    update_snapshots(tables, folder, replace(DEFAULT_CALENDAR, as_of=date(2015, 7, 15)))
    update_snapshots(tables, folder, DEFAULT_CALENDAR)
    store = update_snapshots(
        tables, folder, DEFAULT_CALENDAR, refresh=[date(2015, 3, 1)]
    )
    return store.read("built_by")


def ordered_snapshot_export(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Export snapshots as CSV sorted by IMEI and return each row with its position in its month."""
    # Stage the snapshot because range partitioning reads its input twice, once for sampling.
    snapshot_df = stage(Costing(Tables(spark, data_dir), calendar).snapshot)
    exported_df = read_with_positions(
        export_snapshot(snapshot_df, create_work_folder(spark, "export"))
    )
    return exported_df.withColumn(
        "month_label", month_label("month", "snapshot")
    ).selectExpr(
        "month",
        "month_label",
        "position",
        "product_imei",
        "entity",
        "sim",
        "product",
        "state",
    )


def sim_catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the WL and Intelligent SIM catalogs from the saved API responses."""
    return load_or_build_sim_catalog(
        Tables(spark, data_dir), create_work_folder(spark, "sims"), refresh=True
    )


def land_new_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the lines of WL and Intelligent invoices that are listed but not yet stored."""
    return invoices.land_new_invoices(
        Tables(spark, data_dir), create_work_folder(spark, "landing")
    )


def replace_corrected_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply inbox invoices and withdrawals to a copy of the line tables and return the changes."""
    tables = Tables(spark, data_dir)
    store = invoices.InvoiceStore(spark, create_work_folder(spark, "store"))
    store.put(tables.all_lines())
    return store.apply_delivery(tables["invoice_inbox"], WITHDRAWN_INVOICES)
