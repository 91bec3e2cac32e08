"""Invoice ingestion jobs for supplier API responses, delivered files and corrections."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simcost.functions.money import MONEY
from simcost.operators.catalog import find_new_invoices
from simcost.operators.charges import (
    get_invoice_months,
    compute_invoice_totals,
    with_line_ids,
)
from simcost.operators.relational import align_cost_components
from simcost.operators.vodafone import find_unparseable_charges
from simcost.plans.refresh import set_aside
from simcost.session import cached, run_concurrently, create_local_df
from simcost.sources.invoice_files import (
    bad_lines,
    validate_headers,
    validate_lines,
    count_lines,
    select_header_results,
    good_lines,
)
from simcost.sources.reports import SupplierMonth
from simcost.sources.responses import parse_invoice_lines, parse_invoice_list
from simcost.sources.store import SavedTable
from simcost.sources.tables import Tables
from simcost.suppliers import (
    LAYOUTS,
    WL_LAYOUT,
    InvoiceLines,
    InvoiceLayout,
    get_suppliers_by_name,
)

INVOICE_KEYS = ("supplier", "invoice_month")


def create_supplier_month_df(
    spark: SparkSession, supplier_months: Iterable[SupplierMonth]
) -> DataFrame:
    return create_local_df(
        spark, sorted(set(supplier_months)), "supplier string, month date"
    )


def rebalance_by_invoice(lines: DataFrame) -> DataFrame:
    return lines.hint("rebalance", *INVOICE_KEYS)


def land_new_invoices(tables: Tables, folder: str) -> DataFrame:
    """Ingest the WL and Intelligent invoices that are listed but not yet stored.

    Returns all lines in the landing table. Invoices with no parseable page remain pending. Those
    since loaded into the line table are removed from the landing table to avoid double billing.
    """
    spark = tables.spark
    responses = tables["api_responses"]
    landing_table = SavedTable(spark, f"{folder}/landed", INVOICE_KEYS)
    stored_keys = get_invoice_months(tables.all_lines([WL_LAYOUT])).collect()
    landing_table.withdraw(stored_keys)
    existing = create_supplier_month_df(
        spark, [*stored_keys, *landing_table.partitions()]
    )
    new_invoices = find_new_invoices(parse_invoice_list(responses), existing).collect()

    writes = [partial(set_aside, responses, folder, "invoice_list", "invoice_body")]
    if new_invoices or not landing_table.exists():
        writes.append(
            partial(
                landing_table.replace,
                rebalance_by_invoice(parse_invoice_lines(responses, new_invoices)),
            )
        )
    run_concurrently(spark, writes)
    return landing_table.read()


def list_unreadable_charges(
    lines: DataFrame, folder: str, months: Iterable[date] = ()
) -> SavedTable:
    """Write Vodafone lines with a non-numeric charge (treated as zero) to quarantine, by month.

    Partitions for any of `months` that no longer have such lines are cleared.
    """
    quarantine_table = SavedTable(
        lines.sparkSession, f"{folder}/quarantine/charges", ["invoice_month"]
    )
    unparseable = find_unparseable_charges(lines).hint("rebalance", "invoice_month")
    return quarantine_table.replace(unparseable, [(month,) for month in months])


def _build_quarantine_writes(
    headers: DataFrame, validated: DataFrame, folder: str
) -> list[partial]:
    """Return write tasks that quarantine a delivery's rejected files and invalid lines.

    Only the partitions for invoices in this delivery are overwritten.
    """
    supplier_months = headers.select("supplier", "month").distinct().collect()
    rejected_files = select_header_results(headers).where("NOT header_ok")
    rejects = {
        "files": rejected_files.withColumnRenamed("month", "invoice_month"),
        "lines": bad_lines(validated),
    }

    def write_rejects(kind: str) -> None:
        table = SavedTable(
            headers.sparkSession, f"{folder}/quarantine/{kind}", INVOICE_KEYS
        )
        table.replace(rebalance_by_invoice(rejects[kind]), supplier_months)

    return [partial(write_rejects, kind) for kind in rejects]


def validate_delivery(inbox: DataFrame, folder: str) -> DataFrame:
    """Quarantine invalid files and lines, and return valid and invalid line counts per file."""
    spark = inbox.sparkSession
    headers = validate_headers(inbox)
    validation_table = SavedTable(spark, f"{folder}/validation")
    with cached(validate_lines(inbox, headers).drop("cells")) as validated:
        write_counts = partial(
            validation_table.replace, count_lines(headers, validated)
        )
        run_concurrently(
            spark, [write_counts, *_build_quarantine_writes(headers, validated, folder)]
        )
    return validation_table.read()


def load_delivery(
    inbox: DataFrame, folder: str, layouts: Sequence[InvoiceLayout] = LAYOUTS
) -> dict[InvoiceLayout, DataFrame]:
    """Parse a delivery once, write valid lines by supplier and month, and quarantine the rest.

    Returns this delivery's valid lines, with `file_path` and `line_no`.
    """
    spark = inbox.sparkSession
    suppliers = [name for layout in layouts for name in layout.suppliers]
    headers = validate_headers(inbox).where(F.col("supplier").isin(suppliers))

    def write_valid_lines(validated: DataFrame, layout: InvoiceLayout) -> DataFrame:
        table = SavedTable(spark, f"{folder}/delivered/{layout.table}", INVOICE_KEYS)
        table.replace(rebalance_by_invoice(good_lines(validated, layout)))
        return (
            table.read("delivery")
            .where(f"delivery = {table.version()}")
            .drop("delivery")
        )

    with cached(validate_lines(inbox, headers)) as validated:
        writes = [partial(write_valid_lines, validated, layout) for layout in layouts]
        results = run_concurrently(
            spark, [*writes, *_build_quarantine_writes(headers, validated, folder)]
        )
    return dict(zip(layouts, results, strict=False))


def load_delivered_lines(inbox: DataFrame, folder: str) -> InvoiceLines:
    """Load a delivery and return its valid lines in the line tables' schemas."""
    return with_line_ids(load_delivery(inbox, folder), "file_path", "line_no")


class InvoiceStore:
    """Invoice lines partitioned by supplier and month, with atomic updates per partition."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self.tables = {
            layout: SavedTable(spark, f"{folder}/invoices/{layout.table}", INVOICE_KEYS)
            for layout in LAYOUTS
        }

    def lines(self) -> InvoiceLines:
        """Return a snapshot of the stored lines, unaffected by later changes to the store."""
        return {
            layout: table.read()
            for layout, table in self.tables.items()
            if table.exists()
        }

    def put(self, lines: InvoiceLines) -> None:
        """Write `lines`, overwriting the matching supplier-month partitions."""
        writes = [
            partial(self.tables[layout].replace, rebalance_by_invoice(df))
            for layout, df in lines.items()
        ]
        run_concurrently(self._spark, writes)

    def apply_delivery(
        self, inbox: DataFrame, withdrawn: Iterable[SupplierMonth] = ()
    ) -> DataFrame:
        """Upsert the invoices in `inbox` and delete those listed in `withdrawn`.

        Returns a change summary for every supplier-month. Writes are idempotent: reapplying the
        same delivery, e.g. after a failure, leaves the stored rows unchanged.
        """
        withdrawn = list(withdrawn)
        get_suppliers_by_name(supplier for supplier, _ in withdrawn)
        delivered = load_delivered_lines(inbox, self._folder)
        before = {
            **{layout: df.limit(0) for layout, df in delivered.items()},
            **self.lines(),
        }
        self.put(delivered)
        for table in self.tables.values():
            table.withdraw(withdrawn)

        def compute_totals(lines: InvoiceLines, suffix: str) -> DataFrame:
            renames = {"lines": f"lines_{suffix}", "billed": f"billed_{suffix}"}
            return compute_invoice_totals(lines).withColumnsRenamed(renames)

        summary_inputs = [
            compute_totals(before, "before"),
            compute_totals(self.lines(), "after"),
            get_invoice_months(delivered).withColumn("delivered", F.lit(True)),
        ]
        withdrawn_df = create_supplier_month_df(self._spark, withdrawn).withColumn(
            "withdrawn", F.lit(True)
        )
        return (
            align_cost_components(summary_inputs, ["supplier", "month"])
            .join(withdrawn_df, ["supplier", "month"], "left")
            .selectExpr(
                "supplier",
                "month",
                """CASE WHEN withdrawn THEN 'deleted'
                        WHEN delivered IS NULL THEN 'kept'
                        WHEN lines_before IS NULL THEN 'inserted'
                        ELSE 'replaced' END AS action""",
                "coalesce(lines_before, 0) AS lines_before",
                "coalesce(lines_after, 0) AS lines_after",
                f"CAST(coalesce(billed_before, 0) AS {MONEY}) AS billed_before",
                f"CAST(coalesce(billed_after, 0) AS {MONEY}) AS billed_after",
            )
        )
