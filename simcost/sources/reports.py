"""CSV outputs for end users: itemised reports, summaries and snapshot exports."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simcost.files import Folder
from simcost.functions.money import MONEY, currency_of, money_sum
from simcost.operators.relational import sort_report
from simcost.operators.skew import get_shuffle_partitions
from simcost.operators.summary import (
    SUMMARY_COLUMNS,
    SUMMARY_KEYS,
    format_summary_report,
)
from simcost.operators.temporal import is_in_dates, unpack_months
from simcost.session import create_local_df, without_write_sort
from simcost.sources.store import ManifestLog, SavedTable
from simcost.suppliers import Supplier

# (supplier name, month): the granularity at which invoices arrive and reports are written.
SupplierMonth = tuple[str, date]

# Partition by copies of the key columns so that supplier and month remain in the CSV files.
REPORT_SUPPLIER = "report_supplier"
REPORT_MONTH = "report_month"
_PARTITION_KEYS = [REPORT_SUPPLIER, REPORT_MONTH]


class ReportStore:
    """Read and write reports in an output folder, overwriting only the affected partitions.

    If `compressed` is set, new reports are gzipped, which is useful when publishing the folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str, compressed: bool = False
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._codec = "gzip" if compressed else None
        self.summary_table = SavedTable(
            spark, f"{folder}/summaries", _PARTITION_KEYS, "csv", self._codec
        )

    def itemised_table(self, supplier: Supplier) -> SavedTable:
        folder = f"{self._folder}/itemised/{supplier.name}"
        return SavedTable(self._spark, folder, [REPORT_MONTH], "csv", self._codec)

    def begin_run(self) -> int:
        """Allocate the next run number for this folder. No-op runs also consume a number."""
        run_log = ManifestLog(Folder(self._spark, f"{self._folder}/runs"))
        run_number = run_log.latest()["version"] + 1
        run_log.commit({"version": run_number})
        return run_number

    def done(self) -> set[SupplierMonth]:
        """Return the supplier-months that have a summary report, even an empty one."""
        return set(self.summary_table.partitions())

    def write_itemised(
        self, supplier: Supplier, rows: DataFrame, months: Iterable[date] = ()
    ) -> None:
        """Write a report for each month in `rows`, and empty reports for `months` with no rows.

        No shuffle is performed: each task writes one part file for each month in its data.
        """
        output_df = without_write_sort(rows.withColumn(REPORT_MONTH, F.col("month")))
        self.itemised_table(supplier).replace(output_df, [(month,) for month in months])

    def write_summaries(
        self,
        summary_df: DataFrame,
        supplier_months: Iterable[SupplierMonth] = (),
        partition_metadata: Mapping[SupplierMonth, dict] | None = None,
    ) -> None:
        """Write a `cost_summary`, and empty reports for `supplier_months` with no rows.

        Each report is a single sorted file with one row per label combination, so its size does
        not scale with the fleet size.
        """
        partition_cols = {
            REPORT_SUPPLIER: F.col("supplier"),
            REPORT_MONTH: F.col("month"),
        }
        output_df = (
            format_summary_report(summary_df.withColumns(partition_cols))
            .repartition(get_shuffle_partitions(self._spark), *partition_cols)
            .sortWithinPartitions(*partition_cols, *SUMMARY_KEYS)
        )
        self.summary_table.replace(output_df, supplier_months, partition_metadata)

    def itemised(
        self, supplier: Supplier, months: Iterable[date] | None = None
    ) -> DataFrame:
        """Read a supplier's itemised reports, optionally filtered to `months`."""
        rows = self.itemised_table(supplier).read()
        if months is not None:
            rows = rows.where(is_in_dates(REPORT_MONTH, months))
        return rows.drop(REPORT_MONTH)

    def summaries(self, run_column: str | None = None) -> DataFrame:
        """Read all summaries, optionally adding the billing run that wrote each as `run_column`."""
        if not self.summary_table.exists():
            column_types = SUMMARY_COLUMNS | ({run_column: "int"} if run_column else {})
            return create_local_df(
                self._spark, [], ", ".join(map(" ".join, column_types.items()))
            )
        rows = self.summary_table.read()
        if run_column:
            runs_df = self.describe().select("supplier", "month", "written_by")
            rows = rows.join(
                F.broadcast(runs_df.toDF(*_PARTITION_KEYS, run_column)), _PARTITION_KEYS
            )
        return rows.drop(*_PARTITION_KEYS)

    def describe(self) -> DataFrame:
        """Return the run number, report row counts and totals for each completed supplier-month."""

        def extract_stats(metadata: dict) -> Iterator:
            for report in ("itemised", "summary"):
                yield metadata.get(f"{report}_rows", 0)
                yield Decimal(metadata.get(f"{report}_total", 0))

        partition_metadata = self.summary_table.notes()
        stats_df = create_local_df(
            self._spark,
            [
                (*key, metadata.get("run"), *extract_stats(metadata))
                for key, metadata in partition_metadata.items()
            ],
            f"supplier string, month date, written_by int, itemised_rows bigint, "
            f"itemised_total {MONEY}, summary_rows bigint, summary_total {MONEY}",
        )
        currency = currency_of().alias("currency")
        return stats_df.select("supplier", "month", currency, *stats_df.columns[2:])


def report_figures(rows: DataFrame, report: str) -> dict[SupplierMonth, dict]:
    """Compute row count and total metadata per supplier-month for an itemised or summary report."""
    stats = (
        rows.groupBy("supplier", "month")
        .agg(F.count("*"), money_sum("total"))
        .collect()
    )
    return {
        (supplier, month): {f"{report}_rows": count, f"{report}_total": str(total)}
        for supplier, month, count, total in stats
    }


def export_snapshot(snapshot: DataFrame, folder: str) -> SavedTable:
    """Export each month as CSV files that are sorted by IMEI when read in file name order."""
    export_table = SavedTable(snapshot.sparkSession, folder, [REPORT_MONTH], "csv")
    return export_table.replace(in_imei_order(snapshot))


def in_imei_order(snapshot: DataFrame, packed: bool = False) -> DataFrame:
    def add_report_month(rows: DataFrame) -> DataFrame:
        return (unpack_months(rows) if packed else rows).withColumn(
            REPORT_MONTH, F.col("month")
        )

    return sort_report(snapshot, [REPORT_MONTH], ["product_imei"], add_report_month)


def read_with_positions(export_table: SavedTable) -> DataFrame:
    """Read a snapshot export, adding each row's `position` in its month using per-file offsets."""
    rows = export_table.read(file_column="file").drop(REPORT_MONTH)
    month_window = Window.partitionBy("month").orderBy("file")
    file_offset = F.sum("count").over(month_window) - F.col("count")
    offsets_df = (
        rows.groupBy("month", "file")
        .count()
        .select("month", "file", file_offset.alias("earlier"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("month", "file").orderBy("product_imei")
    )
    return (
        rows.join(offsets_df, ["month", "file"])
        .withColumn("position", F.col("earlier") + row_number)
        .drop("file", "earlier")
    )
