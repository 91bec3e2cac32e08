"""Publish reports and snapshots using the finance team's file naming convention.

    <target>/product_entity_state/14-Mar_product_entity_state.csv
    <target>/itemisations/WL/2014-03 (Mar) WL Itemised Report.csv
    <target>/summaries/WL/2014-03 (Mar) - WL - Summary Report.csv

Executors write CSV to a draft folder, and each output is then renamed to its final path: as a
single file, or as a folder of part files with headers if multiple tasks wrote it. A manifest tracks
the source version of each path, so only new and rebuilt reports are published. Replaced versions
are archived under `_superseded/` as an audit trail of what finance previously received.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import groupby
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from simcost.files import Folder
from simcost.functions.dates import file_names, month_label
from simcost.functions.money import MONEY, money_sum
from simcost.operators.relational import union_all
from simcost.operators.summary import SUMMARY_COLUMNS, SUMMARY_KEYS
from simcost.session import run_concurrently, create_local_df, without_write_sort
from simcost.sources.formats import READ_OPTIONS, WRITE_OPTIONS
from simcost.sources.reports import (
    REPORT_MONTH,
    REPORT_SUPPLIER,
    ReportStore,
    in_imei_order,
)
from simcost.sources.snapshots import SnapshotStore
from simcost.sources.store import ManifestLog, SavedTable
from simcost.suppliers import SUPPLIERS

SNAPSHOT = "snapshot"
ITEMISED = "itemised"
SUMMARY = "summary"

_FOLDERS = {
    SNAPSHOT: "product_entity_state",
    ITEMISED: "itemisations",
    SUMMARY: "summaries",
}
_LISTING_SCHEMA = (
    "path string, kind string, supplier string, month date, published_by int"
)


@dataclass(frozen=True)
class _Report:
    """Metadata for a saved report, including the table write that produced it."""

    supplier: str | None
    month: date
    partition: tuple
    source: str
    run: int | None


@dataclass(frozen=True)
class _ReportSeries:
    """The reports stored in one table. `arrange` distributes rows across the output files."""

    kind: str
    table: SavedTable
    arrange: Callable[[DataFrame], DataFrame]
    supplier: str | None = None

    @property
    def keys(self) -> list[str]:
        return (
            [REPORT_SUPPLIER, REPORT_MONTH] if self.kind == SUMMARY else [REPORT_MONTH]
        )

    def rows(self, partitions: Sequence[tuple]) -> DataFrame:
        if isinstance(self.table, SnapshotStore):
            return in_imei_order(
                self.table.packed(month for (month,) in partitions), packed=True
            )
        return self.arrange(
            self.table.read(only=partitions, as_text=self.kind != SNAPSHOT)
        )

    def reports(self) -> list[_Report]:
        versions = self.table.versions()
        partition_metadata = self.table.notes()
        return [
            _Report(
                partition[0] if self.kind == SUMMARY else self.supplier,
                partition[-1],
                partition,
                f"{versions[partition]}:{(folder or '').rpartition('attempt=')[2]}",
                partition_metadata[partition].get("run"),
            )
            for partition, folder in sorted(self.table.partitions().items())
        ]


class ReportPublisher:
    """Manages the published files under `target`. Concurrent publishers are not supported."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, target)
        self._manifests = ManifestLog(self._folder)

    def publish(
        self, reports: ReportStore, snapshots: SavedTable | None = None
    ) -> list[str]:
        """Publish new and rebuilt reports, summaries last, and return the paths written."""
        detail_series = [
            _ReportSeries(
                ITEMISED,
                reports.itemised_table(supplier),
                without_write_sort,
                supplier.name,
            )
            for supplier in SUPPLIERS
        ]
        if snapshots is not None:
            detail_series.append(_ReportSeries(SNAPSHOT, snapshots, in_imei_order))
        summary_series = [
            _ReportSeries(SUMMARY, reports.summary_table, _sort_by_summary_keys)
        ]
        return [
            *self._publish_together(detail_series),
            *self._publish_together(summary_series),
        ]

    def summaries(self) -> DataFrame:
        """Read all published summaries, with `month` as a date and a `published_by` column."""
        paths = [
            path for path, entry in self._entries().items() if entry["kind"] == SUMMARY
        ]
        schema = StructType.fromDDL(", ".join(map(" ".join, SUMMARY_COLUMNS.items())))
        listing_df = self.listing().select("path", "month", "published_by")
        summaries_df = self._read(paths, schema).drop("month")
        return summaries_df.join(F.broadcast(listing_df), "path").drop("path")

    def describe(self) -> DataFrame:
        """Read each published report and return its row count, distinct device count and total."""

        def get_schema_ddl(path: str) -> str:
            return entries[path]["schema"]

        entries = self._entries()
        report_dfs = [
            create_local_df(
                self._spark, [], f"path string, product_imei string, total {MONEY}"
            )
        ]
        for schema_ddl, paths in groupby(
            sorted(entries, key=get_schema_ddl), get_schema_ddl
        ):
            df = self._read(list(paths), StructType.fromDDL(schema_ddl))
            report_dfs.append(
                df.select(
                    *(name for name in report_dfs[0].columns if name in df.columns)
                )
            )
        stats_df = (
            union_all(report_dfs)
            .groupBy("path")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("product_imei").alias("devices"),
                money_sum("total").alias("total"),
            )
        )
        return (
            self.listing()
            .join(stats_df, "path", "left")
            .selectExpr(
                *(
                    "path",
                    "kind",
                    "supplier",
                    "month",
                    "coalesce(row_count, 0) AS row_count",
                ),
                f"IF(kind = '{SUMMARY}', NULL, coalesce(devices, 0)) AS devices",
                f"IF(kind = '{SNAPSHOT}', NULL, coalesce(total, 0)) AS total",
            )
        )

    def _entries(self) -> dict[str, dict]:
        return self._manifests.latest().get("published", {})

    def listing(self) -> DataFrame:
        """List each published `path` with its `kind`, `supplier`, `month` and, for summaries, run."""
        rows = [
            (
                path,
                entry["kind"],
                entry["supplier"],
                date.fromisoformat(entry["month"]),
                entry["run"],
            )
            for path, entry in self._entries().items()
        ]
        return create_local_df(self._spark, rows, _LISTING_SCHEMA)

    def _read(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_local_df(self._spark, [], f"{schema.toDDL()}, path string")
        reader = self._spark.read.options(**READ_OPTIONS["csv"]).schema(schema)
        path_pattern = rf".*/((?:{'|'.join(_FOLDERS.values())})/.+?\.csv)"
        full_paths = [f"{self._folder.path}/{p}" for p in paths]
        file_path_col = F.col("_metadata.file_path")
        # Extract report paths from a file listing so the regex runs once per file, not per row.
        paths_df = self._spark.read.load(full_paths, format="binaryFile").select(
            file_path_col.alias("_file"),
            F.regexp_extract(F.url_decode(file_path_col), path_pattern, 1).alias(
                "path"
            ),
        )
        reports_df = reader.csv(full_paths).withColumn("_file", file_path_col)
        return reports_df.join(F.broadcast(paths_df), "_file").drop("_file")

    def _publish_together(self, series_list: Sequence[_ReportSeries]) -> list[str]:
        results = run_concurrently(
            self._spark,
            [partial(self._publish_series, series) for series in series_list],
        )
        new_entries = {
            path: entry for entries in results for path, entry in entries.items()
        }
        if new_entries:
            version = self._manifests.latest()["version"] + 1
            self._manifests.commit(
                {"version": version, "published": self._entries() | new_entries}
            )
        return sorted(new_entries)

    def _publish_series(self, series: _ReportSeries) -> dict[str, dict]:
        entries = self._entries()
        pending_reports = {
            path: report
            for path, report in self._named(series.kind, series.reports()).items()
            if entries.get(path, {}).get("source") != report.source
            or not self._folder.exists(path)
        }
        if not pending_reports:
            return {}
        reports_df = series.rows(
            [report.partition for report in pending_reports.values()]
        )
        schema = StructType(
            [f for f in series.table.schema() if f.name not in series.keys]
        )
        with self._folder.temporary_child("_draft") as draft_folder:
            writer = reports_df.write.options(**WRITE_OPTIONS["csv"]).partitionBy(
                *series.keys
            )
            writer.csv(f"{draft_folder}/rows")
            for path, report in pending_reports.items():
                partition_path = "/".join(
                    f"{k}={v}" for k, v in zip(series.keys, report.partition)
                )
                self._put_in_place(
                    f"{draft_folder.rpartition('/')[2]}/rows/{partition_path}",
                    path,
                    schema,
                )
        common_fields = {"kind": series.kind, "schema": schema.toDDL()}
        return {
            path: dict(
                common_fields,
                supplier=r.supplier,
                month=str(r.month),
                source=r.source,
                run=r.run,
            )
            for path, r in pending_reports.items()
        }

    def _named(self, kind: str, reports: Sequence[_Report]) -> dict[str, _Report]:
        if kind == SNAPSHOT:
            name_col = F.concat(
                month_label("month", SNAPSHOT), F.lit(f"_{_FOLDERS[kind]}.csv")
            )
        else:
            name_col = F.concat_ws(
                "/", "supplier", file_names("month", "supplier")[f"{kind}_name"]
            )
        supplier_months = [(report.supplier, report.month) for report in reports]
        names_df = create_local_df(
            self._spark, supplier_months, "supplier string, month date"
        ).select(name_col)
        return dict(
            zip((f"{_FOLDERS[kind]}/{row[0]}" for row in names_df.collect()), reports)
        )

    def _put_in_place(self, draft_folder: str, path: str, schema: StructType) -> None:
        if not self._folder.exists(draft_folder):
            self._folder.create_text(
                f"{draft_folder}/part-00000.csv", ",".join(schema.names) + "\n"
            )
        part_files = self._folder.glob(f"{draft_folder}/*.csv")
        if self._folder.exists(path):
            self._folder.move(
                path, f"_superseded/{date.today()}-{uuid4().hex[:12]}/{path}"
            )
        self._folder.move(part_files[0] if len(part_files) == 1 else draft_folder, path)


def _sort_by_summary_keys(summaries: DataFrame) -> DataFrame:
    partition_cols = [REPORT_SUPPLIER, REPORT_MONTH]
    return summaries.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, *SUMMARY_KEYS
    )
