"""Streaming jobs that process incoming invoice files and invoice lines."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simcost.config import DEFAULT_RULES, Calendar, Rules
from simcost.functions.money import COSTS, MONEY, money_sums, plain_number
from simcost.operators import vodafone
from simcost.operators.attribution import attribute_charges, fill_missing_labels
from simcost.operators.relational import union_all
from simcost.operators.skew import SplitWindow, broadcast_if_small
from simcost.operators.summary import SUMMARY_KEYS, has_summary_keys
from simcost.operators.temporal import is_in_dates, within
from simcost.plans.costing import Costing
from simcost.plans.invoices import INVOICE_KEYS, rebalance_by_invoice
from simcost.plans.refresh import update_snapshots
from simcost.session import cached, run_concurrently
from simcost.sources.invoice_files import (
    bad_lines,
    validate_headers,
    validate_lines,
    select_header_results,
    good_lines,
    number_lines,
    with_split_positions,
)
from simcost.sources.reports import ReportStore
from simcost.sources.tables import Tables
from simcost.streaming.job import BatchTable, StreamJob
from simcost.suppliers import LAYOUTS, VODAFONE


def watch_invoice_folder(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read files arriving under `folder` as a text stream for `InvoiceIngest`.

    Files must be moved into the folder once complete, not written in place.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return with_split_positions(reader.text(folder))


class InvoiceIngest(StreamJob):
    """Ingest each invoice file exactly once and quarantine its invalid lines.

    Accepts the output of `watch_invoice_folder`, or any stream of inbox rows that never splits a
    file across micro-batches.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.files = BatchTable(spark, f"{folder}/files")
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")
        self.lines = {
            layout: BatchTable(
                spark, f"{folder}/{layout.table}", partition_by=INVOICE_KEYS
            )
            for layout in LAYOUTS
        }

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        inbox_df = batch_df if "line_no" in batch_df.columns else number_lines(batch_df)
        headers_df = validate_headers(inbox_df)
        with cached(validate_lines(inbox_df, headers_df)) as validated_df:
            outputs = [
                (self.files, select_header_results(headers_df)),
                (self.quarantine, bad_lines(validated_df)),
                *(
                    (t, rebalance_by_invoice(good_lines(validated_df, layout)))
                    for layout, t in self.lines.items()
                ),
            ]
            run_concurrently(
                self.spark,
                [partial(table.write, df, batch_id) for table, df in outputs],
            )

    def result(self) -> DataFrame:
        """Count received and rejected files, and loaded and quarantined lines, by supplier-month."""

        def read_with_status(table: BatchTable, status: str) -> DataFrame:
            return table.read().selectExpr(
                "supplier", "invoice_month AS month", f"'{status}' AS kind"
            )

        dfs = [
            self.files.read().select("supplier", "month", "header_ok"),
            read_with_status(self.quarantine, "quarantined"),
            *(read_with_status(table, "loaded") for table in self.lines.values()),
        ]
        return (
            union_all(dfs)
            .groupBy("supplier", "month")
            .agg(
                F.expr("count(header_ok) AS files"),
                F.expr("count_if(NOT header_ok) AS refused_files"),
                F.expr("count_if(kind = 'loaded') AS loaded_lines"),
                F.expr("count_if(kind = 'quarantined') AS quarantined_lines"),
            )
        )


class VodafoneSummary(StreamJob):
    """Incrementally update the Vodafone summary reports as invoice lines arrive in any order.

    Lines are aggregated by SIM and usage type and stored by month. Each batch retracts the affected
    SIMs' previous charges from the running totals and adds their updated charges. This also regroups
    a SIM when a late-arriving line changes its tariff. Other SIMs are not pivoted or joined again.
    """

    _GROUP = ("month", "supplier", *SUMMARY_KEYS)

    def __init__(
        self,
        tables: Tables,
        folder: str,
        calendar: Calendar,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(tables.spark, folder)
        snapshot_df = update_snapshots(tables, folder, calendar, rules).read()
        self._devices = Costing(
            tables, calendar, rules, saved_snapshot=snapshot_df
        ).devices
        self._calendar = calendar
        self._rules = rules
        create_monthly_table = partial(BatchTable, self.spark, period="month")
        self.items = create_monthly_table(
            f"{folder}/items", vodafone.consolidate_by_usage
        )
        self.totals = create_monthly_table(f"{folder}/totals", self._add_up)
        self.reports = ReportStore(self.spark, folder)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return vodafone.clean_lines(stream_df).where(within(self._calendar))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_items_df = self.items.write(
            vodafone.consolidate_by_usage(batch_df), batch_id
        )
        months = self.items.periods_of(batch_id)
        sims_df = broadcast_if_small(new_items_df.select("month", "imsi"))
        previous_items_df = self.items.before(
            batch_id, matching=sims_df, periods=months
        )
        items_by_sign = {1: new_items_df}
        if previous_items_df is not None:
            items_by_sign = {
                1: new_items_df.unionByName(previous_items_df),
                -1: previous_items_df,
            }
        charges_df = union_all(
            vodafone.pivot_usage_charges(items_df).withColumn("count", F.lit(sign))
            for sign, items_df in items_by_sign.items()
        )
        self.totals.write(self._changes(charges_df, sims_df, months), batch_id)
        summary_df = self.totals.read(periods=months).where("count > 0")
        self.reports.write_summaries(
            summary_df, [(VODAFONE.name, month) for month in months]
        )

    def result(self) -> DataFrame:
        return self.reports.summaries()

    def _changes(
        self, charges_df: DataFrame, sims_df: DataFrame, months: Sequence[date]
    ) -> DataFrame:
        """Compute summary row deltas from charges with a `count` of 1 (add) or -1 (retract)."""
        snapshot_df = self._devices.snapshot.where(is_in_dates("month", months))
        devices = self._devices._replace(
            snapshot=snapshot_df.join(sims_df, sims_df.columns, "semi")
        )
        supplier_charges_df = charges_df.withColumn("supplier", F.lit(VODAFONE.name))
        attributed_df = fill_missing_labels(
            attribute_charges(supplier_charges_df, devices, [VODAFONE]), [VODAFONE]
        )
        if not self._rules.keep_null_keys:
            attributed_df = attributed_df.where(has_summary_keys())
        return self._add_up(
            attributed_df.withColumns(
                {c: F.expr(f"IF(count > 0, {c}, -{c})") for c in COSTS}
            )
        )

    def _add_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._GROUP).agg(
            F.expr("sum(count) AS count"), *money_sums(*COSTS)
        )


class SpendAlerts(StreamJob):
    """Emit one alert per limit, at the first Vodafone line where a SIM's monthly spend exceeds it.

    Batches must arrive in `line_id` order; rows within a batch may be in any order.
    """

    _SIM = ("month", "imsi")

    def __init__(
        self, spark: SparkSession, folder: str, limits: Sequence[int] = (5, 20, 100)
    ) -> None:
        super().__init__(spark, folder)
        self._limits = list(limits)
        self._balances = BatchTable(
            spark, f"{folder}/balances", self._subtotal, period="month"
        )
        self.alerts = BatchTable(
            spark, f"{folder}/alerts", lambda df: df, period="month"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.withColumn("amount", plain_number("net_charge"))
            .where("imsi IS NOT NULL AND product IS NOT NULL AND amount IS NOT NULL")
            .selectExpr("invoice_month AS month", "imsi", "line_id", "amount")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        subtotals_df = self._balances.write(self._subtotal(batch_df), batch_id)
        months = self._balances.periods_of(batch_id)
        sims_df = subtotals_df.select(*self._SIM)

        # Seed the running sum with each SIM's prior spend, as one row that sorts before this batch.
        opening_balances_df = self._balances.before(
            batch_id, matching=sims_df, periods=months
        )
        lines_df = (
            batch_df
            if opening_balances_df is None
            else batch_df.unionByName(opening_balances_df)
        )
        alerts_df = (
            SplitWindow(batch_df, self._SIM, ["line_id"])
            .running_sum(lines_df, "spent", "amount")
            .withColumn("spend_limit", F.explode(F.lit(self._limits)))
            .where("spent > spend_limit")
            .groupBy(*self._SIM, "spend_limit")
            .agg(
                F.expr("min(line_id) AS line_id"),
                F.expr(f"CAST(min_by(spent, line_id) AS {MONEY}) AS running_total"),
            )
        )
        if (
            existing_alerts_df := self.alerts.before(batch_id, periods=months)
        ) is not None:
            alerts_df = alerts_df.join(
                existing_alerts_df, [*self._SIM, "spend_limit"], "left_anti"
            )
        self.alerts.write(alerts_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _subtotal(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.groupBy(*self._SIM).agg(
            F.expr("max(line_id) AS line_id"), *money_sums("amount")
        )
