"""Month-end close: accruals for late invoices and adjustments for corrected invoices."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simcost.config import Calendar
from simcost.functions.money import MONEY, currency_of, money_sums
from simcost.operators.charges import get_invoice_months
from simcost.operators.relational import union_all
from simcost.operators.temporal import is_in_dates
from simcost.plans.costing import Costing
from simcost.session import create_local_df, stage


def missing_invoices(
    invoice_months: Iterable[tuple[str, date]], calendar: Calendar
) -> list[tuple[str, date, date]]:
    """List each supplier's unbilled completed months, each with its latest prior billed month."""
    billed, missing = set(invoice_months), []
    for supplier in sorted({supplier for supplier, _ in billed}):
        basis_month = None
        for month in calendar.months:
            if (supplier, month) in billed:
                basis_month = month
            elif basis_month:
                missing.append((supplier, month, basis_month))
    return missing


def missing_invoice_accruals(costing: Costing) -> DataFrame:
    """Estimate each owner's accrued cost for months with a missing invoice.

    Each device accrues the mean device cost for its supplier and product in the last billed month,
    falling back to the supplier-wide mean for new products. The invoice scan is limited to those
    basis months.
    """
    tables = costing.tables
    invoice_months = map(tuple, get_invoice_months(tables.all_lines()).collect())
    missing = missing_invoices(invoice_months, costing.calendar)
    missing_df = create_local_df(
        tables.spark, missing, "supplier string, month date, basis_month date"
    )
    basis_months = {basis_month for _, _, basis_month in missing}
    snapshot = stage(
        costing.snapshot.where(
            is_in_dates("month", basis_months | {m for _, m, _ in missing})
        )
    )
    lines = {
        k: df.where(is_in_dates("invoice_month", basis_months))
        for k, df in tables.all_lines().items()
    }
    basis_costing = Costing(
        tables.with_lines(lines), costing.calendar, costing.rules, snapshot
    )

    devices = snapshot.selectExpr(
        "sim AS supplier", "month", "product_imei", "entity", "product"
    )
    costs = basis_costing.itemised.groupBy("supplier", "month", "product_imei").agg(
        *money_sums("total")
    )
    mean_cost = F.expr("double(sum(coalesce(total, 0))) / count(*)")
    rates = stage(
        devices.where(is_in_dates("month", basis_months))
        .join(costs, ["supplier", "month", "product_imei"], "left")
        .rollup("supplier", "month", "product")
        .agg(F.grouping_id().alias("level"), mean_cost.alias("rate"))
        .selectExpr(
            "supplier",
            "month AS basis_month",
            "struct(product) AS kind",
            "level",
            "rate",
        )
    )
    supplier_rates = rates.where("level = 1").selectExpr(
        "supplier", "basis_month", "rate AS overall"
    )
    return (
        devices.join(F.broadcast(missing_df), ["supplier", "month"])
        .groupBy(
            "supplier",
            "month",
            "basis_month",
            "entity",
            F.struct("product").alias("kind"),
        )
        .count()
        .join(rates.where("level = 0"), ["supplier", "basis_month", "kind"], "left")
        .join(supplier_rates, ["supplier", "basis_month"], "left")
        .groupBy(
            "supplier",
            "month",
            "entity",
            currency_of().alias("currency"),
            "basis_month",
        )
        .agg(
            F.expr("sum(count) AS devices"),
            F.expr("sum(count * coalesce(rate, overall, 0)) AS accrued"),
        )
    )


def owner_adjustments(
    before: DataFrame, after: DataFrame, publishers: DataFrame
) -> DataFrame:
    """Compare each owner's total across two published versions and compute the adjustment.

    `before` and `after` are summary rows. `publishers` maps (supplier, month) to `published_by`.
    """
    keys = ["supplier", "month", "entity", "currency"]
    versions = [
        before.selectExpr(*keys, "total AS total_before"),
        after.selectExpr(*keys, "total AS total_after"),
    ]
    return (
        union_all(versions)
        .groupBy(*keys)
        .agg(*money_sums("total_before", "total_after"))
        .withColumn(
            "adjustment", F.expr(f"CAST(total_after - total_before AS {MONEY})")
        )
        .join(
            publishers.select("supplier", "month", "published_by"),
            ["supplier", "month"],
        )
    )
