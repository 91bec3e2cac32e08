"""Supplier invoice audits and reconciliation of billed amounts against the reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simcost.functions.money import MONEY, add_skip_null, money_sum, money_sums
from simcost.operators import eseye
from simcost.operators.charges import billed_amount, billed_lines
from simcost.operators.relational import (
    align_cost_components,
    get_latest_per_key,
    union_all,
)
from simcost.operators.skew import SplitWindow
from simcost.operators.summary import has_summary_keys
from simcost.suppliers import AERIS_LAYOUT, WL_LAYOUT, InvoiceLines, InvoiceLayout

# The charges that make up a line's billed total, for the layouts that provide both.
CHARGE_COLUMNS = {
    WL_LAYOUT: ("rental", "gprs", "gprsroam", "sms", "smsroam"),
    AERIS_LAYOUT: (
        "total_monthly_charges",
        "bill_total_traffic_charges",
        "bill_sms_mt_traffic_charges",
        "bill_sms_mo_traffic_charges",
    ),
}


def invoice_reconciliation(billed: DataFrame, itemised: DataFrame) -> DataFrame:
    """Reconcile each invoice's billed total with its summary total.

    `billed` holds the `billed_lines` of the itemised months. Invariant:
    summarised = billed - dropped + multiplied - without_tariff.
    """
    invoiced = billed.groupBy("supplier", "month").agg(
        F.expr("sum(billed) AS billed"),
        F.expr("sum(billed) FILTER (WHERE drop_reason IS NOT NULL) AS dropped"),
    )
    reported = itemised.groupBy("supplier", "month").agg(
        F.expr("sum(total) AS itemised"),
        F.expr("sum(total) FILTER (WHERE product_imei IS NULL) AS unattributed"),
        F.expr("sum(total) FILTER (WHERE tariff IS NULL) AS without_tariff"),
        F.sum(F.when(has_summary_keys(), F.col("total"))).alias("summarised"),
    )
    report_cols = ("itemised", "unattributed", "without_tariff", "summarised")
    amounts = [
        f"CAST(coalesce({c}, 0) AS {MONEY}) AS {c}"
        for c in ("billed", "dropped", *report_cols)
    ]
    return (
        align_cost_components([invoiced, reported], ["supplier", "month"], "left")
        .selectExpr("supplier", "month", *amounts)
        .selectExpr(
            "supplier",
            "month",
            "billed",
            "dropped",
            f"CAST(itemised - (billed - dropped) AS {MONEY}) AS multiplied",
            *report_cols,
        )
    )


def dropped_charges(lines: InvoiceLines) -> DataFrame:
    """Return the line count and amount excluded by the itemisation rules for each `reason`."""
    return (
        billed_lines(lines)
        .withColumnRenamed("drop_reason", "reason")
        .where("reason IS NOT NULL")
        .groupBy("supplier", "month", "reason")
        .agg(F.expr("count(*) AS line_count"), money_sum("billed").alias("amount"))
    )


def duplicate_invoice_lines(lines: InvoiceLines) -> DataFrame:
    """Find exact duplicate invoice lines and the `excess` billed for the extra copies."""

    def find_duplicates(layout: InvoiceLayout) -> DataFrame:
        return (
            lines[layout]
            .groupBy("supplier", "invoice_month", *(cell.name for cell in layout.cells))
            .agg(F.expr("min(line_id) AS first_line_id"), F.expr("count(*) AS copies"))
            .where("copies > 1")
            .withColumn("billed", billed_amount(layout))
            .selectExpr(
                "supplier",
                "invoice_month AS month",
                "first_line_id",
                "copies",
                f"CAST((copies - 1) * coalesce(billed, 0) AS {MONEY}) AS excess",
            )
        )

    return union_all(map(find_duplicates, lines))


def billed_total_mismatches(
    lines: InvoiceLines, tolerance: Decimal = Decimal("0.005")
) -> DataFrame:
    """Find lines whose billed total differs from their summed charges by more than `tolerance`."""

    def compare_totals(layout: InvoiceLayout) -> DataFrame:
        charge_cols = CHARGE_COLUMNS[layout]
        amounts = {
            "billed": billed_amount(layout).cast(MONEY),
            "expected": add_skip_null(*charge_cols),
        }
        return (
            lines[layout]
            .withColumns(amounts)
            .selectExpr(
                "supplier",
                "invoice_month AS month",
                "line_id",
                "billed",
                "expected",
                f"CAST(billed - expected AS {MONEY}) AS difference",
                " + ".join(f"int({c} IS NULL)" for c in charge_cols) + " AS null_terms",
            )
        )

    return union_all(map(compare_totals, CHARGE_COLUMNS)).where(
        F.abs("difference") > tolerance
    )


def double_charged_sims(itemised: DataFrame, sim_charges: DataFrame) -> DataFrame:
    """Find SIMs attributed in full to multiple devices and compute the overstated amount."""
    sim_keys = ["supplier", "month", "sim_key"]
    shared_sims = (
        itemised.where("sim_key IS NOT NULL")
        .groupBy(*sim_keys)
        .agg(
            F.expr("count(DISTINCT product_imei) AS devices"),
            F.expr("min(product_imei) AS first_imei"),
            F.expr("max(product_imei) AS last_imei"),
            # The set size is bounded by the number of owners in the registry.
            F.expr(
                "bigint(size(collect_set(IF(product_imei IS NULL, NULL, entity)))) AS owners"
            ),
            money_sum("total").alias("attributed"),
        )
        .where("devices > 1")
    )
    return shared_sims.join(
        sim_charges.selectExpr(*sim_keys, "total AS billed"), sim_keys
    ).withColumn("overstated", F.expr(f"CAST(attributed - billed AS {MONEY})"))


def eseye_tariff_audit(sim_list: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each SIM's tariff on the latest invoice with its latest entry in the SIM list."""
    listed = get_latest_per_key(
        sim_list.where("iccid IS NOT NULL"), ["iccid"], ["response_id", "position"]
    ).selectExpr("iccid", "package_id AS listed_tariff", "true AS listed")
    # A literal month enables predicate pushdown, so only that invoice is read in full.
    latest_month = (
        lines.where(eseye.drop_reason().isNull()).agg(F.max("invoice_month")).first()[0]
    )
    billed = eseye.sim_charges(lines.where(F.col("invoice_month") == latest_month))
    return align_cost_components([listed, billed], ["iccid"]).selectExpr(
        "iccid",
        "listed_tariff",
        "tariff AS billed_tariff",
        "total",
        """CASE WHEN listed IS NULL THEN 'not_listed'
                WHEN month IS NULL THEN 'not_billed'
                WHEN listed_tariff = tariff THEN 'match'
                WHEN listed_tariff != tariff THEN 'mismatch'
                ELSE 'unknown' END AS verdict""",
    )


def restated_owner_costs(reported: DataFrame, restated: DataFrame) -> DataFrame:
    """Compare each owner's monthly total under two rule sets, given the `cost_summary` of each."""
    group_keys = ["supplier", "month", "entity"]
    versions = [
        reported.selectExpr(*group_keys, "total AS reported"),
        restated.selectExpr(*group_keys, "total AS restated"),
    ]
    return (
        union_all(versions)
        .groupBy(*group_keys)
        .agg(*money_sums("reported", "restated"))
        .withColumn("difference", F.expr(f"CAST(restated - reported AS {MONEY})"))
    )


def audit_line_sample(
    lines: InvoiceLines, interval: int = 50, first_point: int = 25
) -> DataFrame:
    """Draw a monetary-unit sample: lines where a supplier's running total reaches a sampling point.

    The points are `first_point` and every `interval` currency units after it, so a line's
    selection probability is proportional to its amount.
    """
    if not 0 < first_point <= interval:
        raise ValueError("The first sampling point must lie within the first interval.")
    positive_lines = billed_lines(lines).where("billed > 0")
    window = SplitWindow(positive_lines, ["supplier"], ["line_id"])

    def count_points_up_to(amount: str) -> str:
        return f"(bigint({amount}) + {interval - first_point}) DIV {interval}"

    return (
        window.running_sum(positive_lines, "running_total", "billed")
        .selectExpr(
            "supplier",
            "line_id",
            "month",
            f"CAST(billed AS {MONEY}) AS billed",
            f"CAST(running_total AS {MONEY}) AS running_total",
            f"{count_points_up_to('running_total')} - {count_points_up_to('running_total - billed')} AS hits",
        )
        .where("hits > 0")
    )
