"""Aeris invoices: several lines per SIM, by zone and plan, with spreadsheet formula wrappers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simcost.functions.money import add_strict, money_sums
from simcost.functions.text import first_digit_run, is_not_in, unwrap_formula
from simcost.operators.relational import conform_columns, first_in_file

# Lines with this status, or on one of these plans, are not billable.
PROVISIONING = "PROV"
TRIAL_PLANS = ("90DAYSTRIAL_GLOBAL_10MB", "90DAYSTRIAL_GLOBAL")

_COLUMN_MAPPING = {
    "line_id": "line_id",
    "invoice_month": "month",
    "imsi": "imsi",
    "iccid": "iccid",
    "rate_plan_name": "tariff",
    "pool_name": "pool_name",
    "home_zone": "home_zone",
    "zone_name": "zone_name",
    "bill_status": "bill_status",
    "total_monthly_charges": "rental",
    "bill_total_traffic_charges": "data",
    "bill_sms_mo_traffic_charges": "sms_mo",
    "bill_sms_mt_traffic_charges": "sms_mt",
    "total_device_charges": "total",
    "bill_pkt_kb": "bill_pkt_kb",
    "bill_sms_mo_msgs": "bill_sms_mo_msgs",
    "bill_sms_mt_msgs": "bill_sms_mt_msgs",
}
_LABEL_COLUMNS = (
    "iccid",
    "tariff",
    "pool_name",
    "home_zone",
    "zone_name",
    "bill_status",
)
_MESSAGE_COLUMNS = ("bill_sms_mo_msgs", "bill_sms_mt_msgs")
_AMOUNT_COLUMNS = ("rental", "data", "sms_mo", "sms_mt", "sms", "total", "bill_pkt_kb")
SIM_COLUMNS = ("imsi", *_LABEL_COLUMNS, *_AMOUNT_COLUMNS, *_MESSAGE_COLUMNS)


def filter_billable_lines(lines: DataFrame, clean_first: bool = False) -> DataFrame:
    """Drop provisioning and trial lines.

    Raw plan names are compared, so a wrapped trial plan is billed unless `clean_first` is set.
    """
    plan = unwrap_formula("rate_plan_name") if clean_first else "rate_plan_name"
    return lines.where(
        is_not_in("bill_status", [PROVISIONING]) & is_not_in(plan, TRIAL_PLANS)
    )


def drop_reason() -> Column:
    """Return the reason a raw line's charge is excluded from reports, or null if it is included."""
    return (
        F.when(F.col("bill_status") == PROVISIONING, "provisioning")
        .when(F.col("rate_plan_name").isin(*TRIAL_PLANS), "trial")
        .when(F.col("imsi").isNull(), "no_sim")
    )


def standardise_column_names(lines: DataFrame) -> DataFrame:
    return conform_columns(lines, _COLUMN_MAPPING)


def clean_lines(lines: DataFrame) -> DataFrame:
    """Standardise column names and strip formula wrappers from the values."""
    unwrapped_cols = {
        name: unwrap_formula(name) for name in ("imsi", "tariff", "pool_name")
    }
    return standardise_column_names(lines).withColumns(
        {**unwrapped_cols, "iccid": first_digit_run("iccid")}
    )


def consolidate_by_sim(cleaned_lines: DataFrame) -> DataFrame:
    """Aggregate by month and IMSI, summing amounts and taking the first value of each label."""
    return (
        cleaned_lines.where("imsi IS NOT NULL")
        .groupBy("month", "imsi")
        .agg(
            *map(first_in_file, _LABEL_COLUMNS),
            *money_sums("rental", "data", "sms_mo", "sms_mt", "total", "bill_pkt_kb"),
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in _MESSAGE_COLUMNS
            ),
        )
    )


def sim_charges(lines: DataFrame, clean_first: bool = False) -> DataFrame:
    """Return monthly charges per SIM. `total` is as billed and may differ from its parts' sum."""
    sims = consolidate_by_sim(clean_lines(filter_billable_lines(lines, clean_first)))
    return sims.withColumn("sms", add_strict("sms_mo", "sms_mt")).selectExpr(
        "month", *SIM_COLUMNS
    )
