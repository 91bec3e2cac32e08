"""Build the summary report of monthly cost by owner, product, device state and tariff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simcost.functions.dates import month_label
from simcost.functions.money import COSTS, MONEY, currency_of, money_sums

SUMMARY_KEYS = ("entity", "product", "state", "tariff")

# Schema of the published report, in column order.
SUMMARY_COLUMNS = {
    "entity": "string",
    "supplier": "string",
    "product": "string",
    "state": "string",
    "tariff": "string",
    "count": "bigint",
    "rental": MONEY,
    "sms": MONEY,
    "data": MONEY,
    "total": MONEY,
    "month": "string",
    "currency": "string",
}


def has_summary_keys() -> Column:
    """Return a predicate that checks that all `SUMMARY_KEYS` of an itemised row are non-null."""
    return F.expr(" AND ".join(f"{key} IS NOT NULL" for key in SUMMARY_KEYS))


def cost_summary(itemised: DataFrame, keep_null_keys: bool = False) -> DataFrame:
    """Sum costs by month, supplier and `SUMMARY_KEYS`. `count` counts non-null totals, not SIMs."""
    df = itemised if keep_null_keys else itemised.where(has_summary_keys())
    return df.groupBy("month", "supplier", *SUMMARY_KEYS).agg(
        F.expr("count(total) AS count"), *money_sums(*COSTS)
    )


def format_summary_report(summary: DataFrame) -> DataFrame:
    """Convert `cost_summary` output to the published schema, with any extra columns last."""
    extra_cols = [column for column in summary.columns if column not in SUMMARY_COLUMNS]
    derived_cols = {"month": month_label("month", "summary"), "currency": currency_of()}
    return summary.withColumns(derived_cols).selectExpr(*SUMMARY_COLUMNS, *extra_cols)
