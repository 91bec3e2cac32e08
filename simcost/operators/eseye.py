"""Transform Eseye invoices, which have one line per charged item and single-quoted identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simcost.functions.money import MONEY, add_skip_null, money_sums
from simcost.functions.text import translate_value, unwrap_apostrophes
from simcost.operators.relational import first_in_file, first_value_line_id

SERVICE = "Service"

# Maps each item type to its cost component. Other types are excluded from reports.
COMPONENTS = {SERVICE: "rental", "Data": "data", "SMS": "sms", "APISMSMT": "sms"}

# Output column names for each component's amount, quantity and rate.
_PIVOT_COLUMNS = {
    "rental": {
        "amount": "rental",
        "quantity": "service_quantity",
        "rate": "service_rate",
    },
    "data": {"amount": "data", "quantity": "data_quantity", "rate": "data_rate"},
    "sms": {"amount": "sms", "quantity": "sms_quantity", "rate": "sms_rate"},
}


def drop_reason() -> Column:
    """Return the reason a raw line's charge is excluded from reports, or null if it is included."""
    return F.when(F.col("iccid").isNull(), "no_sim").when(
        translate_value("item_ref", COMPONENTS).isNull(), "other_type"
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Standardise the `month` and `tariff` column names and unquote `iccid` and `tariff`."""
    renamed = lines.withColumnsRenamed(
        {"invoice_month": "month", "package_id": "tariff"}
    )
    return renamed.withColumns(
        {name: unwrap_apostrophes(name) for name in ("iccid", "tariff")}
    )


def consolidate_by_item(cleaned_lines: DataFrame) -> DataFrame:
    """Aggregate lines per month, SIM and item type, preserving the input column names."""
    return (
        cleaned_lines.where("iccid IS NOT NULL AND item_ref IS NOT NULL")
        .groupBy("month", "iccid", "item_ref")
        .agg(
            first_value_line_id("tariff"),
            first_in_file("tariff"),
            first_in_file("currency"),
            *money_sums("quantity", "rate", "amount"),
        )
    )


def pivot_item_charges(items: DataFrame) -> DataFrame:
    """Pivot cost components into columns per SIM and month. A component with no items is null.

    Cleaned lines and consolidated items give the same result; passing lines avoids a shuffle.
    """
    agg_exprs = [
        F.expr(
            f"CAST(sum(IF(component = '{component}', coalesce({measure}, 0), NULL)) AS {MONEY})"
            f" AS {output_col}"
        )
        for component, output_cols in _PIVOT_COLUMNS.items()
        for measure, output_col in output_cols.items()
    ]
    return (
        items.where(F.col("iccid").isNotNull() & F.col("item_ref").isin(*COMPONENTS))
        .withColumn("component", translate_value("item_ref", COMPONENTS))
        .withColumn("tariff", F.expr("IF(component = 'rental', tariff, NULL)"))
        .groupBy("month", "iccid")
        .agg(first_in_file("tariff"), *agg_exprs)
    )


def sim_charges(lines: DataFrame) -> DataFrame:
    """Compute monthly charges per SIM, taking the tariff from its service line."""
    pivoted = pivot_item_charges(clean_lines(lines))
    return pivoted.withColumn("total", add_skip_null("rental", "data", "sms"))
