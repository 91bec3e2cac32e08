"""Vodafone invoices: one line per charge, with a usage type and the amount stored as a string."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simcost.functions.money import MONEY, add_skip_null, money_sums, plain_number
from simcost.functions.text import translate_value
from simcost.operators.relational import first_in_file, first_value_line_id

# Maps usage types to cost components. Unmapped types are not reported.
COMPONENTS = {
    "Recurring Charge": "rental",
    "Non Recurring Charge": "rental",
    "Packet Data Usage": "data",
    "SMS MO": "sms",
}


def drop_incomplete_lines(lines: DataFrame) -> DataFrame:
    """Drop check lines (null product) and lines with a null IMSI or usage type."""
    return lines.where(
        "product IS NOT NULL AND imsi IS NOT NULL AND usage_type_desc IS NOT NULL"
    )


def drop_reason() -> Column:
    """Return the reason a raw line's charge is excluded from reports, or null if it is included."""
    return (
        F.when(F.col("product").isNull(), "no_product")
        .when(F.col("imsi").isNull(), "no_sim")
        .when(translate_value("usage_type_desc", COMPONENTS).isNull(), "other_type")
    )


def find_unparseable_charges(lines: DataFrame) -> DataFrame:
    """Return complete lines with a non-numeric charge. Cleaning keeps these with a zero amount."""
    return drop_incomplete_lines(lines).where(plain_number("net_charge").isNull())


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop incomplete lines, standardise column names and parse the charge into `amount`."""
    return (
        drop_incomplete_lines(lines)
        .withColumn("amount", plain_number("net_charge"))
        .selectExpr(
            "invoice_month AS month",
            "imsi",
            "usage_type_desc AS usage",
            "line_id",
            "tariff_name AS tariff",
            "product AS service",
            "coalesce(amount, 0) AS amount",
        )
    )


def consolidate_by_usage(cleaned: DataFrame) -> DataFrame:
    """Aggregate to one row per month, SIM and usage type, keeping the cleaned line columns.

    `line_id` identifies the line the tariff came from, so separately consolidated batches of an
    invoice can be pivoted together regardless of processing order.
    """
    return cleaned.groupBy("month", "imsi", "usage").agg(
        first_value_line_id("tariff"),
        first_in_file("tariff"),
        first_in_file("service"),
        *money_sums("amount"),
    )


def first_tariff() -> Column:
    """Aggregate to the first non-null tariff of the first usage type in sort order, else null."""
    return F.expr(
        "min(struct(usage, tariff IS NULL, line_id, tariff)).tariff AS tariff"
    )


def with_component(items: DataFrame) -> DataFrame:
    return items.withColumn("component", translate_value("usage", COMPONENTS))


def pivot_usage_charges(items: DataFrame) -> DataFrame:
    """Pivot cost components into columns, with one row per month and SIM.

    SIMs with only unmapped usage types are kept with null components. Cleaned lines and
    consolidated items give the same result; passing cleaned lines avoids a shuffle.
    """
    component_sums = [
        F.expr(
            f"CAST(sum(IF(component = '{name}', amount, NULL)) AS {MONEY}) AS {name}"
        )
        for name in ("rental", "data", "sms")
    ]
    return (
        with_component(items)
        .groupBy("month", "imsi")
        .agg(first_tariff(), *component_sums)
        .withColumn("total", add_skip_null("rental", "data", "sms"))
    )


def sim_charges(lines: DataFrame) -> DataFrame:
    """Compute monthly charges per SIM."""
    return pivot_usage_charges(clean_lines(lines))
