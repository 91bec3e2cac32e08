"""Queries that apply the column functions to tables. Each takes a session and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simcost.functions import dates, money, text
from simcost.operators.charges import get_invoice_months
from simcost.sources.responses import parse_invoice_list
from simcost.sources.tables import Tables
from simcost.suppliers import AERIS_LAYOUT, ESEYE_LAYOUT


def first_digit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned ICCID for each Aeris line."""
    return Tables(spark, data_dir)["aeris_lines"].select(
        "line_id",
        F.col("iccid").alias("delivered"),
        text.first_digit_run("iccid").alias("iccid"),
    )


def strip_wrappers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SIM key and tariff for each Aeris and Eseye line, with wrappers stripped."""
    tables = Tables(spark, data_dir)
    aeris_df = tables.lines(AERIS_LAYOUT).select(
        "supplier", "line_id", *map(text.unwrap_formula, ("imsi", "rate_plan_name"))
    )
    eseye_df = tables.lines(ESEYE_LAYOUT).select(
        "supplier", "line_id", *map(text.unwrap_apostrophes, ("iccid", "package_id"))
    )
    return aeris_df.union(eseye_df).toDF("supplier", "line_id", "sim_key", "tariff")


def add_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum home and roaming charges for each WL and Intelligent line; null if either is null."""
    return Tables(spark, data_dir)["wl_lines"].select(
        "line_id",
        money.add_strict("gprs", "gprsroam").alias("data"),
        money.add_strict("sms", "smsroam").alias("sms"),
    )


def add_skip_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sent and received SMS charges for each Aeris line, treating nulls as zero."""
    sms_total = money.add_skip_null(
        "bill_sms_mo_traffic_charges", "bill_sms_mt_traffic_charges"
    )
    return Tables(spark, data_dir)["aeris_lines"].select(
        "line_id", sms_total.alias("sms")
    )


def billing_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed invoice with its billing month."""
    return parse_invoice_list(Tables(spark, data_dir)["api_responses"])


def month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report labels and file names for each invoiced month."""
    labels = {
        f"{style}_label": dates.month_label("month", style)
        for style in ("summary", "snapshot")
    }
    invoiced_months = get_invoice_months(Tables(spark, data_dir).all_lines())
    return invoiced_months.withColumns(
        {**labels, **dates.file_names("month", "supplier")}
    )
