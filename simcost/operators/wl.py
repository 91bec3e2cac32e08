"""WL and Intelligent invoices: one line per billing number, with separate domestic and roaming charges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simcost.functions.money import MONEY, add_skip_null, add_strict, money_sum


def compute_line_charges(lines: DataFrame) -> DataFrame:
    """Compute charges per line, using the standard column names.

    A component is null if either its domestic or its roaming charge is null.
    """
    return lines.withColumns(
        {
            "rental": F.col("rental").cast(MONEY),
            "data": add_strict("gprs", "gprsroam"),
            "sms": add_strict("sms", "smsroam"),
            "total": F.col("nettotal").cast(MONEY),
        }
    ).selectExpr(
        "invoice_month AS month",
        "supplier",
        "line_id",
        "ctn",
        "rental",
        "data",
        "sms",
        "total",
        "CAST(gprs_usage AS decimal(28,6)) AS data_usage",
        "sms_usage",
    )


def sim_charges(lines: DataFrame) -> DataFrame:
    """Aggregate monthly usage and charges per billing number, treating nulls as zero."""
    return (
        lines.where("ctn IS NOT NULL")
        .withColumnRenamed("invoice_month", "month")
        .groupBy("supplier", "month", "ctn")
        .agg(
            money_sum("rental").alias("rental"),
            money_sum(add_skip_null("gprs", "gprsroam")).alias("data"),
            money_sum(add_skip_null("sms", "smsroam")).alias("sms"),
            money_sum("nettotal").alias("total"),
            money_sum("gprs_usage").alias("mb"),
            F.expr("coalesce(sum(sms_usage), 0) AS messages"),
        )
    )
