"""Data and SMS usage and charges per SIM, normalised to a common schema across suppliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simcost.functions.money import MONEY
from simcost.operators import aeris, eseye, vodafone
from simcost.operators.relational import first_in_file, union_all
from simcost.suppliers import AERIS, ESEYE, VODAFONE, WL_LAYOUT, InvoiceLines, Supplier

MEASURES = ("rental", "data_mb", "data_charge", "sms_sent", "sms_charge")


def compute_sim_monthly_usage(
    lines: InvoiceLines, tariffs: DataFrame, volumes: DataFrame
) -> DataFrame:
    """Return one row per supplier, month and `sim_key`, with its `tariff` and the `MEASURES`.

    Only domestic data and outbound SMS are included, as these have unit prices in the tariffs.
    `tariffs` comes from `get_billed_tariffs`; a WL or Intelligent billing number with zero or
    multiple tariffs gets a null tariff. `volumes` holds the usage volumes for Vodafone lines.
    Missing measures default to zero.
    """
    return union_all(
        [
            _aggregate_wl_usage(lines[WL_LAYOUT], tariffs),
            _aggregate_aeris_usage(lines[AERIS.layout]),
            _aggregate_eseye_usage(lines[ESEYE.layout]),
            _aggregate_vodafone_usage(lines[VODAFONE.layout], volumes),
        ]
    ).select("supplier", "month", "sim_key", "tariff", *MEASURES)


def _build_measure_columns(*agg_exprs: str) -> list[Column]:
    return [
        F.expr(f"CAST(coalesce({agg_expr}, 0) AS {MONEY}) AS {name}")
        for name, agg_expr in zip(MEASURES, agg_exprs, strict=True)
    ]


def _aggregate_per_sim(
    lines: DataFrame, supplier: Supplier, tariff: Column, *agg_exprs: str
) -> DataFrame:
    grouped = lines.groupBy("month", F.col(supplier.billed_by).alias("sim_key"))
    return grouped.agg(tariff, *_build_measure_columns(*agg_exprs)).withColumn(
        "supplier", F.lit(supplier.name)
    )


def _aggregate_wl_usage(lines: DataFrame, tariffs: DataFrame) -> DataFrame:
    unique_tariff = F.expr("IF(count(*) = 1, min(tariff_name), NULL) AS tariff")
    source_cols = ("rental", "gprs_usage", "gprs", "sms_usage", "sms")
    return (
        lines.where("ctn IS NOT NULL")
        .groupBy("supplier", F.col("invoice_month").alias("month"), "ctn")
        .agg(*_build_measure_columns(*(f"sum({column})" for column in source_cols)))
        .join(
            tariffs.groupBy("supplier", "ctn").agg(unique_tariff),
            ["supplier", "ctn"],
            "left",
        )
        .withColumnRenamed("ctn", "sim_key")
    )


def _aggregate_aeris_usage(lines: DataFrame) -> DataFrame:
    return _aggregate_per_sim(
        aeris.clean_lines(aeris.filter_billable_lines(lines)).where("imsi IS NOT NULL"),
        AERIS,
        first_in_file("tariff"),
        "sum(rental)",
        "sum(bill_pkt_kb) / 1024",
        "sum(data)",
        "sum(bill_sms_mo_msgs)",
        "sum(sms_mo)",
    )


def _aggregate_eseye_usage(lines: DataFrame) -> DataFrame:
    is_service = f"item_ref = '{eseye.SERVICE}'"
    return _aggregate_per_sim(
        eseye.clean_lines(lines)
        .where(F.col("iccid").isNotNull() & F.col("item_ref").isin(*eseye.COMPONENTS))
        .withColumn("tariff", F.expr(f"IF({is_service}, tariff, NULL)")),
        ESEYE,
        first_in_file("tariff"),
        f"sum(amount) FILTER (WHERE {is_service})",
        "sum(quantity) FILTER (WHERE item_ref = 'Data')",
        "sum(amount) FILTER (WHERE item_ref = 'Data')",
        "sum(quantity) FILTER (WHERE item_ref = 'SMS')",
        "sum(amount) FILTER (WHERE item_ref = 'SMS')",
    )


def _aggregate_vodafone_usage(lines: DataFrame, volumes: DataFrame) -> DataFrame:
    return _aggregate_per_sim(
        vodafone.with_component(vodafone.clean_lines(lines)).join(
            volumes, "line_id", "left"
        ),
        VODAFONE,
        vodafone.first_tariff(),
        "sum(amount) FILTER (WHERE component = 'rental')",
        "sum(data_mb) FILTER (WHERE component = 'data')",
        "sum(amount) FILTER (WHERE component = 'data')",
        "sum(messages) FILTER (WHERE component = 'sms')",
        "sum(amount) FILTER (WHERE component = 'sms')",
    )
