"""Normalise all suppliers' invoices to a common schema, before attribution to devices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simcost.functions.money import COSTS, currency_of, money_sum, plain_number
from simcost.functions.text import unwrap_apostrophes, unwrap_formula
from simcost.operators import aeris, eseye, vodafone, wl
from simcost.operators.relational import union_all
from simcost.operators.skew import SplitWindow, broadcast_if_small
from simcost.session import stage
from simcost.suppliers import (
    AERIS,
    AERIS_LAYOUT,
    ESEYE,
    ESEYE_LAYOUT,
    VODAFONE,
    VODAFONE_LAYOUT,
    WL_LAYOUT,
    InvoiceLines,
    InvoiceLayout,
)


def billed_amount(layout: InvoiceLayout) -> Column:
    """Return a raw line's billed amount, or null if it is missing or not numeric."""
    if layout == VODAFONE_LAYOUT:
        return plain_number("net_charge")
    columns = {
        WL_LAYOUT: "nettotal",
        AERIS_LAYOUT: "total_device_charges",
        ESEYE_LAYOUT: "amount",
    }
    return F.col(columns[layout])


def _sim_key_and_drop_reason(layout: InvoiceLayout) -> tuple[Column, Column]:
    if layout == AERIS_LAYOUT:
        return unwrap_formula("imsi"), aeris.drop_reason()
    if layout == ESEYE_LAYOUT:
        return unwrap_apostrophes("iccid"), eseye.drop_reason()
    if layout == VODAFONE_LAYOUT:
        return F.col("imsi"), vodafone.drop_reason()
    return F.col("ctn"), F.lit(None).cast("string")


def billed_lines(lines: InvoiceLines) -> DataFrame:
    """Union raw lines as `supplier`, `month`, `line_id`, `sim_key`, `billed` and `drop_reason`."""

    def to_common_schema(layout: InvoiceLayout) -> DataFrame:
        sim_key, drop_reason = _sim_key_and_drop_reason(layout)
        return lines[layout].select(
            "supplier",
            F.col("invoice_month").alias("month"),
            "line_id",
            sim_key.alias("sim_key"),
            billed_amount(layout).alias("billed"),
            drop_reason.alias("drop_reason"),
        )

    return union_all(map(to_common_schema, lines))


def get_invoice_months(lines: InvoiceLines) -> DataFrame:
    """Return the distinct (`supplier`, `month`) pairs in the invoice lines."""
    pairs = (
        df.selectExpr("supplier", "invoice_month AS month") for df in lines.values()
    )
    return union_all(pairs).distinct()


def compute_invoice_totals(lines: InvoiceLines) -> DataFrame:
    """Compute the line count (`lines`) and total amount (`billed`) per supplier and month."""
    return (
        billed_lines(lines)
        .groupBy("supplier", "month")
        .agg(F.expr("count(*) AS lines"), money_sum("billed").alias("billed"))
    )


def with_line_ids(
    lines: InvoiceLines, chunk_col: str, position_col: str
) -> InvoiceLines:
    """Add `line_id` to lines read in chunks (e.g. files or pages) and apply the line table schema.

    Within each invoice, `line_id` starts at 1 and is ordered by `chunk_col`, then `position_col`.
    """
    invoice_keys = ["supplier", "invoice_month"]
    lengths = stage(
        union_all(
            df.selectExpr(*invoice_keys, chunk_col, position_col)
            for df in lines.values()
        )
        .groupBy(*invoice_keys, chunk_col)
        .agg(F.max(position_col).alias("length"))
    )
    end_offsets = stage(
        SplitWindow(lengths, invoice_keys, [chunk_col]).running_sum(
            lengths, "last_id", "length"
        )
    )
    line_id = f"last_id - length + {position_col} AS line_id"
    return {
        layout: df.join(
            broadcast_if_small(end_offsets), [*invoice_keys, chunk_col]
        ).selectExpr(line_id, *invoice_keys, *(cell.name for cell in layout.cells))
        for layout, df in lines.items()
    }


def consolidate_charges(lines: InvoiceLines) -> DataFrame:
    """Aggregate charges per supplier, month and `sim_key`, with the invoice's `tariff`, if any."""
    supplier_modules = {
        AERIS_LAYOUT: (AERIS, aeris),
        ESEYE_LAYOUT: (ESEYE, eseye),
        VODAFONE_LAYOUT: (VODAFONE, vodafone),
    }

    def to_common_schema(layout: InvoiceLayout) -> DataFrame:
        if layout == WL_LAYOUT:
            charges_by_ctn = wl.sim_charges(lines[layout])
            return charges_by_ctn.selectExpr(
                "supplier", "month", "ctn AS sim_key", *COSTS
            )
        supplier, module = supplier_modules[layout]
        return module.sim_charges(lines[layout]).selectExpr(
            f"'{supplier.name}' AS supplier",
            "month",
            f"{supplier.billed_by} AS sim_key",
            "tariff",
            *(f"coalesce({name}, 0) AS {name}" for name in COSTS),
        )

    return union_all(map(to_common_schema, lines))


def sim_monthly_charges(lines: InvoiceLines) -> DataFrame:
    """Return monthly charges per supplier and SIM. Amounts are never null."""
    charges = consolidate_charges(lines).withColumn("currency", currency_of())
    return charges.selectExpr("supplier", "month", "sim_key", "currency", *COSTS)
