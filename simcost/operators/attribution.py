"""Attribute charges to the devices that incurred them, and so to their owners."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simcost.functions.text import translate_value
from simcost.operators.skew import salted_left_join
from simcost.operators.temporal import is_in_dates
from simcost.suppliers import FallbackLabels, Supplier


class DeviceSnapshots(NamedTuple):
    """Month-end snapshots and their hot keys: identifiers, such as all zeros, many devices share.

    If there are hot keys the snapshot is read twice, so it should be materialised. If `packed`,
    it is in the format produced by `pack_months`.
    """

    snapshot: DataFrame
    hot_identifiers: DataFrame | None = None
    packed: bool = False


def _is_billable_by(supplier: Supplier) -> Column:
    return F.col("sim") == supplier.name if supplier.own_devices_only else F.lit(True)


def expand_devices_by_supplier(
    snapshot: DataFrame, suppliers: Sequence[Supplier]
) -> DataFrame:
    """Explode each device into one row per `supplier` that may bill it, with its `match_key`."""
    supplier_keys = [
        F.when(
            _is_billable_by(s),
            F.struct(
                F.lit(s.name).alias("supplier"), F.expr(f"{s.matched_by} AS match_key")
            ),
        )
        for s in suppliers
    ]
    billable_devices = snapshot.where(reduce(or_, map(_is_billable_by, suppliers)))
    return billable_devices.select("*", F.inline(F.array(*supplier_keys))).where(
        "match_key IS NOT NULL"
    )


def _is_due(
    due_months: Mapping[Supplier, Sequence[date]], packed: bool = False
) -> Column:
    def matches_any_month(months: Sequence[date]) -> Column:
        return (
            F.arrays_overlap("month", F.lit(list(months)))
            if packed
            else is_in_dates("month", months)
        )

    conditions = (
        (F.col("supplier") == s.name) & matches_any_month(months)
        for s, months in due_months.items()
    )
    return reduce(or_, conditions, F.lit(False))


def attribute_charges(
    charges: DataFrame,
    devices: DeviceSnapshots,
    suppliers: Sequence[Supplier],
    due_months: Mapping[Supplier, Sequence[date]] | None = None,
) -> DataFrame:
    """Left-join each charge to every device that had its identifier that month.

    One join covers all `suppliers`. Devices that share an identifier each get the full charge.
    The snapshot's identifiers are returned as `device_imsi` and `device_iccid`. If `due_months` is
    given, both sides are filtered to each supplier's due months before the shuffle.
    """
    keyed_devices = expand_devices_by_supplier(
        devices.snapshot, suppliers
    ).withColumnsRenamed({"imsi": "device_imsi", "iccid": "device_iccid"})
    if due_months is not None:
        charges = charges.where(_is_due(due_months))
        keyed_devices = keyed_devices.where(_is_due(due_months, devices.packed))
    keyed_charges = charges.withColumn(
        "match_key",
        translate_value("supplier", {s.name: F.col(s.matched_by) for s in suppliers}),
    )
    join_keys = ["month", "supplier", "match_key"]
    # Only unaggregated, line-level charges can have a null identifier.
    line_id_cols = [name for name in charges.columns if name == "line_id"]
    hot_keys = devices.hot_identifiers
    packed_col = "month" if devices.packed else None
    joined = salted_left_join(
        keyed_charges,
        keyed_devices,
        join_keys,
        hot_keys,
        "product_imei",
        line_id_cols,
        packed_col,
    )
    return joined.drop("match_key")


def fill_missing_labels(
    attributed_charges: DataFrame, suppliers: Sequence[Supplier]
) -> DataFrame:
    """Fill nulls in each label column with the supplier's fallback, including on matched rows."""
    filled_cols = {}
    for label in FallbackLabels._fields:
        fallbacks = {
            s.name: value for s in suppliers if (value := getattr(s.fallback, label))
        }
        if fallbacks:
            filled_cols[label] = F.coalesce(
                label, translate_value("supplier", fallbacks)
            )
    return attributed_charges.withColumns(filled_cols)
