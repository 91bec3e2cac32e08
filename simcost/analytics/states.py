"""Analytics on the device state change log: time in state and late-arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simcost.config import Calendar
from simcost.functions.dates import start_of_month
from simcost.operators.registry import with_name
from simcost.operators.skew import SplitWindow
from simcost.operators.snapshot import filter_valid_changes
from simcost.operators.temporal import split_by_month


def time_in_state(
    states: DataFrame, registry_names: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the device count and total device-days for each month and state."""
    changes = filter_valid_changes(states).withColumnRenamed("created_at", "start")
    intervals = SplitWindow(
        changes, ["product_imei"], ["start", "state_id"]
    ).next_value(changes, "end")
    totals = (
        split_by_month(intervals, calendar)
        .groupBy("month", "current_state_type", "product_imei")
        # Monthly microseconds fit in a bigint per device, but the fleet-wide sum would overflow.
        .agg(F.expr("sum(micros) AS micros"))
        .groupBy("month", "current_state_type")
        .agg(
            F.expr("count(*) AS devices"),
            F.expr(
                "double(sum(CAST(micros AS decimal(20,0)))) / 86400e6 AS device_days"
            ),
        )
    )
    return with_name(totals, registry_names, "state_type").selectExpr(
        "month", "current_state_type", "state", "devices", "device_days"
    )


def late_state_records(states: DataFrame) -> DataFrame:
    """Return changes that arrived after a newer one and may cause an incorrect month-end state."""
    changes = filter_valid_changes(states).select(
        "state_id", "product_imei", "created_at"
    )
    return (
        SplitWindow(changes, ["product_imei"], ["state_id"])
        .max_before(changes, "newest_before", "created_at")
        .where("created_at < newest_before")
        .withColumn(
            "crosses_month",
            start_of_month("created_at") != start_of_month("newest_before"),
        )
    )
