"""Build month-end snapshots of each device's identifiers, product and state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simcost.config import Calendar
from simcost.functions.dates import start_of_day, month_index, start_of_month
from simcost.operators.registry import with_name
from simcost.operators.temporal import expand_months

SNAPSHOT_COLUMNS = (
    "month",
    "product_imei",
    "entity",
    "sim",
    "imsi",
    "iccid",
    "product",
    "state",
)
STATE_COLUMNS = ("state_id", "current_state_type", "created_at")


def filter_valid_changes(states: DataFrame) -> DataFrame:
    """Keep state changes with a non-null device IMEI and timestamp."""
    return states.where("product_imei IS NOT NULL AND created_at IS NOT NULL")


def latest_state_aggs() -> list[Column]:
    """Return aggregates that select the most recently received state change (highest id)."""
    return [
        F.expr(f"max_by({column}, state_id) AS {column}") for column in STATE_COLUMNS
    ]


def build_state_periods(states: DataFrame, calendar: Calendar) -> DataFrame:
    """Build device state periods, valid from `from_month` (inclusive) to `until_month` (exclusive).

    The month-end state has the highest id among those created before the month ends. The change log
    is first aggregated to one row per device and month, so the forward-fill window is bounded by
    the calendar regardless of how often a device reports.
    """
    from_month = F.greatest(start_of_month("created_at"), F.lit(calendar.first)).alias(
        "from_month"
    )
    monthly_states = (
        filter_valid_changes(states)
        .where(F.col("created_at") < start_of_day(calendar.end))
        .groupBy("product_imei", from_month)
        .agg(*latest_state_aggs())
    )
    window = Window.partitionBy("product_imei").orderBy("from_month")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly_states.select(
        "product_imei",
        "from_month",
        F.coalesce(F.lead("from_month").over(window), F.lit(calendar.end)).alias(
            "until_month"
        ),
        *(
            F.max_by(column, "state_id").over(running_window).alias(column)
            for column in STATE_COLUMNS
        ),
    )


def get_month_end_states(states: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each device's month-end state for every month since its first state change."""
    return expand_months(
        build_state_periods(states, calendar),
        month_index("from_month"),
        month_index("until_month") - 1,
        calendar,
    ).select("month", "product_imei", *STATE_COLUMNS)


def join_state_as_of(
    devices: DataFrame, states: DataFrame, calendar: Calendar
) -> DataFrame:
    """Add the month-end state to each (`month`, `product_imei`) using a left as-of join.

    Using the device as the only join key reuses the window's partitioning. Both sides have at most
    one row per device and month, so the range predicate is cheap.
    """
    periods = build_state_periods(states, calendar).withColumnRenamed(
        "product_imei", "_device"
    )
    condition = F.expr(
        "product_imei = _device AND month >= from_month AND month < until_month"
    )
    return devices.join(periods, condition, "left").drop(
        "_device", "from_month", "until_month"
    )


def enrich_devices(
    devices: DataFrame, products: DataFrame, names: DataFrame
) -> DataFrame:
    """Add `imsi`, `iccid` and `product`, dropping devices that are no longer in the registry."""
    return with_name(
        devices.join(products, "product_imei"), names, "product_type"
    ).drop("product_type_id")


def build_device_snapshot(
    devices: DataFrame, states: DataFrame, names: DataFrame, calendar: Calendar
) -> DataFrame:
    """Add the month-end state name to the output of `enrich_devices`."""
    with_state = with_name(
        join_state_as_of(devices, states, calendar), names, "state_type"
    )
    return with_state.selectExpr(*SNAPSHOT_COLUMNS)
