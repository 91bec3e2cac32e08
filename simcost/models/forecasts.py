"""Forecast owner costs and the distribution of device states across the fleet."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simcost.config import Calendar

NO_STATE = "<none>"

# Fraction of a month's growth that is expected to carry over to the next month.
_DAMPING = 0.8


def forecast_owner_costs(
    monthly_totals: DataFrame, origin: date, horizon: int = 3
) -> DataFrame:
    """Forecast costs for `horizon` months after `origin` from `owner_monthly_totals` to that date.

    The forecast averages three baselines: the last month's total, the six-month mean and a damped
    trend. The trend uses medians, since a missing invoice causes a single-month outlier.
    `actual` is null for months missing from `monthly_totals`.
    """
    window_spec = "PARTITION BY entity, currency ORDER BY month"
    owner_stats = (
        monthly_totals.selectExpr(
            "*",
            f"int(months_between(month, DATE '{origin}')) AS ahead",
            f"double(total - lag(total) OVER ({window_spec})) AS change",
        )
        .groupBy("entity", "currency")
        .agg(
            F.expr("double(max(total) FILTER (WHERE ahead = 0)) AS latest"),
            F.expr("double(avg(total) FILTER (WHERE ahead BETWEEN -5 AND 0)) AS mean"),
            F.expr(
                "median(double(total)) FILTER (WHERE ahead BETWEEN -2 AND 0) AS middle"
            ),
            F.expr(
                "coalesce(median(change) FILTER (WHERE ahead BETWEEN -5 AND 0), 0) AS growth"
            ),
            F.expr("map_from_entries(collect_list(struct(ahead, total))) AS billed"),
        )
        .where("latest IS NOT NULL")
    )
    # The three-month median is centered one month before the origin, hence `ahead + 1`.
    trend = f"middle + growth * (1 - power({_DAMPING}, ahead + 1)) / (1 - {_DAMPING})"
    return owner_stats.withColumn(
        "ahead", F.expr(f"explode(sequence(1, {horizon}))")
    ).selectExpr(
        "entity",
        "currency",
        f"add_months(DATE '{origin}', ahead) AS month",
        "try_element_at(billed, ahead) AS actual",
        f"(latest + mean + greatest({trend}, least(middle, 0))) / 3 AS forecast",
    )


def _count_state_transitions(snapshot: DataFrame, calendar: Calendar) -> DataFrame:
    """Count each state's final-month `devices` and its outgoing transitions, both in total
    (`departures`) and by target state (`moves`). Self-transitions are included."""
    window_spec = "PARTITION BY product_imei ORDER BY month"
    has_next_month = f"lead(month) OVER ({window_spec}) = add_months(month, 1)"
    transitions = "collect_list(struct(target, n)) FILTER (WHERE target IS NOT NULL)"
    return (
        snapshot.selectExpr(
            "month", "product_imei", f"coalesce(state, '{NO_STATE}') AS state"
        )
        .withColumn(
            "target",
            F.expr(f"IF({has_next_month}, lead(state) OVER ({window_spec}), NULL)"),
        )
        .groupBy("state", "target")
        .agg(
            F.expr("count(target) AS n"),
            F.expr(f"count_if(month = DATE '{calendar.last}') AS devices"),
        )
        .groupBy("state")
        .agg(
            F.expr("double(sum(devices)) AS devices"),
            F.expr("sum(n) AS departures"),
            F.expr(f"map_from_entries({transitions}) AS moves"),
        )
    )


def project_fleet_states(
    snapshot: DataFrame, calendar: Calendar, steps: int = 24
) -> DataFrame:
    """Project expected device counts per state for the next `steps` months with a Markov chain.

    Month-to-month transitions are counted in one pass. The chain is then iterated within a single
    row, whose size depends on the number of distinct states rather than the number of devices.
    """
    transition_prob = """IF(source.departures = 0, double(source.state = target.state),
                   coalesce(try_element_at(source.moves, target.state), 0) / source.departures)"""
    next_counts = """transform(inflows, chances ->
                    aggregate(zip_with(element_at(mixes, -1), chances, (n, p) -> n * p),
                              0D, (total, part) -> total + part))"""
    counts_by_step = f"""aggregate(array_repeat(0, {steps}), array(chain.devices),
                              (mixes, unused) -> concat(mixes, array({next_counts})))"""
    transition_matrix = (
        f"transform(chain, target -> transform(chain, source -> {transition_prob}))"
    )
    return (
        _count_state_transitions(snapshot, calendar)
        .agg(F.expr("collect_list(struct(state, devices, departures, moves)) AS chain"))
        .selectExpr("chain", f"{transition_matrix} AS inflows")
        .selectExpr(
            "chain.state AS state", f"posexplode({counts_by_step}) AS (step, devices)"
        )
        .selectExpr("step", "inline(arrays_zip(state, devices))")
    )
