"""Analytics for SIM overspend and month-over-month cost changes.

Invoice lines are first aggregated to one row per SIM and month, so the number of months bounds the
size of every window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simcost.functions.dates import month_index
from simcost.functions.money import MONEY, money_sum, money_sums
from simcost.functions.text import is_not_in
from simcost.operators import aeris, eseye
from simcost.operators.skew import broadcast_if_small
from simcost.operators.temporal import month_run_id
from simcost.session import stage

_SIM_HISTORY_WINDOW = "PARTITION BY supplier, sim_key ORDER BY month"


def cost_change_bridge(sim_charges: DataFrame) -> DataFrame:
    """Break down the cost change between consecutive invoices by new, ended and continuing SIMs.

    Invariant: closing = opening + new_cost - ended_cost + increases - decreases. A single pass
    groups SIMs by the month they were last billed. Ended SIMs are derived by subtracting the
    continuing SIMs from those on the previous invoice.
    """
    totals_by_last_billed = (
        sim_charges.selectExpr(
            "supplier",
            "month",
            "total",
            f"lag(month) OVER ({_SIM_HISTORY_WINDOW}) AS last_billed",
            f"lag(total) OVER ({_SIM_HISTORY_WINDOW}) AS last_total",
        )
        .groupBy("supplier", "month", "last_billed")
        .agg(
            F.expr("count(*) AS sims"),
            F.expr("sum(total) AS total"),
            F.expr("sum(last_total) AS last_total"),
            F.expr("sum(greatest(total - last_total, 0)) AS rise"),
            F.expr("sum(greatest(last_total - total, 0)) AS fall"),
        )
    )
    month_window = Window.partitionBy("supplier").orderBy(month_index("month"))
    previous_month = F.max("month").over(
        month_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_continuing = "last_billed <=> previous_month"
    invoice_window = "PARTITION BY supplier ORDER BY month"
    return (
        totals_by_last_billed.withColumn("previous_month", previous_month)
        .groupBy("supplier", "month", "previous_month")
        .agg(
            F.expr("sum(sims) AS sims"),
            F.expr("sum(total) AS total"),
            F.expr(f"sum(IF({is_continuing}, sims, 0)) AS continuing_sims"),
            F.expr(f"sum(IF({is_continuing}, 0, total)) AS arriving"),
            F.expr(f"sum(IF({is_continuing}, last_total, 0)) AS carried"),
            F.expr(f"sum(IF({is_continuing}, rise, 0)) AS rise"),
            F.expr(f"sum(IF({is_continuing}, fall, 0)) AS fall"),
        )
        .selectExpr(
            "supplier",
            "month",
            "previous_month",
            f"CAST(lag(total) OVER ({invoice_window}) AS {MONEY}) AS opening",
            "sims - continuing_sims AS new_sims",
            f"CAST(arriving AS {MONEY}) AS new_cost",
            f"lag(sims) OVER ({invoice_window}) - continuing_sims AS ended_sims",
            f"CAST(lag(total) OVER ({invoice_window}) - carried AS {MONEY}) AS ended_cost",
            "continuing_sims",
            f"CAST(rise AS {MONEY}) AS increases",
            f"CAST(fall AS {MONEY}) AS decreases",
            f"CAST(total AS {MONEY}) AS closing",
        )
        .where("previous_month IS NOT NULL")
    )


def unattributed_sim_spells(itemised: DataFrame, min_months: int = 3) -> DataFrame:
    """Return runs of consecutive months in which a SIM was billed but matched no device."""
    key_cols = ["supplier", "sim_key"]
    monthly_costs = stage(
        itemised.groupBy(*key_cols, "currency", "month").agg(
            F.expr("count(product_imei) AS matches"), *money_sums("total")
        )
    )
    # Safe to broadcast: one row per supplier.
    latest = F.broadcast(
        monthly_costs.groupBy("supplier").agg(F.expr("max(month) AS latest"))
    )
    return (
        monthly_costs.where("sim_key IS NOT NULL AND matches = 0")
        .withColumn("spell", month_run_id(key_cols))
        .groupBy(*key_cols, "currency", "spell")
        .agg(
            F.expr("min(month) AS first_month"),
            F.expr("max(month) AS last_month"),
            F.expr("int(count(*)) AS months"),
            money_sum("total").alias("cost"),
        )
        .where(F.col("months") >= min_months)
        .join(latest, "supplier")
        .selectExpr(
            *key_cols,
            "first_month",
            "last_month",
            "months",
            "currency",
            "cost",
            "last_month = latest AS ongoing",
        )
    )


def idle_sims(wl_lines: DataFrame, min_months: int = 3) -> DataFrame:
    """Return SIMs charged rental on the latest invoice but idle for at least `min_months`."""
    # Safe to broadcast: one row per supplier.
    latest = F.broadcast(
        wl_lines.groupBy("supplier").agg(F.expr("max(invoice_month) AS latest"))
    )
    last_used_sql = (
        "max(IF(used, invoice_month, NULL)) OVER (PARTITION BY supplier, ctn)"
    )
    return (
        wl_lines.where("ctn IS NOT NULL")
        .groupBy("supplier", "ctn", "invoice_month")
        .agg(
            F.expr("bool_or(gprs_usage > 0 OR sms_usage > 0) AS used"),
            *money_sums("rental"),
        )
        .withColumn("last_used_month", F.expr(last_used_sql))
        .where("last_used_month IS NULL OR invoice_month > last_used_month")
        .join(latest, "supplier")
        .groupBy("supplier", "ctn", "last_used_month")
        .agg(
            F.expr("count(*) AS idle_months"),
            money_sum("rental").alias("idle_rental"),
            money_sum(F.expr("IF(invoice_month = latest, rental, 0)")).alias(
                "current_rental"
            ),
        )
        .where(f"idle_months >= {min_months} AND current_rental > 0")
    )


def data_charge_spikes(
    sim_charges: DataFrame,
    lookback_months: int = 6,
    min_history: int = 3,
    factor: int = 5,
    min_charge: int = 2,
) -> DataFrame:
    """Return months in which a SIM's data charge exceeds `factor` times its rolling lower median."""
    lookback_window = (
        Window.partitionBy("supplier", "sim_key")
        .orderBy(month_index("month"))
        .rangeBetween(-lookback_months, -1)
    )
    return (
        sim_charges.withColumn("history", F.collect_list("data").over(lookback_window))
        .where(f"data >= {min_charge} AND size(history) >= {min_history}")
        .withColumn(
            "baseline",
            F.expr("get(sort_array(history), int((size(history) - 1) DIV 2))"),
        )
        .where(f"data > {factor} * baseline")
        .selectExpr(
            "supplier",
            "sim_key",
            "month",
            "data",
            "size(history) AS history_months",
            "baseline",
            f"CAST(data - baseline AS {MONEY}) AS excess",
        )
    )


def tariff_changes(consolidated: DataFrame) -> DataFrame:
    """Return each change in a SIM's invoiced tariff, flagging reversions to an earlier tariff."""
    return (
        consolidated.where("tariff IS NOT NULL")
        .selectExpr(
            "supplier",
            "sim_key",
            "month",
            "tariff",
            "total",
            *(
                f"lag({c}) OVER ({_SIM_HISTORY_WINDOW}) AS previous_{c}"
                for c in ("month", "tariff", "total")
            ),
            "min(month) OVER (PARTITION BY supplier, sim_key, tariff) < month AS is_return",
        )
        .where("tariff != previous_tariff")
    )


def trial_conversion(aeris_lines: DataFrame) -> DataFrame:
    """Return conversions, mean months to convert and amount paid per monthly Aeris trial cohort."""
    is_trial = F.col("tariff").isin(*aeris.TRIAL_PLANS)
    is_billable = ~is_trial & is_not_in("bill_status", [aeris.PROVISIONING])
    trial_sims = (
        aeris.clean_lines(aeris_lines)
        .where("imsi IS NOT NULL AND tariff IS NOT NULL")
        .groupBy("imsi", "month")
        .agg(
            F.bool_or(is_trial).alias("trial"),
            F.sum(F.when(is_billable, F.zeroifnull("total"))).alias("payable"),
        )
        .withColumn(
            "cohort_month",
            F.expr("min(IF(trial, month, NULL)) OVER (PARTITION BY imsi)"),
        )
        .where("cohort_month IS NOT NULL")
        .withColumn("paid", F.expr("IF(month > cohort_month, payable, NULL)"))
        .groupBy("imsi", "cohort_month")
        .agg(
            F.expr("min(month) FILTER (WHERE paid IS NOT NULL) AS first_paid"),
            *money_sums("paid"),
        )
    )
    return trial_sims.groupBy("cohort_month").agg(
        F.expr("count(*) AS trial_sims"),
        F.expr("count(first_paid) AS converted_sims"),
        F.avg(month_index("first_paid") - month_index("cohort_month")).alias(
            "mean_months"
        ),
        *money_sums("paid"),
    )


def roaming_cost_by_zone(aeris_lines: DataFrame) -> DataFrame:
    """Return monthly Aeris data usage and cost per megabyte by home zone and usage zone."""
    group_cols = ["month", "home_zone", "zone_name"]
    return (
        aeris.clean_lines(aeris.filter_billable_lines(aeris_lines))
        .withColumnRenamed("bill_pkt_kb", "kb")
        .groupBy(*group_cols)
        .agg(F.expr("count(DISTINCT imsi) AS sims"), *money_sums("kb", "data"))
        .selectExpr(
            *group_cols,
            "home_zone != zone_name AS is_roaming",
            "sims",
            "kb",
            "data",
            "IF(kb > 0, double(1024 * data) / double(kb), NULL) AS cost_per_mb",
        )
    )


def eseye_price_list(eseye_lines: DataFrame) -> DataFrame:
    """Derive monthly package prices from the most frequently invoiced rate for each item."""
    price_cols = {"Service": "service_price", "Data": "data_price", "SMS": "sms_price"}
    return (
        eseye.clean_lines(eseye_lines)
        .where("tariff IS NOT NULL AND rate IS NOT NULL")
        .where(F.col("item_ref").isin(*price_cols))
        .groupBy("month", "tariff", "item_ref", "rate")
        .count()
        .groupBy("month", "tariff")
        .agg(
            *(
                F.expr(
                    f"min(IF(item_ref = '{item}', struct(-count, rate), NULL)).rate AS {name}"
                )
                for item, name in price_cols.items()
            )
        )
        .dropna()
    )


def _exact_multiply_sql(quantity: str, price: str) -> str:
    """Build SQL that multiplies `quantity` by `price` without losing precision.

    Spark rounds the product of decimals this wide, so the integer and fractional parts are
    multiplied separately.
    """
    fraction = f"CAST({quantity} - floor({quantity}) AS decimal(6,6))"
    return f"CAST(floor({quantity}) * {price} AS decimal(34,12)) + {fraction} * {price}"


def cheapest_eseye_package(eseye_lines: DataFrame) -> DataFrame:
    """Reprice each SIM's monthly usage under every available package and return the cheapest.

    Each month's price list is collected into one array to avoid join fan-out.
    """
    monthly_offers = stage(
        eseye_price_list(eseye_lines)
        .groupBy("month")
        .agg(
            F.expr(
                "collect_list(struct(tariff, service_price, data_price, sms_price)) AS offers"
            )
        )
    )
    cost_sql = (
        f"CAST(o.service_price + {_exact_multiply_sql('megabytes', 'o.data_price')}"
        f" + {_exact_multiply_sql('messages', 'o.sms_price')} AS {MONEY})"
    )
    quote_sql = f"struct({cost_sql} AS cost, o.tariff != tariff AS is_other, o.tariff AS tariff)"
    return (
        eseye.sim_charges(eseye_lines)
        .selectExpr(
            "month",
            "iccid",
            "tariff",
            "coalesce(data_quantity, 0) AS megabytes",
            "coalesce(sms_quantity, 0) AS messages",
        )
        .join(broadcast_if_small(monthly_offers), "month")
        .where("array_contains(offers.tariff, tariff)")
        .withColumn("quotes", F.expr(f"transform(offers, o -> {quote_sql})"))
        .selectExpr(
            "*",
            "filter(quotes, q -> NOT q.is_other)[0] AS own",
            "array_min(quotes) AS best",
        )
        .selectExpr(
            "month",
            "iccid",
            "tariff",
            "own.cost AS current_cost",
            "best.tariff AS best_tariff",
            "best.cost AS best_cost",
            f"CAST(own.cost - best.cost AS {MONEY}) AS saving",
        )
    )
