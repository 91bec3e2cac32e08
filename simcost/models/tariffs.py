"""Estimate tariff prices from invoices and optimise the fleet's tariff assignments."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from simcost.functions.money import MONEY, add_strict, currency_of
from simcost.functions.sims import NO_TARIFF
from simcost.models import pool_solver, price_steps
from simcost.operators.relational import union_all
from simcost.operators.skew import (
    SplitWindow,
    broadcast_if_small,
    get_shuffle_partitions,
)
from simcost.session import stage

# Pickle these modules by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(pool_solver)
cloudpickle.register_pickle_by_value(price_steps)

# Data and SMS usage count as collinear if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12
_INVOICE_KEYS = ["supplier", "month"]
_TARIFF_KEYS = [*_INVOICE_KEYS, "tariff"]
_PRICE_COLUMNS = ["fee", "allowance", "per_mb", "per_sms"]
_USAGE_CLASS_KEYS = [*_TARIFF_KEYS, "mb_band", "sms_band"]

# Log-scale usage bands, about 6% wide for data and coarser for SMS, which costs less.
_MB_BAND_EXPR = "int(16 * log1p(mb)) AS mb_band"
_SMS_BAND_EXPR = "int(2 * log1p(messages)) AS sms_band"


def fit_tariff_prices(
    wl_lines: DataFrame, catalog: DataFrame, min_lines: int = 30
) -> DataFrame:
    """Fit nettotal = base_fee + per_mb * MB + per_sms * messages per tariff by least squares.

    The normal equations are solved from centred moments, computed for all tariffs in a single
    aggregation. The estimates are null where the fit is not unique.
    """
    tariffs = stage(
        catalog.selectExpr("supplier", "ctn", "tariff_name AS tariff")
        .dropna()
        .distinct()
    )
    observations = wl_lines.selectExpr(
        "supplier",
        "ctn",
        "double(gprs_usage) AS x",
        "double(sms_usage) AS z",
        "double(nettotal) AS y",
    ).where("x IS NOT NULL AND z IS NOT NULL AND y IS NOT NULL")
    moments = [
        "count(*) AS line_count",
        *(f"avg({v}) AS mean_{v}" for v in "xzy"),
        *(f"IF(min({v}) = max({v}), NULL, var_pop({v})) AS {v}{v}" for v in "xzy"),
        *(f"covar_pop({a}, {b}) AS {a}{b}" for a, b in ("xz", "xy", "zy")),
    ]
    determinant = "xx * zz - xz * xz"
    return (
        observations.join(broadcast_if_small(tariffs), ["supplier", "ctn"])
        .groupBy("supplier", "tariff")
        .agg(*map(F.expr, moments))
        .where(F.col("line_count") >= min_lines)
        .selectExpr(
            "*",
            f"IF({determinant} > {_COLLINEARITY_TOLERANCE} * xx * zz, {determinant}, NULL) AS d",
        )
        .selectExpr(
            "*",
            "(xy * zz - zy * xz) / d AS per_mb",
            "(zy * xx - xy * xz) / d AS per_sms",
        )
        .selectExpr(
            "supplier",
            "tariff",
            "line_count",
            "mean_y - per_mb * mean_x - per_sms * mean_z AS base_fee",
            "per_mb",
            "per_sms",
            "(per_mb * xy + per_sms * zy) / yy AS r_squared",
        )
    )


def prepare_sim_usage(monthly_usage: DataFrame) -> DataFrame:
    """Adapt `compute_sim_monthly_usage` output for price models. `total` sums the three charges."""
    total = add_strict("rental", "data_charge", "sms_charge")
    return monthly_usage.withColumn("total", total).selectExpr(
        *_INVOICE_KEYS,
        f"nullif(tariff, '{NO_TARIFF}') AS tariff",
        *("sim_key", "rental", "data_charge AS data", "sms_charge AS sms", "total"),
        *("greatest(data_mb, 0) AS mb", "greatest(sms_sent, 0) AS messages"),
    )


def estimate_price_list(usage: DataFrame) -> DataFrame:
    """Estimate each tariff's `fee`, `allowance`, `per_mb` overage and `per_sms` per billed month.

    The allowance is estimated across all months. If no SIM ever exceeded it, the maximum observed
    usage is used and `allowance_is_minimum` is set. Prices change only at detected change points,
    and are null where no SIM paid them. The fit runs per tariff on the medians of usage bands,
    whose number does not grow with the fleet.
    """
    is_free = "mb > 0 AND data = 0"
    is_charged = "mb > 0 AND data > 0"
    count_conditions = {
        "sims": "true",
        "free": is_free,
        "charged": is_charged,
        "renting": "rental >= 0",
        "texting": "sms >= 0 AND messages > 0",
    }
    sample_exprs = {
        "mb": f"IF({is_charged}, double(mb), NULL)",
        "data": f"IF({is_charged}, double(data), NULL)",
        "fee": f"IF({count_conditions['renting']}, double(rental), NULL)",
        "per_sms": f"IF({count_conditions['texting']}, double(sms) / messages, NULL)",
    }
    bands = (
        usage.where("tariff IS NOT NULL")
        .groupBy(*_TARIFF_KEYS, F.expr(_MB_BAND_EXPR))
        .agg(
            *(
                F.expr(f"count_if({sql}) AS {name}")
                for name, sql in count_conditions.items()
            ),
            *(
                F.expr(f"percentile_approx({sql}, 0.5, 100) AS {n}")
                for n, sql in sample_exprs.items()
            ),
            F.expr(f"double(max(mb) FILTER (WHERE {is_free})) AS free_mb"),
        )
    )
    return _repartition_and_group(bands, "supplier", "tariff").applyInPandas(
        price_steps.price_history,
        "supplier string, month date, tariff string, fee double, allowance double, per_mb double, "
        "per_sms double, allowance_is_minimum boolean, sims bigint",
    )


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Repartition and group by `keys`, so Spark does not coalesce small, CPU-heavy partitions."""
    spark = df.sparkSession
    num_partitions = min(
        get_shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions, *keys).groupBy(*keys)


def clean_offers(offers: DataFrame) -> DataFrame:
    """Convert complete, non-negative offers to tariffs, keeping the first of any duplicates."""
    price_cols = ("fee", "allowance_mb", "per_mb", "per_sms")
    return (
        offers.where(" AND ".join(f"{column} >= 0" for column in price_cols))
        .groupBy("supplier", "offer_month", "offer_name", "pooled", *price_cols)
        .agg(F.min("offer_id").alias("offer_id"))
        .selectExpr(
            *("supplier", "offer_month AS month"),
            "concat_ws(' ', offer_name, concat('(offer ', offer_id, ')')) AS tariff",
            *(
                f"double({column}) AS {alias}"
                for column, alias in zip(price_cols, _PRICE_COLUMNS, strict=True)
            ),
            "pooled IS TRUE AS pooled",
        )
    )


def optimise_pooled_tariffs(
    usage: DataFrame, prices: DataFrame, offers: DataFrame | None = None
) -> DataFrame:
    """Assign each SIM to the tariff that minimises its supplier's total monthly bill.

    Candidates are the billed tariffs in `prices`, all assumed to allow pooling, and any `offers`
    from `clean_offers`. SIMs on a pooled tariff share their allowances, so light users can offset
    heavy ones. SIMs are grouped into classes of similar usage, whose number does not grow with the
    fleet. A linear programme per invoice determines how many SIMs of each class go to each tariff.
    When a class is split, a distributed ranking within the class selects the individual SIMs.

    `current_cost` is the list price of the SIM's current tariff without pooling. `pooled_cost` is
    the fee and SMS cost of `best_tariff` plus the pool's overage prorated by MB. The total never
    rises, though a single SIM's cost may. Unpriced SIMs keep their billed tariff and cost.
    """
    billed_prices = _impute_missing_prices(prices).withColumn("pooled", F.lit(True))
    tariff_prices = stage(
        billed_prices if offers is None else billed_prices.unionByName(offers)
    )
    current_cost_expr = (
        "fee + per_mb * greatest(mb - allowance, 0) + per_sms * messages"
    )
    sims = stage(
        usage.join(broadcast_if_small(tariff_prices), _TARIFF_KEYS, "left").selectExpr(
            *(
                *_TARIFF_KEYS,
                "sim_key",
                "mb",
                "messages",
                _MB_BAND_EXPR,
                _SMS_BAND_EXPR,
            ),
            "fee IS NOT NULL AS is_priced",
            f"CAST(coalesce({current_cost_expr}, total) AS {MONEY}) AS current_cost",
        )
    )
    assigned_sims = _with_pooled_cost(
        stage(_assign_tariffs(sims.where("is_priced"), tariff_prices)), tariff_prices
    )
    # Classes are optimised on their mean usage, so a plan with marginal savings may cost more.
    savings_flags = assigned_sims.groupBy(*_INVOICE_KEYS).agg(
        F.expr("sum(pooled_cost) < sum(current_cost) AS gains")
    )
    return (
        assigned_sims.join(F.broadcast(savings_flags), _INVOICE_KEYS)
        .unionByName(sims.where("NOT is_priced"), allowMissingColumns=True)
        .withColumn("currency", currency_of())
        .selectExpr(
            *(*_INVOICE_KEYS, "sim_key", "currency", "mb", "messages"),
            *("tariff", "is_priced", "current_cost"),
            "IF(gains, best_tariff, tariff) AS best_tariff",
            "IF(gains, pooled_cost, current_cost) AS pooled_cost",
        )
        .withColumn("saving", F.expr(f"CAST(current_cost - pooled_cost AS {MONEY})"))
    )


def _impute_missing_prices(prices: DataFrame) -> DataFrame:
    """Forward-fill, then back-fill, each tariff's prices, falling back to a high estimate."""
    month_window = "PARTITION BY supplier, tariff ORDER BY month"

    def fill_exprs(price_col: str) -> str:
        return f"last({price_col}, true) OVER ({month_window}), last({price_col}, true) OVER ({month_window} DESC)"

    def supplier_max_expr(price_col: str) -> str:
        return f"max({price_col}) OVER (PARTITION BY supplier)"

    return prices.selectExpr(
        *(*_TARIFF_KEYS, f"coalesce({fill_exprs('fee')}) AS fee", "allowance"),
        f"coalesce({fill_exprs('per_mb')}, {supplier_max_expr('per_mb')}, {supplier_max_expr('fee')}) AS per_mb",
        f"coalesce({fill_exprs('per_sms')}, {supplier_max_expr('per_sms')}, 0) AS per_sms",
    ).where("fee IS NOT NULL")


def _assign_tariffs(sims: DataFrame, tariff_prices: DataFrame) -> DataFrame:
    classes = sims.groupBy(*_USAGE_CLASS_KEYS).agg(
        F.expr("count(*) AS sims"),
        F.expr("avg(double(mb)) AS mb"),
        F.expr("avg(double(messages)) AS messages"),
    )
    allocations = stage(
        _repartition_and_group(classes, *_INVOICE_KEYS)
        .cogroup(_repartition_and_group(tariff_prices, *_INVOICE_KEYS))
        .applyInPandas(
            pool_solver.share_classes,
            "supplier string, month date, tariff string, mb_band int, sms_band int, "
            "best_tariff string, first_place bigint, last_place bigint, divided boolean",
        )
    )
    unsplit_sims = sims.join(
        broadcast_if_small(allocations).where("NOT divided"), _USAGE_CLASS_KEYS
    )
    split_allocations = broadcast_if_small(stage(allocations.where("divided")))
    split_sims = stage(
        sims.join(split_allocations, _USAGE_CLASS_KEYS, "semi")
    ).withColumn("lot", F.xxhash64("sim_key"))
    ranked_sims = (
        SplitWindow(split_sims, _USAGE_CLASS_KEYS, ["lot", "sim_key"])
        .running_sum(split_sims, "place", F.lit(1))
        .join(split_allocations, _USAGE_CLASS_KEYS)
        .where("place BETWEEN first_place AND last_place")
    )
    return union_all(
        df.select(*sims.columns, "best_tariff") for df in (unsplit_sims, ranked_sims)
    )


def _with_pooled_cost(assigned_sims: DataFrame, tariff_prices: DataFrame) -> DataFrame:
    pool_keys = [*_INVOICE_KEYS, "best_tariff"]
    pools = stage(
        assigned_sims.groupBy(*pool_keys)
        .agg(F.expr("count(*) AS members"), F.expr("double(sum(mb)) AS used"))
        .join(tariff_prices.withColumnRenamed("tariff", "best_tariff"), pool_keys)
    )
    overage_share_expr = (
        "coalesce(try_divide(greatest(used - members * allowance, 0), used), 0) * mb"
    )
    cost_expr = f"fee + per_sms * messages + per_mb * IF(pooled, {overage_share_expr}, greatest(mb - allowance, 0))"
    return assigned_sims.join(broadcast_if_small(pools), pool_keys).selectExpr(
        *assigned_sims.columns, f"CAST({cost_expr} AS {MONEY}) AS pooled_cost"
    )
