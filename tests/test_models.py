"""Validate the models against held-out data, simple baselines and exhaustive search."""

from __future__ import annotations

from decimal import Decimal
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from simcost.config import Calendar
from simcost.definitions import definition
from simcost.models import forecasts, misuse, queries, supplier_guess, tariffs, usage
from simcost.models.pool_solver import Pools
from simcost.sources.tables import Tables
from tests.support import data_dir, day, connect_duckdb, create_df, rows


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def test_supplier_predictions_beat_product_type_mode_baseline(spark):
    data_path = data_dir("sf0.1")
    predictions = queries.guess_sim_supplier(spark, data_path).toPandas()
    devices = predictions.merge(
        pd.read_parquet(f"{data_path}/products.parquet"), how="right", validate="1:1"
    )
    devices["kind"] = devices.product_type_id.fillna(-1)
    training = devices[~devices.held_out].dropna(subset="known_sim")
    held_out = devices[devices.held_out]
    mode_by_type = training.groupby("kind").known_sim.agg(lambda sims: sims.mode()[0])

    accuracy = (held_out.guessed_sim == held_out.known_sim).mean()
    assert accuracy > (held_out.kind.map(mode_by_type) == held_out.known_sim).mean()
    assert held_out.confidence.mean() == pytest.approx(accuracy, abs=0.05)


def test_held_out_suppliers_are_excluded_from_training(spark):
    products = create_df(
        spark, "products", [(imei, None, None, 1) for imei in ("10", "11", "12", "13")]
    )
    fittings = [("10", "Aeris"), ("11", "Aeris"), ("13", "Aeris"), ("13", "Eseye")]

    def predict(records):
        sim_parts = create_df(spark, "product_imei string, sim string", records)
        return rows(
            supplier_guess.predict_sim_supplier(products, sim_parts),
            "guessed_sim",
            "confidence",
        )

    assert predict(fittings) == [(None, None)] * 4
    assert predict([*fittings, ("12", "WL"), ("12", "WL")]) == [("WL", 1.0)] * 4


def test_price_fits_match_least_squares_and_reject_degenerate_data(spark):
    rng = np.random.default_rng(0)
    mb = rng.integers(0, 100, 40)
    messages = rng.integers(0, 9, 40)
    cases = {
        "noisy": (mb, messages, 5 + 2 * mb + 3 * messages + rng.integers(0, 9, 40)),
        "flat": (mb, messages, np.full(40, 0.1)),
        "collinear": (messages * 0.25 + 1, messages, mb),
        "no sms": (mb, messages * 0, mb),
        "too few": (mb[:29], messages, mb),
    }
    lines = [
        {
            "supplier": "WL",
            "ctn": name,
            "gprs_usage": x,
            "sms_usage": int(z),
            "nettotal": y,
        }
        for name, columns in cases.items()
        for x, z, y in zip(*columns, strict=False)
    ]
    catalog = create_df(
        spark,
        "supplier string, ctn string, tariff_name string",
        [("WL", n, n) for n in cases] * 2,
    )
    fits = {
        row[1]: row[2:]
        for row in rows(
            tariffs.fit_tariff_prices(create_df(spark, "wl_lines", lines), catalog)
        )
    }

    totals = cases["noisy"][2]
    weights, (residual,), *_ = np.linalg.lstsq(
        np.column_stack([np.ones(40), mb, messages]), totals
    )
    assert fits == {
        "noisy": pytest.approx((40, *weights, 1 - residual / (40 * totals.var()))),
        "flat": pytest.approx((40, 0.1, 0, 0, None)),
        "collinear": (40, None, None, None, None),
        "no sms": (40, None, None, None, None),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecasts_are_no_worse_than_weakest_baseline_and_have_no_leakage(spark, scale):
    history = connect_duckdb(data_dir(scale)).execute(
        f"SELECT entity, currency, month, total FROM ({definition('owner_cost_trend')})"
    )
    totals = create_df(
        spark,
        "entity string, currency string, month date, total decimal(28,6)",
        history.fetchall(),
    )
    origin = day("2015-07")
    result = forecasts.forecast_owner_costs(totals, origin)

    actuals = totals.toPandas().set_index(["entity", "currency", "month"]).total
    actuals = actuals.astype(float).unstack()
    scored = (
        result.toPandas().astype({"actual": float}).set_index(["entity", "currency"])
    )
    scored = scored.assign(
        latest=actuals[origin],
        usual=actuals.loc[:, day("2015-02") : origin].mean(axis=1),
    )
    residuals = scored[["forecast", "latest", "usual"]].sub(scored.actual, axis=0)
    errors = residuals.abs().groupby("currency").sum()
    assert len(scored) == 3 * actuals[origin].count()
    assert (errors.forecast <= errors[["latest", "usual"]].max(axis=1)).all(), errors

    zeroed_future = totals.withColumn(
        "total", F.expr(f"IF(month > DATE '{origin}', 0, total)")
    )
    rerun_result = forecasts.forecast_owner_costs(zeroed_future, origin)
    assert rows(rerun_result.drop("actual")) == rows(result.drop("actual"))


def test_state_without_outgoing_transitions_is_absorbing(spark):
    histories = [("a", "On", "Off"), ("b", "On", "On")]
    records = [
        (month, device, state)
        for device, *states in histories
        for month, state in zip(("2015-01", "2015-02"), states, strict=True)
    ]
    snapshot = create_df(
        spark,
        "month date, product_imei string, state string",
        [*records, ("2015-01", "c", None)],
    )
    projected = forecasts.project_fleet_states(
        snapshot, Calendar(day("2015-01"), day("2015-03")), steps=2
    )
    last_step = rows(projected.where("step = 2"), "state", "devices")
    assert last_step == [("<none>", 0), ("Off", 1.75), ("On", 0.25)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_usage_clusters_converge_with_lower_inertia_than_quartiles(spark, scale):
    sims = (
        queries.sim_usage_segments(spark, data_dir(scale))
        .toPandas()
        .sort_values("mean_mb")
    )
    points = np.log1p(sims[["mean_mb", "mean_sms"]].to_numpy())
    segments = sims.segment.to_numpy()
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert (distances.argmin(axis=1) == segments).mean() >= 0.99
    quartile_inertia = sum(
        ((q - q.mean(axis=0)) ** 2).sum() for q in np.array_split(points, 4)
    )
    assert distances[np.arange(len(points)), segments].sum() < quartile_inertia
    assert (np.diff(centroids[:, 0]) > 0).all()


def test_identical_sims_share_a_segment(spark):
    lines = create_df(
        spark, "wl_lines", [(n, "WL", "2015-01", str(n)) for n in range(3)]
    )
    assert (
        rows(usage.cluster_sims_by_usage(lines), "mean_mb", "segment") == [(0.0, 0)] * 3
    )


def test_dormancy_risk_matches_usage_decline_baseline_auc_without_leakage(spark):
    data_path = data_dir("sf0.1")
    first_test_month = day("2015-05")
    cases = (
        connect_duckdb(data_path)
        .execute(
            """WITH monthly AS (
               SELECT supplier, ctn, invoice_month AS month, coalesce(sum(gprs_usage), 0) AS mb
               FROM wl_lines GROUP BY ALL
           )
           SELECT n.mb <= 0 AS went_idle, coalesce(p.mb / m.mb, 1) AS fall
           FROM monthly m
           JOIN monthly n ON n.supplier = m.supplier AND n.ctn = m.ctn
                         AND n.month = m.month + INTERVAL 1 MONTH
           LEFT JOIN monthly p ON p.supplier = m.supplier AND p.ctn = m.ctn
                              AND p.month = m.month - INTERVAL 1 MONTH
           WHERE m.mb > 0 AND m.month >= ? ORDER BY m.supplier, m.ctn, m.month""",
            [first_test_month],
        )
        .df()
    )
    result = queries.sim_dormancy_risk(spark, data_path)
    risks = pd.DataFrame(rows(result), columns=result.columns)
    assert list(risks.went_idle) == list(cases.went_idle)
    baseline_auc = area_under_curve(cases.fall, cases.went_idle)
    assert area_under_curve(risks.risk, risks.went_idle) > baseline_auc - 0.01

    lines = Tables(spark, data_path)["wl_lines"]
    as_of_lines = lines.where(F.col("invoice_month") <= first_test_month).repartition(3)
    as_of_predictions = usage.predict_dormancy_risk(as_of_lines, first_test_month).drop(
        "went_idle"
    )
    backtest_predictions = result.where(F.col("month") == first_test_month).drop(
        "went_idle"
    )
    assert set(rows(backtest_predictions)) <= set(rows(as_of_predictions))


def misuse_scores(spark, charges):
    itemised = create_df(
        spark,
        "sim_key string, product string, data decimal(28,6), sms decimal(28,6), tariff string",
        [(str(n), *charge) for n, charge in enumerate(charges)],
    ).selectExpr(
        "*",
        "IF(product = 'Spare', NULL, sim_key) AS product_imei",
        "DATE '2015-01-01' AS month",
        *(f"'same' AS {name}" for name in ("supplier", "currency", "entity", "state")),
    )
    return misuse.score_sim_misuse(itemised)


def test_misuse_scoring_flags_outliers_within_peer_groups(spark):
    fleet = [("Lamp", 1 + n % 3) for n in range(40)] + [
        ("Camera", 200 + n) for n in range(40)
    ]
    unusual = [
        ("Lamp", 220),
        ("Lamp", 230),
        ("Lamp", 240),
        ("Prototype", 2),
        ("Spare", 50),
    ]
    scores = misuse_scores(spark, unusual + fleet + [("Spare", 0)] * 30)
    assert scores.count() == 115
    suspects = rows(scores.where("is_suspect"), "sim_key", "peers")
    assert suspects == [("0", 43), ("1", 43), ("2", 43), ("4", 31)]
    assert rows(scores.where("sim_key = '3'"), "own_weight < 0.01") == [(True,)]


def test_misuse_score_is_stable_when_one_peer_is_added(spark):
    groups = [
        (f"Lamp {size}", 1 if n else 50) for size in (19, 20) for n in range(size)
    ]
    scores = misuse_scores(spark, groups + [("Camera", 200)] * 100)
    (low,), (high,) = rows(scores.where("traffic = 50"), "score")
    assert high - low < 0.3


def test_confirmed_stolen_sims_score_higher_than_other_sims(spark):
    data_path = data_dir("sf0.1")
    reports = spark.read.parquet(f"{data_path}/misuse_reports.parquet").where(
        "outcome = 'stolen'"
    )
    stolen = reports.selectExpr(
        "supplier", "invoice_month AS month", "sim_key", "true AS stolen"
    )
    scores = queries.sim_misuse_scores(spark, data_path).join(
        stolen.distinct(), stolen.columns[:3], "left"
    )
    labelled = (
        scores.selectExpr("score", "stolen IS NOT NULL AS stolen").toArrow().to_pandas()
    )
    assert area_under_curve(labelled.score, labelled.stolen) > 0.75


def random_pools(rng, sim_counts, tariff_count):
    mb = rng.lognormal(1, 1, len(sim_counts))
    fees, allowances, rates = (
        np.sort(rng.uniform(low, high, tariff_count))
        for low, high in ((0.2, 2), (0, 8), (0.05, 0.5))
    )
    return Pools(
        sim_counts,
        np.tile(fees, (len(sim_counts), 1)),
        mb[:, None] - allowances,
        rates[::-1],
    )


def test_pool_solver_is_within_tolerance_of_exhaustive_search():
    rng = np.random.default_rng(0)
    gaps = []
    for _ in range(60):
        pools, current_tariffs = random_pools(rng, np.ones(7, int), 3), rng.integers(
            0, 3, 7
        )
        solver_cost = pools.bill(pools.cheapest_plan(current_tariffs)[0])
        assert solver_cost <= pools.bill(pools.whole_classes(current_tariffs))
        all_plans = (
            pools.whole_classes(np.array(c)) for c in product(range(3), repeat=7)
        )
        gaps.append(solver_cost / min(map(pools.bill, all_plans)) - 1)
    assert np.mean(gaps) < 0.005 and max(gaps) < 0.05


def test_plans_for_large_classes_reach_their_lower_bound():
    rng = np.random.default_rng(1)
    for _ in range(20):
        pools = random_pools(rng, rng.integers(1000, 9000, 200), 8)
        plan, lower_bound = pools.cheapest_plan(rng.integers(0, 8, 200))
        assert plan.min() >= 0 and np.array_equal(plan.sum(axis=1), pools.sims)
        assert lower_bound * (1 - 1e-9) <= pools.bill(plan) <= lower_bound * 1.0001


def create_usage_df(spark, records, month_expr="DATE '2015-01-01'"):
    schema = "sim_key string, tariff string, " + ", ".join(
        f"{name} decimal(28,6)"
        for name in ("mb", "messages", "rental", "data", "sms", "total")
    )
    return create_df(spark, schema, records).selectExpr(
        "*", "'WL' AS supplier", f"{month_expr} AS month"
    )


def test_prices_are_recovered_and_light_users_are_pooled_with_heavy_users(spark):
    terms = {"small": (1, 0, 1), "large": (3, 10, 1)}
    billed = [
        (f"{name}{mb}", name, mb, 2, fee, per_mb * max(mb - allowance, 0), 1)
        for name, (fee, allowance, per_mb) in terms.items()
        for mb in (0, 5, 10, 15, 20, 25)
    ]
    missing_charge_row = ("stray", "small", 30, 0, 1, 0, 0)
    prices = tariffs.estimate_price_list(
        create_usage_df(spark, [*billed, missing_charge_row])
    )
    assert {row[2]: row[3:7] for row in rows(prices)} == {
        name: (*t, 0.5) for name, t in terms.items()
    }

    sims = [
        ("heavy", "small", 20, 0),
        ("light", "small", 0, 0),
        ("unpriced", "other", 5, 0, 0, 0, 0, 7),
    ]
    plan = tariffs.optimise_pooled_tariffs(create_usage_df(spark, sims), prices)
    assert rows(plan, "sim_key", "best_tariff", "current_cost", "pooled_cost") == [
        ("heavy", "large", 21, 3),
        ("light", "large", 1, 3),
        ("unpriced", "other", 7, 7),
    ]

    fleet = create_usage_df(
        spark, [(str(n), "small", 100 * (n < 100), 0) for n in range(10_100)]
    )
    plan = tariffs.optimise_pooled_tariffs(fleet, prices)
    assert rows(plan, "sum(pooled_cost)", "count_if(best_tariff = 'large')") == [
        (12_100, 1000)
    ]


def test_tariff_without_observed_overage_is_listed_and_selected(spark):
    sims = create_usage_df(
        spark, [("a", "roomy", 50, 0, 2, 0, 0), ("b", "metered", 40, 0, 1, 40, 0)]
    )
    prices = tariffs.estimate_price_list(sims)
    assert rows(prices.drop("supplier", "month", "sims")) == [
        ("metered", 1, 0, 1, None, False),
        ("roomy", 2, 50, None, None, True),
    ]
    plan = tariffs.optimise_pooled_tariffs(sims, prices)
    assert rows(plan, "best_tariff", "pooled_cost") == [("roomy", 2)] * 2


def test_price_estimation_ignores_noise_and_detects_month_of_increase(spark):
    rng = np.random.default_rng(2)
    billed = [
        (
            str(month),
            name,
            mb,
            0,
            4,
            round(price * max(mb - 5, 0) * rng.normal(1, 0.01), 4),
            0,
        )
        for month in range(24)
        for name, price in {
            "constant": 0.1,
            "rising": 0.1 if month < 15 else 0.11,
        }.items()
        for mb in rng.lognormal(2.5, 1, 15).round(3).tolist()
    ]
    sims = create_usage_df(spark, billed, "add_months(DATE '2014-01-01', int(sim_key))")
    periods = (
        tariffs.estimate_price_list(sims)
        .groupBy("tariff", "allowance", "per_mb")
        .agg(F.min("month"))
    )
    assert rows(
        periods, "tariff", "round(allowance)", "round(per_mb, 2)", "`min(month)`"
    ) == [
        ("constant", 5, 0.1, day("2014-01")),
        ("rising", 5, 0.1, day("2014-01")),
        ("rising", 5, 0.11, day("2015-04")),
    ]


@pytest.mark.parametrize(
    "query", [queries.pooled_tariff_optimisation, queries.tariff_offer_savings]
)
def test_pooling_never_increases_invoice_total(spark, query):
    plan = query(spark, data_dir("sf0.01")).toPandas()
    assert not plan.duplicated(["supplier", "month", "sim_key"]).any()
    savings = plan.groupby(["supplier", "month"]).saving.sum()
    assert savings.min() > Decimal("-0.001") and savings.sum() > 0


def test_only_sims_in_classes_split_across_tariffs_are_ranked(spark, monkeypatch):
    ranked_keys = []

    class SplitWindowSpy(tariffs.SplitWindow):
        def running_sum(self, df, name, value):
            ranked_keys.extend(key for (key,) in rows(df, "sim_key"))
            return super().running_sum(df, name, value)

    monkeypatch.setattr(tariffs, "SplitWindow", SplitWindowSpy)
    base_schema = "supplier string, month date, tariff string"
    idle_keys = [f"idle{n}" for n in range(10)]
    sims = create_df(
        spark,
        f"{base_schema}, sim_key string, mb decimal(28,6), messages decimal(28,6), total decimal(28,6)",
        [
            ("WL", "2015-01", "large", key, 300 * (key == "heavy"), 0, 0)
            for key in ["heavy", *idle_keys]
        ],
    )
    prices = create_df(
        spark,
        f"{base_schema}, fee double, allowance double, per_mb double, per_sms double",
        [
            ("WL", "2015-01", "large", 2, 100, 1, 0),
            ("WL", "2015-01", "small", 1, 0, 1, 0),
        ],
    )
    plan = tariffs.optimise_pooled_tariffs(sims, prices)
    assert rows(plan.groupBy("best_tariff").count()) == [("large", 3), ("small", 8)]
    assert ranked_keys == idle_keys
