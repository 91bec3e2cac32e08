"""Test that approximate queries match exact results within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from decimal import Decimal

from simcost.analytics import queries, sketches
from simcost.definitions import definition
from tests.support import connect_duckdb, create_df, rows


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_billed_sims(spark, any_fleet):
    exact = connect_duckdb(any_fleet).execute(
        f"""SELECT supplier, month, count(*), list(DISTINCT sim_key)
            FROM ({definition("billed_lines")}) GROUP BY ALL ORDER BY supplier, month"""
    )
    seen_sims = {}
    for actual, (supplier, month, line_count, keys) in zip(
        rows(queries.approx_billed_sims(spark, any_fleet)),
        exact.fetchall(),
        strict=True,
    ):
        sims = set(keys) - {None}
        seen_sims[supplier] = seen_sims.get(supplier, set()) | sims
        assert actual[:3] == (supplier, month, line_count)
        assert is_close(actual[3], len(sims)) and is_close(
            actual[4], len(seen_sims[supplier])
        )


def test_charge_quantiles(spark, any_fleet):
    exact = connect_duckdb(any_fleet).execute(
        f"""SELECT supplier, month, list(total ORDER BY total)
            FROM ({definition("sim_monthly_charges")}) GROUP BY ALL ORDER BY supplier, month"""
    )
    for actual, (supplier, month, totals) in zip(
        rows(queries.approx_charge_quantiles(spark, any_fleet)),
        exact.fetchall(),
        strict=True,
    ):
        n = len(totals)
        assert actual[:3] == (supplier, month, n)
        for q, value in zip((0.5, 0.9, 0.99), actual[3:], strict=True):
            ranks = range(
                bisect_left(totals, value) + 1, bisect_right(totals, value) + 1
            )
            assert any(abs(rank - q * n) <= 0.005 * n + 1 for rank in ranks)


def test_reporting_devices(spark, any_fleet):
    exact = connect_duckdb(any_fleet).execute(
        """SELECT CAST(d AS DATE), count(DISTINCT product_imei) FILTER (created_at >= d),
                  count(DISTINCT product_imei)
           FROM generate_series(DATE '2014-01-01', DATE '2015-12-31', INTERVAL 1 DAY) days(d)
           LEFT JOIN product_states
             ON created_at >= d - INTERVAL 29 DAY AND created_at < d + INTERVAL 1 DAY
           GROUP BY d ORDER BY d"""
    )
    for actual, expected in zip(
        rows(queries.approx_reporting_devices(spark, any_fleet)),
        exact.fetchall(),
        strict=True,
    ):
        assert actual[0] == expected[0] and all(map(is_close, actual[1:], expected[1:]))


def check_noisy_devices(states):
    actual = {row[:2]: row[2:] for row in rows(sketches.approx_noisy_devices(states))}
    exact = (
        states.dropna(subset=["product_imei", "created_at"])
        .selectExpr("trunc(created_at, 'MM') AS month", "product_imei")
        .groupBy("month", "product_imei")
        .count()
        .selectExpr("*", "sum(count) OVER (PARTITION BY month) AS n")
    )
    allowed = {row[:2]: row[2:] for row in rows(exact.where("count >= 0.001 * n"))}
    required = {key for key, (count, n) in allowed.items() if count > 0.002 * n}
    assert required <= set(actual) <= set(allowed)
    for key, (estimate, n) in actual.items():
        assert n == allowed[key][1] and abs(estimate - allowed[key][0]) <= 0.001 * n
    return actual


def test_noisy_devices(spark, any_fleet):
    check_noisy_devices(spark.read.parquet(f"{any_fleet}/product_states.parquet"))


def test_noisy_devices_when_cardinality_exceeds_sketch_capacity(spark):
    imei_expr = """CASE WHEN id % 3 = 0 THEN 'bench' WHEN id % 10 = 1 THEN string(pmod(hash(id), 30))
                     ELSE concat('quiet ', id) END"""
    states = spark.range(400_000, numPartitions=5).selectExpr(
        f"{imei_expr} AS product_imei", "TIMESTAMP_NTZ '2015-01-01' AS created_at"
    )
    assert len(check_noisy_devices(states)) == 31


def test_quantiles_preserve_decimal_precision(spark):
    total = Decimal("123456789012.345678")
    charges = create_df(
        spark,
        "supplier string, month date, total decimal(28,6)",
        [("WL", "2015-01", total)],
    )
    assert rows(sketches.approx_charge_quantiles(charges), "p50", "p90", "p99") == [
        (total,) * 3
    ]
