"""Test that skew handling redistributes hot keys without changing results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from simcost.operators.relational import (
    align_cost_components,
    get_latest_per_key,
    replace_by_key,
)
from simcost.operators.skew import (
    HOT_KEY_ROWS_CONF,
    SplitWindow,
    broadcast_if_small,
    explode_range,
    find_hot_keys,
    salted_left_join,
)
from simcost.operators.temporal import pack_months
from simcost.session import stage
from tests.support import create_df, physical_plan, rows, settings


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows, a third with the key 'hot' and a third with a null key."""
    return spark.range(6000, numPartitions=4).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 900) END AS key",
        "TIMESTAMP_NTZ '2015-01-01' + pmod(hash(id), 2000) * INTERVAL 1 MICROSECOND AS moment",
        "IF(id % 7 = 0, NULL, hash(id, 1) % 100) AS value",
    )


def largest_partition_fraction(df):
    sizes = [
        n
        for _, n in df.groupBy(F.spark_partition_id())
        .agg(F.count(F.hash("*")))
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("method", "arguments", "plain"),
    [
        ("running_sum", ["value"], "sum(value) OVER ({})"),
        (
            "max_before",
            ["value"],
            "max(value) OVER ({} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        ),
        ("next_value", [], "lead(moment) OVER ({})"),
    ],
)
def test_split_window_matches_native_window(skewed, at_scale, method, arguments, plain):
    window = SplitWindow(skewed, ["key"], ["moment", "id"])
    assert window.is_split
    expected = skewed.withColumn(
        "result", F.expr(plain.format("PARTITION BY key ORDER BY moment, id"))
    )
    assert rows(getattr(window, method)(skewed, "result", *arguments)) == rows(expected)


def test_split_window_distributes_single_key_across_partitions(spark):
    hot_df = spark.range(50_000).selectExpr("'hot' AS key", "id * id AS id")
    with settings(
        spark, {HOT_KEY_ROWS_CONF: "100", "spark.sql.adaptive.enabled": "false"}
    ):
        summed = SplitWindow(hot_df, ["key"], ["id"]).running_sum(hot_df, "total", "id")
        assert largest_partition_fraction(summed.where("total >= 0")) < 0.3


def test_split_window_uses_native_window_without_hot_keys(spark, at_scale):
    uniform_df = spark.range(5000).selectExpr("id % 1000 AS key", "id")
    window = SplitWindow(uniform_df, ["key"], ["id"])
    assert "Join" not in physical_plan(window.running_sum(uniform_df, "total", "id"))


@pytest.mark.parametrize("spread_by", ["id", None])
def test_salted_join_matches_native_join_and_distributes_hot_key(
    spark, skewed, at_scale, spread_by
):
    right = skewed.selectExpr("IF(id = 0, 2, 1) AS month", "key", "id")
    keys = [
        (1, "hot"),
        (1, "hot"),
        (2, "hot"),
        (3, "hot"),
        (1, "1"),
        (1, "absent"),
        (1, None),
    ]
    left = create_df(spark, "month int, key string", keys)
    with settings(
        spark, {HOT_KEY_ROWS_CONF: "500", "spark.sql.adaptive.enabled": "false"}
    ):
        hot_keys = find_hot_keys(right, "key")
        joined = salted_left_join(left, right, ["month", "key"], hot_keys, spread_by)
        assert rows(hot_keys) == [("hot",)]
        assert rows(joined) == rows(left.join(right, ["month", "key"], "left"))
        assert largest_partition_fraction(joined) < 0.3


def test_finds_all_hot_keys_across_months(spark):
    snapshot = spark.range(200 * 24 * 20).selectExpr(
        "id % 200 AS imsi", "id DIV 4000 AS month"
    )
    with settings(spark, {HOT_KEY_ROWS_CONF: "20"}):
        assert find_hot_keys(snapshot, "imsi", per=["month"]).count() == 200


def test_null_join_keys_are_distributed_without_aqe(spark, skewed):
    left = stage(
        skewed.selectExpr("1 AS month", "string(NULL) AS key", "id AS line_id")
    )
    right = skewed.selectExpr("1 AS month", "key")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            largest_partition_fraction(
                salted_left_join(left, right, ["month", "key"], None)
            )
            < 0.3
        )


def test_split_window_plan_size_stays_bounded_as_slice_count_grows(spark):
    hot_df = spark.range(200_000).selectExpr("'hot' AS key", "id")

    def get_plan_size(slice_rows):
        with settings(
            spark,
            {HOT_KEY_ROWS_CONF: slice_rows, "spark.sql.shuffle.partitions": "2000"},
        ):
            window = SplitWindow(hot_df, ["key"], ["id"])
            return len(physical_plan(window.running_sum(hot_df, "total", "id")))

    assert get_plan_size("20") < 4 * get_plan_size("6000")


def test_only_small_tables_are_broadcast(spark):
    large_df = spark.range(10**8)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in physical_plan(
            large_df.join(broadcast_if_small(spark.range(9)), "id")
        )
        assert "Broadcast" not in physical_plan(
            large_df.join(broadcast_if_small(spark.range(10**7)), "id")
        )


def test_small_file_with_high_row_count_is_not_broadcast(spark):
    constant_df = stage(spark.range(2_000_000).selectExpr("0L AS id"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = spark.range(10**8).join(broadcast_if_small(constant_df), "id")
        assert "Broadcast" not in physical_plan(joined)


def test_explode_range_handles_long_single_value_and_empty_ranges(spark):
    ranges = create_df(spark, "low bigint, high bigint", [(1, 25_000), (5, 5), (7, 6)])
    exploded = explode_range(ranges, "n", F.col("low"), F.col("high"))
    assert rows(exploded, "low", "n") == [*((1, n) for n in range(1, 25_001)), (5, 5)]


def test_get_latest_per_key_partially_deduplicates_before_shuffle(skewed):
    latest = get_latest_per_key(skewed, ["key"], ["id"])
    assert "Partial" in physical_plan(latest)
    assert rows(latest, "key", "id") == rows(skewed.groupBy("key").max("id"))


def test_replace_by_key_allows_any_number_of_replacement_rows(spark):
    schema = "key string, value int"
    base = create_df(spark, schema, [("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)])
    keys = create_df(spark, "key string", [("a",), ("b",), (None,)])
    replaced = replace_by_key(base, keys, create_df(spark, schema, [("a", 9)]))
    assert rows(replaced) == [("a", 9), ("c", 4)]


def test_align_cost_components_supports_full_outer_and_left_joins(spark):
    components = [
        create_df(spark, "key string, rental int", [("a", 1)]),
        create_df(spark, "key string, sms int", [("b", 2)]),
    ]
    assert rows(align_cost_components(components, ["key"])) == [
        ("a", 1, None),
        ("b", None, 2),
    ]
    assert rows(align_cost_components(components, ["key"], "left")) == [("a", 1, None)]


@pytest.mark.parametrize("salted", [False, True])
def test_join_on_packed_months_matches_native_join(spark, at_scale, salted):
    month_expr = "add_months(DATE '2014-11-01', int(id % {})) AS month"
    key_expr = (
        "CASE WHEN id < 120 THEN 'hot' WHEN id < 190 THEN string(id DIV 10) END AS key"
    )
    devices = spark.range(200).where("id % 7 > 0")
    right = devices.selectExpr(month_expr.format(4), key_expr, "id DIV 6 AS device")
    left = spark.range(110, 210).selectExpr(
        month_expr.format(5), key_expr, "id AS line"
    )
    hot_keys = find_hot_keys(right, "key", per=["month"]) if salted else None
    assert (hot_keys is not None) == salted

    join_keys = ["month", "key"]
    joined = salted_left_join(
        left, pack_months(right), join_keys, hot_keys, "device", packed="month"
    )
    assert rows(joined) == rows(left.join(right, join_keys, "left"))
