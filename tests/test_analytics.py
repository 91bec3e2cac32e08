"""Analytics tests for large inputs and edge cases that the sample fleets do not cover."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from simcost.analytics import identity, invoice_audits, ownership, sims
from simcost.suppliers import WL_LAYOUT
from tests.support import day, create_df, rows


def test_long_chain_and_large_star_graphs_each_form_one_cluster(spark):
    shuffled_ids = random.Random(0).sample(range(600), 600)
    chain = [(f"chain {shuffled_ids[n]:03d}", f"1{n}", f"1{n}") for n in range(600)]
    links = create_df(
        spark, "imsi string, iccid string", [(f"1{n}", f"1{n + 1}") for n in range(599)]
    )
    star = [(f"star {n:04d}", "7", f"2{n}") for n in range(3000)]
    isolated = [("zeros a", "000", ""), ("zeros b", "000", None), ("card 7", None, "7")]

    clusters = identity.sim_identity_clusters(
        create_df(spark, "products", chain + star + isolated), [links]
    )
    assert rows(clusters.groupBy("cluster_id", "cluster_devices").count()) == [
        ("card 7", 1, 1),
        ("chain 000", 600, 600),
        ("star 0000", 3000, 3000),
        ("zeros a", 1, 1),
        ("zeros b", 1, 1),
    ]


def test_ownership_overlaps_avoids_quadratic_join_on_hot_key(spark):
    start, count = datetime(2014, 1, 1), 60_000
    timestamps = [start + timedelta(minutes=n) for n in range(count + 1)]
    intervals = [
        ("d", n % 2 + 1, timestamps[n], timestamps[n + 1]) for n in range(count)
    ]
    links = create_df(
        spark, "product_entity_linker", [("d", 0, start, None), *intervals]
    )
    overlaps = ownership.ownership_overlaps(links, day("2016-01-15"))
    assert rows(overlaps) == sorted(("d", 0, *interval[1:]) for interval in intervals)


def test_ownership_gaps_count_month_ends_with_inclusive_bounds(spark):
    links = [
        ("d", 1, "2014-01-01", "2014-02-01"),
        ("d", 1, "2014-01-10", "2014-01-11"),
        ("d", None, "2014-04-01", "2014-04-09"),
        ("d", 2, "2014-04-09", "2014-04-10"),
        ("d", 2, "2014-04-20", "2014-04-12"),
        ("d", 2, "2014-04-30", None),
    ]
    gaps = ownership.ownership_gaps(create_df(spark, "product_entity_linker", links))
    assert rows(gaps, "date(gap_start)", "date(gap_end)", "month_ends") == [
        (day("2014-02-01"), day("2014-04-01"), 3),
        (day("2014-04-10"), day("2014-04-30"), 0),
    ]


def test_audit_selects_line_whose_running_total_reaches_sampling_point(spark):
    amounts = ["24.999999", "0.000001", "-5", "49.999999", "100.000001"]
    lines = [
        {"line_id": n, "supplier": "WL", "nettotal": amount}
        for n, amount in enumerate(amounts)
    ]
    sample = invoice_audits.audit_line_sample(
        {WL_LAYOUT: create_df(spark, "wl_lines", lines)}
    )
    assert rows(sample, "line_id", "running_total", "hits") == [(1, 25, 1), (4, 175, 3)]


def test_package_costs_are_summed_before_rounding_with_large_quantities(spark):
    large_quantity = "999999999999.2"
    items = [
        ("Service", 1, 1),
        ("Data", large_quantity, "0.000001"),
        ("Data", large_quantity, "0.000001"),
        ("SMS", "0.1", "0.000001"),
    ]
    lines = [
        (n, "2015-01", item, "89", "P", quantity, "USD", rate)
        for n, (item, quantity, rate) in enumerate(items)
    ]
    repriced = sims.cheapest_eseye_package(create_df(spark, "eseye_lines", lines))
    assert rows(repriced, "current_cost") == [(Decimal("2000000.999999"),)]
