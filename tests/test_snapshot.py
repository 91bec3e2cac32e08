"""Test month-end snapshots of device ownership and state."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import product

import pytest

from simcost.config import DEFAULT_RULES, Calendar, Rules
from simcost.operators.ownership import (
    expand_active_links,
    find_multi_owner_devices,
    resolve_owner,
)
from simcost.operators.snapshot import get_month_end_states
from simcost.plans.costing import Costing
from tests.support import day, create_df, rows, create_tables

APRIL = Calendar(day("2018-04"), day("2018-05"))
ENTITY_LINKS_SCHEMA = (
    "product_imei string, entity_id bigint, entity string, "
    "date_added timestamp_ntz, date_removed timestamp_ntz"
)
SIM_FITTINGS_SCHEMA = "product_imei string, sim string"
WEAKEST, WEAK, STRONG, STRONGEST = DEFAULT_RULES.low_priority_owners


def expected_owner(candidates: list[tuple], rules: Rules) -> tuple | None:
    """Apply the ownership rules in plain Python to (entity_id, entity, date_added, sim) rows."""
    for name in rules.low_priority_owners:
        remaining = [row for row in candidates if row[1] != name]
        if len(candidates) > 1 and (remaining or not rules.keep_last_resort):
            candidates = remaining
    ranked = sorted(
        candidates, key=lambda r: (datetime.max - r[2], r[0] is None, r[0], r[3] or "")
    )
    return (ranked[0][1], ranked[0][3]) if ranked else None


def test_transfer_on_month_boundary_leaves_no_owner(spark):
    links = [
        ("d", 1, "A", "2018-01-05", "2018-05-01"),
        ("d", 2, "B", "2018-05-01", None),
    ]
    active = expand_active_links(
        create_df(spark, ENTITY_LINKS_SCHEMA, links),
        Calendar(day("2018-03"), day("2018-06")),
    )
    assert rows(active, "month", "entity") == [
        (day("2018-03"), "A"),
        (day("2018-05"), "B"),
    ]


def test_resolve_owner_with_multiple_candidates(spark):
    owners = {
        "newest wins": ["A", "B"],
        "ordinary beats newer": ["A", STRONGEST],
        "stronger stays": [STRONG, WEAKEST],
        "removes itself": [WEAKEST, STRONG, STRONG],
        "two sims": [WEAK],
        "unnamed": [None, WEAK],
    }
    links = [
        (device, n, name, f"2018-0{n}-10")
        for device, names in owners.items()
        for n, name in enumerate(names, 1)
    ]
    fittings = create_df(
        spark, SIM_FITTINGS_SCHEMA, [("two sims", "WL"), ("two sims", "Aeris")]
    )
    resolved = resolve_owner(
        create_df(spark, ENTITY_LINKS_SCHEMA, links), fittings, APRIL, Rules()
    )
    assert rows(resolved, "product_imei", "entity") == [
        ("newest wins", "B"),
        ("ordinary beats newer", "A"),
        ("stronger stays", STRONG),
        ("unnamed", None),
    ]


@pytest.mark.parametrize(
    "rules",
    [Rules(), Rules(keep_last_resort=True), Rules(low_priority_owners=())],
    ids=["default", "last resort", "no tiers"],
)
def test_resolve_owner_matches_reference_implementation_over_twelve_years(spark, rules):
    rng = random.Random(0)
    calendar = Calendar(day("2010-01"), day("2022-01"))
    names = {
        None: None,
        -(2**63): "A",
        2**63 - 1: "B",
        0: WEAKEST,
        1: WEAK,
        2: STRONG,
        3: STRONG,
        4: STRONGEST,
    }
    timestamps = [
        datetime(year, month, 1)
        for year, month in product((2009, 2012, 2015, 2020), (1, 2))
    ]
    timestamps += [ts - timedelta(microseconds=1) for ts in timestamps]
    links, fittings, expected = [], [], []
    for device in map(str, range(300)):
        device_links = [
            (
                entity_id,
                names[entity_id],
                rng.choice(timestamps),
                rng.choice([*timestamps, *[None] * 8]),
            )
            for entity_id in rng.choices(list(names), k=rng.randint(1, 5))
        ]
        sims = rng.choices(["WL", "Aeris"], k=rng.choice([0, 1, 1, 2]))
        links += [(device, *link) for link in device_links]
        fittings += [(device, sim) for sim in sims]
        for month in calendar.months:
            end = datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
            active = [
                link[:3]
                for link in device_links
                if link[2] < end < (link[3] or datetime.max)
            ]
            candidates = [(*link, sim) for link in active for sim in sims or [None]]
            if owner := expected_owner(candidates, rules):
                expected.append((month, device, *owner))

    actual = resolve_owner(
        create_df(spark, ENTITY_LINKS_SCHEMA, links),
        create_df(spark, SIM_FITTINGS_SCHEMA, fittings),
        calendar,
        rules,
    )
    assert rows(actual) == sorted(expected, key=lambda row: row[:2])


def test_owner_candidates_are_counted_without_cross_joining_links_and_fittings(spark):
    ids_df = spark.range(200_000)
    links = ids_df.selectExpr(
        "'d' AS product_imei",
        "id AS entity_id",
        "'A' AS entity",
        "TIMESTAMP_NTZ '2018-01-01' AS date_added",
        "CAST(NULL AS timestamp_ntz) AS date_removed",
    )
    fittings = ids_df.selectExpr("'d' AS product_imei", "'WL' AS sim")
    assert rows(resolve_owner(links, fittings, APRIL, Rules()), "entity", "sim") == [
        ("A", "WL")
    ]
    multi_owner_devices = find_multi_owner_devices(
        expand_active_links(links, APRIL), fittings
    )
    assert rows(multi_owner_devices, "candidates", "owners") == [(200_000**2, 200_000)]


def test_month_end_states_are_filtered_by_timestamp_and_ranked_by_id(spark):
    states = [
        (9, "d", 1, "2017-03-01"),
        (7, "d", 2, "2018-04-20"),
        (12, "d", None, "2018-05-01"),
        (99, "d", 3),
    ]
    monthly = get_month_end_states(
        create_df(spark, "product_states", states),
        Calendar(day("2018-03"), day("2018-07")),
    )
    assert rows(monthly, "month(month)", "state_id", "current_state_type") == [
        (3, 9, 1),
        (4, 9, 1),
        (5, 12, None),
        (6, 12, None),
    ]


def test_snapshot_drops_only_excluded_owners_and_unknown_devices(spark, tmp_path):
    tables = create_tables(
        spark,
        tmp_path,
        registry_names=[
            ("entity", 1, "Group"),
            ("product_type", 1, "Lamp"),
            ("state_type", 1, "On"),
        ],
        products=[
            ("named", "001", "89", 1),
            ("nameless", None, None, 5),
            ("umbrella",),
        ],
        product_entity_linker=[
            (device, entity_id, "2018-01-01")
            for device, entity_id in [
                ("named", 2),
                ("nameless", None),
                ("umbrella", 1),
                ("deleted", 2),
            ]
        ],
        product_states=[(1, "named", 1, "2018-04-30")],
    )
    snapshot = Costing(tables, APRIL, Rules(excluded_owners=("Group",))).snapshot
    assert rows(snapshot.drop("month")) == [
        ("named", None, None, "001", "89", "Lamp", "On"),
        ("nameless", None, None, None, None, None, None),
    ]
