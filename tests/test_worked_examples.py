"""Tests for analytics queries on a three-device fleet, using hand-calculated expected values.

Lamp `a` transfers from North to South on 11 April. Lamp `b` is always owned by North. Pump `c` is
assigned to South in May. Vodafone has invoices for March and April, but its May invoice is late.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from simcost import Calendar
from simcost.analytics import queries
from simcost.operators.queries import sim_monthly_usage
from tests.support import day, rows, write_tables

MARCH, APRIL, MAY, JUNE = (day(f"2015-0{n}") for n in (3, 4, 5, 6))
SPRING = Calendar(MARCH, JUNE)
TRIAL_PLAN = "90DAYSTRIAL_GLOBAL"
MONEY_TYPE = "decimal(28,6)"


def aeris_line(line_id, month, imsi, plan, total):
    fields = {
        "imsi": imsi,
        "rate_plan_name": plan,
        "total_device_charges": total,
        "bill_pkt_kb": 8,
    }
    return {"line_id": line_id, "invoice_month": month, **fields}


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    folder = write_tables(
        tmp_path_factory.mktemp("worked"),
        registry_names=[
            ("entity", 1, "North"),
            ("entity", 2, "South"),
            ("product_type", 1, "Lamp"),
            ("product_type", 2, "Pump"),
            ("state_type", 1, "On"),
            ("part_type", 1, "Vodafone SIM", 32),
        ],
        products=[("a", "1", None, 1), ("b", "2", None, 1), ("c", "3", None, 2)],
        part_records=[(n, 1) for n in range(3)],
        part_product_linker=enumerate("abc"),
        product_entity_linker=[
            ("a", 1, "2015-01-01", "2015-04-11"),
            ("a", 2, "2015-04-11"),
            ("b", 1, "2015-01-01"),
            ("c", 2, "2015-05-10"),
        ],
        product_states=[
            (1, "a", 1, "2015-02-01"),
            (3, "a", 1, "2015-04-01"),
            (2, "a", 2, "2015-04-16"),
        ],
        vodafone_lines=[
            (1, MARCH, "1", "T", "P", "SMS MO", "4"),
            (2, MARCH, "9", "T", "P", "SMS MO", "1"),
            (3, APRIL, "1", "U", "P", "Packet Data Usage", "6"),
            (4, APRIL, "2", "T", "P", "SMS MO", "2"),
            (5, APRIL, "2", "T", "P", "Voice", "7"),
        ],
        vodafone_volumes=[(3, "1.5"), (4, None, 20), (5, 9, 9)],
        aeris_lines=[
            aeris_line(1, MARCH, "7", TRIAL_PLAN, 3),
            aeris_line(2, MARCH, "8", f'="{TRIAL_PLAN}"', 5),
            aeris_line(3, MAY, '="7"', "Paid", 11),
        ],
    )
    return spark, folder


def test_reconciliation(fleet):
    result_df = queries.invoice_reconciliation(*fleet).where("supplier = 'Vodafone'")
    assert rows(result_df.drop("supplier")) == [
        (MARCH, 5, 0, 0, 5, 1, 0, 5),
        (APRIL, 15, 7, 0, 8, 0, 0, 8),
    ]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "date",
        *[MONEY_TYPE] * 7,
    ]


def test_dropped_charges(fleet):
    assert rows(queries.dropped_charges(*fleet), "supplier", "month", "amount") == [
        ("Aeris", MARCH, 3),
        ("Vodafone", APRIL, 7),
    ]


def test_restatement_excludes_excel_quoted_trial_plan(fleet):
    changed_df = queries.restated_owner_costs(*fleet).where("difference != 0")
    assert rows(changed_df) == [("Aeris", MARCH, "Unassigned spare part", 5, 0, -5)]


def test_ownership_transfer_prorates_monthly_cost_by_days_owned(fleet):
    result_df = queries.prorated_owner_cost(*fleet).where("month = '2015-04-01'")
    assert rows(result_df, "entity_id", "round(cost, 9)") == [
        (1, 2 + 6 * 10 / 30),
        (2, 6 * 20 / 30),
    ]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "date",
        "string",
        "bigint",
        "double",
    ]


def test_cost_change_bridge_skips_month_without_invoice(fleet):
    assert rows(queries.cost_change_bridge(*fleet)) == [
        ("Aeris", MAY, MARCH, 5, 1, 11, 1, 5, 0, 0, 0, 11),
        ("Vodafone", APRIL, MARCH, 5, 1, 2, 1, 1, 1, 2, 0, 8),
    ]


def test_time_in_state_uses_event_time_not_arrival_order(fleet):
    assert rows(queries.time_in_state(*fleet, SPRING)) == [
        (MARCH, 1, "On", 1, 31),
        (APRIL, 1, "On", 1, 15),
        (APRIL, 2, None, 1, 15),
        (MAY, 2, None, 1, 31),
    ]
    assert rows(queries.late_state_records(*fleet), "state_id", "created_at") == [
        (3, datetime(2015, 4, 1))
    ]


def test_trial_conversion(fleet):
    result_df = queries.trial_conversion(*fleet)
    assert rows(result_df) == [(MARCH, 2, 1, 2.0, 11)]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "date",
        "bigint",
        "bigint",
        "double",
        MONEY_TYPE,
    ]


def test_unbilled_and_top_cost_devices(fleet):
    unbilled_df = queries.unbilled_devices(*fleet, Calendar(MARCH, MAY))
    assert rows(unbilled_df, "month", "product_imei") == [(MARCH, "b")]
    top_cost_rows = rows(
        queries.top_cost_devices(*fleet), "month", "entity", "product_imei"
    )
    assert top_cost_rows == [
        (MARCH, "North", "a"),
        (APRIL, "North", "b"),
        (APRIL, "South", "a"),
    ]


def test_missing_invoice_accrues_at_latest_invoiced_rates(fleet):
    assert rows(queries.missing_invoice_accruals(*fleet, SPRING)) == [
        ("Vodafone", MAY, "North", "GBP", APRIL, 1, 4.0),
        ("Vodafone", MAY, "South", "GBP", APRIL, 2, 8.0),
    ]


def test_usage_counts_only_priced_volumes_and_rounds_half_up(fleet):
    result_df = sim_monthly_usage(*fleet).where("month > '2015-03-01'")
    assert rows(result_df) == [
        ("Aeris", MAY, "7", "Paid", 0, Decimal("0.007813"), 0, 0, 0),
        ("Vodafone", APRIL, "1", "U", 0, 1.5, 6, 0, 0),
        ("Vodafone", APRIL, "2", "T", 0, 0, 0, 20, 2),
    ]
    assert [dtype for _, dtype in result_df.dtypes[4:]] == [MONEY_TYPE] * 5


def test_cost_rollup_and_owner_cost_trend(fleet):
    supplier_totals_df = queries.cost_rollup(*fleet).where(
        "entity IS NULL AND product IS NULL"
    )
    assert rows(supplier_totals_df, "supplier", "devices", "total") == [
        ("Aeris", 0, 16),
        ("Vodafone", 2, 13),
        (None, 2, 29),
    ]
    north_trend_df = queries.owner_cost_trend(*fleet, SPRING).where("entity = 'North'")
    assert rows(
        north_trend_df, "month", "total", "change", "year_to_date", "share"
    ) == [
        (MARCH, 4, None, 4, 0.4),
        (APRIL, 2, -2, 6, 0.25),
        (MAY, 0, -2, 6, 0),
    ]


def test_device_cost_distribution_and_lifetime_cost(fleet):
    distribution_df = queries.device_cost_distribution(*fleet)
    assert rows(distribution_df, "month", "state", "devices", "median_cost") == [
        (MARCH, "On", 1, 4),
        (APRIL, "<deleted>", 1, 2),
        (APRIL, "On", 1, 6),
    ]
    assert rows(
        queries.device_lifetime_cost(*fleet).drop("currency", "last_state")
    ) == [
        ("a", MARCH, APRIL, 2, 1, 2, "South", 0, 6, 4, 10, 10),
        ("b", APRIL, APRIL, 1, 1, 1, "North", 0, 0, 2, 2, 2),
    ]


def test_tariff_and_ownership_changes(fleet):
    changes_df = queries.tariff_changes(*fleet)
    assert rows(changes_df) == [("Vodafone", "1", APRIL, "U", 6, MARCH, "T", 4, False)]
    history_df = queries.device_history_periods(*fleet, SPRING).where(
        "product_imei = 'a'"
    )
    assert rows(
        history_df, "version", "first_month", "last_month", "entity", "is_current"
    ) == [
        (1, MARCH, MARCH, "North", False),
        (2, APRIL, MAY, "South", True),
    ]
    assert rows(
        queries.ownership_transfers(*fleet, SPRING).where("movement != 'stayed'")
    ) == [
        (APRIL, "transferred", "North", "South", 1),
        (MAY, "entered", None, "South", 1),
    ]


@pytest.fixture(scope="module")
def faulty(spark, tmp_path_factory):
    """Create a second fleet with one example of each issue the audit queries detect."""
    response_body = (
        '{"data": {"sims": [{"iccid": "1", "package_id": "B"}, {"iccid": "3"}]}}'
    )
    package_rates = {"A": (5, 1, 1), "B": (2, 3, 1)}
    roaming_fields = {
        "home_zone": "UK",
        "zone_name": "EU",
        "bill_total_traffic_charges": 3,
    }
    folder = write_tables(
        tmp_path_factory.mktemp("faulty"),
        registry_names=[("entity", 1, "North"), ("entity", 2, "Consortium")],
        products=[("a", "1"), ("b", "1"), ("c", "2")],
        product_entity_linker=[
            (imei, 1 + (imei == "c"), "2015-01-01") for imei in "abcz"
        ],
        vodafone_lines=[(n, MARCH, "1", "T", "P", "SMS MO", "4") for n in (1, 2)],
        wl_lines=[
            *(
                (n, "WL", f"2015-0{n}", "idle", 2, 0, 0, 0, 0, 0, 0, 2)
                for n in (3, 4, 5, 6)
            ),
            *(
                (10 + n, "WL", f"2015-0{n}", "busy", 0, 1, 1, 0, 0, 0, 0, 1)
                for n in (3, 4, 5)
            ),
            (20, "WL", JUNE, "busy", None, 9, 9, 0, 0, 0, 0, 10),
        ],
        aeris_lines=[aeris_line(1, MARCH, "7", "Paid", 3) | roaming_fields],
        eseye_lines=[
            (10 * sim_id + n, MARCH, item, str(sim_id), package, 1, "USD", rate, rate)
            for sim_id, package in enumerate(package_rates, 1)
            for n, (item, rate) in enumerate(
                zip(("Service", "Data", "SMS"), package_rates[package])
            )
        ],
        api_responses=[(1, "Eseye", "sim_page", None, "2015-04-01", response_body)],
    )
    return spark, folder


def test_duplicate_lines_total_mismatches_and_double_charged_sims(faulty):
    assert rows(queries.duplicate_invoice_lines(*faulty)) == [
        ("Vodafone", MARCH, 1, 2, 4)
    ]
    assert rows(queries.billed_total_mismatches(*faulty)) == [
        ("WL", JUNE, 20, 10, 9, 1, 1)
    ]
    double_charged_df = queries.double_charged_sims(*faulty)
    assert rows(double_charged_df) == [
        ("Vodafone", MARCH, "1", 2, "a", "b", 1, 16, 8, 8)
    ]


def test_snapshot_dropouts_and_orphaned_registry_rows(faulty):
    assert rows(queries.snapshot_dropouts(*faulty, Calendar(MARCH, APRIL))) == [
        (MARCH, "c", "excluded_owner", 1),
        (MARCH, "z", "unknown_device", 1),
    ]
    orphans_df = queries.registry_integrity_audit(*faulty).where("orphan_rows > 0")
    assert rows(orphans_df) == [("product_entity_linker", "product_imei", 4, 0, 1, 1)]


def test_idle_sims_data_charge_spikes_and_unattributed_sims(faulty):
    assert rows(queries.idle_sims(*faulty)) == [("WL", "idle", None, 4, 8, 2)]
    assert rows(queries.data_charge_spikes(*faulty)) == [
        ("WL", "busy", JUNE, 9, 3, 1, 8)
    ]
    assert rows(queries.unattributed_sim_spells(*faulty)) == [
        ("WL", "busy", MARCH, JUNE, 4, "GBP", 13, True),
        ("WL", "idle", MARCH, JUNE, 4, "GBP", 8, True),
    ]


def test_eseye_packages_and_roaming_costs(faulty):
    assert rows(queries.eseye_tariff_audit(*faulty)) == [
        ("1", "B", "A", 7, "mismatch"),
        ("2", None, "B", 6, "not_listed"),
        ("3", None, None, None, "not_billed"),
    ]
    assert rows(queries.cheapest_eseye_package(*faulty)) == [
        (MARCH, "1", "A", 7, "B", 6, 1),
        (MARCH, "2", "B", 6, "B", 6, 0),
    ]
    assert rows(queries.roaming_cost_by_zone(*faulty)) == [
        (MARCH, "UK", "EU", True, 1, 8, 3, 384)
    ]
