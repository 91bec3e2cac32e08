"""Test each supplier's invoices, from raw lines to summary, against hand-calculated results."""

from __future__ import annotations

import pytest

from simcost.config import Calendar, Rules
from simcost.functions.money import COSTS
from simcost.operators import aeris, eseye, vodafone
from simcost.operators.summary import cost_summary, format_summary_report
from simcost.plans.costing import Costing
from simcost.sources.tables import Tables
from simcost.suppliers import AERIS, ESEYE, INTELLIGENT, VODAFONE, WL
from tests.support import day, create_df, rows

APRIL = Calendar(day("2018-04"), day("2018-05"))
SNAPSHOT_SCHEMA = (
    "month date, product_imei string, sim string, imsi string, iccid string, "
    "entity string, product string, state string"
)
CATALOG_SCHEMA = (
    "supplier string, ctn string, imsi string, iccid string, "
    "tariff_name string, status string, mno_account string"
)


def create_invoice_lines_df(spark, supplier, lines):
    """Create April invoice lines with IDs in input order, reversing the rows across partitions."""
    supplier_field = (
        {"supplier": supplier.name} if len(supplier.layout.suppliers) > 1 else {}
    )
    records = [
        {"line_id": n, "invoice_month": "2018-04", **supplier_field, **line}
        for n, line in enumerate(lines)
    ]
    return create_df(spark, supplier.layout.table, reversed(records))


def itemise(spark, supplier, lines, devices=(), sims=(), rules=Rules()):
    tables = Tables(
        spark,
        **{supplier.layout.table: create_invoice_lines_df(spark, supplier, lines)},
    )
    snapshot_df = create_df(
        spark, SNAPSHOT_SCHEMA, [("2018-04", *device) for device in devices]
    )
    return Costing(
        tables, APRIL, rules, snapshot_df, create_df(spark, CATALOG_SCHEMA, sims)
    ).itemise(supplier)


def test_wl_null_roaming_charge_propagates_to_data_but_not_total(spark):
    line = {"ctn": "07", "gprs": 2, "sms": 1, "smsroam": 2, "nettotal": 5}
    assert rows(itemise(spark, WL, [line]), "data", "sms", "total") == [(None, 3, 5)]


def test_unknown_ctn_is_unmatched_and_excluded_from_summary_by_default(spark):
    devices = [("a", "WL", None, "89", "A"), ("b", "WL", None, "89", "B")]
    itemised_df = itemise(spark, WL, [{"ctn": "07", "nettotal": 5}], devices)
    assert rows(itemised_df, "entity", "product", "state", "tariff") == [
        ("Product not in registry", "<deleted>", "<deleted>", None)
    ]
    assert cost_summary(itemised_df).isEmpty()
    assert rows(cost_summary(itemised_df, keep_null_keys=True), "total") == [(5,)]


def test_charge_fans_out_to_devices_sharing_an_imsi(spark):
    devices = [
        ("a", "WL", "001"),
        ("b", "WL", "001"),
        ("other supplier", "Aeris", "001"),
    ]
    itemised_df = itemise(
        spark, WL, [{"ctn": "07", "nettotal": 5}], devices, [("WL", "07", "001")]
    )
    assert rows(itemised_df, "product_imei", "total") == [("a", 5), ("b", 5)]


def test_intelligent_joins_on_iccid_and_fills_null_labels_on_matched_rows(spark):
    devices = [
        ("by card", "Intelligent", "002", "89", "A"),
        ("by imsi", "Intelligent", "001", "88"),
    ]
    sims = [("Intelligent", "07", "001", "89", "T"), ("WL", "07", "001", "88", "other")]
    itemised_df = itemise(spark, INTELLIGENT, [{"ctn": "07"}], devices, sims)
    assert rows(
        itemised_df, "product_imei", "tariff", "entity", "product", "state"
    ) == [("by card", "T", "A", "<spare part>", "<spare_part>")]


@pytest.mark.parametrize(("clean_first", "total"), [(False, 10), (True, 8)])
def test_aeris_formula_wrapped_trial_plan_is_billed_unless_cleaned_first(
    spark, clean_first, total
):
    lines = [
        {
            "imsi": "001",
            "total_device_charges": 1,
            "rate_plan_name": "90DAYSTRIAL_GLOBAL",
        },
        {
            "imsi": "001",
            "total_device_charges": 2,
            "rate_plan_name": '="90DAYSTRIAL_GLOBAL"',
        },
        {"imsi": "001", "total_device_charges": 4, "bill_status": "PROV"},
        {"imsi": '="001"', "total_device_charges": 8},
    ]
    itemised_df = itemise(spark, AERIS, lines, rules=Rules(clean_first=clean_first))
    assert rows(itemised_df, "total", "rental", "entity") == [
        (total, 0, "Unassigned spare part")
    ]


def test_aeris_labels_use_first_non_null_value_per_column(spark):
    lines = [
        {"imsi": "001", "iccid": "none", "pool_name": "P2"},
        {"imsi": "001", "iccid": "89F", "home_zone": "Z2", "pool_name": "P1"},
        {"imsi": "001", "iccid": "88", "home_zone": "Z1"},
    ]
    charges_df = aeris.sim_charges(create_invoice_lines_df(spark, AERIS, lines))
    labels = rows(charges_df, "iccid", "home_zone", "pool_name", "zone_name")
    assert labels == [("89", "Z2", "P2", None)]


def test_eseye_items_are_pivoted_into_cost_components(spark):
    items = [
        ("1", "Service", 1),
        ("1", "Data", 2),
        ("1", "SMS", 3),
        ("1", "APISMSMT", 4),
        ("1", "Other", 9),
    ]
    items += [("2", "Data", 2), ("3", "Other", 9), ("4", "Service", None)]
    lines = [
        {
            "iccid": f"'{iccid}'",
            "item_ref": item_ref,
            "amount": amount,
            "package_id": "'P",
        }
        for iccid, item_ref, amount in items
    ]
    assert rows(
        itemise(spark, ESEYE, lines), "iccid", "item_ref", "tariff", *COSTS
    ) == [
        ("1", "Service", "P", 1, 2, 7, 10),
        ("2", None, "SMS", None, 2, None, 2),
        ("4", "Service", "P", 0, None, None, 0),
    ]
    cleaned_df = eseye.clean_lines(create_invoice_lines_df(spark, ESEYE, lines))
    preaggregated_pivot_df = eseye.pivot_item_charges(
        eseye.consolidate_by_item(cleaned_df)
    )
    assert rows(preaggregated_pivot_df) == rows(eseye.pivot_item_charges(cleaned_df))


def vodafone_lines(*lines):
    columns = ("imsi", "usage_type_desc", "tariff_name", "net_charge")
    return [{"product": "P", **dict(zip(columns, line, strict=True))} for line in lines]


def test_vodafone_tariff_comes_from_first_usage_type_in_sort_order(spark):
    lines = vodafone_lines(
        ("1", "Recurring Charge", "T1", "3"),
        ("1", "Packet Data Usage", None, "TRUE"),
        ("1", "Packet Data Usage", "T3", "2"),
        ("1", "Packet Data Usage", "T2", "0"),
        ("2", "Voice", "T1", "9"),
        ("3", "Credit", None, "-1"),
        ("3", "SMS MO", "T1", "1"),
    )
    assert rows(itemise(spark, VODAFONE, lines), "imsi", "tariff", *COSTS) == [
        ("1", "T3", 3, 2, None, 5),
        ("2", "T1", None, None, None, 0),
        ("3", "<deleted>", None, None, 1, 1),
    ]
    unparseable_df = vodafone.find_unparseable_charges(
        create_invoice_lines_df(spark, VODAFONE, lines)
    )
    assert rows(unparseable_df, "net_charge") == [("TRUE",)]


def test_vodafone_joins_on_imsi_regardless_of_registry_supplier(spark):
    devices = [("a", "WL", "1", "89"), ("b", None, "1", "88")]
    itemised_df = itemise(
        spark, VODAFONE, vodafone_lines(("1", "SMS MO", "T", "1")), devices
    )
    assert rows(itemised_df, "product_imei", "iccid") == [("a", "89"), ("b", "88")]


def test_summary_counts_non_null_totals_and_sums_nulls_as_zero(spark):
    lines = [{"ctn": "07", "nettotal": 5}, {"ctn": "07"}]
    itemised_df = itemise(
        spark,
        WL,
        lines,
        [("a", "WL", "1", "8", "A", "Lamp", "On")],
        [("WL", "07", "1", "8", "T")],
    )
    assert rows(format_summary_report(cost_summary(itemised_df))) == [
        ("A", "WL", "Lamp", "On", "T", 1, 0, 0, 0, 5, "04-2018", "GBP")
    ]
