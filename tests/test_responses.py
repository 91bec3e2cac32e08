"""Test supplier API response parsing. All bodies, including malformed ones, are synthetic."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import functions as F

from simcost.operators.catalog import build_invoice_catalog
from simcost.plans.costing import build_catalog
from simcost.session import stage
from simcost.sources import responses
from tests.support import day, create_df, rows


def create_api_responses_df(spark, **bodies):
    records = [(endpoint, body) for endpoint, texts in bodies.items() for body in texts]
    return create_df(
        spark,
        "api_responses",
        [
            (n, "WL", endpoint, "A-1", "2016-01-14", body)
            for n, (endpoint, body) in enumerate(records)
        ],
    )


def details(iccid, tariff, network):
    return {
        "iccid": iccid,
        "active_connection": {"customer_tariff": {"name": tariff}},
        "mno_account": {"mno": {"name": network}},
    }


def test_non_object_elements_are_skipped_and_positions_are_preserved(spark):
    body = """ {"sims": [7, null, "{}", [],
                         {"id": 5, "iccid": 89000240520000157600, "imsi": " 001"},
                         {"id": "5", "iccid": null, "ICCID": "x"}, {}]} """
    sims = responses.parse_wl_sim_list(create_api_responses_df(spark, sim_list=[body]))
    assert rows(sims, "position", "id", "iccid", "imsi") == [
        (5, 5, "89000240520000157600", " 001"),
        (6, None, None, None),
        (7, None, None, None),
    ]


def test_unparseable_bodies_are_skipped_and_reported(spark):
    valid_body = '{"sims": [{"iccid": "1"}]}'
    expected_reasons = {
        None: "no_body",
        "": "invalid_json",
        "<h1>Timeout</h1>": "invalid_json",
        valid_body[:-1]: "invalid_json",
        valid_body + " trailing": "invalid_json",
        valid_body + "]": "invalid_json",
        valid_body.replace("}]", "},]"): "invalid_json",
        '{"note": [1 2], "sims": [{}]}': "invalid_json",
        f"{valid_body},{valid_body}": "invalid_json",
        valid_body.replace('"', "'"): "invalid_json",
        '{"error": "denied"}': "unexpected_shape",
        '{"sims": {"iccid": "1"}}': "unexpected_shape",
        f"[{valid_body}]": "unexpected_shape",
    }
    responses_df = create_api_responses_df(
        spark, sim_list=[*expected_reasons, '{"sims": []}']
    )
    assert responses.parse_wl_sim_list(responses_df).isEmpty()
    unparseable = responses.find_unparseable_responses(responses_df, ["sim_list"])
    assert dict(rows(unparseable, "body", "reason")) == expected_reasons


def test_duplicate_json_keys_are_accepted_and_use_last_value(spark):
    body = '{"sims":[{"id":1,"iccid":"1"},{"id":2,"iccid":"x","note":"a","note":"b","iccid":"2"}]}'
    details_body = (
        '[{"iccid": "0", "a": {"b": 1, "b": 2}, '
        + json.dumps(details("1", "T", "N"))[1:]
        + "]"
    )
    responses_df = create_api_responses_df(
        spark, sim_list=[body], sim_details=[details_body]
    )
    assert rows(responses.parse_wl_sim_list(responses_df), "id", "iccid") == [
        (1, "1"),
        (2, "2"),
    ]
    assert rows(
        responses.parse_sim_tariff_details(responses_df), "iccid", "tariff_name"
    ) == [("1", "T")]
    assert responses.find_unparseable_responses(
        responses_df, responses.ARRAY_PATHS
    ).isEmpty()


def test_page_larger_than_128_mib_is_fully_parsed(spark):
    sim_expr = """concat('{"iccid": "1", "note": "', repeat('x', 10000 + response_id), '"},')"""
    body_expr = f"""concat('{{"sims": [', repeat({sim_expr}, 13500), '{{}}]}}')"""
    page = stage(create_api_responses_df(spark, sim_list=[None])).withColumn(
        "body", F.expr(body_expr)
    )
    assert rows(responses.parse_wl_sim_list(page), "count(iccid)", "max(position)") == [
        (13_500, 13_501)
    ]


def test_missing_json_path_marks_sim_inactive_but_null_name_does_not(spark):
    sims = [
        details("1", "T", "N"),
        details("2", None, "N"),
        details("3", "T", "N") | {"active_connection": None},
        details("4", "T", "N") | {"active_connection": []},
        details("5", "T", "N") | {"mno_account": {"mno": {}}},
    ]
    parsed = responses.parse_sim_tariff_details(
        create_api_responses_df(spark, sim_details=[json.dumps(sims)])
    )
    assert rows(parsed, "iccid", "tariff_name", "mno_account") == [
        ("1", "T", "N"),
        ("2", None, "N"),
        *((iccid, "INACTIVE", "N/A") for iccid in "345"),
    ]


def test_network_determines_billing_number_and_supplier(spark):
    sim_list = [{"iccid": iccid, "imsi": "imsi", "msisdn": "phone"} for iccid in "1234"]
    sim_details = [
        details("1", "T", "Vodafone Global"),
        details("2", "T", "Vodafone Global") | {"active_connection": None},
        details("3", "T", "intelligent"),
    ]
    responses_df = create_api_responses_df(
        spark,
        sim_list=[json.dumps({"sims": sim_list})],
        sim_details=[json.dumps(sim_details)],
    )
    assert rows(build_catalog(responses_df), "iccid", "supplier", "ctn") == [
        ("1", "WL", "imsi"),
        ("2", "WL", "phone"),
        ("3", "Intelligent", "phone"),
        ("3", "WL", "phone"),
    ]


def test_first_listed_invoice_per_month_is_selected(spark):
    invoices = [
        (None, "2018-05-01"),
        ("A/2", "2018-05-20"),
        ("A/1", "2018-05-02"),
        ("D", None),
    ]
    body = json.dumps(
        [{"invref": invref, "date": date_str} for invref, date_str in invoices]
    )
    catalog = build_invoice_catalog(
        responses.parse_invoice_list(
            create_api_responses_df(spark, invoice_list=[body])
        )
    )
    assert catalog.count() == 4
    assert rows(catalog.where("chosen"), "invref", "month") == [("A-2", day("2018-04"))]


def test_invoice_values_are_parsed_strictly_from_raw_text(spark):
    body = r"""[{"note": "a \"1\", 2: \\", "ctn": 7700, "rental": 0.0001, "gprs": "-1.50",
                 "gprs_usage": 999999999999.999999, "gprsroam": 1e2, "sms": 1.0000000,
                 "sms_usage": 2.0, "smsroam": "n/a"}]"""
    invalid = ['[{"rental": 01}]', "[{1: 2}]", '[{"rental": 1.}]']
    invoices = [("WL", day("2018-04"), "A-1")]
    lines = responses.parse_invoice_lines(
        create_api_responses_df(spark, invoice_body=[body, *invalid]), invoices
    )
    amounts = [Decimal(text) for text in ("0.0001", "-1.5", "999999999999.999999")]
    assert [row[5:] for row in rows(lines)] == [
        ("7700", *amounts, None, None, None, None, None)
    ]


def test_responses_can_be_read_from_files(spark, tmp_path):
    for name in (
        "WL/invoice_body/12_A-1.json",
        "Eseye/sim_page/3.json",
        "WL/sim_list/notes.json",
    ):
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text('[\n"é"]', "utf-8")
    assert rows(
        responses.read_response_files(spark, str(tmp_path)).drop("fetched_at")
    ) == [
        (3, "Eseye", "sim_page", None, '[\n"é"]'),
        (12, "WL", "invoice_body", "A-1", '[\n"é"]'),
    ]
