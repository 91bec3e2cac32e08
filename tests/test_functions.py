from __future__ import annotations

import csv
import io
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from simcost.config import Calendar
from simcost.functions import dates, documents, money, sims, text
from simcost.operators.temporal import build_month_spine
from simcost.suppliers import COUNT
from tests.support import day, create_df, rows


def apply(spark, column_fn, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(column_fn("value")).collect()]


def check(spark, column_fn, expected: dict, data_type="string"):
    assert (
        dict(zip(expected, apply(spark, column_fn, expected, data_type), strict=True))
        == expected
    )


def test_identifier_to_string_preserves_all_digits(spark):
    expected = {89000240520000157600: "89000240520000157600", None: None}
    check(spark, text.identifier_to_string, expected, "decimal(20,0)")


def test_first_digit_run(spark):
    expected = {
        '="0089F"': "0089",
        "a1b22": "1",
        "none": None,
        "٣": None,
        "": None,
        None: None,
    }
    check(spark, text.first_digit_run, expected)


def test_unwrap_strips_one_character_type_at_a_time(spark):
    expected = {
        '="002"': "002",
        '==""a=b""=': "a=b",
        '"=a"': "=a",
        '="': "",
        " a": " a",
        None: None,
    }
    check(spark, text.unwrap_formula, expected)
    check(spark, text.unwrap_apostrophes, {"'0'1": "0'1", "''": ""})


def test_is_placeholder_matches_null_empty_and_all_zeros(spark):
    check(
        spark,
        text.is_placeholder,
        {None: True, "": True, "000": True, "010": False, "0 ": False},
    )


def test_only_plain_numbers_are_parsed(spark):
    max_decimal = "999999999999.999999"
    valid_cases = {"-0.5": Decimal("-0.5"), "007": 7, max_decimal: Decimal(max_decimal)}
    invalid_inputs = [
        "TRUE",
        "(0.42)",
        "1e3",
        "+1",
        " 1",
        "1\n",
        "1.",
        ".5",
        "1,0",
        "1.0000000",
        "1" * 13,
        "١",
        None,
    ]
    check(spark, money.plain_number, valid_cases | dict.fromkeys(invalid_inputs))
    check(spark, lambda c: money.plain_number(c, COUNT), {"12": 12, "12.0": None})


def test_add_skip_null_and_add_strict_differ_only_on_nulls(spark):
    df = create_df(
        spark, "a decimal(18,6), b decimal(18,6)", [(1, 2), (4, None), (None, None)]
    )
    sums_df = df.select(money.add_skip_null("a", "b"), money.add_strict("a", "b"))
    assert rows(sums_df) == [(0, None), (3, 3), (4, None)]


def test_timestamps_are_parsed_without_timezone_conversion(spark):
    expected = {
        "2014-03-09T02:30:00Z": datetime(2014, 3, 9, 2, 30),
        "2014-03-09 02:30:00.000001": datetime(2014, 3, 9, 2, 30, 0, 1),
        None: datetime(2100, 12, 31),
    }
    check(spark, lambda c: dates.parse_timestamp(c, date(2100, 12, 31)), expected)


def test_billing_month_is_month_before_invoice_date(spark):
    expected = {
        "2018-01-31": day("2017-12"),
        "2016-02-29": day("2016-01"),
        "2018-04-01": day("2018-03"),
    }
    invalid_dates = [
        "2015-02-29",
        "0000-00-00",
        "2018-1-1",
        "2018-01-01 ",
        "2018-01-01T00:00",
        None,
    ]
    check(
        spark,
        lambda c: dates.billing_month(dates.parse_day(c)),
        expected | dict.fromkeys(invalid_dates),
    )


def test_file_names(spark):
    file_names_df = create_df(spark, "month date", [("2014-03",)]).withColumns(
        dates.file_names("month", F.lit("WL"))
    )
    assert tuple(file_names_df.drop("month").first()) == (
        "201403_invoice_WL.csv",
        "2014-03 (Mar) WL Itemised Report.csv",
        "2014-03 (Mar) - WL - Summary Report.csv",
    )


@pytest.mark.parametrize(
    ("start", "as_of", "months"),
    [
        ("2018-01-01", "2018-04-15", ["2018-01", "2018-02", "2018-03"]),
        ("2017-12-01", "2018-01-01", ["2017-12"]),
        ("2018-01-02", "2018-03-31", ["2018-02"]),
        ("2018-01-01", "2018-01-31", []),
        ("2018-01-01", "2017-01-01", []),
    ],
)
def test_calendar_contains_only_completed_months(spark, start, as_of, months):
    calendar = Calendar(day(start), day(as_of))
    assert calendar.months == [day(month) for month in months]
    assert rows(build_month_spine(spark, calendar), "month") == [
        (day(month),) for month in months
    ]


def test_classify_sim_supplier_matches_part_names_exactly(spark):
    expected = {
        "Aeris SIM": "Aeris",
        "Vodafone SIM": "Vodafone",
        "vodafone sim ": "WL",
        None: "WL",
    }
    check(spark, sims.classify_sim_supplier, expected)


def test_split_record_returns_null_for_malformed_quotes(spark):
    expected = {
        'a,"b,""c""",,""': ["a", 'b,"c"', "", ""],
        '="002", "x"': ['="002"', ' "x"'],
        'a,"cut': None,
        '"a"b,c': None,
        '"a""': None,
    }
    check(spark, documents.split_record, expected)


def test_long_csv_records_and_json_bodies_do_not_overflow_stack(spark):
    (fields,) = apply(
        spark, documents.split_record, ['"' + 'a""' * 100_000 + '"' + ',"b"' * 50_000]
    )
    assert fields == ['a"' * 100_000, *["b"] * 50_000]
    elements = '"a\\"1",' * 100_000
    assert apply(spark, documents.quote_numbers, [f"[{elements}1.50]"]) == [
        f'[{elements}"1.50"]'
    ]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.text('a,"= \\é😀'), min_size=1), min_size=20, max_size=40))
def test_split_record_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        apply(spark, documents.split_record, buffer.getvalue().splitlines()) == records
    )
