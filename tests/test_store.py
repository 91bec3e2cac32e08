"""Tests for saved tables, extracts and reports: round trips and safe partition overwrites."""

from __future__ import annotations

import csv
import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from simcost.files import Folder
from simcost.functions.money import COSTS, MONEY
from simcost.operators.summary import SUMMARY_KEYS
from simcost.operators.temporal import unpack_months
from simcost.schemas import REGISTRY_SCHEMAS
from simcost.sources.extracts import export_table, scan_extract
from simcost.sources.publishing import ReportPublisher
from simcost.sources.reports import ReportStore, export_snapshot, read_with_positions
from simcost.sources.snapshots import SnapshotStore
from simcost.sources.store import SavedTable
from tests.support import EDGE_CASE_STRINGS, day, get_file_mtimes, create_df, rows

JANUARY, FEBRUARY, MARCH = ((day(f"2015-0{n}"),) for n in (1, 2, 3))


def create_monthly_df(spark, *records):
    return create_df(
        spark,
        "month date, value string",
        [(month, value) for (month,), value in records],
    )


def read_csv(folder: str) -> list[dict]:
    records = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_replace_overwrites_only_target_partitions(spark, tmp_path, fmt):
    table = SavedTable(spark, str(tmp_path), ["month"], fmt)
    table.replace(
        create_monthly_df(spark, (JANUARY, "old"), (FEBRUARY, "old"), (MARCH, "old"))
    )
    original_df = table.read()
    original_mtimes = get_file_mtimes(tmp_path)

    table.replace(create_monthly_df(spark, (FEBRUARY, "new")), [FEBRUARY, MARCH])
    assert rows(table.read("v")) == [(*JANUARY, "old", 1), (*FEBRUARY, "new", 2)]
    assert table.versions() == {JANUARY: 1, FEBRUARY: 2, MARCH: 2}
    assert rows(original_df, "value") == [("old",)] * 3
    assert table.unused_folders() == []

    table.withdraw([JANUARY])
    assert set(table.partitions()) == {FEBRUARY, MARCH}
    assert [Path(folder).parent.name for folder in table.unused_folders()] == [
        "version=1"
    ]
    assert original_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = SavedTable(spark, str(tmp_path), ["month"]).replace(
        create_monthly_df(spark, (JANUARY, "old"))
    )
    update_df = create_monthly_df(
        spark, (JANUARY, "new"), (FEBRUARY, "fails")
    ).repartition(2)
    with pytest.raises(Exception, match="made up"):
        table.replace(
            update_df.withColumn(
                "value", F.expr("IF(value = 'fails', raise_error('made up'), value)")
            )
        )
    assert rows(table.read()) == [(*JANUARY, "old")]
    assert rows(table.replace(update_df).read()) == rows(update_df)


def test_empty_table_preserves_schema(spark, tmp_path):
    table = SavedTable(spark, str(tmp_path), ["month"])
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.replace(create_monthly_df(spark), [MARCH]).read().dtypes == [
        ("month", "date"),
        ("value", "string"),
    ]
    assert table.partitions() == {MARCH: None}


def test_deleting_old_manifests_does_not_restore_stale_rows(spark, tmp_path):
    table = SavedTable(spark, str(tmp_path / "with space"), ["month"], "csv")
    for value in ("oldest", "old", "new"):
        table.replace(create_monthly_df(spark, (JANUARY, value)))
    min(tmp_path.glob("*/_manifests/0*.json")).unlink()
    assert rows(table.read(), "value") == [("new",)]


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("a/b.json", "é")
    with pytest.raises(FileExistsError):
        folder.create_text("a/b.json", "other")
    assert folder.read_text("a/b.json") == "é"


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_extract_round_trip_loses_only_subsecond_precision(spark, tmp_path, fmt):
    ids = [-(2**63), 2**63 - 1, None]
    records = [
        (ids[n % 3], text, n, "2014-03-09 02:30:59.999999")
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    states_df = create_df(spark, "product_states", [*records, records[0], (None,) * 4])
    export_table(states_df.limit(1), str(tmp_path), fmt)
    loaded_df = scan_extract(
        spark,
        export_table(states_df, str(tmp_path), fmt),
        REGISTRY_SCHEMAS["product_states"],
        fmt,
    )
    assert loaded_df.dtypes == states_df.dtypes
    assert rows(loaded_df) == [
        (*row[:3], row[3] and row[3].replace(microsecond=0)) for row in rows(states_df)
    ]


@pytest.mark.parametrize("indent", [None, 2])
def test_scan_extract_reads_json_array(spark, tmp_path, indent):
    records = [
        {"state_id": 1, "product_imei": 350000, "created_at": "2015-01-01T00:00:01Z"},
        {"other": 1},
    ]
    (tmp_path / "state.json").write_text(json.dumps(records, indent=indent))
    loaded_df = scan_extract(
        spark, str(tmp_path), REGISTRY_SCHEMAS["product_states"], array=bool(indent)
    )
    assert rows(loaded_df) == [
        (1, "350000", None, datetime(2015, 1, 1, 0, 0, 1)),
        (None,) * 4,
    ]


def test_publishes_one_sorted_summary_file_per_supplier_and_month(spark, tmp_path):
    key_fields = [f"{name} string" for name in ("supplier", *SUMMARY_KEYS)]
    schema = ", ".join(
        ["month date", *key_fields, "count bigint", *(f"{c} {MONEY}" for c in COSTS)]
    )
    summary_df = create_df(
        spark,
        schema,
        [
            ("2015-03", "Eseye", entity, "P", "S", "T", 1, 1, 2, 3, 6)
            for entity in "bCa"
        ],
    )
    report_store = ReportStore(spark, str(tmp_path))
    report_store.write_summaries(summary_df, [("WL", *MARCH)])

    publisher = ReportPublisher(spark, f"{tmp_path}/shared")
    assert publisher.publish(report_store) == [
        "summaries/Eseye/2015-03 (Mar) - Eseye - Summary Report.csv",
        "summaries/WL/2015-03 (Mar) - WL - Summary Report.csv",
    ]
    header = "entity,supplier,product,state,tariff,count,rental,sms,data,total,month,currency"
    expected_lines = [
        f"{entity},Eseye,P,S,T,1,1.000000,3.000000,2.000000,6.000000,03-2015,USD"
        for entity in "Cab"
    ]
    published_paths = sorted(tmp_path.glob("shared/summaries/*/2015*.csv"))
    assert [path.read_text().splitlines() for path in published_paths] == [
        [header, *expected_lines],
        [header],
    ]
    assert publisher.publish(report_store) == []


def test_positions_match_exported_row_order(spark, tmp_path):
    imeis = [f"{n * 7919 % 500:04d}" for n in range(500)] + ["é", "Z", "a"]
    records = [(month, imei) for (month,) in (JANUARY, MARCH) for imei in imeis]
    export = export_snapshot(
        create_df(spark, "month date, product_imei string", records), str(tmp_path)
    )

    expected = []
    for (month,), folder in sorted(export.partitions().items()):
        assert len(list(Path(folder).glob("*.csv"))) > 1
        exported_imeis = [record["product_imei"] for record in read_csv(folder)]
        assert exported_imeis == sorted(imeis)
        expected += [
            (month, position, imei) for position, imei in enumerate(exported_imeis, 1)
        ]
    assert (
        rows(read_with_positions(export), "month", "position", "product_imei")
        == expected
    )


def test_packed_snapshots_losslessly_compress_current_rows(spark, tmp_path):
    months = [day("2014-12"), *JANUARY, *FEBRUARY, *MARCH]
    records = [((month,), value) for month in months for value in ("same", None)]
    table = SnapshotStore(spark, str(tmp_path))
    table.save(create_monthly_df(spark, *records, (JANUARY, "same")), months)
    assert rows(table.read()) == rows(
        create_monthly_df(spark, *records, (JANUARY, "same"))
    )
    assert table.packed(months).count() == 5

    table.save(create_monthly_df(spark, (FEBRUARY, "rebuilt")), FEBRUARY)
    table.replace(create_monthly_df(spark, (MARCH, "unpacked")))
    assert rows(unpack_months(table.packed(months))) == rows(table.read())


def test_packed_snapshots_are_published_by_month_in_imei_order(spark, tmp_path):
    imeis = [f"{n * 7919 % 500:04d}" for n in range(500)]
    records = [(month, imei) for (month,) in (JANUARY, MARCH) for imei in imeis]
    table = SnapshotStore(spark, f"{tmp_path}/snapshots")
    table.save(
        create_df(spark, "month date, product_imei string", records), [*JANUARY, *MARCH]
    )

    publisher = ReportPublisher(spark, f"{tmp_path}/shared")
    for path in publisher.publish(ReportStore(spark, str(tmp_path)), table):
        published_imeis = [
            record["product_imei"] for record in read_csv(f"{tmp_path}/shared/{path}")
        ]
        assert published_imeis == sorted(imeis)
    assert rows(publisher.describe(), "month", "devices") == [
        (*JANUARY, 500),
        (*MARCH, 500),
    ]
