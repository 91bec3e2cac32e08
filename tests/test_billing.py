"""Test which outputs repeated billing runs skip, reprocess or preserve in one output directory."""

from __future__ import annotations

import gzip
import json
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from simcost import SUPPLIER_NAMES, Calendar, Costing, Tables, run_billing
from simcost.plans.billing import build_report_worklist
from simcost.plans.invoices import InvoiceStore, land_new_invoices
from simcost.plans.refresh import load_or_build_eseye_sims, update_snapshots
from simcost.session import CHECKPOINT_DIR_CONF
from simcost.sources.publishing import ReportPublisher
from simcost.sources.reports import ReportStore
from simcost.sources.store import ManifestLog, SavedTable
from simcost.suppliers import AERIS, VODAFONE, VODAFONE_LAYOUT
from tests.support import (
    day,
    get_file_mtimes,
    create_df,
    rows,
    settings,
    count_shuffled_rows,
    create_tables,
)

START, MARCH, APRIL, MAY, JUNE = (day(f"2018-0{n}") for n in (2, 3, 4, 5, 6))
HEADER = "IMSI,TARIFF NAME,PRODUCT,USAGE TYPE DESC,NET CHARGE"


@pytest.fixture
def tables(spark, tmp_path):
    return create_tables(
        spark,
        tmp_path / "tables",
        registry_names=[("entity", 1, "A")],
        products=[("d", "001")],
        product_entity_linker=[("d", 1, "2018-03-05")],
        vodafone_lines=[
            (1, MARCH, "001", "T", "P", "SMS MO", "1"),
            (2, MARCH, "001", "T", "P", "SMS MO", "TRUE"),
            (3, MAY, "001", "T", "P", "SMS MO", "2"),
            (4, JUNE, "001", "T", "P", "SMS MO", "4"),
        ],
        aeris_lines=[
            {"line_id": 1, "invoice_month": MARCH, "imsi": "001", "bill_status": "PROV"}
        ],
    )


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def delivery(spark, charges):
    files = {
        f"{month:%Y%m}_invoice_Vodafone.csv": f"001,T,P,SMS MO,{n}"
        for month, n in charges.items()
    }
    lines = [
        (path, n, text)
        for path, line in files.items()
        for n, text in enumerate([HEADER, line], 1)
    ]
    return create_df(spark, "invoice_inbox", lines)


def responses(spark, *records):
    response_rows = [
        (n, *record[:3], "2018-06-01", record[3]) for n, record in enumerate(records)
    ]
    return create_df(spark, "api_responses", response_rows)


def totals(reports):
    return rows(
        reports.describe(),
        "supplier",
        "month",
        "written_by",
        "itemised_rows",
        "summary_total",
    )


def stop(*_):
    raise RuntimeError("made-up failure")


def test_unknown_supplier_raises_before_any_write(tables, out):
    with pytest.raises(ValueError, match="Unknown supplier: Nimbus"):
        run_billing(tables, out, ["WL", "Nimbus"], START, JUNE)
    assert not get_file_mtimes(out)


def test_rerun_skips_existing_reports_including_empty_ones(tables, out):
    expected = [
        ("Aeris", MARCH, 1, 0, 0),
        ("Vodafone", MARCH, 1, 1, 1),
        ("Vodafone", MAY, 1, 1, 2),
    ]
    assert totals(run_billing(tables, out, SUPPLIER_NAMES, START, JUNE)) == expected
    quarantined_df = SavedTable(
        tables.spark, f"{out}/quarantine/charges", ["invoice_month"]
    ).read()
    assert rows(quarantined_df, "line_id") == [(2,)]

    output_dirs = ("itemised", "summaries", "snapshots", "landed")
    mtimes_before = [get_file_mtimes(f"{out}/{name}") for name in output_dirs]
    assert totals(run_billing(tables, out, SUPPLIER_NAMES, START, JUNE)) == expected
    assert [get_file_mtimes(f"{out}/{name}") for name in output_dirs] == mtimes_before


def test_no_reports_are_due_before_first_month_ends(tables, out):
    assert (
        totals(run_billing(tables, out, ["Vodafone"], MARCH, day("2018-03-31"))) == []
    )


def test_rerun_recovers_from_failure_before_summary_write(tables, out, monkeypatch):
    reports = run_billing(tables, out, ["Vodafone"], START, APRIL)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up"):
        patch.setattr(ReportStore, "write_summaries", stop)
        run_billing(tables, out, ["Vodafone"], START, JUNE)
    assert totals(reports) == [("Vodafone", MARCH, 1, 1, 1)]

    tables_without_registry = Tables(
        tables.spark, vodafone_lines=tables["vodafone_lines"]
    )
    run_billing(tables_without_registry, out, ["Vodafone"], START, JUNE)
    assert totals(reports) == [("Vodafone", MARCH, 1, 1, 1), ("Vodafone", MAY, 3, 1, 2)]
    assert reports.itemised_table(VODAFONE).versions() == {(MARCH,): 1, (MAY,): 3}


def test_late_invoices_are_billed_but_corrections_require_redo(spark, tables, out):
    run_billing(tables, out, ["Vodafone"], START, MAY)
    inbox_df = delivery(spark, {MARCH: 10, APRIL: 20})
    reports = run_billing(tables, out, ["Vodafone"], START, MAY, inbox=inbox_df)
    assert totals(reports) == [
        ("Vodafone", MARCH, 1, 1, 1),
        ("Vodafone", APRIL, 2, 1, 20),
    ]

    run_billing(
        tables,
        out,
        ["Vodafone"],
        START,
        MAY,
        inbox=inbox_df,
        redo=[("Vodafone", MARCH)],
    )
    assert totals(reports) == [
        ("Vodafone", MARCH, 3, 1, 10),
        ("Vodafone", APRIL, 2, 1, 20),
    ]
    assert (
        SavedTable(spark, f"{out}/quarantine/charges", ["invoice_month"])
        .read()
        .isEmpty()
    )


def test_run_without_reports_increments_run_number(tables, out):
    run_billing(tables, out, ["Vodafone"], START, MARCH)
    assert totals(run_billing(tables, out, ["Vodafone"], START, APRIL)) == [
        ("Vodafone", MARCH, 2, 1, 1)
    ]


def test_reissue_republishes_reports_only_for_changed_invoices(spark, tables, tmp_path):
    publish_dir = tmp_path / "finance"

    def run_reissue(charges):
        options = {
            "inbox": delivery(spark, charges),
            "reissue": True,
            "publish": str(publish_dir),
        }
        run_billing(tables, str(tmp_path / "out"), ["Vodafone"], START, JUNE, **options)
        return get_file_mtimes(publish_dir)

    mtimes_before = run_reissue({})
    publisher = ReportPublisher(spark, str(publish_dir))
    assert rows(
        publisher.describe().where("month <= '2018-03-01'"),
        "path",
        "row_count",
        "total",
    ) == [
        ("itemisations/Vodafone/2018-03 (Mar) Vodafone Itemised Report.csv", 1, 1),
        ("product_entity_state/18-Feb_product_entity_state.csv", 0, None),
        ("product_entity_state/18-Mar_product_entity_state.csv", 1, None),
        ("summaries/Vodafone/2018-03 (Mar) - Vodafone - Summary Report.csv", 1, 1),
    ]

    mtimes_after = run_reissue({MARCH: 99})
    assert rows(publisher.summaries(), "month", "total", "published_by") == [
        (MARCH, 99, 2),
        (MAY, 2, 1),
    ]
    assert rows(
        publisher.describe().where("kind = 'itemised'"), "row_count", "total"
    ) == [(1, 2), (1, 99)]
    assert all(
        "2018-03" in path
        for path in mtimes_before
        if mtimes_before[path] != mtimes_after[path]
    )
    assert run_reissue({MARCH: 99}) == mtimes_after


def test_worklist_has_status_and_invoice_name_for_each_month(spark):
    invoiced_df = create_df(
        spark,
        "supplier string, month date",
        [("WL", START), ("WL", MARCH), ("WL", MAY)],
    )
    worklist_df = build_report_worklist(
        invoiced_df, invoiced_df.limit(1), Calendar(START, MAY), ["WL"]
    )
    assert rows(worklist_df, "month", "status", "invoice_name") == [
        (START, "done", "201802_invoice_WL.csv"),
        (MARCH, "pending", "201803_invoice_WL.csv"),
        (APRIL, "no_invoice", "201804_invoice_WL.csv"),
    ]


def test_saved_snapshots_are_rebuilt_only_on_refresh(spark, tables, out, monkeypatch):
    update_snapshots(tables, out, Calendar(START, MAY))
    updated_tables = tables.replace(
        registry_names=tables["registry_names"].replace("A", "B")
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up"):
        patch.setattr(ManifestLog, "commit", stop)
        update_snapshots(updated_tables, out, Calendar(START, JUNE))

    snapshot_table = update_snapshots(
        updated_tables, out, Calendar(START, JUNE), refresh=[MARCH]
    )
    assert rows(snapshot_table.read("run"), "month", "entity", "run") == [
        (MARCH, "B", 2),
        (APRIL, "A", 1),
        (MAY, "B", 2),
    ]
    assert snapshot_table.versions()[START,] == 1
    assert update_snapshots(Tables(spark), out, Calendar(START, JUNE)).version() == 2
    with pytest.raises(ValueError, match="not a completed month"):
        update_snapshots(tables, out, Calendar(START, JUNE), refresh=[JUNE])


def test_saved_sim_list_is_reused_unless_refreshed(spark, out):
    def create_sim_page_tables(iccid):
        body = json.dumps({"data": {"sims": [{"iccid": iccid}]}})
        responses_df = responses(
            spark,
            ("Eseye", "sim_page", None, body),
            ("Eseye", "sim_page", None, body[:-1]),
        )
        return Tables(spark, api_responses=responses_df)

    load_or_build_eseye_sims(create_sim_page_tables("1"), out)
    assert rows(
        load_or_build_eseye_sims(create_sim_page_tables("2"), out), "iccid"
    ) == [("1",)]
    assert rows(
        load_or_build_eseye_sims(create_sim_page_tables("2"), out, refresh=True),
        "iccid",
    ) == [("2",)]
    assert rows(
        SavedTable(spark, f"{out}/quarantine/sim_page").read(), "response_id"
    ) == [(1,)]


def test_invoice_is_landed_once_and_requires_parseable_page(spark, tables, out):
    invoice_list = json.dumps(
        [{"invref": f"A/{n}", "date": f"2018-0{n + 1}-02"} for n in (3, 4, 5)]
    )

    def land_invoices(bodies, *extra_lines):
        lines = [(1, "WL", MARCH), (2, "Intelligent", APRIL), *extra_lines]
        existing_df = create_df(spark, "wl_lines", lines)
        pages = [
            ("WL", "invoice_body", f"A-{n}", body)
            for n, body in zip((3, 4, 5), bodies, strict=True)
        ]
        responses_df = responses(
            spark, ("WL", "invoice_list", None, invoice_list), *pages
        )
        landed_df = land_new_invoices(
            tables.replace(wl_lines=existing_df, api_responses=responses_df), out
        )
        return rows(landed_df, "invoice_month", "ctn")

    first_body = '[{"ctn": "first"}]'
    second_body = '[{"ctn": "second"}]'
    assert land_invoices([first_body, first_body, None]) == [(APRIL, "first")]
    assert land_invoices([second_body, second_body, second_body]) == [
        (APRIL, "first"),
        (MAY, "second"),
    ]
    assert land_invoices([first_body, first_body, first_body], (3, "WL", APRIL)) == [
        (MAY, "second")
    ]


def test_apply_delivery_is_idempotent(spark, tables, out):
    store = InvoiceStore(spark, out)
    store.put({VODAFONE_LAYOUT: tables.lines(VODAFONE_LAYOUT)})
    inbox_df = delivery(spark, {MARCH: 10, APRIL: 20, JUNE: 30})
    withdrawn = [("Vodafone", JUNE)]

    assert rows(store.apply_delivery(inbox_df, withdrawn).drop("supplier")) == [
        (MARCH, "replaced", 2, 1, 1, 10),
        (APRIL, "inserted", 0, 1, 0, 20),
        (MAY, "kept", 1, 1, 2, 2),
        (JUNE, "deleted", 1, 0, 4, 0),
    ]
    rows_after_first_apply = rows(store.lines()[VODAFONE_LAYOUT])
    store.apply_delivery(inbox_df, withdrawn)
    assert rows(store.lines()[VODAFONE_LAYOUT]) == rows_after_first_apply
    assert store.tables[VODAFONE_LAYOUT].versions()["Vodafone", MAY] == 1


def test_publishing_run_stores_gzipped_internal_copy(spark, tables, tmp_path):
    out = tmp_path / "out"
    publish_dir = tmp_path / "finance"
    run_billing(tables, str(out), ["Vodafone"], START, APRIL)
    reports = run_billing(
        tables, str(out), ["Vodafone"], START, JUNE, publish=str(publish_dir)
    )

    for internal_subdir, published_subdir in (
        ("itemised", "itemisations"),
        ("summaries", "summaries"),
    ):
        (internal_file,) = out.glob(f"{internal_subdir}/**/report_month={MAY}/*.csv.gz")
        (published_file,) = publish_dir.glob(
            f"{published_subdir}/Vodafone/2018-05*.csv"
        )
        assert (
            gzip.decompress(internal_file.read_bytes()) == published_file.read_bytes()
        )
    assert rows(reports.itemised(VODAFONE), "month", "total") == [(MARCH, 1), (MAY, 2)]


def test_devices_are_shuffled_only_for_due_invoices(spark, tables, out):
    calendar = Calendar(START, JUNE)
    snapshot_df = update_snapshots(tables, out, calendar).read()
    costing = Costing(tables, calendar, saved_snapshot=snapshot_df)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        due_df = replace(costing, due={AERIS: [MARCH], VODAFONE: [MAY]}).attributed(
            [AERIS, VODAFONE]
        )
        baseline_df = costing.spanning([MAY]).attributed([VODAFONE])
        assert count_shuffled_rows(due_df) == count_shuffled_rows(baseline_df) > 0
    assert rows(due_df, "month", "product_imei", "total") == [(MAY, "d", 2)]


def test_attributed_charges_are_staged_once_with_zstd_compression(
    spark, tables, out, tmp_path
):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {CHECKPOINT_DIR_CONF: str(tmp_path / "shared")}):
            run_billing(tables, out, ["Vodafone"], START, APRIL)
    (staged_file,) = tmp_path.glob("shared/**/supplier=Vodafone/*.parquet")
    assert pq.read_metadata(staged_file).row_group(0).column(0).compression == "ZSTD"
