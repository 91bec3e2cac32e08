"""Test CSV invoice ingestion. All files, including the malformed ones, are synthetic."""

from __future__ import annotations

from decimal import Decimal

from simcost.plans.invoices import (
    INVOICE_KEYS,
    load_delivered_lines,
    load_delivery,
    validate_delivery,
)
from simcost.sources.invoice_files import (
    discover_invoices,
    summarise_inbox_files,
    read_inbox,
)
from simcost.sources.store import SavedTable
from simcost.suppliers import ESEYE_LAYOUT, VODAFONE_LAYOUT
from tests.support import day, create_df, rows, settings

ESEYE_HEADER = "ItemRef,ICCID,PackageID,Quantity,Currency,Rate,Amount"
VODAFONE_HEADER = "IMSI,TARIFF NAME,PRODUCT,USAGE TYPE DESC,NET CHARGE"
BYTE_ORDER_MARK = chr(0xFEFF)


def create_inbox_df(spark, files):
    lines = [
        (path, n, line)
        for path, text in files.items()
        for n, line in enumerate(text, 1)
    ]
    return create_df(spark, "invoice_inbox", lines)


def test_invoice_file_names_must_match_pattern_exactly(spark):
    invalid_paths = [
        "201513_invoice_WL.csv",
        "000001_invoice_WL.csv",
        "old_201501_invoice_WL.csv",
        "201501_invoice_wl.csv",
        "201501_invoice_WL_csv",
        "201501_invoice_WL.csv\n",
        "201501_invoice_WL.csv/notes",
    ]
    paths = ["201501_invoice_WL.csv", "Aeris/201512_invoice_Eseye.csv", *invalid_paths]
    files_df = summarise_inbox_files(create_inbox_df(spark, dict.fromkeys(paths, [""])))
    assert rows(files_df, "supplier", "month") == [
        ("Eseye", day("2015-12")),
        ("WL", day("2015-01")),
        *[(None, None)] * len(invalid_paths),
    ]


def test_each_file_is_parsed_using_its_own_header(spark, tmp_path):
    files = {
        "a/201501_invoice_Vodafone.csv": [
            BYTE_ORDER_MARK + VODAFONE_HEADER,
            '001,"T, ""1""","", U ,TRUE',
        ],
        "b/201501_invoice_Vodafone.csv": [
            ',NET CHARGE,"USAGE TYPE DESC",Extra,PRODUCT,TARIFF NAME,IMSI',
            '0,TRUE, U ,x,,"T, ""1""",001',
        ],
    }
    loaded_df = load_delivery(create_inbox_df(spark, files), str(tmp_path))[
        VODAFONE_LAYOUT
    ]
    assert [row[4:] for row in rows(loaded_df)] == [
        ("001", 'T, "1"', None, " U ", "TRUE")
    ] * 2


def test_invalid_files_and_lines_are_quarantined_with_reason(spark, tmp_path):
    valid_line = "Data,'89','P',1,USD,0.5,0.5"
    files = {
        "a/201501_invoice_Eseye.csv": [
            '"Title, with comma",,',
            ESEYE_HEADER,
            valid_line,
            f'{valid_line},,""',
            "",
            f"{valid_line},x",
            "Data,'89'",
            'Data,"cut off',
            valid_line.replace("1", "one"),
        ],
        "b/201501_invoice_Eseye.csv": [
            "Title",
            ESEYE_HEADER.replace("Rate", "Amount"),
            valid_line,
        ],
        "c/201501_invoice_Eseye.csv": ["Title"],
    }
    validation_df = validate_delivery(create_inbox_df(spark, files), str(tmp_path))
    assert rows(
        validation_df, "left(file_path, 1)", "header_ok", "good_lines", "bad_lines"
    ) == [
        ("a", True, 2, 4),
        ("b", False, 0, 1),
        ("c", False, 0, 0),
    ]
    quarantined_lines, quarantined_files = (
        SavedTable(spark, f"{tmp_path}/quarantine/{kind}", INVOICE_KEYS)
        for kind in ("lines", "files")
    )
    validate_delivery(
        create_inbox_df(spark, {"201502_invoice_Eseye.csv": ["", ESEYE_HEADER]}),
        str(tmp_path),
    )
    assert rows(quarantined_lines.read(), "line_no", "reason") == [
        (3, "bad_header"),
        (6, "surplus_field"),
        (7, "too_few_fields"),
        (8, "open_quote"),
        (9, "not_a_number"),
    ]
    assert rows(quarantined_files.read(), "missing_columns", "repeated_columns") == [
        (ESEYE_HEADER.split(","), []),
        (["Rate"], ["Amount"]),
    ]

    validate_delivery(
        create_inbox_df(spark, {"201501_invoice_Eseye.csv": ["", ESEYE_HEADER]}),
        str(tmp_path),
    )
    assert quarantined_lines.read().isEmpty() and quarantined_files.read().isEmpty()


def test_line_ids_are_ordered_by_file_path_then_line_number(spark, tmp_path):
    files = {
        f"{folder}/201501_invoice_Vodafone.csv": [
            VODAFONE_HEADER,
            *(f"{folder}{n},,,," for n in range(3)),
        ]
        for folder in "bZa"
    }
    lines_df = load_delivered_lines(create_inbox_df(spark, files), str(tmp_path))[
        VODAFONE_LAYOUT
    ]
    ordered_imsis = [imsi for _, imsi in rows(lines_df, "line_id", "imsi")]
    assert ordered_imsis == [f"{folder}{n}" for folder in "Zab" for n in range(3)]


def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path):
    inbox_dir = tmp_path / "in box+1%"
    inbox_dir.mkdir()
    lines = [
        "Title",
        ESEYE_HEADER,
        "",
        *(f"Data,'{n}',é,1,USD,1,0.5,," for n in range(4, 2001)),
    ]
    (inbox_dir / "201501_invoice_Eseye.csv").write_text("\r\n".join(lines), "utf-8-sig")
    (inbox_dir / "notes.txt").write_text("no invoice\n")

    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        inbox_df = read_inbox(spark, str(tmp_path))
    invoice_df = inbox_df.where("file_path LIKE '%.csv'")
    assert rows(invoice_df, "line_no", "line_text") == list(enumerate(lines, 1))

    loaded_df = load_delivery(inbox_df, str(tmp_path / "_out"), [ESEYE_LAYOUT])[
        ESEYE_LAYOUT
    ]
    assert rows(loaded_df, "count(*)", "sum(amount)") == [(1997, Decimal("998.5"))]
    assert rows(discover_invoices(spark, str(inbox_dir))) == [
        (f"file:{inbox_dir}/201501_invoice_Eseye.csv", "Eseye", day("2015-01"))
    ]
    assert rows(loaded_df, "max(file_path)") == rows(
        discover_invoices(spark, str(inbox_dir)), "file_path"
    )


def test_read_inbox_opens_only_requested_files(spark, tmp_path):
    (tmp_path / "wanted.csv").write_text("a\nb\n")
    (tmp_path / "other.csv.gz").write_text(
        "this is no gzip file, so reading it would fail"
    )
    inbox_df = read_inbox(spark, str(tmp_path), ["wanted.csv"])
    assert rows(inbox_df, "line_no", "line_text") == [(1, "a"), (2, "b")]
