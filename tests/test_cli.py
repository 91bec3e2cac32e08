from __future__ import annotations

import json

import pytest

from simcost.cli import main
from simcost.schemas import REGISTRY_SCHEMAS
from tests.support import data_dir, create_embedded_database, rows, write_tables


def run_april_billing(base_dir, *options):
    output_args = ["--out", base_dir / "out", "--publish", base_dir / "finance"]
    main(
        [
            "bill",
            "--start",
            "2018-04-01",
            "--as-of",
            "2018-05-02",
            *map(str, [*output_args, *options]),
        ]
    )


def published(base_dir, supplier):
    file_name = f"2018-04 (Apr) - {supplier} - Summary Report.csv"
    return (
        (base_dir / "finance/summaries" / supplier / file_name)
        .read_text()
        .splitlines()[1:]
    )


def test_bill_publishes_summary_from_csv_directory(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "tables",
        registry_names=[("entity", 1, "North"), ("entity", 2, "Group")],
        products=[("d", "001")],
        product_entity_linker=[("d", 1, "2018-01-05"), ("d", 2, "2018-02-05")],
    )
    (tmp_path / "invoices").mkdir()
    (tmp_path / "invoices/201804_invoice_Vodafone.csv").write_text(
        "IMSI,TARIFF NAME,PRODUCT,USAGE TYPE DESC,NET CHARGE\n001,T,P,SMS MO,1.5\n"
    )
    run_april_billing(
        tmp_path,
        "--data",
        tables_dir,
        "--invoices",
        tmp_path / "invoices",
        "--excluded-owners",
        "Group",
    )
    assert published(tmp_path, "Vodafone") == [
        "North,Vodafone,<deleted>,<deleted>,T,1,0.000000,1.500000,0.000000,1.500000,04-2018,GBP"
    ]


def test_bill_runs_with_only_database_and_saved_responses(spark, tmp_path):
    url = create_embedded_database(
        spark,
        *(
            f"CREATE TABLE {name} ({ddl.replace('string', 'VARCHAR(99)').replace('_ntz', '')})"
            for name, ddl in REGISTRY_SCHEMAS.items()
        ),
        "INSERT INTO registry_names VALUES ('entity', 1, 'North', NULL)",
        "INSERT INTO registry_names VALUES ('part_type', 1, 'SIM', 32)",
        "INSERT INTO products VALUES ('35', '001', '89', NULL)",
        "INSERT INTO product_entity_linker VALUES ('35', 1, '2018-01-05 00:00:00', NULL)",
        "INSERT INTO part_records VALUES (7, 1)",
        "INSERT INTO part_product_linker VALUES (7, '35')",
    )
    sim = {"iccid": "89", "imsi": "001", "msisdn": "07"}
    details = {
        "active_connection": {"customer_tariff": {"name": "T"}},
        "mno_account": {"mno": {"name": "N"}},
    }
    documents = {
        "database.json": {"url": url},
        "responses/WL/sim_list/1.json": {"sims": [sim]},
        "responses/WL/sim_details/2.json": [sim | details],
        "responses/WL/invoice_list/3.json": [{"invref": "A/1", "date": "2018-05-01"}],
        "responses/WL/invoice_body/4_A-1.json": [
            {"ctn": "07", "rental": 2, "nettotal": 2}
        ],
    }
    for name, document in documents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(json.dumps(document))

    run_april_billing(
        tmp_path,
        "--database",
        tmp_path / "database.json",
        "--responses",
        tmp_path / "responses",
    )
    assert published(tmp_path, "WL") == [
        "North,WL,<deleted>,<deleted>,T,1,2.000000,0.000000,0.000000,2.000000,04-2018,GBP"
    ]


def test_queries_can_be_listed_and_run(spark, tmp_path, capsys):
    main(["list"])
    assert "idle_sims" in capsys.readouterr().out
    main(
        [
            "query",
            "dropped_charges",
            "--data",
            data_dir("sf0.001"),
            "--out",
            f"{tmp_path}/result",
        ]
    )
    assert not spark.read.parquet(f"{tmp_path}/result").isEmpty()


def test_query_filters_by_start_and_as_of_dates(spark, tmp_path):
    lines = [(n, f"2016-0{n}", "001", "T", "P", "SMS MO", str(n)) for n in (2, 3, 4, 5)]
    args = [
        "query",
        "cost_summary",
        "--data",
        write_tables(tmp_path / "in", vodafone_lines=lines),
    ]
    main(
        [
            *args,
            "--start",
            "2016-03-01",
            "--as-of",
            "2016-05-20",
            "--out",
            f"{tmp_path}/spring",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/spring"), "total") == [(3,), (4,)]
    main([*args, "--out", f"{tmp_path}/to_date"])
    assert spark.read.parquet(f"{tmp_path}/to_date").count() == 4


@pytest.mark.parametrize(
    "wrong", [["--suppliers", "Nimbus"], ["--redo", "WL:2018"], ["--as-of", "soon"]]
)
def test_invalid_arguments_are_rejected(wrong, tmp_path):
    with pytest.raises(SystemExit):
        main(["bill", "--out", str(tmp_path), *wrong])
