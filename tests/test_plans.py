"""Test the main physical plans with automatic broadcast joins disabled."""

from __future__ import annotations

import re

import pytest

from simcost import Costing, Tables
from simcost.operators.charges import sim_monthly_charges
from simcost.session import (
    CHECKPOINT_DIR_CONF,
    run_concurrently,
    get_shared_folder,
    stage,
    staging,
    without_write_sort,
)
from simcost.suppliers import AERIS
from tests.support import data_dir, get_file_mtimes, physical_plan, rows, settings


@pytest.fixture
def tables(spark):
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with settings(spark, conf_overrides):
        yield Tables(spark, data_dir("sf0.001"))


def find_table_scans(df, table: str) -> list[str]:
    return [
        line for line in physical_plan(df).splitlines() if f"/{table}.parquet" in line
    ]


def test_summary_scans_each_large_table_once(tables):
    summary = Costing(tables).summary
    for table in (
        "product_states",
        "products",
        "product_entity_linker",
        "wl_lines",
        "vodafone_lines",
    ):
        assert len(find_table_scans(summary, table)) == 1
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python", physical_plan(summary)
    )


def test_scans_use_date_filter_pushdown_and_column_pruning(tables):
    summary = Costing(tables).summary
    assert (
        "LessThan(created_at,2016-01-01"
        in find_table_scans(summary, "product_states")[0]
    )
    (aeris_scan,) = find_table_scans(summary, "aeris_lines")
    assert "GreaterThanOrEqual(invoice_month,2014-01-01)" in aeris_scan
    assert "home_zone" not in aeris_scan


def test_snapshot_is_not_shuffled_after_exploding_months(tables):
    plan = physical_plan(Costing(tables).snapshot)
    assert "Exchange" not in plan[: plan.index("Generate")]


def test_steps_scan_only_required_tables(tables):
    assert not find_table_scans(
        Costing(tables, with_states=False).itemised, "product_states"
    )
    assert not find_table_scans(Costing(tables).itemise(AERIS), "wl_lines")


def test_monthly_charges_use_one_shuffle_per_layout_and_no_sort(tables):
    plan = physical_plan(sim_monthly_charges(tables.all_lines()))
    assert plan.count("Exchange") == 4 and "Sort" not in plan


def test_stage_writes_to_configured_checkpoint_dir(spark):
    (path,) = stage(spark.range(1).coalesce(1)).inputFiles()
    assert spark.conf.get(CHECKPOINT_DIR_CONF) in path


def test_staging_context_cleans_up_only_its_own_tables(spark):
    outer_df = stage(spark.range(3))
    mtimes_before = get_file_mtimes(spark.conf.get(CHECKPOINT_DIR_CONF))
    with staging(spark):
        (inner_df,) = run_concurrently(spark, [lambda: stage(outer_df)])
        assert inner_df.count() == 3
    assert get_file_mtimes(spark.conf.get(CHECKPOINT_DIR_CONF)) == mtimes_before


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_folder(spark)


def test_without_write_sort_inherits_session_conf_without_modifying_it(spark):
    tz_conf = "spark.sql.session.timeZone"
    writers_conf = "spark.sql.maxConcurrentOutputFileWriters"
    with settings(spark, {tz_conf: "Asia/Tokyo"}):
        df = without_write_sort(spark.range(2))
    assert rows(df) == [(0,), (1,)]
    assert df.sparkSession.conf.get(tz_conf) == "Asia/Tokyo"
    assert (
        int(df.sparkSession.conf.get(writers_conf)) > 0
        and spark.conf.get(writers_conf) == "0"
    )
