"""Tests that streaming results are independent of batch boundaries, failures and restarts."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from simcost.config import DEFAULT_CALENDAR
from simcost.definitions import definition
from simcost.sources.tables import Tables
from simcost.streaming.backfill import backfill, in_order_of, keeping_together
from simcost.streaming.catalog import SimCatalog
from simcost.streaming.invoices import (
    InvoiceIngest,
    SpendAlerts,
    VodafoneSummary,
    watch_invoice_folder,
)
from simcost.streaming.job import BatchTable
from simcost.streaming.states import CurrentState, DailyStateCounts, StateBursts
from simcost.suppliers import VODAFONE_LAYOUT
from tests.odd_fleet import generate_edge_case_fleet
from tests.support import (
    assert_matches_sql,
    day,
    get_file_mtimes,
    create_df,
    rows,
    write_tables,
)

# Maps each SQL definition to its job class, input table, and the function and column used to split
# the input into micro-batches. Only the spend alerts job requires ordered input.
STREAMS = {
    "stream_current_state": (
        CurrentState,
        "product_states",
        keeping_together,
        "state_id",
    ),
    "stream_daily_state_counts": (
        DailyStateCounts,
        "product_states",
        keeping_together,
        "state_id",
    ),
    "stream_state_bursts": (
        StateBursts,
        "product_states",
        keeping_together,
        "state_id",
    ),
    "stream_invoice_ingest": (
        InvoiceIngest,
        "invoice_inbox",
        keeping_together,
        "file_path",
    ),
    "stream_vodafone_summary": (
        VodafoneSummary,
        "vodafone_lines",
        keeping_together,
        "line_id",
    ),
    "stream_spend_alerts": (SpendAlerts, "vodafone_lines", in_order_of, "line_id"),
    "stream_sim_catalog": (
        SimCatalog,
        "api_responses",
        keeping_together,
        "response_id",
    ),
}


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("fleet"), **generate_edge_case_fleet(seed=2)
    )


def create_job(job_type, tables, folder):
    if job_type is VodafoneSummary:
        return job_type(tables, str(folder), DEFAULT_CALENDAR)
    extra_args = [tables["registry_names"]] if job_type is CurrentState else []
    return job_type(tables.spark, str(folder), *extra_args)


@pytest.mark.parametrize("name", STREAMS)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, fleet, tmp_path, name
):
    job_type, table_name, split_fn, split_column = STREAMS[name]
    tables = Tables(spark, fleet)
    batches = split_fn(tables[table_name], split_column)

    failing_job = create_job(job_type, tables, tmp_path)

    def process_then_fail(batch_df, batch_id):
        job_type.process(failing_job, batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("made-up failure")

    failing_job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="made-up"):
        backfill(failing_job, batches[:2])

    result_df = backfill(create_job(job_type, tables, tmp_path), batches[2:])
    assert assert_matches_sql(result_df, definition(name), fleet) > 0


def test_late_event_merges_two_short_sessions_across_midnight(spark, tmp_path):
    start = datetime(2015, 1, 31, 23, 20)

    def create_state_changes(*minute_offsets):
        records = [("d", start + timedelta(minutes=n)) for n in minute_offsets]
        return create_df(
            spark, "product_imei string, created_at timestamp_ntz", records
        )

    job = StateBursts(spark, str(tmp_path))
    job.process(create_state_changes(0, 0, 60, 61, 91.001), 0)
    assert job.result().isEmpty()
    job.process(create_state_changes(30), 1)
    assert rows(job.result()) == [("d", start, start + timedelta(minutes=61), 5)]


def test_batch_reads_and_compacts_only_affected_partitions(spark, tmp_path):
    table = BatchTable.keyed(
        spark, str(tmp_path), ["day", "key"], period="day", compact_after=10
    )
    days = [day(f"2015-01-0{n}") for n in (1, 2, 3)]

    def write_batch(batch_id):
        table.write(
            create_df(spark, "day date, key int", [(days[batch_id % 3], batch_id)]),
            batch_id,
        )

    for batch_id in range(30):
        write_batch(batch_id)
    original_mtimes = get_file_mtimes(tmp_path)
    write_batch(30)
    new_files = [
        path
        for path in get_file_mtimes(tmp_path).keys() - original_mtimes
        if path.endswith(".parquet")
    ]
    input_files = table.read(periods=days[:1]).inputFiles()
    assert len(new_files) == len(input_files) == 2
    assert all("day=2015-01-01" in path for path in [*new_files, *input_files])
    assert rows(table.read(), "key") == [(n,) for n in range(31)]


@pytest.mark.parametrize("job_type", [DailyStateCounts, StateBursts])
def test_late_event_does_not_read_unaffected_partitions(spark, tmp_path, job_type):
    def create_state_changes(*days):
        return create_df(
            spark, "product_states", [(n, "d", 1, f"2015-01-0{n} 12:00") for n in days]
        )

    job = job_type(spark, str(tmp_path))
    job.process(create_state_changes(1, 2, 3), 0)
    # Deliberately corrupt this partition so the test fails if the job reads it.
    for path in tmp_path.rglob("period=2015-01-02/*.parquet"):
        path.write_text("unreadable")
    job.process(create_state_changes(1, 4), 1)


def test_alert_is_emitted_once_in_batch_that_crosses_threshold(spark, tmp_path):
    job = SpendAlerts(spark, str(tmp_path))

    def process_and_get_alerts(batch_id, *charges):
        lines = [
            (10 * batch_id + n, "2015-01", "001", "T", "P", "U", charge)
            for n, charge in enumerate(charges)
        ]
        job.process(job.prepare(create_df(spark, "vodafone_lines", lines)), batch_id)
        return rows(job.result(), "spend_limit", "line_id", "running_total")

    assert process_and_get_alerts(0, "5", "TRUE") == []
    assert process_and_get_alerts(1, "16", "-20") == [(5, 10, 21), (20, 10, 21)]
    assert process_and_get_alerts(2, "30", "70") == [
        (5, 10, 21),
        (20, 10, 21),
        (100, 21, 101),
    ]


def test_files_in_watched_folder_are_ingested_once(spark, tmp_path):
    job = InvoiceIngest(spark, str(tmp_path / "job"))
    for subdir in "ab":
        (tmp_path / "in" / subdir).mkdir(parents=True)
        csv_text = f"IMSI,TARIFF NAME,PRODUCT,USAGE TYPE DESC,NET CHARGE\n{subdir},T,P,U,1\nshort\n"
        (tmp_path / "in" / subdir / "201501_invoice_Vodafone.csv").write_text(csv_text)
        job.start(watch_invoice_folder(spark, str(tmp_path / "in"))).awaitTermination()

    assert rows(job.result()) == [("Vodafone", day("2015-01"), 2, 0, 2, 2)]
    assert rows(job.lines[VODAFONE_LAYOUT].read(), "imsi", "line_no") == [
        ("a", 2),
        ("b", 2),
    ]


def test_compaction_and_replay_preserve_keyed_table_contents(spark, tmp_path):
    table = BatchTable.keyed(spark, str(tmp_path), ["key"], compact_after=2)
    for batch_id in (0, 1, 2, 2, 3):
        update_df = create_df(
            spark, "key string, value int", [("always", batch_id), (str(batch_id), 0)]
        )
        table.write(update_df, batch_id)

    assert rows(table.read()) == [("0", 0), ("1", 0), ("2", 0), ("3", 0), ("always", 3)]
    assert rows(table.before(3).where("key = 'always'")) == [("always", 2)]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2
    assert len(table.unused_folders()) == 5
    assert not any(
        folder in path
        for folder in table.unused_folders()
        for path in table.read().inputFiles()
    )
    with pytest.raises(ValueError, match="ahead of the stream"):
        table.write(update_df, 0)
