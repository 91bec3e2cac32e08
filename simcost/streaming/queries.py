"""Queries that backfill the streaming jobs from the input tables.

Each takes a session and the data directory, replays the history through its job in several batches
with a restart between them, and returns the job's final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from simcost.config import DEFAULT_CALENDAR, Calendar
from simcost.session import create_work_folder
from simcost.sources.tables import Tables
from simcost.streaming.backfill import backfill, in_order_of, keeping_together
from simcost.streaming.catalog import SimCatalog
from simcost.streaming.invoices import InvoiceIngest, SpendAlerts, VodafoneSummary
from simcost.streaming.states import CurrentState, DailyStateCounts, StateBursts


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each device."""
    tables = Tables(spark, data_dir)
    job = CurrentState(
        spark, create_work_folder(spark, "current-state"), tables["registry_names"]
    )
    return backfill(job, in_order_of(tables["product_states"], "state_id"))


def stream_daily_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct state changes per day and state."""
    job = DailyStateCounts(
        spark, create_work_folder(spark, "daily-counts"), period="month"
    )
    return backfill(
        job, in_order_of(Tables(spark, data_dir)["product_states"], "state_id")
    )


def stream_state_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of state changes that indicate flapping devices."""
    job = StateBursts(spark, create_work_folder(spark, "bursts"), period="month")
    return backfill(
        job, in_order_of(Tables(spark, data_dir)["product_states"], "state_id")
    )


def stream_invoice_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded and quarantined files and lines for each invoice."""
    job = InvoiceIngest(spark, create_work_folder(spark, "ingest"))
    return backfill(
        job, keeping_together(Tables(spark, data_dir)["invoice_inbox"], "file_path")
    )


def stream_vodafone_summary(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Build the Vodafone summary reports."""
    tables = Tables(spark, data_dir)
    job = VodafoneSummary(tables, create_work_folder(spark, "live-summary"), calendar)
    return backfill(job, in_order_of(tables["vodafone_lines"], "line_id"))


def stream_spend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised when Vodafone SIMs crossed their monthly spending limits."""
    job = SpendAlerts(spark, create_work_folder(spark, "alerts"))
    return backfill(
        job, in_order_of(Tables(spark, data_dir)["vodafone_lines"], "line_id")
    )


def stream_sim_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current catalog row for each WL SIM card."""
    job = SimCatalog(spark, create_work_folder(spark, "live-catalog"))
    return backfill(
        job, keeping_together(Tables(spark, data_dir)["api_responses"], "response_id")
    )
