"""Jobs that materialise the inputs of a billing run: registry copies, SIM lists and snapshots."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from simcost.config import DEFAULT_RULES, Calendar, Rules
from simcost.operators.temporal import is_in_dates
from simcost.plans.costing import Costing, build_catalog
from simcost.schemas import REGISTRY_SCHEMAS
from simcost.session import run_concurrently
from simcost.sources.database import Database, scan_jdbc_table
from simcost.sources.extracts import export_table, scan_extract
from simcost.sources.responses import eseye_sim_list, find_unparseable_responses
from simcost.sources.snapshots import SnapshotStore
from simcost.sources.store import SavedTable
from simcost.sources.tables import Tables


def ingest_registry(
    spark: SparkSession,
    database: Database,
    folder: str,
    columns: Mapping[str, Sequence[str] | None] | None = None,
) -> dict[str, DataFrame]:
    """Copy registry tables to storage so the source database is read only once.

    `columns` maps each table to the columns to copy, or to None for all columns. By default, every
    table is copied in full. The result can be passed to `Tables(spark, ..., **result)`.
    """
    columns_by_table = columns or dict.fromkeys(REGISTRY_SCHEMAS)

    def ingest_table(table: str) -> DataFrame:
        source_df = scan_jdbc_table(spark, database, table, columns_by_table[table])
        return SavedTable(spark, f"{folder}/registry/{table}").replace(source_df).read()

    # Ingest tables sequentially to stay within the database's connection limit.
    return {table: ingest_table(table) for table in columns_by_table}


def extract_registry(
    tables: Tables,
    folder: str,
    table_names: Sequence[str] = tuple(REGISTRY_SCHEMAS),
    fmt: str = "json",
) -> dict[str, DataFrame]:
    """Overwrite the extract of each named table, then read the extracts back and return them."""

    def extract_table(name: str) -> DataFrame:
        extract_path = export_table(
            tables[name], f"{folder}/extracts/{fmt}/{name}", fmt
        )
        return scan_extract(tables.spark, extract_path, REGISTRY_SCHEMAS[name], fmt)

    extracts = run_concurrently(
        tables.spark, [partial(extract_table, name) for name in table_names]
    )
    return dict(zip(table_names, extracts, strict=True))


def set_aside(responses: DataFrame, folder: str, *endpoints: str) -> SavedTable:
    """Quarantine unparseable responses from `endpoints` so they can be fetched again."""
    table = SavedTable(
        responses.sparkSession, f"{folder}/quarantine/{'+'.join(endpoints)}"
    )
    return table.replace(find_unparseable_responses(responses, endpoints))


def _load_or_build_sim_list(
    tables: Tables,
    folder: str,
    name: str,
    build_fn: Callable[[DataFrame], DataFrame],
    endpoints: Sequence[str],
    refresh: bool,
) -> DataFrame:
    table = SavedTable(tables.spark, f"{folder}/sims/{name}")
    if refresh or not table.exists():
        responses = tables["api_responses"]
        set_aside(responses, folder, *endpoints)
        table.replace(build_fn(responses))
    return table.read()


def load_or_build_sim_catalog(
    tables: Tables, folder: str, refresh: bool = False
) -> DataFrame:
    """Load the WL and Intelligent SIM catalog, building it first if missing or `refresh` is set."""
    return _load_or_build_sim_list(
        tables, folder, "catalog", build_catalog, ["sim_list", "sim_details"], refresh
    )


def load_or_build_eseye_sims(
    tables: Tables, folder: str, refresh: bool = False
) -> DataFrame:
    """Load the Eseye SIM list, building it first if missing or `refresh` is set."""
    return _load_or_build_sim_list(
        tables, folder, "eseye", eseye_sim_list, ["sim_page"], refresh
    )


def open_snapshot_store(spark: SparkSession, folder: str) -> SnapshotStore:
    return SnapshotStore(spark, f"{folder}/snapshots")


def update_snapshots(
    tables: Tables,
    folder: str,
    calendar: Calendar,
    rules: Rules = DEFAULT_RULES,
    refresh: Iterable[date] = (),
) -> SnapshotStore:
    """Build snapshots for the calendar's missing months and rebuild the months in `refresh`.

    The registry holds only current identifiers, so a saved snapshot is the only historical record
    and is rebuilt only on request. The registry is not read if there is nothing to build.
    """
    store = open_snapshot_store(tables.spark, folder)
    refresh = set(refresh)
    if invalid_months := sorted(refresh - set(calendar.months)):
        raise ValueError(
            f"Cannot refresh {invalid_months[0]}: it is not a completed month of this run."
        )
    months_to_skip = {month for (month,) in store.partitions()} - refresh
    if months_to_build := [
        month for month in calendar.months if month not in months_to_skip
    ]:
        snapshot_df = Costing(
            tables, Calendar.spanning(months_to_build), rules
        ).snapshot
        store.save(
            snapshot_df.where(is_in_dates("month", months_to_build)), months_to_build
        )
    return store
