"""Spark session configuration, shared storage and helpers for running multiple Spark actions."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import lru_cache
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from simcost.files import Folder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A task that writes to more partitions than this falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 64

_staging_folder: ContextVar[str | None] = ContextVar("staging_folder", default=None)


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit `master` under spark-submit."""
    builder = SparkSession.builder.appName("simcost").config(
        map={**SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder accessible to all executors, as configured by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if path is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach."
            )
        path = Folder(spark, f"file://{tempfile.gettempdir()}").new_child(
            "simcost", temporary=True
        )
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def create_work_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage for a job with no explicit output folder."""
    return get_shared_folder(spark).new_child(purpose)


def stage(
    df: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Materialise `df` as Parquet on shared storage and return a DataFrame that reads it.

    This truncates lineage in a way that survives executor loss and gives the optimiser accurate
    size statistics. The files are kept until the application or the enclosing `staging` block ends.
    """
    spark = df.sparkSession
    staging_path = _staging_folder.get() or get_shared_folder(spark).new_child(
        "stage", temporary=True
    )
    path = f"{staging_path}/{uuid4().hex}"
    output_df = without_write_sort(df) if partition_by else df
    output_df.write.parquet(
        path, partitionBy=list(partition_by), compression=compression
    )
    return spark.read.schema(df.schema).parquet(path)


def without_write_sort(df: DataFrame) -> DataFrame:
    """Bind `df` to a session that uses concurrent output file writers for partitioned writes.

    By default, each task first sorts its rows by partition, which spills on compressed input.
    The setting is applied in a separate session so it does not affect the caller's other writes.
    """
    spark = df.sparkSession
    view_name = f"rows_{uuid4().hex}"
    write_session = _get_write_session(spark, frozenset(spark.conf.getAll.items()))
    df.createGlobalTempView(view_name)
    try:
        return write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@lru_cache(maxsize=4)
def _get_write_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    # Accept every setting from the caller's session, including Spark core configs.
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    for key, value in settings - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES)
    return session


@contextmanager
def staging(spark: SparkSession) -> Iterator[None]:
    """Delete files staged within the block on exit, so long-running jobs don't accumulate them."""
    with get_shared_folder(spark).temporary_child("stage") as folder:
        token = _staging_folder.set(folder)
        try:
            yield
        finally:
            _staging_folder.reset(token)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for reuse across multiple writes and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Any]]
) -> list[Any]:
    """Run independent actions concurrently so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from config or metadata rows. Scanning it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
