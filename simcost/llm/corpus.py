"""Shared Spark utilities for corpus operators: column expressions, task sizing and checkpoints."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import cache
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simcost.files import Folder
from simcost.llm.ragged import ROW_BYTES
from simcost.operators.skew import broadcast_if_small
from simcost.session import get_shared_folder, stage, staging

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_CHECKPOINT_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Shuffle files upstream of a checkpoint are never read again, so reclaim their disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with malformed UTF-8 replaced by U+FFFD, so it is safe to decode."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def row_key() -> Column:
    """Build a non-null join key from the document id and a hash of its text."""
    return F.concat_ws(":", doc_id(), F.xxhash64(text_or_empty())).alias("row_key")


def with_hash_join_hint(checkpointed_df: DataFrame) -> DataFrame:
    """Mark a checkpoint as the build side of a hash join, so text is streamed and never sorted.

    It is broadcast only if verified to be small. Otherwise both sides are shuffled and Spark can
    split skewed partitions, which it could not do if this side came directly from an aggregation.
    """
    broadcast_df = broadcast_if_small(checkpointed_df)
    return (
        checkpointed_df.hint("shuffle_hash")
        if broadcast_df is checkpointed_df
        else broadcast_df
    )


def with_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Nest `docs` in a `doc` struct and join `results`, which must have one row per `row_key`."""
    keyed_docs = docs.select(
        row_key(), F.struct(*map(column, docs.columns)).alias("doc")
    )
    return keyed_docs.join(with_hash_join_hint(results), "row_key", how)


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the original rows of `docs` flagged as `kept`, deduplicated by `row_key`."""
    kept_counts = checkpoint(keep_flags.where("kept").groupBy("row_key").count())
    joined = with_results(docs, kept_counts, "inner")
    deduplicated = joined.where("count > 1").dropDuplicates(["row_key"])
    return joined.where("count = 1").unionByName(deduplicated).select("doc.*")


def text_bytes(docs: DataFrame) -> int:
    return (
        docs.select(F.sum(F.octet_length(text_or_empty()) + ROW_BYTES)).first()[0] or 0
    )


def core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def spread(docs: DataFrame) -> DataFrame:
    """Repartition a small corpus with too few input files to keep all cores busy."""
    num_cores = core_count(docs.sparkSession)
    size_bytes = int(docs._jdf.queryExecution().analyzed().stats().sizeInBytes())
    if size_bytes > num_cores * (4 << 20) or not 0 < len(docs.inputFiles()) < num_cores:
        return docs
    return docs.repartition(num_cores, F.xxhash64(doc_id(), text_or_empty()))


@contextmanager
def _temporary_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder and read it back, so it survives executor loss."""
    with _temporary_conf(df.sparkSession, _CHECKPOINT_SETTINGS):
        return stage(df)


def checkpoint_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint the result of `build` and clean up its intermediate checkpoints."""
    outer_context = copy_context()
    with staging(spark):
        return outer_context.run(checkpoint, build())


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Run a function from this library with `mapInArrow`, releasing unused memory after each task."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to Python workers and set a small Arrow batch size if none is configured.

    Spark's default suits short rows. With whole documents it produces batches of tens of megabytes,
    whose buffers cost more to allocate than to fill.
    """
    _ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, 1 << 20)


@cache
def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors, so it does not need to be installed on them."""
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as zip_file:
        for module in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    folder = Folder(
        spark, get_shared_folder(spark).new_child("library", temporary=True)
    )
    name = f"{package_dir.name}-{uuid4().hex}.zip"
    folder.create_file(name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{name}")
