"""Backfill a streaming job by replaying historical data in batches."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simcost.streaming.job import StreamJob

NUM_DELIVERIES = 3


def in_order_of(
    rows: DataFrame, column: str, parts: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split rows into ascending ranges of roughly equal size on a non-null integer column."""
    quantiles = rows.approxQuantile(column, [i / parts for i in range(1, parts)], 0.01)
    bounds = [None, *sorted({int(quantile) for quantile in quantiles}), None]

    def filter_range(low: int | None, high: int | None) -> DataFrame:
        filtered_df = rows if low is None else rows.where(f"{column} > {low}")
        return filtered_df if high is None else filtered_df.where(f"{column} <= {high}")

    return [filter_range(low, high) for low, high in pairwise(bounds)]


def keeping_together(
    rows: DataFrame, column: str, parts: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split rows into hash buckets on `column`, so rows with the same key share a bucket."""
    return [
        rows.where(F.pmod(F.xxhash64(column), F.lit(parts)) == bucket)
        for bucket in range(parts)
    ]


def backfill(job: StreamJob, batches: Sequence[DataFrame]) -> DataFrame:
    """Append each batch to the job's input folder and wait for the job to process it.

    The job stops after each batch and resumes from its checkpoint for the next.
    """
    input_path = f"{job.folder}/feed"
    for batch_df in batches:
        batch_df.write.mode("append").parquet(input_path)
        job.start(
            job.spark.readStream.schema(batch_df.schema).parquet(input_path)
        ).awaitTermination()
    return job.result()
