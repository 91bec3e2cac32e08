"""Shared base class for streaming jobs and the Parquet tables they write per micro-batch."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from simcost.files import Folder
from simcost.operators.relational import get_latest_per_key
from simcost.session import create_local_df, staging
from simcost.sources.store import ManifestLog

BATCH = "batch_id"


class BatchTable:
    """A Parquet table that appends one folder per micro-batch.

    A batch becomes visible only once its manifest is committed, and replaying it replaces the
    earlier attempt. Together with the stream's checkpoint, this gives exactly-once semantics.

    Args:
        merge: Merges rows from multiple batches, tagged with `batch_id`, into the current rows.
            Applied on read, and to compact the files once there are `compact_after` folders.
        period: A date column to partition the table by. Readers can then prune partitions, and a
            batch compacts only the partitions it writes to. `merge` must not combine rows from
            different periods.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: Sequence[str] = (),
        compact_after: int = 24,
        period: str | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, root)
        self._manifests = ManifestLog(self._folder)
        self._merge = merge
        self._partition_by = [period, *partition_by] if period else list(partition_by)
        self._compact_after = compact_after
        self._period = period

    @classmethod
    def keyed(
        cls, spark: SparkSession, root: str, keys: Sequence[str], **options
    ) -> BatchTable:
        """Create a table that upserts each batch on `keys`."""
        return cls(
            spark, root, lambda df: get_latest_per_key(df, keys, [BATCH]), **options
        )

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Commit a batch and return its rows, read back from storage."""
        manifest = self._manifests.latest()
        version, parts = manifest["version"] + 1, manifest.get("parts", [])
        if batch_id < manifest.get(BATCH, batch_id):
            raise ValueError(
                f"{self._folder.path} is ahead of the stream; was its checkpoint lost?"
            )

        new_parts = self._save(df, batch_id, version)
        parts = [part for part in parts if part[BATCH] < batch_id]
        folder_counts = Counter(part.get("period") for part in parts)
        periods_to_compact = {
            p["period"]
            for p in new_parts
            if folder_counts[p["period"]] >= self._compact_after
        }
        if self._merge and periods_to_compact:
            parts_to_compact = [
                part for part in parts if part.get("period") in periods_to_compact
            ]
            compacted_parts = self._save(
                self._merge(self._scan(manifest, parts_to_compact)),
                batch_id - 1,
                version,
            )
            parts = [
                *(
                    part
                    for part in parts
                    if part.get("period") not in periods_to_compact
                ),
                *compacted_parts,
            ]
        manifest = {
            "version": version,
            BATCH: batch_id,
            "schema": df.schema.toNullable().jsonValue(),
            "parts": [*parts, *new_parts],
        }
        self._manifests.commit(manifest)
        return self._scan(manifest, new_parts).drop(BATCH)

    def read(
        self, where: Column | str = "true", periods: Iterable[date] | None = None
    ) -> DataFrame:
        """Return the current rows in `periods`, applying the `where` filter before merging."""
        manifest = self._manifests.latest()
        if not manifest["version"]:
            raise FileNotFoundError(f"No batch has been saved in {self._folder.path}")
        df = self.before(None, where, periods=periods)
        return self._scan(manifest, []).drop(BATCH) if df is None else df

    def before(
        self,
        batch_id: int | None,
        where: Column | str = "true",
        matching: DataFrame | None = None,
        periods: Iterable[date] | None = None,
    ) -> DataFrame | None:
        """Return a snapshot of `periods` before `batch_id`, or None if nothing had been written.

        Rows are filtered by `where` and a semi-join with `matching` before they are merged.
        """
        manifest = self._manifests.latest()
        parts = [
            p
            for p in manifest.get("parts", [])
            if batch_id is None or p[BATCH] < batch_id
        ]
        if periods is not None:
            requested_periods = set(map(str, periods))
            parts = [part for part in parts if part["period"] in requested_periods]
        if not parts:
            return None
        df = self._scan(manifest, parts).where(where)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        return (self._merge(df) if self._merge else df).drop(BATCH)

    def periods_of(self, batch_id: int) -> list[date]:
        """Return the periods that received rows from the batch just written."""
        parts = self._manifests.latest()["parts"]
        return sorted(
            date.fromisoformat(p["period"]) for p in parts if p[BATCH] == batch_id
        )

    def unused_folders(self) -> list[str]:
        """List folders from compacted, replayed or aborted writes, safe to delete between runs."""
        parts = self._manifests.latest().get("parts", [])
        return self._manifests.attempts_without(part["folder"] for part in parts)

    def _save(self, df: DataFrame, batch_id: int, version: int) -> list[dict]:
        attempt = ManifestLog.new_attempt(version)
        output_df = df.hint("rebalance", self._period) if self._period else df
        output_df.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.parquet(
            f"{self._folder.path}/{attempt}", partitionBy=self._partition_by
        )
        if not self._period:
            return [{BATCH: batch_id, "folder": attempt, "period": None}]
        return [
            {BATCH: batch_id, "folder": folder, "period": folder.rpartition("=")[2]}
            for folder in self._folder.glob(f"{attempt}/{self._period}=*")
        ]

    def _scan(self, manifest: dict, parts: list[dict]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"]).add(BATCH, "long")
        if not parts:
            return create_local_df(self._spark, [], schema.toDDL())
        reader = self._spark.read.schema(schema).option("basePath", self._folder.path)
        df = reader.parquet(
            *(f"{self._folder.path}/{part['folder']}" for part in parts)
        )
        return df.selectExpr(*schema.names)


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables under one folder."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        By default the job processes all available data and stops, which suits scheduled runs. With
        a `trigger_interval`, such as "1 minute", it keeps running.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with staging(self.spark):
                self.process(batch, batch_id)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply any streaming transformations that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables. Must be idempotent when the last batch is replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's tables."""
