"""Storage for month-end snapshots."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simcost.operators.relational import union_all
from simcost.operators.temporal import pack_months, unpack_months
from simcost.session import without_write_sort
from simcost.sources.store import SavedTable


class SnapshotStore(SavedTable):
    """A table partitioned by month that also stores each write in `pack_months` format.

    Devices change little between months, so the packed copy is much cheaper to shuffle. Each
    partition's metadata references its packed copy; partitions without one are read directly.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, ["month"], compression="zstd")
        # Identifiers are nearly unique within a month, so dictionary encoding only adds overhead.
        for column in ("product_imei", "imsi", "iccid"):
            self._options[f"parquet.enable.dictionary#{column}"] = "false"

    def save(self, snapshot: DataFrame, months: Sequence[date]) -> None:
        """Overwrite the partitions for `months`. `snapshot` must not contain any other month."""
        copy_id = uuid4().hex[:12]
        packed_df = self._copy(copy_id).replace(pack_months(snapshot)).read()
        partition_metadata = {
            (month,): {"packed": copy_id, "months": len(months)} for month in months
        }
        self.replace(
            without_write_sort(unpack_months(packed_df)),
            partition_metadata,
            partition_metadata,
        )

    def packed(self, months: Iterable[date]) -> DataFrame:
        """Read the current rows of one or more saved months in `pack_months` format."""
        partition_metadata = self.notes()
        months_by_source = defaultdict(list)
        for month in sorted(set(months)):
            metadata = partition_metadata[(month,)]
            months_by_source[metadata.get("packed"), metadata.get("months")].append(
                month
            )
        return union_all(
            self._packed(*source, source_months)
            for source, source_months in months_by_source.items()
        )

    def _packed(
        self, copy_id: str | None, num_stored_months: int | None, months: list[date]
    ) -> DataFrame:
        if copy_id is None:
            df = self.read(only=[(month,) for month in months])
            return df.withColumn("month", F.array("month"))
        df = self._copy(copy_id).read()
        if len(months) == num_stored_months:
            return df
        df = df.where(F.arrays_overlap("month", F.lit(months)))
        return df.withColumn("month", F.array_intersect("month", F.lit(months)))

    def _copy(self, copy_id: str) -> SavedTable:
        return SavedTable(
            self._spark, f"{self._folder.path}/packed/{copy_id}", compression="zstd"
        )
