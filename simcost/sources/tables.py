"""The input tables of a billing run."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simcost.schemas import REGISTRY_SCHEMAS, TABLE_SCHEMAS
from simcost.session import create_local_df
from simcost.suppliers import LAYOUTS, InvoiceLines, InvoiceLayout

# A DataFrame, or a callable that loads one lazily.
Source = DataFrame | Callable[[], DataFrame]


class Tables:
    """Input tables keyed by name, loaded lazily on first access.

    Each table is loaded from the source passed under its name, falling back to
    `<folder>/<name>.parquet` (a file or a folder). See `simcost.schemas.TABLE_SCHEMAS` for table
    names and schemas.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **sources: Source
    ) -> None:
        if unknown_tables := sorted(set(sources) - set(TABLE_SCHEMAS)):
            raise ValueError(f"Unknown table: {', '.join(unknown_tables)}")
        self.spark = spark
        self._folder = folder
        self._sources = sources

    @classmethod
    def without_invoices(cls, spark: SparkSession) -> Tables:
        """Create empty invoice line and response tables, for runs that only use invoice files."""
        empty_tables = {
            name: create_local_df(spark, [], TABLE_SCHEMAS[name])
            for name in TABLE_SCHEMAS.keys() - REGISTRY_SCHEMAS
        }
        return cls(spark, **empty_tables)

    def __getitem__(self, name: str) -> DataFrame:
        source = self._sources.get(name)
        if source is None:
            if self._folder is None:
                raise KeyError(
                    f"Table {name} is needed, but neither it nor a folder was given"
                )
            source = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
                f"{self._folder}/{name}.parquet"
            )
        elif not isinstance(source, DataFrame):
            source = source()
        self._sources[name] = source
        return source

    def replace(self, **sources: Source) -> Tables:
        """Return a copy with the given table sources overridden."""
        return Tables(self.spark, self._folder, **{**self._sources, **sources})

    def with_lines(self, lines: InvoiceLines) -> Tables:
        """Return a copy that uses the given invoice lines, e.g. from an `InvoiceStore`."""
        return self.replace(**{layout.table: df for layout, df in lines.items()})

    def lines(self, layout: InvoiceLayout) -> DataFrame:
        """Return a layout's invoice lines, adding `supplier` for single-supplier layouts."""
        lines_df = self[layout.table]
        if len(layout.suppliers) > 1:
            return lines_df
        return lines_df.withColumn("supplier", F.lit(layout.suppliers[0]))

    def all_lines(self, layouts: Iterable[InvoiceLayout] = LAYOUTS) -> InvoiceLines:
        return {layout: self.lines(layout) for layout in layouts}
