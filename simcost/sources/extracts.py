"""Registry extracts as JSON records or CSV with a header, for data exchange with other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from simcost.functions.dates import parse_timestamp
from simcost.sources.formats import READ_OPTIONS
from simcost.sources.store import SavedTable


def export_table(df: DataFrame, root: str, fmt: str = "json") -> str:
    """Write `df` as the current extract under `root` and return the path to its data files.

    Timestamps are written as ISO 8601 strings, truncated to whole seconds.
    """
    return SavedTable(df.sparkSession, root, fmt=fmt).replace(df).partitions()[()]


def scan_extract(
    spark: SparkSession, path: str, schema: str, fmt: str = "json", array: bool = False
) -> DataFrame:
    """Read extract files with an explicit schema, failing on any record that does not match it.

    JSON is read as one record, or one array of records, per line. Set `array` for files that each
    contain a single multiline array; such files are not splittable.
    """
    target_schema = StructType.fromDDL(schema)
    timestamp_cols = [f.name for f in target_schema if f.dataType == TimestampNTZType()]
    # Read timestamps as strings: other systems append `Z`, which Spark rejects for timestamp_ntz.
    read_schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in timestamp_cols else f
            for f in target_schema
        ]
    )
    options = {"multiLine": array, **READ_OPTIONS[fmt]}
    raw_df = spark.read.load(path, format=fmt, schema=read_schema, **options)
    return raw_df.withColumns({name: parse_timestamp(name) for name in timestamp_cols})
