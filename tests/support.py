"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
)

from simcost.operators.skew import HOT_KEY_ROWS_CONF, SMALL_TABLE_BYTES_CONF
from simcost.schemas import TABLE_SCHEMAS
from simcost.sources.tables import Tables

FORCE_LARGE_TABLE_CONF = {
    HOT_KEY_ROWS_CONF: "8",
    SMALL_TABLE_BYTES_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Strings that often fail to round-trip through file formats.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " 007 ",
    "a,b",
    '"',
    '="1"',
    "\\",
    'a\\"',
    "a\nb",
    "a\r\n",
    "#",
    "null",
    "灯😀",
]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def day(text: str) -> date:
    """Parse an ISO date, treating yyyy-MM as the first day of that month."""
    return date.fromisoformat(text if len(text) > 7 else f"{text}-01")


def _coerce_value(value, data_type: DataType):
    if value is None or isinstance(value, date):
        return value
    if isinstance(data_type, DateType):
        return day(value)
    if isinstance(data_type, TimestampNTZType):
        return datetime.fromisoformat(value)
    return Decimal(str(value)) if isinstance(data_type, DecimalType) else value


def create_arrow_table(schema: str, records: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts.

    Missing fields are null. Dates, timestamps and decimals are coerced to their schema types.
    """
    struct = StructType.fromDDL(schema)
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(struct.names, r, strict=False))
        for r in records
    ]
    typed_rows = [
        {name: _coerce_value(value, struct[name].dataType) for name, value in r.items()}
        for r in row_dicts
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(struct))


def create_df(
    spark: SparkSession, schema: str, records: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame. `schema` is either a DDL string or the name of an input table."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        create_arrow_table(schema, records), StructType.fromDDL(schema)
    )


def write_tables(folder: Path, **records: Iterable[tuple | dict]) -> str:
    """Write each input table to `folder` as three Parquet files. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table_rows = list(records.get(name, []))
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                create_arrow_table(schema, table_rows[part::3]),
                table_dir / f"{part}.parquet",
            )
    return str(folder)


def create_tables(
    spark: SparkSession, folder: Path, **records: Iterable[tuple | dict]
) -> Tables:
    return Tables(spark, write_tables(folder, **records))


def create_embedded_database(spark: SparkSession, *statements: str) -> str:
    """Create an in-memory Derby database in the driver JVM and return its JDBC URL."""
    url = f"jdbc:derby:memory:test{uuid4().hex}"
    jvm = spark._jvm
    jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    with closing(
        jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    ) as connection:
        for statement in statements:
            connection.createStatement().execute(statement)
    return url


def _sort_rows(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(record: tuple) -> tuple:
        non_float_key = [
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in record
        ]
        return non_float_key, [value for value in record if isinstance(value, float)]

    return sorted(records, key=sort_key)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df`, or the given SQL expressions over it, as tuples sorted with nulls last."""
    return _sort_rows(
        map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def _values_match(got, expected) -> bool:
    if isinstance(got, float) and expected is not None:
        return math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-9)
    return got == expected


def _type_family(name: str) -> str:
    """Normalize a type name across Spark and DuckDB, which widen integers and decimals differently."""
    if name.endswith("[]"):
        return f"array<{_type_family(name.removesuffix('[]'))}>"
    base = name.lower().partition("(")[0]
    if base in ("decimal", "integer") or base.endswith("int"):
        return "exact number"
    return {"varchar": "string", "timestamp_ntz": "timestamp"}.get(base, base)


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> int:
    """Assert columns, types and rows (including duplicates) match DuckDB; return the row count."""
    result = connect_duckdb(folder).execute(sql)
    assert df.columns == [column[0] for column in result.description]
    expected_types = [_type_family(str(column[1])) for column in result.description]
    assert [
        _type_family(dtype) for _, dtype in df.dtypes
    ] == expected_types, result.description
    got = rows(df)
    expected = _sort_rows(result.fetchall())
    for a, b in zip(got, expected, strict=False):
        assert all(map(_values_match, a, b)), f"got {a}, expected {b}"
    assert len(got) == len(expected), f"got {len(got)} rows, expected {len(expected)}"
    return len(got)


def get_file_mtimes(folder: Path | str) -> dict[str, int]:
    """Map each file under `folder` to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute `df` and return the total shuffle records written. Requires a plan without AQE."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
