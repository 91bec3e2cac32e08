"""Generic DataFrame operations shared by the billing steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simcost.operators.skew import get_shuffle_partitions

# Target number of rows per range partition when sorting a report for writing.
_ROWS_PER_RANGE = 500_000


def conform_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in `mapping`, in mapping order."""
    return df.selectExpr(*(f"`{old}` AS `{new}`" for old, new in mapping.items()))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_in_file(column: str, order: str = "line_id") -> Column:
    """Aggregate to the first non-null value in file order, regardless of input row order."""
    return F.expr(f"min_by({column}, IF({column} IS NULL, NULL, {order})) AS {column}")


def first_value_line_id(column: str) -> Column:
    """Aggregate to the `line_id` of the row `first_in_file` uses, falling back to the minimum."""
    first_non_null_id = f"min(IF({column} IS NULL, NULL, line_id))"
    return F.expr(f"coalesce({first_non_null_id}, min(line_id)) AS line_id")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order` for each key, including ties.

    Spark also applies the rank limit before the shuffle, so few rows are shuffled for a hot key.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    return (
        df.withColumn("_rank", F.rank().over(window)).where("_rank = 1").drop("_rank")
    )


def anti_join_null_safe(df: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti join `df` against all columns of `exclusions` using null-safe equality."""
    conditions = [
        F.expr(f"kept.`{key}` <=> unwanted.`{key}`") for key in exclusions.columns
    ]
    return df.alias("kept").join(exclusions.alias("unwanted"), conditions, "left_anti")


def replace_by_key(
    target: DataFrame, keys: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Delete the rows of `target` that match `keys`, then append `new_rows`, which may be empty."""
    return anti_join_null_safe(target, keys).unionByName(new_rows)


def align_cost_components(
    dfs: Iterable[DataFrame], keys: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join DataFrames that each have one row per key.

    With `how="left"`, only keys from the first DataFrame are kept.
    """
    return reduce(lambda acc, df: acc.join(df, list(keys), how), dfs)


def sort_report(
    df: DataFrame,
    report_cols: Sequence[str],
    sort_keys: Sequence[str],
    expand: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Sort rows so that each report's files, read in name order, are ordered by `sort_keys`.

    Uses range rather than hash partitioning, so many tasks can write one large report. All reports
    share the ranges, so `expand` can fan a row out to several reports after the shuffle.
    `df` is also counted and sampled, so it should already be materialised.
    """
    spark = df.sparkSession
    min_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    partitioned = df.repartitionByRange(
        max(min_partitions, expand(df).count() // _ROWS_PER_RANGE), *sort_keys
    )
    return expand(partitioned).sortWithinPartitions(*report_cols, *sort_keys)
