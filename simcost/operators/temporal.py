"""Calendar and interval operators. Rows are exploded over the months they span, never cross joined."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simcost.config import Calendar
from simcost.functions.dates import previous_instant, month_from_index, month_index
from simcost.operators.skew import SplitWindow
from simcost.session import stage


def build_month_spine(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Return one row per completed `month`, with `month_end` set to the next month's first day."""
    indexes = spark.range(
        calendar.first_index, calendar.last_index + 1, numPartitions=1
    )
    months = indexes.select(month_from_index("id").alias("month"))
    return months.withColumn("month_end", F.add_months("month", 1))


def within(calendar: Calendar, month_col: str = "month") -> Column:
    return F.expr(
        f"{month_col} BETWEEN DATE '{calendar.first}' AND DATE '{calendar.last}'"
    )


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Build an IN predicate on date literals, enabling partition pruning and row group skipping."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(dates))
    return F.expr(f"{column} IN ({date_literals})" if date_literals else "false")


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    return sorted(day for (day,) in df.select(column).distinct().collect())


def expand_months(
    df: DataFrame, first_index: Column, last_index: Column, calendar: Calendar
) -> DataFrame:
    """Explode each row into one row per calendar `month` from `first_index` to `last_index`.

    Bounds are inclusive, and a null bound is treated as unbounded.
    """
    bounds = {
        "_first": F.greatest(first_index, F.lit(calendar.first_index)),
        "_last": F.least(last_index, F.lit(calendar.last_index)),
    }
    return (
        df.withColumns(bounds)
        .withColumn(
            "month",
            F.expr("explode(IF(_first <= _last, sequence(_first, _last), NULL))"),
        )
        .withColumn("month", month_from_index("month"))
        .drop(*bounds)
    )


def pack_months(df: DataFrame) -> DataFrame:
    """Collapse each year's rows that differ only in `month`, making it an array of month starts.

    Months are unique within an array; a row that occurs n times is spread across n arrays.
    """
    group_cols = [name for name in df.columns if name != "month"]
    counts_sql = ", ".join(f"count(IF(_place = {n}, 1, NULL))" for n in range(12))
    months_sql = ", ".join(
        f"IF(_counts[{n}] >= _copy, add_months(_year, {n}), NULL)" for n in range(12)
    )
    return (
        df.withColumn("_place", F.month("month") - 1)
        .groupBy(*group_cols, F.trunc("month", "year").alias("_year"))
        .agg(F.expr(f"array({counts_sql}) AS _counts"))
        .withColumn("_copy", F.expr("explode(sequence(1, array_max(_counts)))"))
        .withColumn("month", F.expr(f"array_compact(array({months_sql}))"))
        .select(*df.columns)
    )


def unpack_months(packed: DataFrame) -> DataFrame:
    """Explode the `month` arrays produced by `pack_months` back into rows."""
    return packed.withColumn("month", F.explode("month"))


def split_by_month(intervals: DataFrame, calendar: Calendar) -> DataFrame:
    """Split intervals (`start`, `end`; null is unbounded) by `month`, with durations in `micros`."""
    monthly_intervals = expand_months(
        intervals.where("end IS NULL OR end > start"),
        month_index("start"),
        month_index(previous_instant("end")),
        calendar,
    )
    start = "greatest(start, CAST(month AS timestamp_ntz))"
    end = "least(end, CAST(add_months(month, 1) AS timestamp_ntz))"
    return monthly_intervals.selectExpr(
        "* EXCEPT (start, end)",
        f"({end} - {start}) DIV INTERVAL 1 MICROSECOND AS micros",
    )


def with_covered_until(
    intervals: DataFrame, keys: Sequence[str], window: SplitWindow
) -> DataFrame:
    """Keep the longest interval per key and `start`, adding the max prior `end` as `covered_until`."""
    longest = intervals.groupBy(*keys, "start").agg(F.max("end").alias("end"))
    return window.max_before(longest, "covered_until", "end")


def merge_spans(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping and adjacent intervals per key. `start` and `end` must be non-null."""
    intervals = intervals.where("end > start")
    window = SplitWindow(intervals, keys, ["start"])
    flagged = with_covered_until(intervals, keys, window).withColumn(
        "opens", F.expr("IF(start <= covered_until, 0, 1)")
    )
    numbered = window.running_sum(
        stage(flagged) if window.is_split else flagged, "stretch", "opens"
    )
    return (
        numbered.groupBy(*keys, "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("stretch")
    )


def month_run_id(keys: Sequence[str]) -> Column:
    """Return a gaps-and-islands ID for consecutive months. Assumes one row per key and month."""
    return month_index("month") - F.row_number().over(
        Window.partitionBy(*keys).orderBy("month")
    )
