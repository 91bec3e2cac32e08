"""Joins and window functions that handle data skew.

Aggregations already benefit from map-side combining, and adaptive query execution splits a hot key
on either side of an inner join or on the left of a left join. This module covers the other cases.
Hot keys are detected by sampling, which only affects partitioning: results are always exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import lru_cache
from operator import eq

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from simcost.session import stage

HOT_KEY_ROWS_CONF = "spark.simcost.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000
SMALL_TABLE_BYTES_CONF = "spark.simcost.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 8 << 20

_SMALL_TABLE_ROWS = 500_000
_SAMPLES_PER_SLICE = 20
_NUM_SALTS = 256
_RANGE_CHUNK_SIZE = 10_000


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@lru_cache(maxsize=16)
def _row_count(df: DataFrame) -> int:
    return df.count()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a scan within the size and row limits; otherwise its join shuffles.

    Size alone is not enough, because repeated rows compress to almost nothing in Parquet.
    """
    limit = int(
        df.sparkSession.conf.get(SMALL_TABLE_BYTES_CONF, str(DEFAULT_SMALL_TABLE_BYTES))
    )
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return (
        F.broadcast(df) if size < limit and _row_count(df) <= _SMALL_TABLE_ROWS else df
    )


def find_hot_keys(
    df: DataFrame, *columns: str, per: Sequence[str] = ()
) -> DataFrame | None:
    """Find values of `columns` estimated to reach `get_hot_key_threshold` rows in any `per` group.

    Return a staged DataFrame with a single `value` column, or None if there are no hot keys.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_SLICE / threshold)
    hot_keys = (
        df.sample(fraction, seed=0)
        .select(*per, F.explode(F.array(*columns)).alias("value"))
        .groupBy(*per, "value")
        .count()
        .where(f"value IS NOT NULL AND count >= {threshold * fraction}")
    )
    return None if hot_keys.isEmpty() else stage(hot_keys.select("value").distinct())


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    salt_by: str | None = None,
    null_salt_by: Sequence[str] | None = None,
    packed: str | None = None,
) -> DataFrame:
    """Left join to a skewed `right`, salting the last join key's `hot_keys` (see `find_hot_keys`).

    Hot rows are salted by hashing `salt_by`, a column that distinguishes them; if it is omitted,
    `right` is staged with a row id. A left row is replicated only for the salts that exist for its
    key, so every replica matches and the result equals a plain left join. Left rows whose last key
    is null never match and are distributed by `null_salt_by`, which defaults to all columns.

    `packed` names a join key that `right` stores as arrays of months, each within a single year.
    Such a row is shuffled once and matches every month in its array.
    """
    keys = list(keys)
    is_null_key = F.col(keys[-1]).isNull()
    if hot_keys is not None:
        if salt_by is None:
            salt_by = "_row"
            right = stage(right.withColumn(salt_by, F.monotonically_increasing_id()))
        hot_keys = broadcast_if_small(hot_keys).toDF("_hot")
        flagged = right.join(hot_keys, F.col(keys[-1]) == F.col("_hot"), "left")
        is_hot = F.col("_hot").isNotNull()
        num_salts = max(_NUM_SALTS, get_shuffle_partitions(left.sparkSession))
        salt = F.when(is_hot, F.pmod(F.hash(salt_by), F.lit(num_salts))).otherwise(0)
        flagged = flagged.withColumn("_salt", salt)
        key_cols = [F.explode(key).alias(key) if key == packed else key for key in keys]
        key_salts = stage(flagged.where(is_hot).select(*key_cols, "_salt").distinct())
        left = left.join(broadcast_if_small(key_salts), keys, "left").fillna(
            {"_salt": 0}
        )
        right = flagged.drop("_hot")
        keys.append("_salt")

    # Spark compares an eight-byte prefix of the first sort key before comparing whole rows. Months
    # and identifiers have near-identical prefixes, so a leading hash makes both sorts much cheaper.
    right_aliases = {key: f"_right_{key}" for key in keys}
    left_keys = [F.year(key) if key == packed else F.col(key) for key in keys]
    right_keys = [
        F.year(F.get(c, 0)) if key == packed else F.col(c)
        for key, c in right_aliases.items()
    ]
    null_key_hash = F.hash(
        *(left.columns if null_salt_by is None else [*keys, *null_salt_by])
    )
    left_hash = F.when(is_null_key, null_key_hash).otherwise(F.hash(*left_keys))
    conditions = [left_hash == F.hash(*right_keys), *map(eq, left_keys, right_keys)]
    if packed:
        conditions.append(F.array_contains(right_aliases[packed], F.col(packed)))
    non_key_cols = [c for c in (*left.columns, *right.columns) if c not in keys]
    # Force a sort-merge join: a staged snapshot compresses so well that Spark would otherwise
    # broadcast millions of rows.
    joined = left.join(
        right.withColumnsRenamed(right_aliases).hint("merge"), conditions, "left"
    )
    return joined.selectExpr(*keys, *non_key_cols).drop("_salt", "_row")


def explode_range(df: DataFrame, name: str, first: Column, last: Column) -> DataFrame:
    """Explode to one row per integer in [`first`, `last`], splitting long ranges across tasks."""
    chunks = df.where(first <= last).withColumn(
        name, F.explode(F.sequence(first, last, F.lit(_RANGE_CHUNK_SIZE)))
    )
    chunk_values = F.sequence(
        F.col(name), F.least(F.col(name) + _RANGE_CHUNK_SIZE - 1, last)
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    return repartitioned.withColumn(name, F.explode(chunk_values))


class SplitWindow:
    """Equivalent of `Window.partitionBy(keys).orderBy(order)` that splits hot keys across tasks.

    A hot key is divided into slices of consecutive rows at split points sampled from `reference_df`.
    Each slice is its own window partition, and one aggregated row per slice carries state across
    slice boundaries. There are at most a few slices per shuffle partition, regardless of data size.
    Rows that tie in `order` share a slice, so end it with a unique column or aggregate ties first.
    """

    def __init__(
        self, reference_df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self._keys = list(keys)
        self._order = list(order)
        self._point = F.struct(F.xxhash64(*keys).alias("_key"), *order)
        self._cuts = _compute_split_points(reference_df, self._point)
        self._cut_count = 0 if self._cuts is None else self._cuts.count()

    @property
    def is_split(self) -> bool:
        """Whether any key is hot. If so, every method reads its input twice."""
        return self._cut_count > 0

    def running_sum(self, df: DataFrame, name: str, value: Column | str) -> DataFrame:
        """Add the cumulative sum of `value` per key, including the current row."""
        return self._add(
            df,
            name,
            inside=lambda w: F.sum(value).over(
                w.rowsBetween(Window.unboundedPreceding, 0)
            ),
            summary=F.sum(value),
            across=lambda c, w: F.sum(c).over(
                w.rowsBetween(Window.unboundedPreceding, -1)
            ),
            merge=lambda local_sum, offset: F.coalesce(
                local_sum + offset, local_sum, offset
            ),
        )

    def max_before(self, df: DataFrame, name: str, value: Column | str) -> DataFrame:
        """Add the maximum `value` over the key's preceding rows; null on its first row."""

        def preceding_max(column: Column | str, window: WindowSpec) -> Column:
            return F.max(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

        return self._add(
            df,
            name,
            inside=lambda w: preceding_max(value, w),
            summary=F.max(value),
            across=preceding_max,
            merge=F.greatest,
        )

    def next_value(self, df: DataFrame, name: str) -> DataFrame:
        """Add the `lead` of the first order column; null on the key's last row."""
        order_col = self._order[0]
        return self._add(
            df,
            name,
            inside=F.lead(order_col).over,
            summary=F.min(order_col),
            across=lambda c, w: F.lead(c).over(w),
            merge=F.coalesce,
        )

    def _add(
        self,
        df: DataFrame,
        name: str,
        inside: Callable[[WindowSpec], Column],
        summary: Column,
        across: Callable[[str, WindowSpec], Column],
        merge: Callable[[Column, Column], Column],
    ) -> DataFrame:
        keys = self._keys
        if not self.is_split:
            return df.withColumn(
                name, inside(Window.partitionBy(*keys).orderBy(*self._order))
            )

        sliced = self._with_slice(df)
        # Joining on a struct is null-safe, so null keys also match their carry-over value.
        slice_id = F.struct(*keys, "_slice")
        carry_overs = (
            sliced.where("_slice IS NOT NULL")
            .groupBy(*keys, "_slice")
            .agg(summary.alias("_summary"))
            .select(
                slice_id.alias("_slice"),
                across("_summary", Window.partitionBy(*keys).orderBy("_slice")).alias(
                    "_carried"
                ),
            )
        )
        slice_window = Window.partitionBy(*keys, "_slice").orderBy(*self._order)
        return (
            sliced.withColumn(name, inside(slice_window))
            .withColumn("_slice", slice_id)
            .join(F.broadcast(carry_overs), "_slice", "left")
            .withColumn(name, merge(F.col(name), F.col("_carried")))
            .drop("_slice", "_carried")
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Assign hot-key rows a slice by binary search over the split points, unrolled for codegen.

        The split points come from a scalar subquery, so they do not inflate the query plan.
        """
        split_points = self._cuts.agg(F.sort_array(F.collect_list("cut"))).scalar()
        df = df.withColumns({"_point": self._point, "_slice": F.lit(0)})
        for bit in reversed(range(self._cut_count.bit_length())):
            in_upper_half = F.get(
                split_points, F.expr(f"_slice + {2**bit - 1}")
            ) <= F.col("_point")
            df = df.withColumn(
                "_slice", F.col("_slice") + F.when(in_upper_half, 2**bit).otherwise(0)
            )
        is_hot = F.col("_point._key").isin(
            [F.get(split_points, F.col("_slice") - n)["_key"] for n in (0, 1)]
        )
        # Wrapping the search in a generator stops Spark from inlining it into filters on `_slice`.
        slice_index = F.explode_outer(F.array(F.when(is_hot, F.col("_slice"))))
        return df.withColumn("_slice", slice_index).drop("_point")


def _compute_split_points(df: DataFrame, sort_key: Column) -> DataFrame | None:
    """Compute approximate quantiles of `sort_key`, keeping those of keys with more than one."""
    spark = df.sparkSession
    row_count = df.count()
    slice_size = max(
        get_hot_key_threshold(spark), row_count // (4 * get_shuffle_partitions(spark))
    )
    if row_count < 2 * slice_size:
        return None
    step = min(_SAMPLES_PER_SLICE, slice_size)
    sample = stage(df.sample(step / slice_size, seed=0).select(sort_key.alias("cut")))
    return stage(
        sample.orderBy("cut")
        .withColumn("place", F.monotonically_increasing_id())
        .where(F.col("place") % step == step - 1)
        .withColumn("cuts_of_key", F.count("*").over(Window.partitionBy("cut._key")))
        .where("cuts_of_key > 1")
        .select("cut")
    )
