"""Streaming jobs that process device state changes.

Changes can arrive weeks late and must not be dropped, so these jobs use no watermark. Unbounded
state is stored in Parquet, partitioned by `period`, and a batch reads and rewrites only the
affected partitions. Use "day" for a live stream, and "week" or "month" when batches span many days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simcost.operators.registry import with_name
from simcost.operators.relational import anti_join_null_safe
from simcost.operators.snapshot import latest_state_aggs, filter_valid_changes
from simcost.operators.temporal import collect_distinct_dates
from simcost.streaming.job import BatchTable, StreamJob

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _truncate_to_period(timestamp_expr: str, period: str) -> str:
    if period not in ("day", "week", "month"):
        raise ValueError(f"Unknown period {period!r}. Choose from day, week, month.")
    return (
        f"date({timestamp_expr})"
        if period == "day"
        else f"trunc(date({timestamp_expr}), '{period}')"
    )


def _with_period(states: DataFrame, period: str) -> DataFrame:
    return filter_valid_changes(states).withColumn(
        "period", F.expr(_truncate_to_period("created_at", period))
    )


class CurrentState(StreamJob):
    """Track the change with the highest `state_id` per device, regardless of arrival order."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, registry_names: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._names = registry_names
        self.devices = BatchTable.keyed(spark, f"{folder}/devices", ["product_imei"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.where("product_imei IS NOT NULL")
            .groupBy("product_imei")
            .agg(*latest_state_aggs())
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.devices.write(batch, batch_id)

    def result(self) -> DataFrame:
        return with_name(self.devices.read(), self._names, "state_type").selectExpr(
            "product_imei", "state_id", "current_state_type", "state", "created_at"
        )


class DailyStateCounts(StreamJob):
    """Count distinct changes per day and state. Late changes count toward their event date."""

    _KEYS = ("period", "day", "current_state_type")

    def __init__(self, spark: SparkSession, folder: str, period: str = "day") -> None:
        super().__init__(spark, folder)
        self._period = period
        self.seen = BatchTable(spark, f"{folder}/seen", lambda df: df, period="period")
        self.counts = BatchTable.keyed(
            spark, f"{folder}/counts", self._KEYS, period="period"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_changes = _with_period(batch, self._period).withColumn(
            "day", F.to_date("created_at")
        )
        new_changes = new_changes.select(*self._KEYS, "product_imei", "created_at")
        affected_periods = collect_distinct_dates(new_changes, "period")
        if (
            seen_changes := self.seen.before(batch_id, periods=affected_periods)
        ) is not None:
            new_changes = anti_join_null_safe(new_changes.distinct(), seen_changes)
        new_changes = self.seen.write(new_changes.distinct(), batch_id)

        counts = new_changes.selectExpr(*self._KEYS, "1L AS changes")
        if (
            previous_counts := self.counts.before(batch_id, periods=affected_periods)
        ) is not None:
            counts = counts.unionByName(previous_counts)
        totals = counts.groupBy(*self._KEYS).agg(F.expr("sum(changes) AS changes"))
        self.counts.write(totals, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read().drop("period")


class StateBursts(StreamJob):
    """Detect per-device sessions of at least `min_changes` changes, at most `gap_minutes` apart.

    Sessions of every size are stored in `runs`, since a late change may extend one or merge two.
    They are partitioned by period, so a change recomputes only the sessions for its device and
    period; sessions that span periods are merged on read. Sessions only grow, so a stored session
    is stale if and only if another one contains it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_minutes: int = 30,
        min_changes: int = 5,
        period: str = "day",
    ) -> None:
        super().__init__(spark, folder)
        self._gap_minutes = gap_minutes
        self._gap = f"INTERVAL {gap_minutes} MINUTES"
        self._min_changes = min_changes
        self._period = period
        self.runs = BatchTable(
            spark, f"{folder}/runs", self._drop_covered, period="period"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        changes = _with_period(batch, self._period)
        intervals = self._slots(changes)
        affected_keys = changes.select("product_imei", "period").distinct()
        affected_periods = collect_distinct_dates(changes, "period")
        if (
            previous_sessions := self.runs.before(
                batch_id, matching=affected_keys, periods=affected_periods
            )
        ) is not None:
            intervals = intervals.unionByName(
                previous_sessions.withColumn("is_new", F.lit(False))
            )
        sessions = self._join_up(intervals, "product_imei", "period")
        self.runs.write(sessions.where("is_new").drop("is_new"), batch_id)

    def result(self) -> DataFrame:
        is_burst = f"changes >= {self._min_changes}"
        period_before, period_after = (
            _truncate_to_period(timestamp_expr, self._period)
            for timestamp_expr in (
                f"burst_start - {self._gap}",
                f"burst_end + {self._gap}",
            )
        )
        candidates = self.runs.read(f"{is_burst} OR {period_before} != {period_after}")
        sessions = self._join_up(
            candidates.withColumn("is_new", F.lit(False)), "product_imei"
        )
        return sessions.where(is_burst).drop("is_new")

    def _slots(self, changes: DataFrame) -> DataFrame:
        """Pre-aggregate changes per device into `gap_minutes` buckets, each within one session.

        This limits downstream window functions to a few dozen rows per device per day.
        """
        slot_expr = f"(hour(created_at) * 60 + minute(created_at)) DIV {self._gap_minutes} AS slot"
        return (
            changes.selectExpr("*", "date(created_at) AS day", slot_expr)
            .groupBy("product_imei", "period", "day", "slot")
            .agg(
                F.expr("min(created_at) AS burst_start"),
                F.expr("max(created_at) AS burst_end"),
                F.expr("count(*) AS changes"),
                F.expr("true AS is_new"),
            )
            .drop("day", "slot")
        )

    def _join_up(self, intervals: DataFrame, *keys: str) -> DataFrame:
        window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY burst_start"
        session_cutoff = (
            f"max(burst_end) OVER ({window_spec} {_PRECEDING_ROWS_FRAME}) + {self._gap}"
        )
        return (
            intervals.withColumn(
                "opens", F.expr(f"IF(burst_start <= {session_cutoff}, 0, 1)")
            )
            .withColumn("run", F.expr(f"sum(opens) OVER ({window_spec})"))
            .groupBy(*keys, "run")
            .agg(
                F.expr("min(burst_start) AS burst_start"),
                F.expr("max(burst_end) AS burst_end"),
                F.expr("sum(changes) AS changes"),
                F.expr("bool_or(is_new) AS is_new"),
            )
            .drop("run")
        )

    @staticmethod
    def _drop_covered(sessions: DataFrame) -> DataFrame:
        window_spec = "PARTITION BY product_imei ORDER BY burst_start, changes DESC"
        is_covered = F.expr(
            f"burst_end <= max(burst_end) OVER ({window_spec} {_PRECEDING_ROWS_FRAME})"
        )
        return (
            sessions.withColumn("covered", is_covered)
            .where("covered IS NOT TRUE")
            .drop("covered")
        )
