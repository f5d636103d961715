"""Traffic anomaly alerts. Messages, including late ones, are counted by response event time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.utc import DAY_MS, HOUR_MS, MINUTE_MS, floor_div, period_start
from rollcall.operators.messages import (
    deduplicate_deliveries,
    flatten_timestamped_responses,
)
from rollcall.sources.tables import stream_table
from rollcall.stores.merge_table import MergeTable
from rollcall.streaming.runner import StreamJob

_HOURS_PER_DAY = DAY_MS // HOUR_MS


class BurstAlerts(StreamJob):
    """Flags hours when a group's traffic exceeds ``factor`` times its previous 24-hour average.

    The state for each group and day is 48 hourly counters, covering that day and the previous
    one. This is enough to re-evaluate every hour of the day, so a batch can raise and retract
    alerts without reading any history.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        min_messages: int = 10,
        factor: int = 5,
    ):
        super().__init__(spark, folder)
        self.min_messages = min_messages
        self.factor = factor
        self._alerts = MergeTable(
            spark,
            f"{self.folder}/alerts",
            "group_id string, hour_start timestamp, messages bigint, previous_messages bigint",
            keys=["group_id", "hour_start"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        responses_df = deduplicate_deliveries(
            flatten_timestamped_responses(stream_df, ["group_id"]).dropna()
        )
        day, hour = (
            floor_div(F.col("answered_ms"), period_ms)
            for period_ms in (DAY_MS, HOUR_MS)
        )
        exploded_df = responses_df.withColumn("day", F.explode(F.array(day, day + 1)))
        indexed_df = exploded_df.withColumn(
            "counter", hour - (F.col("day") - 1) * _HOURS_PER_DAY
        )
        counters = ", ".join(
            f"count_if(counter = {index})" for index in range(2 * _HOURS_PER_DAY)
        )
        return indexed_df.groupBy("group_id", "day").agg(
            F.expr(f"array({counters})").alias("counters")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        current_day_counts = F.slice("counters", _HOURS_PER_DAY + 1, _HOURS_PER_DAY)
        trailing_counts = F.slice("counters", F.col("hour") + 1, _HOURS_PER_DAY)
        candidates_df = (
            batch_df.select(
                "*", F.posexplode(current_day_counts).alias("hour", "messages")
            )
            .filter(F.col("messages") >= self.min_messages)
            .withColumns(
                {
                    "hour_start": period_start(
                        F.col("day") * _HOURS_PER_DAY + F.col("hour"), HOUR_MS
                    ),
                    "previous_messages": F.reduce(
                        trailing_counts, F.lit(0).cast("long"), F.try_add
                    ),
                }
            )
        )
        is_normal = (
            F.col("messages") * _HOURS_PER_DAY
            <= F.col("previous_messages") * self.factor
        )
        self._alerts.merge(candidates_df, batch_id, delete_if=is_normal)

    def result(self) -> DataFrame:
        return self._alerts.read()


def group_burst_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process all stored messages and return the active burst alerts."""
    return BurstAlerts(spark, out_dir).catch_up(
        stream_table(spark, data_dir, "rsvp_messages")
    )


class FloodAlerts(StreamJob):
    """Flags members who send at least ``min_load`` responses within ``window_minutes``.

    Responses are counted per member and millisecond, in time buckets (``cell``) one window long.
    A batch re-evaluates only the affected buckets and their neighbours. Each bucket is a separate
    window partition, so even a hot key is spread across many tasks. Counts never decrease, so
    alerts can be extended but are never retracted.
    """

    _INSTANT = ("day", "member_id", "cell", "answered_ms")

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        min_load: int = 10,
        window_minutes: int = 10,
    ):
        super().__init__(spark, folder)
        self.min_load = min_load
        self.window_ms = window_minutes * MINUTE_MS
        self._instants = MergeTable(
            spark,
            f"{self.folder}/instants",
            "day bigint, member_id string, cell bigint, answered_ms bigint, messages bigint",
            self._INSTANT,
            combine=self._add_up,
            bucket_by=["member_id", "cell"],
        )
        self._alerts = MergeTable(
            spark,
            f"{self.folder}/alerts",
            "member_id string, first_alert_at timestamp, last_alert_at timestamp, peak_load bigint",
            keys=["member_id"],
            combine=self._widen,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        responses_df = deduplicate_deliveries(
            flatten_timestamped_responses(stream_df, ["member_id"]).dropna()
        )
        day, bucket = (
            floor_div(F.col("answered_ms"), period_ms)
            for period_ms in (DAY_MS, self.window_ms)
        )
        return responses_df.withColumns(
            {"day": day, "cell": bucket, "messages": F.lit(1)}
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._instants.merge(self._add_up(batch_df), batch_id)
        window_counts_df = self._loads(self._surroundings(batch_id))
        event_time = F.timestamp_millis("answered_ms")
        alerts_df = window_counts_df.filter(F.col("load") >= self.min_load).withColumns(
            {
                "first_alert_at": event_time,
                "last_alert_at": event_time,
                "peak_load": F.col("load"),
            }
        )
        self._alerts.merge(self._widen(alerts_df), batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _surroundings(self, batch_id: int) -> DataFrame:
        """Read counts for a batch's time buckets and their neighbours, skipping unaffected days."""
        changes_df = self._instants.changes(batch_id)
        first_day, last_day = (
            floor_div(F.col("answered_ms") + sign * self.window_ms, DAY_MS)
            for sign in (-1, 1)
        )
        # Safe to collect: 13-digit millisecond timestamps span fewer than 120,000 days.
        days = (
            changes_df.select(F.explode(F.sequence(first_day, last_day)))
            .distinct()
            .collect()
        )
        days_sql = ", ".join(str(day) for (day,) in days) or "NULL"
        keys_df = changes_df.selectExpr(
            "member_id", "explode(sequence(cell - 1, cell + 1)) AS cell"
        )
        return self._instants.read(before=batch_id + 1, matching=keys_df).filter(
            f"day IN ({days_sql})"
        )

    def _loads(self, counts_df: DataFrame) -> DataFrame:
        """Add ``load``, the message count over the trailing window.

        Subtracts two running sums, because a sliding-window sum takes quadratic time.
        """
        exploded_df = counts_df.withColumn(
            "target", F.explode(F.array("cell", F.col("cell") + 1))
        )
        window_spec = Window.partitionBy("member_id", "target").orderBy("answered_ms")
        running_total, expired_total = (
            F.sum("messages").over(
                window_spec.rangeBetween(Window.unboundedPreceding, end)
            )
            for end in (0, -self.window_ms - 1)
        )
        window_count = running_total - F.zeroifnull(expired_total)
        return exploded_df.withColumn("load", window_count).filter("target = cell")

    def _add_up(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*self._INSTANT).agg(
            F.sum("messages").alias("messages")
        )

    @staticmethod
    def _widen(alerts_df: DataFrame) -> DataFrame:
        return alerts_df.groupBy("member_id").agg(
            F.min("first_alert_at").alias("first_alert_at"),
            F.max("last_alert_at").alias("last_alert_at"),
            F.max("peak_load").alias("peak_load"),
        )


def member_flood_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process all stored messages and return the resulting flood alerts."""
    return FloodAlerts(spark, out_dir).catch_up(
        stream_table(spark, data_dir, "rsvp_messages")
    )
