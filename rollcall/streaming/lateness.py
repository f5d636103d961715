"""Route late messages to a side output, since a Spark watermark would silently drop them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.utc import SLOT_MS, period_index
from rollcall.functions.values import parse_epoch_millis
from rollcall.operators.joins import spread_join
from rollcall.operators.messages import deduplicate_deliveries
from rollcall.operators.ordered import OrderedRows, Running
from rollcall.schema import STORED_MESSAGE
from rollcall.sources.replay import replay_in_batches
from rollcall.sources.tables import read_table
from rollcall.stores.batch_table import BatchTable
from rollcall.stores.scratch import cached
from rollcall.stores.split_tables import DESTINATION, SplitTables
from rollcall.streaming.runner import StreamJob


class LateMessageRouter(StreamJob):
    """Routes messages to a main table, or to a side table if they are late or lack an event time.

    A message is late if its event time is more than ``allowed_minutes`` behind the maximum event
    time received in earlier 20-second slots. Progress is tracked per slot, not per micro-batch,
    so routing is independent of batch size. Messages must arrive in ``timestamp`` order.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, allowed_minutes: int = 10
    ):
        super().__init__(spark, folder)
        self.allowed_minutes = allowed_minutes
        output_schema = f"{STORED_MESSAGE.toDDL()}, event_time timestamp, horizon timestamp, route string"
        self._outputs = SplitTables(
            spark, self.folder, output_schema, ["on_time", "set_aside"]
        )
        self.main, self.side = self._outputs.tables.values()
        self._progress = BatchTable(
            spark,
            f"{self.folder}/progress",
            "slot bigint, latest timestamp, progress timestamp",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        answered_at = F.timestamp_millis(parse_epoch_millis("mtime"))
        # Cap event time at arrival time so that one skewed clock cannot make every message late.
        event_time = F.when(answered_at.isNotNull(), F.least(answered_at, "timestamp"))
        return deduplicate_deliveries(stream).withColumns(
            {"event_time": event_time, "slot": period_index("timestamp", SLOT_MS)}
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        watermark = F.col("progress") - F.make_dt_interval(
            mins=F.lit(self.allowed_minutes)
        )
        route = (
            F.when(F.col("event_time").isNull(), "no_time")
            .when(F.col("event_time") < F.col("horizon"), "late")
            .otherwise("on_time")
        )
        destination = F.when(F.col("route") == "on_time", "on_time").otherwise(
            "set_aside"
        )
        with cached(batch):
            self._progress.append(self._advance(batch, batch_id), batch_id)
            watermarks = self._progress.read([batch_id]).select(
                "slot", watermark.alias("horizon")
            )
            routed = spread_join(batch, watermarks, ["slot"]).withColumn("route", route)
            self._outputs.append(routed.withColumn(DESTINATION, destination), batch_id)
        self._progress.discard_own_batches(before=batch_id - 1)

    def result(self) -> DataFrame:
        """Return the route of every message in the main and side tables."""
        messages = self.main.read().unionByName(self.side.read())
        return messages.select("message_id", "event_time", "horizon", "route")

    def _advance(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return each slot's maximum event time and the running maximum over earlier slots."""
        last_slot = (
            self._progress.read_newest(before=batch_id).orderBy(F.desc("slot")).limit(1)
        )
        # The last slot may continue in this batch, so carry it over separately from earlier slots.
        previous_state = last_slot.selectExpr(
            "stack(2, slot - 1, progress, slot, latest) AS (slot, event_time)"
        )
        slots = (
            batch.select("slot", "event_time")
            .unionByName(previous_state)
            .groupBy("slot")
            .agg(F.max("event_time").alias("latest"))
        )
        running_max = Running(F.max, F.col("latest"), include_current=False)
        return (
            OrderedRows.by_number(slots, [], "slot")
            .with_running(progress=running_max)
            .rows
        )


def late_message_routing(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Replay the stored messages in arrival order and route each one."""
    messages = read_table(spark, data_dir, "rsvp_messages")
    ordered_streams = replay_in_batches(
        messages, ["timestamp", "message_id"], num_batches
    )
    return LateMessageRouter(spark).catch_up(*ordered_streams)
