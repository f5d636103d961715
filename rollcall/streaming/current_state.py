"""Current-state tables: the total per key, the response per RSVP and the headcount per event.

Rows are ranked by their column values, not arrival order, so out-of-order and duplicate rows do
not affect the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.values import parse_guest_count, response_equals
from rollcall.operators.messages import parse_records, flatten_timestamped_responses
from rollcall.operators.ranking import last_per_key
from rollcall.schema import COUNT_KEYS, COUNT_LOG
from rollcall.sources.tables import read_table, stream_in_batches, stream_table
from rollcall.stores.merge_table import MergeTable
from rollcall.streaming.runner import StreamJob, supervise


class CurrentTotals(StreamJob):
    """Upserts a stream of count log rows into a table of the latest total per count key."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.table = MergeTable(
            spark,
            f"{self.folder}/totals",
            f"{COUNT_LOG.toDDL()}, first_batch_id bigint",
            COUNT_KEYS,
            combine=self._newest_total,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("first_batch_id", F.col("batch_id"))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(self._newest_total(batch), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _newest_total(df: DataFrame) -> DataFrame:
        merged = df.groupBy(*COUNT_KEYS).agg(
            F.max(F.struct("batch_id", "response_count")).alias("newest"),
            F.min("first_batch_id").alias("first_batch_id"),
        )
        return merged.select(*COUNT_KEYS, "newest.*", "first_batch_id")


def count_log_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Upsert the stored count log, in micro-batches, into a table with one row per key."""
    job = CurrentTotals(spark)
    supervise([job.start(stream_in_batches(spark, data_dir, "count_log", num_batches))])
    job.table.compact()
    return job.result()


class CurrentRsvps(StreamJob):
    """Maintains the latest response per RSVP: loads stored messages, then upserts topic records."""

    _ANSWER = ("member_id", "event_id", "group_id", "response", "guests")
    _LEAVES = ("rsvp_id", *_ANSWER)
    # ``origin`` is a stored message's ID or a topic record's partition.
    _PRECEDENCE = ("answered_ms", "timestamp", "from_topic", "origin", "record_offset")

    def __init__(self, stored_messages: DataFrame, folder: str | None = None):
        super().__init__(stored_messages.sparkSession, folder)
        self.table = MergeTable(
            self.spark,
            f"{self.folder}/rsvps",
            "rsvp_id string, member_id string, event_id string, group_id string, response string, "
            "guests string, answered_ms bigint, timestamp timestamp, from_topic boolean, "
            "origin bigint, record_offset bigint, was_loaded boolean",
            keys=["rsvp_id"],
            combine=self._winner,
        )
        if self.table.is_new():
            responses = flatten_timestamped_responses(stored_messages, self._LEAVES)
            responses = responses.withColumn("record_offset", F.lit(None).cast("long"))
            self.table.load(
                self._winner(self._tag(responses, "message_id", from_topic=False))
            )

    def transform(self, stream: DataFrame) -> DataFrame:
        metadata_cols = ["timestamp", "partition_id", "record_offset"]
        messages = parse_records(stream, [*self._LEAVES, "mtime"], metadata_cols)
        responses = flatten_timestamped_responses(messages, self._LEAVES, metadata_cols)
        return self._tag(responses, "partition_id", from_topic=True)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(self._winner(batch), batch_id)

    def result(self) -> DataFrame:
        """Return the latest responses, each with its upsert outcome: inserted, updated or kept."""
        outcome = (
            F.when(~F.col("was_loaded"), "inserted")
            .when(F.col("from_topic"), "updated")
            .otherwise("kept")
        )
        answered_at = F.timestamp_millis("answered_ms").alias("answered_at")
        return self.table.read().select(
            *self._LEAVES, answered_at, outcome.alias("outcome")
        )

    @staticmethod
    def _tag(responses: DataFrame, origin_col: str, from_topic: bool) -> DataFrame:
        return responses.withColumnRenamed(origin_col, "origin").withColumns(
            {"from_topic": F.lit(from_topic), "was_loaded": F.lit(not from_topic)}
        )

    def _winner(self, responses: DataFrame) -> DataFrame:
        merged = (
            responses.filter("rsvp_id IS NOT NULL")
            .groupBy("rsvp_id")
            .agg(
                F.max(F.struct(*self._PRECEDENCE, *self._ANSWER)).alias("winner"),
                F.bool_or("was_loaded").alias("was_loaded"),
            )
        )
        return merged.select("rsvp_id", "winner.*", "was_loaded")


def rsvp_current_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the latest responses from the stored messages, then upsert the stored topic records."""
    job = CurrentRsvps(read_table(spark, data_dir, "rsvp_messages"), out_dir)
    supervise([job.start(stream_table(spark, data_dir, "topic_records"))])
    job.table.compact()
    return job.result()


class EventHeadcounts(StreamJob):
    """Maintains each event's expected headcount from every member's latest response.

    Totals are updated incrementally: each batch adds the latest responses and subtracts the ones
    they supersede. An event's other responses are never re-aggregated.
    """

    _PAIR = ("event_id", "member_id")
    _FIGURES = ("going", "declined", "undecided", "guest_count")

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._answers = MergeTable(
            spark,
            f"{self.folder}/answers",
            "event_id string, member_id string, answered_ms bigint, message_id bigint, "
            "response string, guests int",
            self._PAIR,
            combine=self._latest,
        )
        self._events = MergeTable(
            spark,
            f"{self.folder}/events",
            "event_id string, going bigint, declined bigint, undecided bigint, guest_count bigint",
            keys=["event_id"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        responses = flatten_timestamped_responses(
            stream, [*self._PAIR, "response", "guests"], keep=["message_id"]
        )
        return responses.dropna(subset=self._PAIR).withColumn(
            "guests", F.zeroifnull(parse_guest_count())
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._answers.merge(self._latest(batch), batch_id)
        incoming = self._answers.changes(batch_id)
        previous = self._answers.read(
            before=batch_id, matching=incoming.select(*self._PAIR)
        )
        totals_and_deltas = (
            self._events.read(before=batch_id, matching=incoming.select("event_id"))
            .unionByName(
                self._figures(self._latest(incoming.unionByName(previous)), sign=1)
            )
            .unionByName(self._figures(previous, sign=-1))
        )
        sums = [F.sum(metric).alias(metric) for metric in self._FIGURES]
        self._events.merge(totals_and_deltas.groupBy("event_id").agg(*sums), batch_id)

    def result(self) -> DataFrame:
        return self._events.read().withColumn(
            "headcount", F.col("going") + F.col("guest_count")
        )

    def _latest(self, responses: DataFrame) -> DataFrame:
        return last_per_key(responses, self._PAIR, ["answered_ms", "message_id"])

    @staticmethod
    def _figures(responses: DataFrame, sign: int) -> DataFrame:
        going, declined = (
            F.when(response_equals(response), sign).otherwise(0)
            for response in ("yes", "no")
        )
        return responses.select(
            "event_id",
            going.alias("going"),
            declined.alias("declined"),
            (sign - going - declined).alias("undecided"),
            (going * F.col("guests")).alias("guest_count"),
        )


def event_headcount_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process all stored messages and return each event's headcount."""
    return EventHeadcounts(spark, out_dir).catch_up(
        stream_table(spark, data_dir, "rsvp_messages")
    )
