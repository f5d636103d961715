"""Streaming jobs for member activity: sessionization, cancellations and new member detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.utc import HOUR_MS, MINUTE_MS, floor_div
from rollcall.functions.values import response_equals
from rollcall.operators.copies import deduplicate_stream
from rollcall.operators.joins import spread_join
from rollcall.operators.messages import (
    deduplicate_deliveries,
    flatten_records,
    flatten_timestamped_responses,
)
from rollcall.session import single_join_store
from rollcall.sources.tables import read_table, stream_table
from rollcall.stores.batch_table import BatchTable
from rollcall.stores.merge_table import MergeTable
from rollcall.stores.scratch import cached
from rollcall.streaming.runner import StreamJob


class MemberSessions(StreamJob):
    """Groups each member's responses into sessions that end after ``gap_minutes`` of inactivity.

    Spark's built-in session windows need a watermark and sort a member's messages in one task.
    This job instead pre-aggregates messages into time buckets (``cell``) as wide as the gap. A
    bucket cannot span two sessions, so sessions are built from buckets, at most 48 per member per
    day with the default gap. A late message can merge two sessions at any time. Each bucket stores
    its session's bounds, so a batch recomputes only the sessions it overlaps or is adjacent to.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str | None = None, gap_minutes: int = 30
    ):
        super().__init__(spark, folder)
        self.gap_ms = gap_minutes * MINUTE_MS
        self._activity = MergeTable(
            spark,
            f"{self.folder}/activity",
            "member_id string, cell bigint, event_id string, first_ms bigint, last_ms bigint, "
            "messages bigint, yes_count bigint",
            keys=["member_id", "cell", "event_id"],
            bucket_by=["member_id", "cell"],
        )
        self._sessions = MergeTable(
            spark,
            f"{self.folder}/sessions",
            "member_id string, session_start timestamp, session_end timestamp, messages bigint, "
            "yes_count bigint, event_count bigint",
            keys=["member_id", "session_start"],
        )
        self._spans = MergeTable(
            spark,
            f"{self.folder}/spans",
            "member_id string, cell bigint, session_start timestamp, session_end timestamp",
            keys=["member_id", "cell"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        responses = flatten_timestamped_responses(
            stream, ["member_id", "event_id", "response"]
        )
        time_bucket = floor_div(F.col("answered_ms"), self.gap_ms).alias("cell")
        return (
            deduplicate_deliveries(responses.dropna(subset="member_id"))
            .groupBy("member_id", time_bucket, "event_id")
            .agg(
                F.min("answered_ms").alias("first_ms"),
                F.max("answered_ms").alias("last_ms"),
                F.count("*").alias("messages"),
                F.count_if(response_equals("yes")).alias("yes_count"),
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._activity.merge(batch, batch_id)
        changed_buckets = self._activity.changes(batch_id).select("member_id", "cell")
        nearby_buckets = changed_buckets.withColumn(
            "cell", F.explode(F.expr("sequence(cell - 1, cell + 1)"))
        )
        affected_sessions = (
            self._spans.read(before=batch_id, matching=nearby_buckets)
            .drop("cell")
            .distinct()
        )
        with cached(affected_sessions):
            buckets = changed_buckets.union(
                self._cells_of(affected_sessions).select(*changed_buckets.columns)
            )
            activity = self._activity.read(before=batch_id + 1, matching=buckets)
            stale_keys = affected_sessions.select(*self._sessions.keys)
            self._sessions.replace(
                self._string_together(activity), stale_keys, batch_id
            )
        self._spans.merge(self._cells_of(self._sessions.changes(batch_id)), batch_id)

    def result(self) -> DataFrame:
        return self._sessions.read()

    def _cells_of(self, sessions: DataFrame) -> DataFrame:
        bounds = (F.unix_millis(name) for name in ("session_start", "session_end"))
        buckets = F.sequence(*(floor_div(bound, self.gap_ms) for bound in bounds))
        return sessions.withColumn("cell", F.explode(buckets))

    def _string_together(self, activity: DataFrame) -> DataFrame:
        buckets = activity.groupBy("member_id", "cell").agg(
            F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")
        )
        member_window = Window.partitionBy("member_id").orderBy("cell")
        idle_ms = F.col("first_ms") - F.lag("last_ms").over(member_window)
        session_start_ms = F.when(
            idle_ms.isNull() | (idle_ms > self.gap_ms), F.col("first_ms")
        )
        session_starts = buckets.withColumn("opening", session_start_ms).select(
            "member_id",
            "cell",
            F.timestamp_millis(F.max("opening").over(member_window)).alias(
                "session_start"
            ),
        )
        return (
            spread_join(activity, session_starts, ["member_id", "cell"])
            .groupBy("member_id", "session_start")
            .agg(
                F.timestamp_millis(F.max("last_ms")).alias("session_end"),
                F.sum("messages").alias("messages"),
                F.sum("yes_count").alias("yes_count"),
                F.count_distinct("event_id").alias("event_count"),
            )
        )


def member_sessions_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process all stored messages and return the member sessions, including open ones."""
    return MemberSessions(spark, out_dir).catch_up(
        stream_table(spark, data_dir, "rsvp_messages")
    )


class Cancellations(StreamJob):
    """Pairs every "yes" with each "no" for the same RSVP that follows within ``within_hours``.

    Uses a stream-stream join without a watermark, so pairs are found regardless of arrival order.
    The join key includes a time bucket as wide as the limit, so only responses close in time are
    compared. The key is also salted on a ``num_salts`` by ``num_salts`` grid to distribute a hot
    RSVP's pairs across tasks: a "yes" is replicated along a row and a "no" along a column. Each
    response is therefore shuffled and stored several times, so replicas add only an index. The
    join derives the time bucket and salts from that index and the response time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        within_hours: int = 24,
        num_salts: int = 4,
    ):
        super().__init__(spark, folder)
        self.within_ms = within_hours * HOUR_MS
        self.spread = num_salts
        self._pairs = BatchTable(
            spark,
            f"{self.folder}/pairs",
            "rsvp_id string, accepted_at timestamp, cancelled_at timestamp, held_ms bigint",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        responses = flatten_timestamped_responses(
            stream, ["rsvp_id", "response"], keep=()
        ).dropna()
        accepted = self._copies(
            responses.filter(response_equals("yes")), self.spread, "accepted_ms"
        )
        # Replicate a "no" along its grid column twice: for its own time bucket and the previous one.
        cancelled = self._copies(
            responses.filter(response_equals("no")), 2 * self.spread, "cancelled_ms"
        )
        bucket_offset = floor_div(F.col("no.copy"), self.spread)
        join_conditions = [
            F.col("yes.rsvp_id") == F.col("no.rsvp_id"),
            self._period("accepted_ms") == self._period("cancelled_ms") - bucket_offset,
            self._grid_line("accepted_ms") == F.col("no.copy") % self.spread,
            F.col("yes.copy") == self._grid_line("cancelled_ms"),
        ]
        matched = accepted.alias("yes").join(cancelled.alias("no"), join_conditions)
        pairs = matched.select(
            "yes.rsvp_id",
            F.timestamp_millis("accepted_ms").alias("accepted_at"),
            F.timestamp_millis("cancelled_ms").alias("cancelled_at"),
            (F.col("cancelled_ms") - F.col("accepted_ms")).alias("held_ms"),
        )
        return pairs.filter(F.col("held_ms").between(1, self.within_ms))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._pairs.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self._pairs.read()

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        with single_join_store(self.spark):
            return super().start(stream, every)

    @staticmethod
    def _copies(responses: DataFrame, num_replicas: int, time_col: str) -> DataFrame:
        """Replicate each distinct response ``num_replicas`` times, indexed from 0 in ``copy``."""
        replica_index = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        return deduplicate_stream(responses, ["rsvp_id", "answered_ms"]).select(
            "rsvp_id", replica_index.alias("copy"), F.col("answered_ms").alias(time_col)
        )

    def _period(self, time_col: str) -> Column:
        return floor_div(F.col(time_col), self.within_ms)

    def _grid_line(self, time_col: str) -> Column:
        """Hash the response time to a salt: the grid row for a "yes" or the column for a "no"."""
        return F.pmod(F.xxhash64(time_col), F.lit(self.spread)).cast("int")


def cancellation_match_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the "yes" responses in the stored messages that were cancelled within a day."""
    return Cancellations(spark, out_dir).catch_up(
        stream_table(spark, data_dir, "rsvp_messages")
    )


class NewMemberDetector(StreamJob):
    """Classifies members who respond "yes" as returning, known from another group, or new.

    Lookup tables of distinct members and group-member pairs are built from the archive once, on
    the first run.
    """

    _PAIR = ("group_id", "member_id")

    def __init__(self, archive: DataFrame, folder: str | None = None):
        super().__init__(archive.sparkSession, folder)
        self._known_pairs = MergeTable(
            self.spark,
            f"{self.folder}/pairs",
            "group_id string, member_id string",
            self._PAIR,
        )
        self._known_members = MergeTable(
            self.spark, f"{self.folder}/members", "member_id string", ["member_id"]
        )
        self._arrivals = MergeTable(
            self.spark,
            f"{self.folder}/arrivals",
            "group_id string, member_id string, first_yes_at timestamp, yes_count bigint, "
            "kind string",
            self._PAIR,
            combine=lambda df: self._add_up(df, "kind"),
        )
        for lookup in (self._known_pairs, self._known_members):
            if lookup.is_new():
                lookup.load(archive.select(*lookup.keys).dropna().distinct())

    def transform(self, stream: DataFrame) -> DataFrame:
        responses = flatten_records(
            stream, [*self._PAIR, "response"], keep=["timestamp"]
        )
        return (
            responses.filter(response_equals("yes"))
            .dropna()
            .select(
                *self._PAIR,
                F.col("timestamp").alias("first_yes_at"),
                F.lit(1).alias("yes_count"),
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._add_up(batch)) as batch_totals:
            group_matches, member_matches = (
                lookup.read(matching=batch_totals.select(*lookup.keys))
                for lookup in (self._known_pairs, self._known_members)
            )
            labelled = spread_join(
                batch_totals.join(
                    group_matches.withColumn("here", F.lit("returning")),
                    [*self._PAIR],
                    "left",
                ),
                member_matches.withColumn("anywhere", F.lit("known_elsewhere")),
                ["member_id"],
                "left",
                base=batch_totals,
            )
            kind = F.coalesce("here", "anywhere", F.lit("new"))
            self._arrivals.merge(labelled.withColumn("kind", kind), batch_id)

    def result(self) -> DataFrame:
        return self._arrivals.read()

    def _add_up(self, responses: DataFrame, *extra_keys: str) -> DataFrame:
        return responses.groupBy(*self._PAIR, *extra_keys).agg(
            F.min("first_yes_at").alias("first_yes_at"),
            F.sum("yes_count").alias("yes_count"),
        )


def newcomer_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify members who respond "yes" in the stored topic as returning, known or new."""
    job = NewMemberDetector(read_table(spark, data_dir, "rsvp_archive"), out_dir)
    return job.catch_up(stream_table(spark, data_dir, "topic_records"))
