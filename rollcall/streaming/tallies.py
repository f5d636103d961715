"""Streaming aggregations: deduplicated counts, hourly counts, trending topics and heavy hitters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.utc import HOUR_MS, floor_div, period_index, period_start
from rollcall.functions.values import response_equals, extract_topic_keys, yes_no_counts
from rollcall.operators.copies import deduplicate_within_batches
from rollcall.operators.messages import (
    DELIVERY_COLUMNS,
    deduplicate_deliveries,
    flatten_records,
    flatten_timestamped_responses,
)
from rollcall.operators.ranking import ranking_order, top_k_per_key, top_k_rows
from rollcall.sources.tables import stream_table
from rollcall.stores.batch_table import BatchTable
from rollcall.stores.merge_table import MergeTable
from rollcall.stores.scratch import cached
from rollcall.streaming.runner import StreamJob


class DistinctCounts(StreamJob):
    """Counts records and distinct messages per group id and response.

    Redelivered and retried messages are deduplicated however far apart they arrive.
    """

    output_mode = "update"

    _KEYS = ("group_id", "response")
    _IDENTITY = ("rsvp_id", "mtime", *_KEYS)

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._counts = MergeTable(
            spark,
            f"{self.folder}/counts",
            "group_id string, response string, records bigint, messages bigint",
            self._KEYS,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        batch_deduped = deduplicate_within_batches(
            flatten_records(stream, self._IDENTITY), self._IDENTITY
        )
        # Both branches use all rows and columns of this shuffle, so Spark parses the records once.
        batch_deduped = batch_deduped.repartition(*self._IDENTITY)
        copies = F.col("copies")
        has_null_key = F.col("rsvp_id").isNull() | F.col("mtime").isNull()
        all_rows = batch_deduped.withColumns(
            {"records": copies, "messages": F.when(has_null_key, copies)}
        )
        distinct_rows = batch_deduped.dropDuplicates(list(self._IDENTITY)).withColumns(
            {
                "records": F.lit(0),
                "messages": F.when(~has_null_key, F.least(copies, F.lit(1))),
            }
        )
        sums = [
            F.zeroifnull(F.sum(name)).alias(name) for name in ("records", "messages")
        ]
        return all_rows.unionByName(distinct_rows).groupBy(*self._KEYS).agg(*sums)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._counts.merge(batch, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()


def dedup_counts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the stored topic's records and distinct messages per group id and response."""
    return DistinctCounts(spark, out_dir).catch_up(
        stream_table(spark, data_dir, "topic_records")
    )


class HourlyCounts(StreamJob):
    """Counts responses per country and event-time hour. Late messages update their event hour."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._hours = MergeTable(
            spark,
            f"{self.folder}/hours",
            "hour_start timestamp, group_country string, messages bigint, yes_count bigint, "
            "no_count bigint, late_messages bigint",
            keys=["hour_start", "group_country"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        responses = flatten_timestamped_responses(stream, ["group_country", "response"])
        event_hour = floor_div(F.col("answered_ms"), HOUR_MS)
        is_late = period_index("timestamp", HOUR_MS) > event_hour
        return (
            deduplicate_deliveries(responses)
            .groupBy(
                period_start(event_hour, HOUR_MS).alias("hour_start"), "group_country"
            )
            .agg(
                F.count("*").alias("messages"),
                *yes_no_counts(),
                F.count_if(is_late).alias("late_messages"),
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._hours.merge(batch, batch_id)

    def result(self) -> DataFrame:
        return self._hours.read()


def hourly_counts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the stored messages per country and event-time hour."""
    return HourlyCounts(spark, out_dir).catch_up(
        stream_table(spark, data_dir, "rsvp_messages")
    )


class TrendingTopics(StreamJob):
    """Tracks the top ``k`` topics by number of yes responses in each sliding window.

    Counts never decrease, so a topic can enter the top ``k`` only in a batch that updates it.
    Merging each batch's top ``k`` into the stored table is therefore sufficient.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        k: int = 10,
        window: str = "24 hours",
        slide: str = "6 hours",
    ):
        super().__init__(spark, folder)
        self.k = k
        self.window = window
        self.slide = slide
        self._leaders = MergeTable(
            spark,
            f"{self.folder}/leaders",
            "window_start timestamp, rank_no int, urlkey string, yes_count bigint",
            keys=["window_start", "urlkey"],
            combine=self._rank_again,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        responses = flatten_timestamped_responses(
            stream, ["response", "group_topics"]
        ).filter(response_equals("yes"))
        mentions = deduplicate_deliveries(
            responses.select(
                *DELIVERY_COLUMNS, "answered_ms", extract_topic_keys().alias("urlkeys")
            )
        ).selectExpr(
            "timestamp_millis(answered_ms) AS at", "explode(urlkeys) AS urlkey"
        )
        counts = mentions.groupBy(
            F.window("at", self.window, self.slide), "urlkey"
        ).count()
        return counts.selectExpr(
            "window.start AS window_start", "urlkey", "count AS yes_count"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._leaders.merge(self._rank(batch), batch_id)

    def result(self) -> DataFrame:
        return self._leaders.read()

    def _rank(self, counts: DataFrame) -> DataFrame:
        return top_k_per_key(
            counts, ["window_start"], ranking_order("yes_count", ["urlkey"]), self.k
        )

    def _rank_again(self, candidates: DataFrame) -> DataFrame:
        latest_count = F.max("yes_count").alias("yes_count")
        return self._rank(
            candidates.groupBy("window_start", "urlkey").agg(latest_count)
        )


def trending_topics_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the topics of the stored messages in 24-hour windows that slide every six hours."""
    return TrendingTopics(spark, out_dir).catch_up(
        stream_table(spark, data_dir, "rsvp_messages")
    )


class HeavyHitterGroups(StreamJob):
    """Estimates the ``k`` most frequent groups using a fixed number of counters.

    This is the mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012). Each
    batch retains the top ``counters`` counts and decrements them by the next highest count. For N
    records, estimates undercount by at most ``N / (counters + 1)``, regardless of arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        k: int = 10,
        counters: int = 2000,
    ):
        super().__init__(spark, folder)
        self.k = k
        self.counters = counters
        self._summaries = BatchTable(
            spark,
            f"{self.folder}/summary",
            "group_id string, count_estimate bigint, total_records bigint",
        )
        self._order = ranking_order("count_estimate", ["group_id"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            flatten_records(stream, ["group_id", "response"])
            .dropna()
            .select("group_id")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        summary = self._summaries.read_newest(before=batch_id)
        new_record_count = F.count_if(F.col("count_estimate").isNull())
        counts = (
            batch.unionByName(summary, allowMissingColumns=True)
            .groupBy("group_id")
            .agg(
                (F.zeroifnull(F.sum("count_estimate")) + new_record_count).alias(
                    "count_estimate"
                ),
                new_record_count.alias("arrived"),
                F.max("total_records").alias("total_records"),
            )
        )
        with cached(counts):
            ranked = counts.orderBy(*self._order)
            max_evicted_count = (
                ranked.offset(self.counters).limit(1).select("count_estimate").scalar()
            )
            total = counts.agg(
                F.zeroifnull(F.max("total_records")) + F.sum("arrived")
            ).scalar()
            decremented = F.col("count_estimate") - F.zeroifnull(max_evicted_count)
            top_groups = ranked.limit(self.counters)
            self._summaries.append(
                top_groups.withColumns(
                    {"count_estimate": decremented, "total_records": total}
                ),
                batch_id,
            )
        self._summaries.discard_own_batches(before=batch_id - 1)

    def summary(self) -> DataFrame:
        """Return the latest counters, the only state carried between batches."""
        return self._summaries.read_newest()

    def result(self) -> DataFrame:
        return top_k_rows(
            self.summary(), self._order, self.k, alike_in=["total_records"]
        )


def approx_heavy_groups_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the ten most frequent groups in the stored topic."""
    return HeavyHitterGroups(spark, out_dir).catch_up(
        stream_table(spark, data_dir, "topic_records")
    )
