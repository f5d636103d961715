"""Two ways to meet a topic that already holds records: skip the backlog, or work it off slowly."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.values import yes_no_counts
from rollcall.operators.counts import with_batch_id
from rollcall.operators.messages import flatten_records
from rollcall.schema import TOPIC_RECORD
from rollcall.sources.replay import replay_in_order
from rollcall.sources.tables import read_table, stream_table
from rollcall.stores.batch_table import INITIAL_LOAD_BATCH_ID, BatchTable
from rollcall.stores.merge_table import MergeTable
from rollcall.streaming.runner import StreamJob

_POSITION = ("partition_id", "record_offset")


class LatestSubscriber(StreamJob):
    """Consumes only records past each partition's latest offset in ``existing_records``.

    The starting offsets are persisted on the first run and reused on restart, so records that
    arrive while the subscriber is down are not skipped.
    """

    output_mode = "update"

    def __init__(self, existing_records: DataFrame, folder: str | None = None):
        super().__init__(existing_records.sparkSession, folder)
        self._start = BatchTable(
            self.spark,
            f"{self.folder}/starting_offsets",
            "partition_id bigint, skip_through bigint",
        )
        self._consumed = MergeTable(
            self.spark,
            f"{self.folder}/consumed",
            "partition_id bigint, first_offset bigint, last_offset bigint, records bigint, "
            "yes_count bigint, no_count bigint",
            keys=["partition_id"],
        )
        if not self._start.has(INITIAL_LOAD_BATCH_ID):
            max_offset = F.max("record_offset").alias("skip_through")
            self._start.append(
                existing_records.groupBy("partition_id").agg(max_offset),
                INITIAL_LOAD_BATCH_ID,
            )

    def transform(self, stream: DataFrame) -> DataFrame:
        new_records = stream.join(self._start.read(), "partition_id", "left").filter(
            "skip_through IS NULL OR record_offset > skip_through"
        )
        return (
            flatten_records(new_records, ["response"], keep=_POSITION)
            .groupBy("partition_id")
            .agg(
                F.min("record_offset").alias("first_offset"),
                F.max("record_offset").alias("last_offset"),
                F.count("*").alias("records"),
                *yes_no_counts(),
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._consumed.merge(batch, batch_id)

    def result(self) -> DataFrame:
        """Return the consumed offset range and record counts for each partition."""
        return self._consumed.read()


def topic_subscribe_latest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start_delay_minutes: int = 60,
) -> DataFrame:
    """Simulate a subscriber that starts ``start_delay_minutes`` after the topic's first record."""
    records = read_table(spark, data_dir, "topic_records")
    delay = F.make_dt_interval(mins=F.lit(start_delay_minutes))
    subscribed_at = records.agg(F.min("timestamp") + delay).scalar()
    subscriber = LatestSubscriber(
        records.filter(F.col("timestamp") < subscribed_at), out_dir
    )
    return subscriber.catch_up(stream_table(spark, data_dir, "topic_records"))


class RecordStore(StreamJob):
    """Stores raw topic records, each tagged with its micro-batch id."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._records = BatchTable(
            spark, f"{self.folder}/records", f"{TOPIC_RECORD.toDDL()}, batch_id bigint"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._records.append(with_batch_id(batch, batch_id), batch_id)

    def result(self) -> DataFrame:
        """Return the partition, offset, payload size and batch id of each stored record."""
        payload_bytes = F.octet_length("value").cast("long").alias("payload_bytes")
        return self._records.read().select(*_POSITION, payload_bytes, "batch_id")


def rate_limited_catchup(
    spark: SparkSession, data_dir: str, max_records: int | None = None
) -> DataFrame:
    """Consume the stored topic in offset order, at most ``max_records`` per batch, then stop.

    The limit defaults to a quarter of the backlog.
    """
    backlog = read_table(spark, data_dir, "topic_records")
    limit = (
        max(1, math.ceil(backlog.count() / 4)) if max_records is None else max_records
    )
    return RecordStore(spark).catch_up(*replay_in_order(backlog, _POSITION, limit))
