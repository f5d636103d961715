"""The message topic, backed by either Kafka or a directory that emulates it.

Both backends accept rows with ``value`` (bytes), ``timestamp`` and ``headers``, publish them
without a key, and deliver them with the columns of ``schema.TOPIC_RECORD``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.schema import TOPIC_RECORD
from rollcall.sources.tables import trigger_limit_options
from rollcall.stores.batch_table import INITIAL_LOAD_BATCH_ID, BatchSink, BatchTable

_ORIGIN_HEADER = "origin"

# monotonically_increasing_id() puts the row index in this many low bits and the partition ID above.
_ROW_ID_BITS = 33


class Topic(BatchSink, Protocol):
    """A topic that supports batch publishing and streaming subscriptions."""

    def subscribe(self, max_records: int | None = None) -> DataFrame:
        """Stream the topic, reading at most ``max_records`` records per trigger."""


def origin_headers(id_column: str) -> Column:
    """Build record headers containing the ID of the source feed line or stored message."""
    value = F.col(id_column).cast("string").cast("binary")
    return F.array(
        F.struct(F.lit(_ORIGIN_HEADER).alias("key"), value.alias("value"))
    ).alias("headers")


def origin_id() -> Column:
    """Extract the source ID from the header written by ``origin_headers``."""
    return F.map_from_entries("headers")[_ORIGIN_HEADER].cast("string").cast("long")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``client_options`` are Kafka client settings, such as those for authentication. Writes have
    at-least-once semantics: a replayed batch is published again.
    """

    spark: SparkSession = field(repr=False)
    servers: str
    name: str
    starting_offsets: str = "latest"
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def write_options(self) -> dict[str, str]:
        """Return the connector options for publishing."""
        return {**self._connection_options(), "topic": self.name}

    def read_options(self, max_records: int | None = None) -> dict[str, str]:
        """Return the connector options for subscribing. Hot partitions are split across tasks."""
        limit = (
            {} if max_records is None else {"maxOffsetsPerTrigger": str(max_records)}
        )
        return {
            **self._connection_options(),
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **limit,
        }

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Publish one batch."""
        df.select("value", "headers").write.save(
            format="kafka", mode="append", **self.write_options()
        )

    def subscribe(self, max_records: int | None = None) -> DataFrame:
        """Stream the topic. ``starting_offsets`` applies only to a query without a checkpoint."""
        return as_topic_records(
            self.spark.readStream.load(format="kafka", **self.read_options(max_records))
        )

    def _connection_options(self) -> dict[str, str]:
        settings = {"bootstrap.servers": self.servers, **self.client_options}
        return {f"kafka.{key}": value for key, value in settings.items()}


def as_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the ``TOPIC_RECORD`` schema."""
    column_mapping = {
        "offset": "record_offset",
        "partition": "partition_id",
        "timestampType": "timestamp_type",
    }
    return kafka_df.withColumnsRenamed(column_mapping).to(TOPIC_RECORD)


class FolderTopic:
    """A topic stored as Parquet segments of at most ``segment_records`` records.

    Each batch is published exactly once. Batches are stored under the publisher's batch IDs, so a
    topic supports only one publisher.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str = "rsvps",
        segment_records: int = 100_000,
    ):
        self.name = name
        self.segment_records = segment_records
        schema_ddl = (
            f"{TOPIC_RECORD.toDDL()}, headers array<struct<key: string, value: binary>>"
        )
        self._segments = BatchTable(spark, path, schema_ddl)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Publish one batch. Each task writes one partition; offsets increase with the batch ID."""
        row_index = F.monotonically_increasing_id() % (1 << _ROW_ID_BITS)
        records_df = df.withColumns(
            {
                "record_offset": row_index + (batch_id << _ROW_ID_BITS),
                "partition_id": F.spark_partition_id().cast("long"),
                "topic": F.lit(self.name),
                "key": F.lit(None).cast("binary"),
                "timestamp_type": F.lit(0),
            }
        )
        self._segments.append(
            records_df, batch_id, maxRecordsPerFile=self.segment_records
        )

    def next_batch_id(self) -> int:
        """Return the last published batch ID plus one."""
        return self._segments.next_batch_id()

    def subscribe(self, max_records: int | None = None) -> DataFrame:
        """Stream the topic from the earliest record.

        ``max_records`` must be at least one segment. If omitted, the default byte limit applies.
        """
        if max_records is not None and max_records < self.segment_records:
            raise ValueError(f"max_records must be at least {self.segment_records}")
        max_files = max_records and max_records // self.segment_records
        return self._stream(**trigger_limit_options(self._segments.spark, max_files))

    def subscribe_whole(self) -> DataFrame:
        """Stream the topic without a rate limit, reading all available records in one batch."""
        return self._stream()

    def subscribe_latest(
        self, offset_dir: str, max_records: int | None = None
    ) -> DataFrame:
        """Stream only new records. The starting offset is saved in ``offset_dir`` for restarts."""
        spark = self._segments.spark
        offsets = BatchTable(spark, offset_dir, "first_offset bigint")
        if not offsets.has(INITIAL_LOAD_BATCH_ID):
            first_offset = F.lit(self.next_batch_id() << _ROW_ID_BITS).cast("long")
            offsets.append(
                spark.range(1).withColumn("first_offset", first_offset),
                INITIAL_LOAD_BATCH_ID,
            )
        return self.subscribe(max_records).filter(
            F.col("record_offset") >= offsets.read().first()[0]
        )

    def read(self) -> DataFrame:
        """Return all records published so far, with their headers."""
        return self._segments.read()

    def _stream(self, **limit: int) -> DataFrame:
        return self._segments.stream(**limit).select(*TOPIC_RECORD.names)
