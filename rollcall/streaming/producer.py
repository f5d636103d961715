"""Producer that publishes raw feed lines to the message topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.json_text import (
    extract_fields_as_strings,
    is_string_field,
    json_type,
)
from rollcall.operators.messages import validate_lines
from rollcall.schema import FEED_LINE
from rollcall.sources.tables import stream_table
from rollcall.sources.topic import FolderTopic, origin_headers, origin_id
from rollcall.stores.batch_table import BatchSink, BatchTable
from rollcall.stores.scratch import cached, new_scratch_path
from rollcall.streaming.runner import (
    validate_store_ownership,
    start_foreach_batch,
    supervise,
)

PUBLISH_INTERVAL = "1 second"


def lines_as_records(lines: DataFrame) -> DataFrame:
    """Convert feed lines to topic records. The payload is the raw bytes, so no field is lost."""
    return lines.select(
        F.col("value").cast("binary"),
        F.col("received_at").alias("timestamp"),
        origin_headers("line_id"),
    )


def start_producer(
    lines: DataFrame,
    topic: BatchSink,
    quarantine: BatchSink,
    checkpoint: str,
    every: str | None = PUBLISH_INTERVAL,
) -> StreamingQuery:
    """Publish valid lines to the topic and quarantine malformed lines unchanged."""
    validate_store_ownership(lines.sparkSession, checkpoint, [topic, quarantine])

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            topic.append(lines_as_records(batch.filter("accepted")), batch_id)
            quarantine.append(
                batch.filter(~F.col("accepted")).drop("accepted"), batch_id
            )

    return start_foreach_batch(validate_lines(lines), route_batch, checkpoint, every)


def feed_to_topic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Publish the stored feed to a file-backed topic and return a summary row per record."""
    folder = out_dir or new_scratch_path(spark, "producer")
    topic = FolderTopic(spark, f"{folder}/topic")
    quarantine = BatchTable(spark, f"{folder}/quarantine", FEED_LINE)
    lines = stream_table(spark, data_dir, "feed_lines", max_files)
    supervise(
        [start_producer(lines, topic, quarantine, f"{folder}/checkpoint", every=None)]
    )

    payload = F.col("payload")
    fields = F.col("fields")
    response = F.when(is_string_field(payload, fields, "response"), fields["response"])
    return (
        topic.read()
        .select(
            origin_id().alias("line_id"), F.col("value").cast("string").alias("payload")
        )
        .withColumns(
            {
                "json_type": json_type(payload),
                "fields": extract_fields_as_strings(payload, "response"),
            }
        )
        .withColumn("response", response)
        .drop("fields")
    )
