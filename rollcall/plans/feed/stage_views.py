"""Intermediate views of each stage between the feed and the counts, for tracing a message."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.json_text import json_type
from rollcall.operators.counts import count_responses, with_batch_id
from rollcall.operators.messages import (
    decode_records,
    deduplicate_deliveries,
    encode_messages,
    expand_messages,
    flatten_records,
    parse_payloads,
    validate_lines,
)
from rollcall.schema import COUNT_KEYS
from rollcall.sources.tables import read_table

_POSITION_COLUMNS = ("partition_id", "record_offset")


def validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the producer accepts each feed line, and the JSON type of accepted lines."""
    lines = validate_lines(read_table(spark, data_dir, "feed_lines"))
    value_type = F.when(F.col("accepted"), json_type(F.col("value")))
    return lines.select("line_id", "accepted", value_type.alias("json_type"))


def encoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored message to the JSON payload that would be published."""
    messages = deduplicate_deliveries(read_table(spark, data_dir, "rsvp_messages"))
    encoded = encode_messages(messages, keep=["message_id"])
    return encoded.select("message_id", F.col("value").cast("string").alias("payload"))


def decoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic record's payload to a string, or null if it is not valid UTF-8."""
    return decode_records(
        read_table(spark, data_dir, "topic_records"), ["timestamp", *_POSITION_COLUMNS]
    )


def parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each topic record's payload into a struct with the message schema."""
    return parse_payloads(decoded_records(spark, data_dir))


def expanded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each topic record's nine top-level message fields into columns."""
    return expand_messages(parsed_records(spark, data_dir))


def flat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each topic record into the row that would be written to the archive."""
    return flatten_records(
        read_table(spark, data_dir, "topic_records"), keep=_POSITION_COLUMNS
    )


def topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all topic records by group and response, in a single batch."""
    records = read_table(spark, data_dir, "topic_records")
    return count_responses(flatten_records(records, COUNT_KEYS))


def stamped_counts(spark: SparkSession, data_dir: str, batch_id: int = 0) -> DataFrame:
    """Return the topic's counts as count log rows with the given ``batch_id``."""
    return with_batch_id(topic_counts(spark, data_dir), batch_id)
