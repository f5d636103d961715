"""Bulk loads from the stored messages: back to a topic, into the archive and into typed tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.utc import utc_date
from rollcall.functions.values import (
    parse_epoch_millis,
    parse_guest_count,
    has_valid_coordinates,
)
from rollcall.operators.messages import (
    deduplicate_deliveries,
    encode_messages,
    flatten_messages,
    flatten_records,
    flatten_timestamped_responses,
)
from rollcall.operators.ordered import OrderedRows, Running
from rollcall.schema import GROUP_LABEL_COLUMNS, leaf_path
from rollcall.sources.tables import read_table
from rollcall.sources.topic import FolderTopic, origin_headers, origin_id
from rollcall.stores.batch_table import BatchSink, IdempotentStore
from rollcall.stores.dated_table import DatePartitionedTable
from rollcall.stores.scratch import materialize, new_scratch_path, write_table

_ID_COLUMNS = ("rsvp_id", "member_id", "event_id", "group_id")
_KNOWN_RESPONSES = ("yes", "no", "waitlist")


def publish_messages(messages: DataFrame, topic: BatchSink) -> None:
    """Deduplicate the stored messages and publish them in their source JSON format.

    A topic that tracks batch ids must be unused, or it would treat this write as a replayed batch.
    """
    if isinstance(topic, IdempotentStore) and topic.next_batch_id() > 0:
        raise FileExistsError("the topic already holds records; refill a new one")
    metadata_columns = ["timestamp", origin_headers("message_id")]
    topic.append(encode_messages(deduplicate_deliveries(messages), metadata_columns), 0)


def message_republish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Republish the stored messages to a folder topic and read back their group and event names."""
    topic = FolderTopic(spark, out_dir or new_scratch_path(spark, "topic"))
    publish_messages(read_table(spark, data_dir, "rsvp_messages"), topic)
    records = topic.read().withColumns(
        {"message_id": origin_id(), "payload": F.col("value").cast("string")}
    )
    return flatten_records(
        records,
        ["group_name", "event_name"],
        keep=["message_id", "timestamp", "payload"],
    )


def flatten_by_arrival(messages: DataFrame) -> DataFrame:
    """Return one flat row per stored message, starting with ``message_id`` and ``arrival_date``."""
    with_date = messages.withColumn("arrival_date", utc_date("timestamp"))
    return deduplicate_deliveries(
        flatten_messages(with_date, keep=["message_id", "arrival_date"])
    )


def archive_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten all stored messages into a table partitioned by arrival date.

    The latest partition is then reloaded, since more messages may have arrived during the backfill.
    """
    flattened = flatten_by_arrival(read_table(spark, data_dir, "rsvp_messages"))
    path = out_dir or new_scratch_path(spark, "backfill")
    table = DatePartitionedTable(spark, path, flattened.schema, "arrival_date")
    table.load(flattened)
    for latest_date in table.dates()[-1:]:
        refreshed = flatten_by_arrival(read_table(spark, data_dir, "rsvp_messages"))
        table.load(
            refreshed.filter(F.col("arrival_date") == F.lit(latest_date).cast("date"))
        )
    return table.read()


def typed_rsvp_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the valid messages into a typed table, quarantine the rest, and reconcile row counts.

    Returns the typed values of all messages. ``reason`` is null for a message that was loaded.
    """
    base_path = out_dir or new_scratch_path(spark, "typed")
    messages = read_table(spark, data_dir, "rsvp_messages")
    typed_exprs = _typed_values()
    typed_columns = [expr.alias(name) for name, expr in typed_exprs.items()]

    id_columns = [F.col(leaf_path(name, "rsvp_group")) for name in _ID_COLUMNS]
    reason = (
        F.when(
            F.least(*(F.zeroifnull(F.length(column)) for column in id_columns)) == 0,
            "missing_id",
        )
        .when(typed_exprs["response"].isNull(), "bad_response")
        .when(typed_exprs["answered_at"].isNull(), "bad_mtime")
    )
    valid = messages.filter(reason.isNull()).select(
        "message_id", "timestamp", *id_columns, *typed_columns
    )
    invalid = messages.withColumn("reason", reason).filter("reason IS NOT NULL")
    loaded = write_table(deduplicate_deliveries(valid), f"{base_path}/rsvps")
    quarantined = write_table(
        deduplicate_deliveries(invalid), f"{base_path}/quarantine"
    )

    result = quarantined.select("message_id", "reason", *typed_columns).unionByName(
        loaded.select("message_id", *typed_exprs), allowMissingColumns=True
    )
    read_count = messages.select("message_id").distinct().count()
    written_count = result.count()
    if read_count != written_count:
        raise RuntimeError(
            f"read {read_count} messages, but loaded or quarantined {written_count}"
        )
    return result


def _typed_values() -> dict[str, Column]:
    response = F.lower(F.trim("response"))
    has_coordinates = has_valid_coordinates("venue.lat", "venue.lon")
    return {
        "response": F.when(response.isin(*_KNOWN_RESPONSES), response),
        "answered_at": F.timestamp_millis(parse_epoch_millis("mtime")),
        "event_start": F.timestamp_millis(parse_epoch_millis("event.time")),
        "guests": parse_guest_count(),
        "lat": F.when(has_coordinates, F.col("venue.lat").try_cast("double")),
        "lon": F.when(has_coordinates, F.col("venue.lon").try_cast("double")),
    }


def group_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each group's name and location, with validity periods.

    A group's messages are numbered by response time. A boundary is placed at each label change
    and after the last message. Each boundary closes the version that was opened by the
    previous boundary.
    """
    messages = read_table(spark, data_dir, "rsvp_messages")
    responses = flatten_timestamped_responses(
        messages, ["group_id", *GROUP_LABEL_COLUMNS], keep=["message_id"]
    )
    labelled = deduplicate_deliveries(responses.filter("group_id IS NOT NULL")).select(
        "group_id",
        "answered_ms",
        "message_id",
        F.struct(*GROUP_LABEL_COLUMNS).alias("label"),
    )
    ordered = OrderedRows.by_columns(
        labelled, ["group_id"], ["answered_ms", "message_id"]
    )
    changes = (
        ordered.with_running(
            previous=ordered.previous("label"), position=Running.count()
        )
        .rows.filter("previous IS NULL OR previous.label != label")
        .select("group_id", "position", "answered_ms", "label")
    )
    end_markers = ordered.rows.groupBy("group_id").agg(
        (F.count("*") + 1).alias("position")
    )

    boundaries = OrderedRows.by_number(
        materialize(changes.unionByName(end_markers, allowMissingColumns=True)),
        ["group_id"],
        "position",
    )
    intervals = boundaries.with_running(
        start=boundaries.previous("answered_ms", "label"), boundary_no=Running.count()
    )
    versions = intervals.rows.filter("start IS NOT NULL").select(
        "group_id",
        (F.col("boundary_no") - 1).cast("int").alias("version_no"),
        "start.label.*",
        F.timestamp_millis("start.answered_ms").alias("valid_from"),
        F.timestamp_millis("answered_ms").alias("valid_to"),
        (F.col("position") - F.col("start.position")).alias("messages"),
    )
    return write_table(versions, out_dir or new_scratch_path(spark, "group_versions"))
