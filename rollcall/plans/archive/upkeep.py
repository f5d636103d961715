"""Maintenance jobs for the detail archive: profiling, deduplication and entity tables."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.utc import utc_month
from rollcall.operators.archive import DOCUMENT_ORDER
from rollcall.operators.joins import SpreadJoiner, spread_join
from rollcall.schema import ARCHIVE, FLAT_COLUMNS
from rollcall.sources.tables import read_table
from rollcall.stores.scratch import materialize, new_scratch_path, write_table


def archive_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column by month, to detect missing fields and data drift."""
    archive = read_table(spark, data_dir, "rsvp_archive")
    string_columns = [name for name in FLAT_COLUMNS if name != "group_topics"]
    frequencies = (
        archive.withColumn("month_start", utc_month("archived_at"))
        .unpivot("month_start", string_columns, "column_name", "value")
        .groupBy("month_start", "column_name", "value")
        .count()
    )
    value, count = F.col("value"), F.col("count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rarity"), value))
    )
    return frequencies.groupBy("month_start", "column_name").agg(
        F.sum(count).alias("documents"),
        F.sum(F.when(value.isNull(), count).otherwise(0)).alias("null_count"),
        F.sum(F.when(value == "", count).otherwise(0)).alias("empty_count"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.zeroifnull(-most_frequent["rarity"]).alias("top_count"),
    )


def deduplicate_replays(archive: DataFrame) -> DataFrame:
    """Drop later duplicates of documents with the same batch id and content.

    All rows from the earliest write are kept, since a batch can contain a message twice. Adds
    ``copies_removed`` to each document. Content hashes identify the few batches that may have
    duplicates; only those are shuffled and compared in full, and all others pass through.
    """
    archived_at = F.col("archived_at")
    candidate_batches = materialize(
        archive.groupBy("batch_id", F.xxhash64(*FLAT_COLUMNS))
        .agg((F.min(archived_at) < F.max(archived_at)).alias("written_again"))
        .filter("written_again")
        .select("batch_id")
        .distinct()
    )
    batch_joiner = SpreadJoiner(archive, ["batch_id"])
    unaffected = batch_joiner.join(candidate_batches, "left_anti").withColumn(
        "copies_removed", F.lit(0)
    )
    candidates = materialize(batch_joiner.join(candidate_batches, "left_semi")).select(
        "doc_id", "archived_at", F.struct(*FLAT_COLUMNS, "batch_id").alias("content")
    )

    first_write = F.min(F.struct("archived_at", "count"))
    earliest_writes = (
        candidates.groupBy("content", "archived_at")
        .count()
        .groupBy("content")
        .agg(
            first_write["archived_at"].alias("archived_at"),
            (F.sum("count") - first_write["count"]).alias("copies_removed"),
        )
    )
    deduplicated = spread_join(
        candidates, earliest_writes, ["content", "archived_at"]
    ).select("*", "content.*")
    return unaffected.unionByName(deduplicated.drop("content")).select(
        *ARCHIVE.names, "copies_removed"
    )


def archive_replay_cleanup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a new archive without the duplicates from replayed batches, and list its documents."""
    deduplicated = deduplicate_replays(read_table(spark, data_dir, "rsvp_archive"))
    return write_table(
        deduplicated, out_dir or new_scratch_path(spark, "archive")
    ).select(
        "doc_id",
        "batch_id",
        "archived_at",
        "group_id",
        "member_id",
        "event_id",
        "response",
        "copies_removed",
    )


@dataclass(frozen=True)
class _Entity:
    """An entity type in the archive. Its id and name columns are prefixed with ``kind``."""

    kind: str
    detail: str
    attributes: tuple[str, ...] = ()


_ENTITIES = (
    _Entity(
        "group",
        "group_city",
        ("group_country", "group_state", "group_lat", "group_lon"),
    ),
    _Entity("event", "group_id", ("time", "venue_id", "event_url")),
    _Entity("venue", "group_city", ("lat", "lon")),
    _Entity("member", "photo"),
)


def archive_entity_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the group, event, venue and member tables, and return a combined summary of their rows.

    Each attribute holds the latest non-null value across the entity's documents.
    """
    archive = read_table(spark, data_dir, "rsvp_archive")
    base_path = out_dir or new_scratch_path(spark, "directories")
    summaries = [
        write_table(
            _build_entity_table(archive, entity), f"{base_path}/{entity.kind}s"
        ).select(
            F.lit(entity.kind).alias("entity"),
            F.col(f"{entity.kind}_id").alias("entity_id"),
            F.col(f"{entity.kind}_name").alias("entity_name"),
            F.col(entity.detail).alias("detail"),
            "documents",
            "first_seen",
            "last_seen",
        )
        for entity in _ENTITIES
    ]
    return reduce(DataFrame.unionByName, summaries)


def _build_entity_table(archive: DataFrame, entity: _Entity) -> DataFrame:
    key = F.col(f"{entity.kind}_id")
    return (
        archive.filter(key.isNotNull())
        .groupBy(key)
        .agg(
            *map(
                _latest_value,
                (f"{entity.kind}_name", entity.detail, *entity.attributes),
            ),
            F.count("*").alias("documents"),
            F.min("archived_at").alias("first_seen"),
            F.max("archived_at").alias("last_seen"),
        )
    )


def _latest_value(name: str) -> Column:
    return F.max_by(
        name, F.when(F.col(name).isNotNull(), F.struct(*DOCUMENT_ORDER))
    ).alias(name)
