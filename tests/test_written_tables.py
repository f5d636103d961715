"""Tests for the tables that batch jobs write to their output directories."""

import pytest

from rollcall.plans.archive.loads import typed_rsvp_load
from rollcall.plans.archive.upkeep import (
    archive_entity_tables,
    archive_replay_cleanup,
    deduplicate_replays,
)
from rollcall.schema import STORED_MESSAGE
from rollcall.sources.tables import read_table


def list_subfolders(folder):
    return sorted(path.name for path in folder.iterdir() if path.is_dir())


def test_rejected_messages_preserve_original_fields(spark, awkward_data, tmp_path):
    result_df = typed_rsvp_load(spark, awkward_data, str(tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        *STORED_MESSAGE.names
    )
    assert rejected_df.count() == result_df.filter("reason IS NOT NULL").count() > 0
    assert rejected_df.exceptAll(
        read_table(spark, awkward_data, "rsvp_messages")
    ).isEmpty()


def test_archive_cleanup_removes_duplicates_and_keeps_documents_intact(
    spark, awkward_data, tmp_path
):
    archive_replay_cleanup(spark, awkward_data, str(tmp_path / "rsvp_archive.parquet"))
    source_df = read_table(spark, awkward_data, "rsvp_archive")
    cleaned_df = read_table(spark, str(tmp_path), "rsvp_archive")
    assert cleaned_df.exceptAll(source_df).isEmpty()
    assert (
        deduplicate_replays(cleaned_df).count()
        == cleaned_df.count()
        < source_df.count()
    )


def test_writes_one_table_per_entity_type(spark, awkward_data, tmp_path):
    archive_entity_tables(spark, awkward_data, str(tmp_path))
    assert list_subfolders(tmp_path) == ["events", "groups", "members", "venues"]
