"""Readers for the raw feed: JSON Lines files that a collector writes to a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sources.tables import trigger_limit_options
from rollcall.stores.folders import stream_files


def stream_feed(
    spark: SparkSession, landing_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream the files in the landing directory, one row per line."""
    options = {"lineSep": "\n", **trigger_limit_options(spark, max_files)}
    return _as_feed_lines(
        stream_files(spark, landing_dir, "text", "value string", **options)
    )


def read_feed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all lines currently in the landing directory, for a backfill."""
    return _as_feed_lines(
        spark.read.text(landing_dir, lineSep="\n", recursiveFileLookup=True)
    )


def _as_feed_lines(text_df: DataFrame) -> DataFrame:
    """Convert text rows to the feed line schema.

    Text files have no line IDs, so ``line_id`` is null. ``received_at`` is the file's modification
    time.
    """
    return text_df.select(
        F.lit(None).cast("long").alias("line_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        "value",
    )
