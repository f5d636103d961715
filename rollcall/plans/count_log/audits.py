"""Audit the count log for the effects of restarts, replays and failed writes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.operators.counts import (
    get_batch_totals,
    count_responses,
    get_current_totals,
    get_max_batch_id,
)
from rollcall.operators.ordered import OrderedRows
from rollcall.schema import COUNT_KEYS
from rollcall.sources.tables import read_table


def count_log_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the log's running totals into per-batch deltas that can be summed.

    A total lower than the previous one is treated as a counter reset to zero.
    """
    totals = get_batch_totals(read_table(spark, data_dir, "count_log"))
    # Skew is bounded: even a hot key has only one row per batch here.
    key_window = Window.partitionBy(*COUNT_KEYS).orderBy("batch_id")
    count = F.col("response_count")
    previous = F.col("previous_count")
    return totals.withColumn(
        "previous_count", F.lag(count).over(key_window)
    ).withColumns(
        {
            "added": F.when(count >= previous, count - previous).otherwise(count),
            "is_reset": F.coalesce(count < previous, F.lit(False)),
        }
    )


def count_log_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each batch for replays, conflicting totals from separate runs and batch id gaps."""
    log = read_table(spark, data_dir, "count_log")
    key_stats = (
        log.groupBy(*log.columns)
        .count()
        .groupBy("batch_id", *COUNT_KEYS)
        .agg(F.sum("count").alias("log_rows"), F.count("*").alias("totals"))
    )
    batch_stats = key_stats.groupBy("batch_id").agg(
        F.sum("log_rows").alias("log_rows"),
        F.count("*").alias("key_count"),
        F.sum(F.col("log_rows") - F.col("totals")).alias("repeated_rows"),
        F.count_if(F.col("totals") > 1).alias("conflicting_keys"),
    )
    batch_ids = OrderedRows.by_number(log.select("batch_id").distinct(), [], "batch_id")
    batch_gaps = batch_ids.with_previous().rows.select(
        "batch_id",
        F.zeroifnull(F.col("batch_id") - F.col("previous.batch_id") - 1).alias(
            "missing_before"
        ),
        (F.col("batch_id") == get_max_batch_id(log).scalar()).alias("is_newest"),
    )
    status = (
        F.when(F.col("conflicting_keys") > 0, "mixed")
        .when(F.col("repeated_rows") > 0, "replayed")
        .otherwise("clean")
    )
    return batch_stats.join(batch_gaps, "batch_id").withColumn("status", status)


def archive_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys whose archive and log counts differ, e.g. after a write to one sink fails."""
    archive_counts = count_responses(read_table(spark, data_dir, "rsvp_archive"))
    log_counts = get_current_totals(read_table(spark, data_dir, "count_log"))
    combined = archive_counts.withColumnRenamed(
        "response_count", "archive_count"
    ).unionByName(
        log_counts.withColumnRenamed("response_count", "log_count"),
        allowMissingColumns=True,
    )
    counts = combined.groupBy(*COUNT_KEYS).agg(
        F.max("archive_count").alias("archive_count"),
        F.max("log_count").alias("log_count"),
    )
    archive_count = F.col("archive_count")
    log_count = F.col("log_count")
    status = (
        F.when(log_count.isNull(), "not_in_log")
        .when(archive_count.isNull(), "not_in_archive")
        .when(log_count < archive_count, "log_lower")
        .otherwise("log_higher")
    )
    return counts.filter(~log_count.eqNullSafe(archive_count)).withColumns(
        {
            "difference": F.zeroifnull(log_count) - F.zeroifnull(archive_count),
            "status": status,
        }
    )
