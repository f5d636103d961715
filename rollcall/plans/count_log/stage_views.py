"""Intermediate views of each stage between the count log and the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.counts import get_max_batch_id, get_latest_batch
from rollcall.operators.reports import split_yes_no, stamp_refresh, table_report
from rollcall.sources.tables import read_table


def latest_batch_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's latest batch id, or null if the log is empty."""
    return get_max_batch_id(read_table(spark, data_dir, "count_log"))


def latest_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the log's latest batch, which is the input to the reports."""
    return get_latest_batch(read_table(spark, data_dir, "count_log"))


def log_with_yes_no_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every log row with its total copied into the yes or no column."""
    return split_yes_no(read_table(spark, data_dir, "count_log"))


def report_at_last_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table report stamped with the latest topic record's time, not wall-clock time."""
    max_timestamp = (
        read_table(spark, data_dir, "topic_records").agg(F.max("timestamp")).scalar()
    )
    return stamp_refresh(
        table_report(read_table(spark, data_dir, "count_log")), max_timestamp
    )
