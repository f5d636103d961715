"""Response count aggregations and queries over the count log.

The count log is a change log: each row holds a key's running total, so rows must never be summed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.ranking import last_per_key
from rollcall.schema import COUNT_KEYS, GROUP_LABEL_COLUMNS


def count_responses(rsvps: DataFrame, keys: Sequence[str] = COUNT_KEYS) -> DataFrame:
    """Count non-null responses per key. Keys with only null responses get a count of 0."""
    return rsvps.groupBy(*keys).agg(F.count("response").alias("response_count"))


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a constant ``batch_id`` column."""
    return df.withColumn("batch_id", F.lit(batch_id).cast("long"))


def get_max_batch_id(count_log: DataFrame) -> DataFrame:
    """Return a single row with ``max_batch_id``, which is null for an empty log."""
    return count_log.agg(F.max("batch_id").alias("max_batch_id"))


def get_latest_batch(count_log: DataFrame) -> DataFrame:
    """Return rows with the highest ``batch_id``. The scalar subquery allows filter pushdown."""
    return count_log.filter(F.col("batch_id") == get_max_batch_id(count_log).scalar())


def get_batch_totals(count_log: DataFrame) -> DataFrame:
    """Return the highest total per key and batch, as replays or mixed runs can write several."""
    return count_log.groupBy(*COUNT_KEYS, "batch_id").agg(
        F.max("response_count").alias("response_count")
    )


def get_current_totals(count_log: DataFrame) -> DataFrame:
    """Return each key's total from its latest batch, taking the highest if there are several."""
    latest = last_per_key(count_log, COUNT_KEYS, ["batch_id", "response_count"])
    return latest.select(*COUNT_KEYS, "response_count", "batch_id")


def get_current_yes_no_totals(count_log: DataFrame) -> DataFrame:
    """Pivot each group label's current totals into ``yes_count`` and ``no_count``."""
    responses = ("yes", "no")
    totals = get_current_totals(count_log.filter(F.col("response").isin(*responses)))
    return totals.groupBy(*GROUP_LABEL_COLUMNS).agg(
        *(
            F.sum(count_if_response(response)).alias(f"{response}_count")
            for response in responses
        )
    )


def count_if_response(response: str) -> Column:
    """Return ``response_count`` for rows that match ``response`` exactly, and 0 otherwise."""
    return F.when(F.col("response") == response, F.col("response_count")).otherwise(0)
