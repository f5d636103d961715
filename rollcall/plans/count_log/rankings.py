"""Top-k rankings from the count log: for the latest batch, all-time, and as of each batch."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.operators.counts import get_batch_totals, get_current_yes_no_totals
from rollcall.operators.joins import spread_join
from rollcall.operators.ordered import OrderedRows
from rollcall.operators.ranking import ranking_order, top_k_per_key, top_k_rows
from rollcall.operators.reports import REPORT_ROWS, chart_report, table_report
from rollcall.schema import COUNT_KEYS, GROUP_LABEL_COLUMNS
from rollcall.sources.tables import read_table
from rollcall.stores.scratch import materialize


def top_responses(
    spark: SparkSession, data_dir: str, k: int = REPORT_ROWS
) -> DataFrame:
    """Return the dashboard table: the top ``k`` totals in the log's latest batch."""
    return table_report(read_table(spark, data_dir, "count_log"), k)


def top_yes_no(spark: SparkSession, data_dir: str, k: int = REPORT_ROWS) -> DataFrame:
    """Return the dashboard bar chart data: the table's totals split into yes and no columns."""
    return chart_report(top_responses(spark, data_dir, k))


def alltime_top_groups(
    spark: SparkSession, data_dir: str, k: int = REPORT_ROWS
) -> DataFrame:
    """Rank named groups by their current yes and no totals, regardless of when last updated."""
    log = read_table(spark, data_dir, "count_log").filter("group_name IS NOT NULL")
    totals = get_current_yes_no_totals(log).withColumn(
        "total_count", F.expr("yes_count + no_count")
    )
    return top_k_rows(totals, ranking_order("total_count", GROUP_LABEL_COLUMNS), k)


def leaderboard_history(
    spark: SparkSession, data_dir: str, k: int = REPORT_ROWS
) -> DataFrame:
    """Return the overall top ``k`` keys as of each batch, with their rank in the previous batch.

    A total is valid until its key's next update, which may be lower. Forward-filling it to every
    batch would produce keys x batches rows. Instead, its validity range is split into a few dyadic
    intervals (aligned, with power-of-two lengths). The top ``k`` is computed per interval, and
    each batch merges the results of the intervals that contain it.
    """
    log = read_table(spark, data_dir, "count_log")
    order = ranking_order("response_count", COUNT_KEYS)
    key_window = Window.partitionBy(*COUNT_KEYS).orderBy("position")

    batch_ids = OrderedRows.by_number(log.select("batch_id").distinct(), [], "batch_id")
    batches = materialize(batch_ids.with_position().rows)
    end_position = batches.count() + 1

    validity_ranges = spread_join(
        get_batch_totals(log), batches, ["batch_id"], base=log
    ).withColumn("until", F.lead("position", default=end_position).over(key_window))
    intervals = validity_ranges.withColumn(
        "level", _explode_levels(F.expr("until - position"))
    ).select(
        *COUNT_KEYS,
        "response_count",
        "level",
        F.explode(_intervals_at_level()).alias("stretch"),
    )
    interval_top_k = top_k_per_key(intervals, ["level", "stretch"], order, k).drop(
        "rank_no"
    )

    batch_intervals = batches.withColumn(
        "level", _explode_levels(F.lit(end_position))
    ).withColumn("stretch", F.expr("shiftright(position, level)"))
    candidates = spread_join(batch_intervals, interval_top_k, ["level", "stretch"])
    was_ranked = F.lag("position").over(key_window) == F.col("position") - 1
    return top_k_per_key(candidates, ["position"], order, k).select(
        "batch_id",
        "rank_no",
        *COUNT_KEYS,
        "response_count",
        F.when(was_ranked, F.lag("rank_no").over(key_window)).alias("previous_rank_no"),
    )


def _explode_levels(span: Column) -> Column:
    """Generate one row for each level where ``2 ** level <= span``."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(span)) - 1))


def _intervals_at_level() -> Column:
    """Return the indices of dyadic intervals of length ``2 ** level`` in ``[position, until)``.

    Only the first and last are included, and only if their parent interval does not also fit.
    """
    first = F.expr("shiftright(position - 1, level) + 1")
    last = F.expr("shiftright(until, level) - 1")
    boundary_intervals = F.array(
        F.when(first % 2 == 1, first), F.when(last % 2 == 0, last)
    )
    return F.when(first <= last, F.array_compact(boundary_intervals))
