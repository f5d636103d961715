"""Forecast hourly document volume per country."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.utc import HOUR_MS, floor_div, period_index, period_start
from rollcall.models.holdout import DAY_MICROS, Evaluation, get_archive_time_range
from rollcall.models.poisson import median_count
from rollcall.sources.tables import read_table

_HOURS_PER_DAY = 24
_DAYS_PER_WEEK = 7
_HOURS_PER_WEEK = _DAYS_PER_WEEK * _HOURS_PER_DAY

# Exponential decay with a half-life of six weeks.
_WEEKLY_DECAY = 0.5 ** (1 / 6)

# Additive smoothing for daily and weekly seasonality, in documents per hour of day or weekday.
_FLAT_PRIOR = 2


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast hourly document counts per country for the archive's last seven days."""
    archive = read_table(spark, data_dir, "rsvp_archive")
    first_day, last_day = (
        micros // DAY_MICROS for micros in get_archive_time_range(archive)
    )
    start_day = last_day + 1 - _DAYS_PER_WEEK
    forecast = forecast_volume(archive, start_day, days_known=start_day - first_day)
    evaluation = Evaluation("hourly_volume", forecast, out_dir)
    return evaluation.report_error(
        "actual_documents", "predicted_documents", "baseline"
    )


def forecast_volume(archive: DataFrame, start_day: int, days_known: int) -> DataFrame:
    """Forecast the week starting on epoch day ``start_day`` from ``days_known`` days of history.

    Each prediction is the country's weekly volume times its day-of-week share and its hour-of-day
    share. The ``baseline`` is the count for the same hour of the previous week.
    """

    def sum_history(*partition_cols: Column) -> Column:
        return F.sum("history").over(
            Window.partitionBy("group_country", *partition_cols)
        )

    def seasonal_share(bucket: Column, num_buckets: int) -> Column:
        return (sum_history(bucket) + _FLAT_PRIOR) / (
            sum_history() + _FLAT_PRIOR * num_buckets
        )

    weights = (
        _WEEKLY_DECAY ** (day // _DAYS_PER_WEEK) for day in range(max(days_known, 1))
    )
    weekly_volume = sum_history() / (sum(weights) / _DAYS_PER_WEEK)
    slot = F.col("slot")
    start_hour = start_day * _HOURS_PER_DAY
    seasonality = seasonal_share(
        floor_div(slot, _HOURS_PER_DAY), _DAYS_PER_WEEK
    ) * seasonal_share(slot % _HOURS_PER_DAY, _HOURS_PER_DAY)
    return _build_hour_of_week_history(archive, start_hour).select(
        "group_country",
        period_start(slot + start_hour, HOUR_MS).alias("hour_start"),
        "actual_documents",
        median_count(weekly_volume * seasonality).alias("predicted_documents"),
        "baseline",
    )


def _build_hour_of_week_history(archive: DataFrame, start_hour: int) -> DataFrame:
    """Return the decay-weighted ``history`` per country and hour of the week (``slot``).

    Countries with no documents before ``start_hour`` are excluded.
    """
    hour_offset = (period_index("archived_at", HOUR_MS) - start_hour).alias("hour")
    hourly_counts = (
        archive.filter("group_country IS NOT NULL")
        .groupBy("group_country", hour_offset)
        .count()
    )
    forecast_grid = (
        hourly_counts.filter("hour < 0")
        .select("group_country", F.lit(True).alias("wanted"))
        .distinct()
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1))))
    )
    week = floor_div(F.col("hour"), _HOURS_PER_WEEK)
    count = F.zeroifnull("count")
    decayed_count = count * F.pow(_WEEKLY_DECAY, -1 - week)
    return (
        hourly_counts.unionByName(forecast_grid, allowMissingColumns=True)
        .groupBy("group_country", F.pmod("hour", F.lit(_HOURS_PER_WEEK)).alias("slot"))
        .agg(
            F.sum(F.when(week == 0, count).otherwise(0)).alias("actual_documents"),
            F.sum(F.when(week == -1, count).otherwise(0)).alias("baseline"),
            F.sum(F.when(week < 0, decayed_count).otherwise(0)).alias("history"),
            F.bool_or("wanted").alias("wanted"),
        )
        .filter("wanted")
    )
