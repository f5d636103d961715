"""Forecast the final number of yes RSVPs for each event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.utc import floor_div
from rollcall.functions.values import parse_epoch_millis, response_equals
from rollcall.models.holdout import (
    DAY_MICROS,
    Evaluation,
    archived_before,
    archived_at_micros,
    get_holdout_start,
)
from rollcall.models.poisson import median_count
from rollcall.operators.archive import DOCUMENT_ORDER
from rollcall.operators.joins import spread_join
from rollcall.sources.tables import read_table
from rollcall.stores.scratch import materialize


def event_turnout_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the final yes count for events in the first three weeks of the holdout period."""
    archive = read_table(spark, data_dir, "rsvp_archive")
    forecast = forecast_turnout(archive, get_holdout_start(archive))
    evaluation = Evaluation("event_turnout", forecast, out_dir)
    return evaluation.report_error("actual_yes", "predicted_yes", "baseline")


def forecast_turnout(
    archive: DataFrame, cutoff: int, horizon_days: int = 21
) -> DataFrame:
    """Forecast turnout for events starting within ``horizon_days`` after ``cutoff``.

    ``cutoff`` is in epoch microseconds. The only features taken from later documents are an event's
    start time and group. The ``baseline`` is the median turnout of past events.
    """
    documents = archive.filter("event_id IS NOT NULL")
    yes_rsvps = materialize(
        documents.filter(response_equals("yes") & F.col("member_id").isNotNull())
        .groupBy("event_id", "member_id")
        .agg(F.min(archived_at_micros()).alias("said_at"))
    )
    events = materialize(_events(documents, yes_rsvps, cutoff))
    past_events = events.filter(F.col("known_start") < cutoff).selectExpr(
        "event_id", "known_start AS start", "known_group_id AS group_id", "yes_so_far"
    )
    with_days_ahead = events.withColumn(
        "days_ahead", floor_div(F.col("start") - cutoff, DAY_MICROS)
    )
    upcoming_events = with_days_ahead.filter(
        F.col("days_ahead").between(0, horizon_days - 1)
    )

    remaining_shares = _compute_remaining_yes_shares(
        yes_rsvps.filter(F.col("said_at") < cutoff), past_events, horizon_days
    )
    median_turnout = events.filter(F.col("start") < cutoff).agg(F.median("actual_yes"))
    return _predict(upcoming_events, past_events, remaining_shares).select(
        "event_id",
        F.timestamp_micros("start").alias("event_start"),
        "actual_yes",
        "predicted_yes",
        median_turnout.scalar().alias("baseline"),
    )


def _predict(
    upcoming_events: DataFrame, past_events: DataFrame, remaining_shares: list[float]
) -> DataFrame:
    """Add ``predicted_yes``: the current yes count plus an estimate of the remaining yes RSVPs.

    The estimate is the group's smoothed mean turnout times the share of yes RSVPs that typically
    arrive in the remaining days, adjusted for the event's observed versus expected count so far.
    """
    group_stats = materialize(
        past_events.groupBy("group_id").agg(
            F.count("*").alias("events"),
            F.avg("yes_so_far").alias("mean"),
            F.variance("yes_so_far").alias("variance"),
        )
    )
    prior_mean, dispersion = _estimate_mean_and_dispersion(group_stats)
    smoothed_mean = (F.col("mean") * F.col("events") + prior_mean) / (
        F.col("events") + 1
    )
    expected = F.coalesce(smoothed_mean, F.lit(prior_mean))
    observed = F.col("yes_so_far")
    remaining_share = F.get(F.lit(remaining_shares), F.col("days_ahead").cast("int"))
    adjustment = (1 + dispersion * observed) / (
        1 + dispersion * expected * (1 - remaining_share)
    )
    enriched = spread_join(upcoming_events, group_stats, ["group_id"], "left")
    return enriched.withColumn(
        "predicted_yes",
        observed + median_count(expected * remaining_share * adjustment),
    )


def _events(documents: DataFrame, yes_rsvps: DataFrame, cutoff: int) -> DataFrame:
    """Return each event's start time, group and turnout, both final and as of the cutoff."""
    start = parse_epoch_millis("time") * 1_000
    group_sort_key = F.when(F.col("group_id").isNotNull(), F.struct(*DOCUMENT_ORDER))
    schedule = documents.groupBy("event_id").agg(
        F.min(start).alias("start"),
        F.min_by("group_id", group_sort_key).alias("group_id"),
        F.min(F.when(archived_before(cutoff), start)).alias("known_start"),
        F.min_by("group_id", F.when(archived_before(cutoff), group_sort_key)).alias(
            "known_group_id"
        ),
    )
    turnout = yes_rsvps.groupBy("event_id").agg(
        F.count("*").alias("actual_yes"),
        F.count_if(F.col("said_at") < cutoff).alias("yes_so_far"),
    )
    return schedule.join(turnout, "event_id", "left").fillna(
        {"actual_yes": 0, "yes_so_far": 0}
    )


def _estimate_mean_and_dispersion(group_stats: DataFrame) -> tuple[float, float]:
    """Estimate the mean turnout across groups and the pooled within-group overdispersion."""
    degrees_of_freedom = F.col("events") - 1
    mean = F.col("mean")
    group_dispersion = F.try_divide(F.col("variance") - mean, mean * mean)
    dispersion = F.try_divide(
        F.sum(group_dispersion * degrees_of_freedom), F.sum(degrees_of_freedom)
    )
    return tuple(
        group_stats.agg(
            F.zeroifnull(F.avg(mean)), F.greatest(dispersion, F.lit(0.0))
        ).first()
    )


def _compute_remaining_yes_shares(
    yes_rsvps: DataFrame, events: DataFrame, horizon_days: int
) -> list[float]:
    """Return the share of yes RSVPs still to arrive, indexed by whole days before the event."""
    lead_days = floor_div(F.col("start") - F.col("said_at"), DAY_MICROS)
    lead_times = spread_join(yes_rsvps, events, ["event_id"]).select(
        lead_days.alias("notice")
    )
    # Half of the yes RSVPs that arrive on the day of the forecast count as remaining.
    share_exprs = (
        f"coalesce(avg((sign({days} - notice) + 1) / 2), 1)"
        for days in range(horizon_days)
    )
    return list(lead_times.selectExpr(*share_exprs).first())
