"""Member churn prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.values import response_equals
from rollcall.models import logistic
from rollcall.models.holdout import (
    DAY_MICROS,
    HOLDOUT_DAYS,
    Evaluation,
    archived_before,
    archived_at_micros,
    get_holdout_start,
)
from rollcall.sources.tables import read_table

_FEATURES = (
    "days_quiet",
    "log_days_quiet",
    "log_days_known",
    "log_answers",
    "log_recent_answers",
    "yes_share",
)


def member_churn_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict which members are inactive in the archive's last four weeks, using earlier data."""
    archive = read_table(spark, data_dir, "rsvp_archive")
    evaluation = Evaluation(
        "member_churn", predict_churn_risk(archive, get_holdout_start(archive)), out_dir
    )
    return evaluation.report_ranking("churned", "churn_probability")


def predict_churn_risk(archive: DataFrame, cutoff: int) -> DataFrame:
    """Predict the churn probability of members seen before ``cutoff`` (epoch microseconds).

    The model is trained on a snapshot from four weeks earlier, whose labels are known by the cutoff.
    """
    history = archive.filter(archived_before(cutoff))
    train_df = _build_member_snapshot(history, cutoff - HOLDOUT_DAYS * DAY_MICROS)
    weights = logistic.fit_weights(train_df, _FEATURES, F.col("churned"))
    probability = logistic.predict_probability(weights).alias("churn_probability")
    return _build_member_snapshot(archive, cutoff).select(
        "member_id", "last_seen", "churned", probability
    )


def _build_member_snapshot(documents: DataFrame, cutoff: int) -> DataFrame:
    """Build point-in-time features and churn labels for members seen before ``cutoff``."""
    before_cutoff = archived_before(cutoff)
    age_days = F.when(before_cutoff, (cutoff - archived_at_micros()) / DAY_MICROS)
    members = (
        documents.filter("member_id IS NOT NULL")
        .groupBy("member_id")
        .agg(
            F.max(F.when(before_cutoff, F.col("archived_at"))).alias("last_seen"),
            F.bool_and(before_cutoff).alias("churned"),
            F.min(age_days).alias("days_quiet"),
            F.log1p(F.min(age_days)).alias("log_days_quiet"),
            F.log1p(F.max(age_days)).alias("log_days_known"),
            F.log1p(F.count_if(before_cutoff)).alias("log_answers"),
            F.log1p(F.count_if(age_days <= HOLDOUT_DAYS)).alias("log_recent_answers"),
            F.try_divide(
                F.count_if(before_cutoff & response_equals("yes")),
                F.count_if(before_cutoff),
            ).alias("yes_share"),
        )
    )
    return members.filter("last_seen IS NOT NULL")
