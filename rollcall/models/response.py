"""Predict the probability that a member responds yes to an event."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.utc import DAY_MS
from rollcall.functions.values import parse_epoch_millis, response_equals, is_yes_or_no
from rollcall.models import logistic
from rollcall.models.holdout import Evaluation, archived_before, get_holdout_start
from rollcall.operators.archive import get_earliest_documents
from rollcall.operators.joins import spread_join
from rollcall.sources.tables import read_table
from rollcall.stores.batch_table import BatchTable
from rollcall.stores.scratch import materialize, new_scratch_path

INPUT_LEAVES = ("member_id", "group_id", "event_id", "venue_id", "time")

_HISTORY_FEATURE_KEYS = {"member_leaning": "member_id", "group_leaning": "group_id"}
_FEATURES = (*_HISTORY_FEATURE_KEYS, "short_notice", "has_venue")

# Smoothing pseudo-count that shrinks short histories toward the global yes rate.
_PRIOR_RESPONSES = 6


class ResponseModel:
    """Logistic regression on member and group response history, lead time and venue presence.

    The model is stored as a directory of tables. The member and group tables grow with the
    archive, so they are joined to the rows being scored and never collected to the driver.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._histories = {
            feature: BatchTable(
                spark,
                f"{folder}/{feature}",
                f"{key} string, yeses bigint, answers bigint",
            )
            for feature, key in _HISTORY_FEATURE_KEYS.items()
        }
        self._weights = BatchTable(
            spark, f"{folder}/weights", "yes_share double, weights map<string, double>"
        )

    def is_trained(self) -> bool:
        """Return whether a complete model is saved. The weights are written last."""
        return self._weights.has(0)

    def train(self, examples: DataFrame) -> None:
        """Train on rows from ``get_first_responses`` and save the model."""
        yes_count = F.count_if(response_equals("yes"))
        total_count = F.count("*")
        for feature, key in _HISTORY_FEATURE_KEYS.items():
            by_key = examples.dropna(subset=key).groupBy(key)
            history = by_key.agg(yes_count.alias("yeses"), total_count.alias("answers"))
            self._histories[feature].append(history, 0)

        yes_share = examples.agg((yes_count + 1) / (total_count + 2)).first()[0]
        label = response_equals("yes").cast("int")
        features = self._with_features(examples, F.col("archived_at"), yes_share, label)
        weights = logistic.fit_weights(features, _FEATURES, response_equals("yes"))
        weights_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit(list(weights.values()))
        )
        params_df = examples.sparkSession.range(1, numPartitions=1).withColumns(
            {"yes_share": F.lit(yes_share), "weights": weights_map}
        )
        self._weights.append(params_df, 0)

    def score(self, df: DataFrame, as_of: Column) -> DataFrame:
        """Add ``yes_probability`` to rows with the ``INPUT_LEAVES`` columns, which may be null."""
        params = self._weights.read([0]).first()
        probability = logistic.predict_probability(params.weights).alias(
            "yes_probability"
        )
        return self._with_features(df, as_of, params.yes_share).select(
            *df.columns, probability
        )

    def _with_features(
        self,
        df: DataFrame,
        as_of: Column,
        yes_share: float,
        label: Column | None = None,
    ) -> DataFrame:
        """Add feature columns. Pass ``label`` when training for leave-one-out history features."""
        features = df
        for feature, key in _HISTORY_FEATURE_KEYS.items():
            yes_count = F.col("yeses")
            total_count = F.col("answers")
            if label is not None:
                yes_count = yes_count - label
                total_count = total_count - 1
            yes_evidence = F.log1p(yes_count / (_PRIOR_RESPONSES * yes_share))
            no_evidence = F.log1p(
                (total_count - yes_count) / (_PRIOR_RESPONSES * (1 - yes_share))
            )
            features = (
                spread_join(
                    features, self._histories[feature].read(), [key], "left", base=df
                )
                .withColumn(feature, F.zeroifnull(yes_evidence - no_evidence))
                .drop("yeses", "answers")
            )
        lead_time_days = (
            F.abs(parse_epoch_millis("time") - F.unix_millis(as_of)) / DAY_MS
        )
        return features.withColumns(
            {
                "short_notice": F.zeroifnull(1 / (1 + lead_time_days)),
                "has_venue": F.col("venue_id").isNotNull().cast("double"),
            }
        )


def get_first_responses(archive: DataFrame) -> DataFrame:
    """Return each member's first yes or no response to each event."""
    keys = ["member_id", "event_id"]
    value_cols = [field for field in INPUT_LEAVES if field not in keys]
    responses = archive.filter(is_yes_or_no())
    return materialize(get_earliest_documents(responses, keys, "response", *value_cols))


def response_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict first responses in the archive's last four weeks, training on all earlier data."""
    folder = out_dir or new_scratch_path(spark, "response_model")
    archive = read_table(spark, data_dir, "rsvp_archive")
    is_train = archived_before(get_holdout_start(archive))
    model = ResponseModel(spark, f"{folder}/model")
    examples = get_first_responses(archive)
    model.train(examples.filter(is_train))

    predictions = model.score(examples.filter(~is_train), F.col("archived_at")).select(
        "member_id",
        "event_id",
        response_equals("yes").alias("said_yes"),
        "yes_probability",
    )
    evaluation = Evaluation("response_prediction", predictions, folder)
    return evaluation.report_ranking("said_yes", "yes_probability")
