"""Model evaluation on a time-based holdout from the end of the archive."""

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.utc import DAY_MS
from rollcall.stores.scratch import new_scratch_path, write_table

log = logging.getLogger(__name__)

HOLDOUT_DAYS = 28
DAY_MICROS = DAY_MS * 1_000


def archived_at_micros() -> Column:
    """Return ``archived_at`` in epoch microseconds."""
    return F.unix_micros("archived_at")


def archived_before(cutoff_micros: int) -> Column:
    """Return a filter for documents archived before the cutoff that supports predicate pushdown."""
    return F.col("archived_at") < F.timestamp_micros(F.lit(cutoff_micros))


def get_archive_time_range(archive: DataFrame) -> tuple[int, int]:
    """Return the min and max ``archived_at`` in epoch microseconds, or ``(0, 0)`` if empty."""
    bounds = (F.zeroifnull(agg_fn(archived_at_micros())) for agg_fn in (F.min, F.max))
    return tuple(archive.agg(*bounds).first())


def get_holdout_start(archive: DataFrame) -> int:
    """Return the start of the holdout period in epoch microseconds."""
    return get_archive_time_range(archive)[1] - HOLDOUT_DAYS * DAY_MICROS


class Evaluation:
    """Writes a model's ``predictions`` and a one-row ``quality`` metrics table to ``folder``."""

    def __init__(self, name: str, predictions: DataFrame, folder: str | None = None):
        self.name = name
        self.folder = folder or new_scratch_path(predictions.sparkSession, name)
        self.predictions = write_table(predictions, f"{self.folder}/predictions")

    def report_ranking(self, label_col: str, probability_col: str) -> DataFrame:
        """Report ROC AUC and calibration of predicted probabilities against binary labels."""
        scored = self.predictions.select(
            probability_col, F.col(label_col).cast("double")
        )
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=probability_col, labelCol=label_col
        )
        has_both_classes = F.min(label_col) < F.max(label_col)
        return self._report(
            scored,
            area_under_roc=F.when(has_both_classes, evaluator.evaluate(scored)),
            mean_probability=F.avg(probability_col),
            share_true=F.avg(label_col),
        )

    def report_error(
        self, label_col: str, prediction_col: str, baseline_col: str
    ) -> DataFrame:
        """Report the mean absolute error of both the model and the baseline predictions."""
        mae, baseline_mae = (
            F.avg(F.abs(F.col(name) - F.col(label_col)))
            for name in (prediction_col, baseline_col)
        )
        predictions = self._report(
            self.predictions, error=mae, baseline_error=baseline_mae
        )
        return predictions.drop(baseline_col)

    def _report(self, df: DataFrame, **metrics: Column) -> DataFrame:
        columns = (metric.alias(name) for name, metric in metrics.items())
        summary = df.agg(F.count("*").alias("rows"), *columns)
        quality = write_table(summary, f"{self.folder}/quality")
        log.info("%s on held-out data: %s", self.name, quality.first().asDict())
        return self.predictions
