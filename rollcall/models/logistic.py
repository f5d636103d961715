"""Logistic regression on named feature columns."""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"

# Effectively unlimited, so only the convergence tolerance stops training.
MAX_ITERATIONS = 2**31 - 1


def fit_weights(
    examples: DataFrame, features: Sequence[str], label: Column
) -> dict[str, float]:
    """Fit a logistic regression and return the weight of each feature and the ``INTERCEPT``.

    One all-zero example per class is added to keep the weights finite when the training data is
    empty or contains only one class.
    """
    observed = examples.select(label.cast("double").alias("label"), *features)
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label"
    )
    vector = array_to_vector(
        F.array(*(F.zeroifnull(name).cast("double") for name in features))
    )
    augmented = observed.unionByName(prior, allowMissingColumns=True)
    train_df = augmented.select("label", vector.alias("features"))
    model = LogisticRegression(regParam=1e-3, maxIter=MAX_ITERATIONS, tol=1e-4).fit(
        train_df
    )
    return {
        INTERCEPT: model.intercept,
        **dict(zip(features, map(float, model.coefficients))),
    }


def predict_probability(weights: Mapping[str, float]) -> Column:
    """Return the positive-class probability from applying ``weights`` to the feature columns."""
    terms = (
        F.col(name) * weight for name, weight in weights.items() if name != INTERCEPT
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(weights[INTERCEPT]))))
