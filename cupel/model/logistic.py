"""Class-weighted logistic regression, an interpretable baseline for the neural network."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, avg

from cupel.errors import JobError
from cupel.model.evaluation import weighted_log_loss
from cupel.model.features import FEATURES, LABEL, ModelData

# The optimizer stops once the relative improvement in loss falls below this tolerance.
TOLERANCE = 1e-9
MAX_ITERATIONS = 500


class LogisticFit(NamedTuple):
    """The fitted coefficients (``intercept`` and one per standardized feature) and the mean training loss."""

    coefficients: dict[str, float]
    train_loss: float


def fit_logistic(data: ModelData) -> LogisticFit:
    """Fit an unregularized logistic regression on the training set with Spark ML."""
    if not data.counts.can_train:
        raise JobError(
            "the training rows must include both frauds and other transactions"
        )
    features = data.scaler.standardized()
    train_df = data.training.select(
        array_to_vector(array(*features)).alias("features"), LABEL, data.row_weight()
    )
    estimator = LogisticRegression(
        labelCol=LABEL, weightCol="row_weight", tol=TOLERANCE, maxIter=MAX_ITERATIONS
    )
    model = estimator.fit(train_df)
    weights = model.coefficients.toArray().tolist()
    logit = sum(
        (weight * feature for weight, feature in zip(weights, features, strict=True)),
        model.intercept,
    )
    losses = data.training.withColumn("logit", logit).select(
        weighted_log_loss(data.counts.pos_weight).alias("cost")
    )
    coefficients = {
        "intercept": model.intercept,
        **dict(zip(FEATURES, weights, strict=True)),
    }
    return LogisticFit(coefficients, losses.agg(avg("cost")).first()[0])
