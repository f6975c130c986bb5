"""Compare models on labelled data by loss, confusion matrix per threshold, and ranking metrics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    posexplode,
    try_divide,
    when,
)

from cupel.model.features import LABEL
from cupel.model.scoring import FraudModel, probability
from cupel.operators.frames import local_frame, materialize, union_all
from cupel.operators.ordering import ROWS_PER_SLICE, running_totals

THRESHOLD_PERCENTS = tuple(range(10, 100, 10))
# Each model adds about 75 kB to the scoring scan.
MODELS_PER_SCAN = 100


def weighted_log_loss(pos_weight: float | None) -> Column:
    """Return the class-weighted log loss per row, computed from ``logit`` for numerical stability."""
    is_fraud = col(LABEL) == 1
    negative_margin = when(is_fraud, -col("logit")).otherwise(col("logit"))
    loss = greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs("logit")))
    return loss * when(is_fraud, pos_weight).otherwise(1.0)


def _compute_logits(rows: DataFrame, models: Sequence[FraudModel]) -> DataFrame:
    logits = array(*(model.logit() for model in models)).cast("array<double>")
    version = lit([model.version for model in models]).cast("array<bigint>")[
        col("model")
    ]
    scored = rows.select(LABEL, posexplode(logits).alias("model", "logit"))
    return scored.select(version.alias("model_version"), LABEL, "logit")


class ModelComparison:
    """Evaluate any number of models on the same labelled rows, scoring up to ``MODELS_PER_SCAN`` per scan."""

    def __init__(self, rows: DataFrame, models: Iterable[FraudModel]):
        self._spark = rows.sparkSession
        self._versions = []
        scored_batches = []
        models = iter(models)
        while True:
            batch = list(islice(models, MODELS_PER_SCAN))
            self._versions += [model.version for model in batch]
            if len(batch) < MODELS_PER_SCAN:
                break
            scored_batches.append(materialize(_compute_logits(rows, batch)))
        self._scored = union_all([*scored_batches, _compute_logits(rows, batch)])

    def loss(self, pos_weight: float | None) -> DataFrame:
        """Return each model's total class-weighted log loss divided by the row count."""
        return self._scored.groupBy("model_version").agg(
            count("*").alias("val_rows"),
            lit(pos_weight).cast("double").alias("pos_weight"),
            avg(weighted_log_loss(pos_weight)).alias("val_loss"),
        )

    def thresholds(self, percents: Sequence[int] = THRESHOLD_PERCENTS) -> DataFrame:
        """Return the confusion matrix, precision and recall when flagging scores at or above each threshold."""
        is_fraud = col(LABEL) == 1
        is_flagged = col("score") >= col("threshold_percent") / 100
        outcomes = {
            "true_pos": is_flagged & is_fraud,
            "false_pos": is_flagged & ~is_fraud,
            "false_neg": ~is_flagged & is_fraud,
            "true_neg": ~is_flagged & ~is_fraud,
        }
        confusion_counts = (
            self._scored.withColumn("score", probability(col("logit")))
            .withColumn("threshold_percent", explode(lit(list(percents))))
            .groupBy("model_version", "threshold_percent")
            .agg(
                *(
                    count_if(condition).alias(name)
                    for name, condition in outcomes.items()
                )
            )
        )
        model_thresholds = [
            (version, percent) for version in self._versions for percent in percents
        ]
        true_pos = col("true_pos")
        return (
            local_frame(
                self._spark,
                model_thresholds,
                "model_version bigint, threshold_percent int",
            )
            .join(confusion_counts, ["model_version", "threshold_percent"], "left")
            .fillna(0, list(outcomes))
            .withColumn(
                "flag_precision", try_divide(true_pos, true_pos + col("false_pos"))
            )
            .withColumn(
                "flag_recall", try_divide(true_pos, true_pos + col("false_neg"))
            )
        )

    def ranking(self) -> DataFrame:
        """Return each model's exact ROC AUC and average precision, or nulls if a class is missing."""
        metrics = compute_ranking_metrics(materialize(self._scored), ["model_version"])
        versions = local_frame(
            self._spark,
            [(version,) for version in self._versions],
            "model_version bigint",
        )
        return versions.join(metrics, "model_version", "left").fillna(
            0, ["val_rows", "val_frauds"]
        )


def compute_ranking_metrics(
    scored: DataFrame, keys: Sequence[str], *, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Compute ``roc_auc`` and ``average_precision`` per group from ``logit`` and the label, without binning.

    Both use cumulative row and fraud counts at or above each distinct logit, which avoids pairwise comparisons.
    """
    with_sort_key = scored.withColumn("place", -col("logit"))
    logit_counts = with_sort_key.groupBy(*keys, "place").agg(
        count("*").alias("rows"), F.sum(LABEL).alias("frauds")
    )
    cumulative_counts = running_totals(
        logit_counts,
        keys,
        "place",
        ["rows", "frauds"],
        sample_from=with_sort_key,
        rows_per_slice=rows_per_slice,
    )
    # Cast to double because products of counts overflow 64-bit integers on large tables.
    positives = col("frauds").cast("double")
    negatives = (col("rows") - col("frauds")).cast("double")
    concordant_pairs = F.sum(negatives * (col("frauds_through") - positives / 2))
    precision_sum = F.sum(positives * col("frauds_through") / col("rows_through"))
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("rows").alias("val_rows"),
        F.sum("frauds").alias("val_frauds"),
        try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)).alias(
            "roc_auc"
        ),
        when(F.sum(negatives) > 0, try_divide(precision_sum, F.sum(positives))).alias(
            "average_precision"
        ),
    )
