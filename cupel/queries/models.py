"""Fraud model training, scoring and comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cupel.model.backtest import backtest
from cupel.model.evaluation import ModelComparison
from cupel.model.features import LABEL, ModelData
from cupel.model.logistic import fit_logistic
from cupel.model.scoring import iter_models, load_latest_model, probability
from cupel.model.training import EPOCHS, TrainingState, train
from cupel.operators.frames import local_frame
from cupel.plans.silver import merge_batch
from cupel.queries import sql_parts as sql
from cupel.queries.features import read_model_data
from cupel.sources.datasets import (
    create_empty_lake,
    create_lake_with_copies,
    read_table,
)
from cupel.transactions import CLEANING

_SCORES_SCHEMA = "trans_num string, is_fraud int, score double"


def fraud_network_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a new network; return its losses per epoch, or no rows if the training set lacks a class."""
    data = read_model_data(spark, data_dir)
    loss_rows = []
    if data.counts.can_train:
        state = train(data)
        state.model.save(create_empty_lake(spark).table("saved_models"))
        split_stats = (
            data.counts.train_rows,
            data.counts.val_rows,
            data.counts.pos_weight,
        )
        loss_rows = [
            (epoch, *split_stats, *losses) for epoch, *losses in state.losses[1:]
        ]
    schema = "epoch int, train_rows long, val_rows long, pos_weight double, train_loss double, val_loss double"
    return local_frame(spark, loss_rows, schema)


def network_resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the latest saved model with full-batch gradients, resuming from a halfway checkpoint, and save it."""
    data = read_model_data(spark, data_dir)
    loss_rows = ()
    if data.counts.can_train:
        lake = create_lake_with_copies(spark, data_dir, "saved_models")
        models_table = lake.table("saved_models")
        checkpoint_table = lake.table("training_progress")
        initial_state = TrainingState.from_model(load_latest_model(models_table.read()))
        train(data, initial_state, until_epoch=EPOCHS // 2, batch_rows=None).store(
            checkpoint_table
        )
        final_state = train(data, TrainingState.load(checkpoint_table), batch_rows=None)
        final_state.model.save(models_table)
        loss_rows = final_state.losses
    return local_frame(
        spark, loss_rows, "epoch int, train_loss double, val_loss double"
    )


def fraud_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month, train and save a network on all earlier transactions, and evaluate it on that month."""
    return backtest(
        read_table(spark, data_dir, "silver_txns"),
        create_empty_lake(spark).table("saved_models"),
    )


def weighted_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic regression baseline, and return its coefficients and training loss."""
    data = read_model_data(spark, data_dir)
    coefficient_rows = []
    if data.counts.can_train:
        fit = fit_logistic(data)
        coefficient_rows = [
            (term, coefficient, fit.train_loss)
            for term, coefficient in fit.coefficients.items()
        ]
    return local_frame(
        spark, coefficient_rows, "term string, coefficient double, train_loss double"
    )


def model_save_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation rows with a newly trained model, and again after reloading it from storage."""
    data = read_model_data(spark, data_dir)
    models_table = create_empty_lake(spark).table("saved_models")
    if not data.counts.can_train:
        return local_frame(spark, [], f"{_SCORES_SCHEMA}, reloaded_score double")
    models_by_column = {
        "score": train(data).model.save(models_table),
        "reloaded_score": load_latest_model(models_table.read()),
    }
    score_columns = (
        probability(model.logit()).alias(name)
        for name, model in models_by_column.items()
    )
    return data.validation.select("trans_num", LABEL, *score_columns)


def bronze_to_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bronze into a new silver table, train and save a network on it, and score the latest 20% of its rows."""
    bronze_df = read_table(spark, data_dir, "bronze_txns")
    lake = create_empty_lake(spark)
    merge_batch(lake.table("silver_txns"), bronze_df, CLEANING.requiring("trans_num"))
    data = ModelData(lake.table("silver_txns").read())
    if not data.counts.can_train:
        return local_frame(spark, [], _SCORES_SCHEMA)
    model = train(data).model.save(lake.table("saved_models"))
    return model.score(data.validation).select("trans_num", LABEL, "score")


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every silver row with the latest saved model and store the result; invalid features give a null score."""
    model = load_latest_model(read_table(spark, data_dir, "saved_models"))
    scores_df = model.score_table(read_table(spark, data_dir, "silver_txns"))
    return create_empty_lake(spark).table("fraud_scores").overwrite(scores_df)


SCORES_SQL = f"""
    SELECT trans_num, (SELECT model_version FROM {sql.LATEST_MODEL}) AS model_version, logit, score
    FROM silver_txns LEFT JOIN {sql.scored("silver_txns", sql.LATEST_MODEL)} USING (trans_num)"""


def _compare_saved_models(data: ModelData, data_dir: str) -> ModelComparison:
    return ModelComparison(
        data.validation, iter_models(read_table(data.spark, data_dir, "saved_models"))
    )


_VALIDATION_SCORES = f"""(
    SELECT model_version, is_fraud = 1 AS fraud, logit, score
    FROM {sql.scored(f"(FROM {sql.SPLIT} WHERE NOT trains)", "saved_models")})"""


def validation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's class-weighted loss on the validation set (the latest 20% of silver)."""
    data = read_model_data(spark, data_dir)
    return (
        _compare_saved_models(data, data_dir)
        .loss(data.counts.pos_weight)
        .filter(lit(data.counts.can_train))
    )


VALIDATION_LOSS_SQL = f"""
    SELECT model_version, count(*) AS val_rows, pos_weight,
           avg(if(fraud, pos_weight, 1) * (greatest(if(fraud, -logit, logit), 0) + ln(1 + exp(-abs(logit)))))
               AS val_loss
    FROM (SELECT *, {sql.POS_WEIGHT} AS pos_weight FROM {_VALIDATION_SCORES})
    WHERE pos_weight > 0 GROUP BY model_version, pos_weight"""


def validation_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's confusion matrix, precision and recall at score thresholds 0.1, 0.2, ..., 0.9."""
    return _compare_saved_models(
        read_model_data(spark, data_dir), data_dir
    ).thresholds()


THRESHOLD_METRICS_SQL = f"""
    SELECT model_version, threshold_percent, count(*) FILTER (flagged AND fraud) AS true_pos,
           count(*) FILTER (flagged AND NOT fraud) AS false_pos,
           count(*) FILTER (NOT flagged AND fraud) AS false_neg,
           count(*) FILTER (NOT flagged AND NOT fraud) AS true_neg,
           true_pos / nullif(true_pos + false_pos, 0) AS flag_precision,
           true_pos / nullif(true_pos + false_neg, 0) AS flag_recall
    FROM (SELECT *, score >= threshold_percent / 100 AS flagged
          FROM (SELECT model_version, unnest(range(10, 100, 10))::INTEGER AS threshold_percent FROM saved_models)
          LEFT JOIN {_VALIDATION_SCORES} USING (model_version))
    GROUP BY model_version, threshold_percent"""


def validation_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's ROC AUC and average precision on the validation set."""
    return _compare_saved_models(read_model_data(spark, data_dir), data_dir).ranking()


RANKING_QUALITY_SQL = f"""
    WITH ranked AS (
        SELECT *, rank() OVER upwards + (count(*) OVER (PARTITION BY model_version, logit) - 1) / 2 AS midrank,
               avg(fraud::INTEGER) OVER (PARTITION BY model_version ORDER BY logit DESC) AS fraud_share
        FROM {_VALIDATION_SCORES} WINDOW upwards AS (PARTITION BY model_version ORDER BY logit))
    SELECT model_version, count(logit) AS val_rows, count(*) FILTER (fraud) AS val_frauds,
           (avg(midrank) FILTER (fraud) - (val_frauds + 1) / 2) / nullif(val_rows - val_frauds, 0) AS roc_auc,
           if(val_frauds < val_rows, avg(fraud_share) FILTER (fraud), NULL) AS average_precision
    FROM saved_models LEFT JOIN ranked USING (model_version) GROUP BY model_version"""
