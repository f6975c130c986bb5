"""Tests for model training, persistence and scoring against a local NumPy reference and held-out data."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql.functions import col, desc, lit, when

from cupel.errors import JobError
from cupel.model import evaluation, network, shards, training
from cupel.model.backtest import backtest
from cupel.model.features import FEATURES, ModelData
from cupel.model.scoring import FraudModel, load_latest_model
from cupel.model.training import TrainingState, train
from cupel.queries import models
from cupel.queries.features import read_model_data
from cupel.queries.sql_parts import IS_SCORABLE, SPLIT
from cupel.sources.datasets import read_table
from tests.compare import assert_same_rows, fetch_rows
from tests.rows import make_txns_df, txn
from tests.test_skew import collect_task_metrics


def load_examples(data_dir):
    """Return the unscaled features, labels, training mask and per-row class weights."""
    rows = fetch_rows(data_dir, f"SELECT x, is_fraud, trains FROM {SPLIT}")
    inputs, labels, train_mask = map(np.array, zip(*rows, strict=True))
    return (
        inputs,
        labels,
        train_mask,
        np.where(labels == 1, 1 / labels[train_mask].mean() - 1, 1),
    )


def weighted_losses(logits, labels, weights):
    return weights * (np.logaddexp(0, logits) - labels * logits)


def roc_auc(rows):
    pos_scores, neg_scores = (
        np.array([row.score for row in rows if row.is_fraud == label])
        for label in (1, 0)
    )
    return (pos_scores[:, None] > neg_scores).mean()


def with_features(df):
    return df.withColumns(dict.fromkeys(FEATURES, lit(1.0)))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    parameters = network.initial_parameters(0)
    inputs = rng.normal(size=(40, 7))
    labels = rng.integers(0, 2, 40)
    gradient = network.loss_and_gradient(parameters, inputs, labels, 3.0)[1:]
    for index in [*range(0, network.PARAMETER_COUNT, 37), -1]:
        step = np.zeros_like(parameters)
        step[index] = 1e-6
        loss_plus, loss_minus = (
            network.loss_sum(network.logits(parameters + s, inputs), labels, 3.0)
            for s in (step, -step)
        )
        assert gradient[index] == pytest.approx(
            (loss_plus - loss_minus) / 2e-6, abs=1e-6
        )


def test_logits_are_independent_of_row_position_and_batch_size():
    inputs = np.tile(np.random.default_rng(0).normal(size=7), (2_000, 1))
    parameters = network.initial_parameters(0)
    assert (
        len(
            {
                *network.logits(parameters, inputs),
                *network.logits(parameters, inputs[:1]),
            }
        )
        == 1
    )


def test_epoch_uses_each_training_row_once():
    rows = np.column_stack([np.tile(np.arange(700.0), (8, 1)).T, np.arange(700) < 600])
    batches = [labels for _, labels in network.Shard.of(0, rows).batches(256, (1, 0))]
    assert [len(labels) for labels in batches] == [256, 256, 88]
    assert (
        sorted(np.concatenate(batches))
        == list(range(600))
        != list(np.concatenate(batches))
    )


@pytest.mark.parametrize(
    ("times", "validation"),
    [
        ([2, 2, 2, 2, 1], "d"),
        ([None, None, 1, None, 1], "d"),
        ([None, 1, 1, 1, 1], None),
        ([2, 1, 3, 1, 1], "c"),
    ],
)
def test_train_validation_split_is_exact_with_tied_and_null_timestamps(
    spark, times, validation
):
    rows = [
        txn(key, event=time) for key, time in zip([None, *"bcde"], times, strict=True)
    ]
    data = ModelData(with_features(make_txns_df(spark, rows)))
    assert (
        [row.trans_num for row in data.validation.collect()],
        data.training.count(),
    ) == ([validation], 4)


def test_training_requires_both_classes(spark):
    data = ModelData(
        with_features(
            make_txns_df(spark, [txn(key, is_fraud=int(key == "e")) for key in "abcde"])
        )
    )
    assert (data.counts.val_frauds, data.counts.pos_weight) == (1, None)
    with pytest.raises(JobError, match="both frauds and other"):
        train(data)


def test_resumed_training_matches_numpy_adam(spark, medium_data):
    inputs, labels, train_mask, weights = load_examples(medium_data)
    model = (
        read_table(spark, medium_data, "saved_models")
        .orderBy(desc("model_version"))
        .first()
    )
    z = (inputs - model.scaler_mean) / model.scaler_scale
    parameters = [
        np.array(model[name]) for name in ("w1", "b1", "w2", "b2", "w3", "b3")
    ]
    moments, expected = [(0, 0)] * len(parameters), []
    for step in range(1, 12):
        w1, b1, w2, b2, w3, b3 = parameters
        h1 = np.maximum(z @ w1.T + b1, 0)
        h2 = np.maximum(h1 @ w2.T + b2, 0)
        losses = weighted_losses(h2 @ w3 + b3, labels, weights)
        expected.append(
            (step - 1, losses[train_mask].mean(), losses[~train_mask].mean())
        )
        d3 = (
            train_mask
            * weights
            * (1 / (1 + np.exp(-h2 @ w3 - b3)) - labels)
            / train_mask.sum()
        )
        d2 = np.outer(d3, w3) * (h2 > 0)
        d1 = d2 @ w2 * (h1 > 0)
        for i, grad in enumerate(
            [d1.T @ z, d1.sum(0), d2.T @ h1, d2.sum(0), d3 @ h2, d3.sum()]
        ):
            m, v = moments[i] = (
                0.9 * moments[i][0] + 0.1 * grad,
                0.999 * moments[i][1] + 0.001 * grad**2,
            )
            parameters[i] = parameters[i] - 0.001 * m / (1 - 0.9**step) / (
                np.sqrt(v / (1 - 0.999**step)) + 1e-8
            )
    assert_same_rows(models.network_resume_training(spark, medium_data), expected)


def test_resuming_from_checkpoint_matches_uninterrupted_training(
    spark, small_data, lake
):
    data = read_model_data(spark, small_data)
    progress_table = lake.table("progress")
    uninterrupted = train(data, until_epoch=3, shard_count=2)
    train(data, until_epoch=1, shard_count=2, progress_table=progress_table)
    resumed = train(
        data, TrainingState.load(progress_table), until_epoch=3, shard_count=2
    )
    assert resumed.losses == uninterrupted.losses
    np.testing.assert_array_equal(
        resumed.optimizer.parameters, uninterrupted.optimizer.parameters
    )


def test_reported_losses_match_returned_model(spark, small_data):
    inputs, labels, train_mask, weights = load_examples(small_data)
    trained = train(read_model_data(spark, small_data), until_epoch=2, shard_count=3)
    logits = network.logits(
        trained.model.parameters, (inputs - inputs.mean(axis=0)) / inputs.std(axis=0)
    )
    losses = weighted_losses(logits, labels, weights)
    assert trained.losses[-1] == pytest.approx(
        (2, losses[train_mask].mean(), losses[~train_mask].mean()), rel=1e-5
    )


def test_validation_labels_do_not_leak_into_weights(spark, small_data):
    data = read_model_data(spark, small_data)
    label = when(data.is_training, col("is_fraud")).otherwise(1 - col("is_fraud"))
    baseline, flipped = (
        train(dataset, until_epoch=1)
        for dataset in (data, ModelData(data.rows.withColumn("is_fraud", label)))
    )
    np.testing.assert_array_equal(
        baseline.optimizer.parameters, flipped.optimizer.parameters
    )
    assert baseline.losses[-1].val_loss != flipped.losses[-1].val_loss


@pytest.mark.parametrize(
    ("rows", "count"), [(400, 1), (40_000, 3), (2_000_000, 22), (10**12, 10**6)]
)
def test_shard_count_keeps_shard_size_within_bounds(rows, count):
    assert shards.shard_count(rows) == count


def test_training_is_independent_of_parallelism_and_partitioning(
    spark, medium_data, monkeypatch
):
    monkeypatch.setattr(shards, "MIN_SHARD_ROWS", 100)
    monkeypatch.setattr(shards, "MAX_FETCHED_SHARDS", 2)
    silver_df = read_table(spark, medium_data, "silver_txns")
    losses = set()
    for cores in (1, 4, 8):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        losses.add(train(ModelData(silver_df.repartition(cores)), until_epoch=2).losses)
    assert len(losses) == 1


def test_mid_epoch_shard_averaging_beats_constant_baseline(
    spark, large_data, monkeypatch
):
    monkeypatch.setattr(training, "SYNC_BATCHES", 8)
    inputs, labels, train_mask, weights = load_examples(large_data)
    trained = train(read_model_data(spark, large_data), shard_count=8)
    logits = network.logits(
        trained.model.parameters, (inputs - inputs.mean(axis=0)) / inputs.std(axis=0)
    )
    assert trained.losses[-1].val_loss == pytest.approx(
        weighted_losses(logits, labels, weights)[~train_mask].mean(), rel=1e-5
    )
    assert (
        trained.losses[-1].val_loss < 0.75 * math.log(2) * weights[~train_mask].mean()
    )


def test_backtest_trains_only_on_prior_months_and_saves_each_model(
    spark, large_data, lake
):
    months = fetch_rows(
        large_data,
        f"""SELECT date_trunc('month', event_ts)::DATE, count(*), sum(is_fraud), sum(unix_time) FROM silver_txns
            WHERE {IS_SCORABLE} AND is_fraud IN (0, 1) AND event_ts IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    folds = backtest(
        read_table(spark, large_data, "silver_txns"), lake.table("models")
    ).collect()
    saved_models = lake.table("models").read().orderBy("model_version").collect()
    for month_index, (row, model) in enumerate(
        zip(folds, saved_models, strict=True), start=len(months) - len(folds)
    ):
        train_rows, train_frauds, unix_time_sum = (
            sum(month[i] for month in months[:month_index]) for i in (1, 2, 3)
        )
        month, val_rows, val_frauds, _ = months[month_index]
        assert row[:4] == (
            month,
            train_rows,
            val_rows,
            pytest.approx(train_rows / train_frauds - 1),
        )
        assert model.scaler_mean[FEATURES.index("unix_time")] == pytest.approx(
            unix_time_sum / train_rows, abs=1
        )
        if train_frauds >= 350:
            assert row.val_loss < 0.8 * math.log(2) * (
                1 + (row.pos_weight - 1) * val_frauds / val_rows
            )
    assert len(folds) == 3


def test_validation_loss_evaluates_models_across_multiple_scans(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(evaluation, "MODELS_PER_SCAN", 1)
    assert_same_rows(
        models.validation_loss(spark, small_data),
        fetch_rows(small_data, models.VALIDATION_LOSS_SQL),
    )


def test_multi_shard_gradient_matches_single_shard(spark, small_data, monkeypatch):
    data = read_model_data(spark, small_data)
    single_shard = train(data, until_epoch=1, batch_rows=None, shard_count=1)
    monkeypatch.setattr(shards, "MAX_FETCHED_SHARDS", 2)
    multi_shard = train(data, until_epoch=1, batch_rows=None, shard_count=7)
    np.testing.assert_allclose(
        multi_shard.optimizer.first_moment,
        single_shard.optimizer.first_moment,
        atol=1e-14,
    )


@pytest.mark.parametrize(("count", "tolerance"), [(12, 0), (33, 1e-13)])
def test_shard_vectors_are_aggregated_before_collect(
    spark, event_log, count, tolerance
):
    length, totals = 50_000, []
    df = spark.range(0, count, 1, count).selectExpr(
        "id AS draw", "0d AS label", "1d AS trains"
    )

    def make_vector(seed):
        return np.random.default_rng(seed).normal(size=length)

    def sum_shard_vectors():
        totals.append(
            shards.TrainingShards(df, count).sum(
                lambda shard: make_vector(shard.number)
            )
        )
        return spark.range(0)

    fetched_bytes = sum(
        task["Result Size"]
        for task in collect_task_metrics(spark, event_log, sum_shard_vectors)
    )
    np.testing.assert_allclose(
        totals[0], sum(map(make_vector, range(count))), rtol=0, atol=tolerance
    )
    assert fetched_bytes < 3 * totals[0].nbytes


@pytest.mark.parametrize("dataset", ["small_data", "large_data"])
def test_network_beats_constant_baseline(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    _, labels, train_mask, weights = load_examples(data_dir)
    epochs = models.fraud_network_train(spark, data_dir).collect()
    assert [row[:3] for row in epochs] == [
        (epoch, train_mask.sum(), (~train_mask).sum()) for epoch in range(1, 11)
    ]
    assert epochs[-1].pos_weight == pytest.approx(weights.max())
    assert epochs[-1].train_loss < math.log(2) * weights[train_mask].mean()
    if labels[~train_mask].sum() >= 200:
        assert epochs[-1].val_loss < 0.75 * math.log(2) * weights[~train_mask].mean()


def test_reloaded_model_reproduces_scores_and_meets_auc_threshold(spark, large_data):
    rows = models.model_save_and_reload(spark, large_data).collect()
    held_out = fetch_rows(
        large_data, f"SELECT trans_num, is_fraud FROM {SPLIT} WHERE NOT trains"
    )
    assert_same_rows([row[:2] for row in rows], held_out)
    assert all(0 <= row.score == row.reloaded_score <= 1 for row in rows)
    assert roc_auc(rows) > 0.75


def test_model_trained_from_bronze_meets_auc_threshold(spark, large_data):
    rows = models.bronze_to_fraud_scores(spark, large_data).collect()
    assert len({row.trans_num for row in rows}) == len(rows)
    assert roc_auc(rows) > 0.72


def test_logistic_regression_loss_matches_newtons_method(spark, medium_data):
    inputs, labels, train_mask, weights = load_examples(medium_data)
    design = np.column_stack(
        [np.ones(len(inputs)), (inputs - inputs.mean(axis=0)) / inputs.std(axis=0)]
    )[train_mask]
    labels = labels[train_mask]
    weights = weights[train_mask]
    newton_coefs = np.zeros(8)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ newton_coefs))
        hessian = design.T * (weights * probs * (1 - probs)) @ design
        newton_coefs -= np.linalg.solve(
            hessian, design.T @ (weights * (probs - labels))
        )
    terms = models.weighted_logistic_fit(spark, medium_data).collect()
    loss = weighted_losses(
        design @ [term.coefficient for term in terms], labels, weights
    ).mean()
    assert terms[0].train_loss == pytest.approx(loss, rel=1e-9)
    assert loss == pytest.approx(
        weighted_losses(design @ newton_coefs, labels, weights).mean(), rel=1e-6
    )


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        ({"features": ["amt"]}, "takes"),
        ({"b1": [0.0]}, "shape"),
        ({"w1": [[0.0] * 7] * 127 + [[0.0]]}, "shape"),
        ({"b3": None}, "missing number"),
        ({"scaler_scale": [0.0] * 7}, "not positive"),
    ],
)
def test_from_row_rejects_invalid_model(spark, small_data, damage, complaint):
    model_fields = read_table(spark, small_data, "saved_models").first().asDict()
    with pytest.raises(JobError, match=complaint):
        FraudModel.from_row(Row(**model_fields | damage))


def test_save_increments_model_version(spark, small_data, lake):
    table = lake.table("models")
    table.overwrite(read_table(spark, small_data, "saved_models"))
    latest = load_latest_model(table.read())
    saved = replace(latest, parameters=-latest.parameters).save(table)
    assert saved.version == latest.version + 1
    assert load_latest_model(table.read()).to_row() == saved.to_row()
