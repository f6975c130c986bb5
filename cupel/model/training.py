"""Distributed training of the class-weighted fraud network. Results are deterministic given the data and seed."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cupel.errors import JobError
from cupel.model.features import ClassCounts, ModelData, Scaler
from cupel.model.network import (
    BLOCK_ROWS,
    LEARNING_RATE,
    Adam,
    Shard,
    initial_parameters,
    loss_and_gradient,
)
from cupel.model.scoring import MODEL_SCHEMA, FraudModel
from cupel.model.shards import TrainingShards, sharded
from cupel.operators.frames import local_frame
from cupel.sources.tables import Table

log = logging.getLogger(__name__)

EPOCHS, BATCH_ROWS, SEED = 10, 256, 42
# Optimizer states are averaged across shards after about this many local steps, and at the end of each epoch.
SYNC_BATCHES = 256

_TRAINING_STATE_SCHEMA = f"""{MODEL_SCHEMA}, first_moment array<double>, second_moment array<double>, steps bigint,
    epoch int, losses array<struct<epoch: int, train_loss: double, val_loss: double>>"""


class EpochLoss(NamedTuple):
    """Mean class-weighted log loss on the training and validation sets after ``epoch`` epochs."""

    epoch: int
    train_loss: float
    val_loss: float


@dataclass(frozen=True, eq=False)
class TrainingState:
    """A checkpoint after ``epoch`` epochs, with all the state needed to resume training exactly."""

    scaler: Scaler
    optimizer: Adam
    epoch: int = 0
    losses: tuple[EpochLoss, ...] = ()

    @classmethod
    def from_scratch(cls, scaler: Scaler, seed: int = SEED) -> TrainingState:
        return cls(scaler.rounded(), Adam.start(initial_parameters(seed)))

    @classmethod
    def from_model(cls, model: FraudModel) -> TrainingState:
        """Warm-start from an existing model's weights and scaler."""
        return cls(model.scaler, Adam.start(model.parameters))

    @classmethod
    def load(cls, table: Table) -> TrainingState | None:
        """Load the checkpoint of an unfinished run, or return None if the table is missing or empty."""
        if not table.exists() or (row := table.read().first()) is None:
            return None
        model = FraudModel.from_row(row)
        optimizer = Adam(
            model.parameters,
            np.array(row.first_moment),
            np.array(row.second_moment),
            row.steps,
        )
        return cls(
            model.scaler,
            optimizer,
            row.epoch,
            tuple(EpochLoss(*loss) for loss in row.losses),
        )

    def store(self, table: Table) -> None:
        row = (
            *self.model.to_row(),
            *self.optimizer[1:],
            self.epoch,
            [loss._asdict() for loss in self.losses],
        )
        table.overwrite(local_frame(table.spark, [row], _TRAINING_STATE_SCHEMA))

    @staticmethod
    def clear(table: Table) -> None:
        """Clear the checkpoint. Call this after saving the model so that the next run does not resume from it."""
        table.overwrite(local_frame(table.spark, [], _TRAINING_STATE_SCHEMA))

    @property
    def model(self) -> FraudModel:
        return FraudModel(self.scaler, self.optimizer.parameters)


def train(
    data: ModelData,
    start: TrainingState | None = None,
    *,
    until_epoch: int = EPOCHS,
    batch_rows: int | None = BATCH_ROWS,
    lr: float = LEARNING_RATE,
    seed: int = SEED,
    shard_count: int | None = None,
    progress_table: Table | None = None,
) -> TrainingState:
    """Train a new network or resume from ``start``. Each epoch fits on the full training set and nothing else.

    If ``batch_rows`` is set, each shard runs Adam on its own shuffled mini-batches and the results are
    averaged every ``SYNC_BATCHES`` batches (local SGD; Stich, 2019). If it is None, each epoch is one exact
    full-batch update. Each epoch also computes the losses for its initial weights.
    If given, ``progress_table`` is overwritten after every epoch with a checkpoint for ``TrainingState.load``.
    """
    counts = data.counts
    if not counts.can_train:
        raise JobError(
            "the training rows must include both frauds and other transactions"
        )
    start = start or TrainingState.from_scratch(data.scaler, seed)
    optimizer = start.optimizer
    losses = list(start.losses[: start.epoch])

    def record_losses(loss_sums: np.ndarray) -> None:
        train_loss, val_loss = (
            loss_sums / (counts.train_rows, counts.val_rows or np.nan)
        ).tolist()
        losses.append(EpochLoss(len(losses), train_loss, val_loss))
        log.info(
            "after epoch %d: training loss %.4f, validation loss %.4f", *losses[-1]
        )

    # Use single precision for mini-batches: it is much faster, and gradient noise far exceeds its rounding error.
    with sharded(
        data, start.scaler, "float" if batch_rows else "double", shard_count
    ) as shards:
        for epoch in range(start.epoch, until_epoch):
            if batch_rows:
                loss_sums, optimizer = _run_averaged_epoch(
                    shards, counts, optimizer, lr, batch_rows, (seed, epoch)
                )
            else:
                loss_sums, optimizer = _run_full_batch_epoch(
                    shards, counts, optimizer, lr
                )
            record_losses(loss_sums)
            if progress_table:
                TrainingState(start.scaler, optimizer, epoch + 1, tuple(losses)).store(
                    progress_table
                )
        parameters = optimizer.parameters
        pos_weight = counts.pos_weight
        record_losses(shards.sum(lambda shard: shard.loss_sums(parameters, pos_weight)))
    return TrainingState(start.scaler, optimizer, losses[-1].epoch, tuple(losses))


def _run_averaged_epoch(
    shards: TrainingShards,
    counts: ClassCounts,
    start: Adam,
    lr: float,
    batch_rows: int,
    seed: tuple[int, int],
) -> tuple[np.ndarray, Adam]:
    pos_weight, optimizer, loss_sums = counts.pos_weight, start, np.zeros(2)
    num_rounds = math.ceil(
        counts.train_rows / (shards.count * batch_rows * SYNC_BATCHES)
    )

    def train_shard(shard: Shard) -> np.ndarray:
        local_optimizer = optimizer
        for inputs, labels in shard.batches(batch_rows, seed):
            gradient = loss_and_gradient(
                local_optimizer.parameters, inputs, labels, pos_weight
            )[1:]
            local_optimizer = local_optimizer.step(gradient / len(labels), lr)
        weighted_state = len(shard.train_labels) * np.hstack([1, *local_optimizer])
        return np.hstack(
            [shard.loss_sums(start.parameters, pos_weight), weighted_state]
        )

    for sync_round in range(num_rounds):
        losses, row_count, state_sum = np.split(
            shards.portion(sync_round, num_rounds, seed).sum(train_shard), [2, 3]
        )
        loss_sums[: len(losses)] += losses
        if row_count.any():
            optimizer = Adam(
                *np.split(state_sum[:-1] / row_count, 3),
                steps=round(state_sum[-1] / row_count[0]),
            )
    return loss_sums, optimizer


def _run_full_batch_epoch(
    shards: TrainingShards, counts: ClassCounts, start: Adam, lr: float
) -> tuple[np.ndarray, Adam]:
    parameters = start.parameters
    pos_weight = counts.pos_weight

    def compute_losses_and_gradient(shard: Shard) -> np.ndarray:
        block_results = (
            loss_and_gradient(parameters, *block, pos_weight)
            for block in shard.batches(BLOCK_ROWS)
        )
        shard_total = sum(block_results, np.zeros(1 + len(parameters)))
        return np.hstack(
            [
                shard_total[0],
                shard.val_loss_sum(parameters, pos_weight),
                shard_total[1:],
            ]
        )

    total = shards.sum(compute_losses_and_gradient)
    return total[:2], start.step(total[2:] / counts.train_rows, lr)
