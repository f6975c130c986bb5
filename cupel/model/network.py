"""NumPy routines that each task runs on its partition: a ReLU network, its loss, and the Adam update.

All weights and biases are stored in one flat vector so that Spark can sum and average task results.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors need numpy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LAYER_SIZES = (7, 128, 64, 1)
PARAMETER_COUNT = sum(
    (fan_in + 1) * fan_out for fan_in, fan_out in pairwise(LAYER_SIZES)
)
LEARNING_RATE = 0.001
BETA_1 = 0.9
BETA_2 = 0.999
EPSILON = 1e-8

# Rows are multiplied in fixed-size blocks, with the last block padded. BLAS libraries round remainder rows
# differently in the last bit, and identical rows must get identical logits regardless of position.
BLOCK_ROWS = 768


def unpack_layers(parameters: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each layer's (weights, biases) as views of the parameter vector, with one weight row per unit."""
    layers, offset = [], 0
    for fan_in, fan_out in pairwise(LAYER_SIZES):
        split = offset + fan_out * fan_in
        layers.append(
            (
                parameters[offset:split].reshape(fan_out, fan_in),
                parameters[split : split + fan_out],
            )
        )
        offset = split + fan_out
    return layers


def initial_parameters(seed: int) -> np.ndarray:
    """Initialize each layer's parameters uniformly within +/- 1 / sqrt(fan_in)."""
    bounds = [
        np.full((fan_in + 1) * fan_out, fan_in**-0.5)
        for fan_in, fan_out in pairwise(LAYER_SIZES)
    ]
    return np.random.default_rng(seed).uniform(-1, 1, PARAMETER_COUNT) * np.concatenate(
        bounds
    )


def _forward_pass(parameters: np.ndarray, inputs: np.ndarray) -> list[np.ndarray]:
    *hidden_layers, (output_weights, output_bias) = unpack_layers(parameters)
    activations = [inputs]
    for weights, biases in hidden_layers:
        pre_activation = activations[-1] @ weights.T
        pre_activation += biases
        activations.append(np.maximum(pre_activation, 0, out=pre_activation))
    return [*activations, activations[-1] @ output_weights[0] + output_bias]


def logits(parameters: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Compute the logit for each row, using the dtype of the inputs."""
    parameters = parameters.astype(inputs.dtype, copy=False)
    padded = np.zeros(
        (len(inputs) // BLOCK_ROWS + 1, BLOCK_ROWS, LAYER_SIZES[0]), inputs.dtype
    )
    padded.reshape(-1, LAYER_SIZES[0])[: len(inputs)] = inputs
    return np.concatenate([_forward_pass(parameters, block)[-1] for block in padded])[
        : len(inputs)
    ]


def loss_sum(logit: np.ndarray, labels: np.ndarray, pos_weight: float) -> float:
    """Return the total log loss, with fraud rows weighted by ``pos_weight``."""
    is_fraud = labels == 1
    return np.where(is_fraud, pos_weight, 1.0) @ np.logaddexp(
        0, np.where(is_fraud, -logit, logit)
    )


def loss_and_gradient(
    parameters: np.ndarray, inputs: np.ndarray, labels: np.ndarray, pos_weight: float
) -> np.ndarray:
    """Return one vector of ``loss_sum`` followed by its parameter gradient. The ReLU derivative at 0 is 0."""
    parameters = parameters.astype(inputs.dtype, copy=False)
    *activations, logit = _forward_pass(parameters, inputs)
    score = np.exp(-np.logaddexp(0, -logit))
    delta = np.where(labels == 1, pos_weight * (score - 1), score)[:, None]
    gradients = []
    for (weights, _), layer_input in zip(
        reversed(unpack_layers(parameters)), reversed(activations), strict=True
    ):
        gradients[:0] = [(delta.T @ layer_input).ravel(), delta.sum(axis=0)]
        if layer_input is not inputs:
            delta = delta.dot(weights)
            delta *= layer_input > 0
    return np.concatenate([[loss_sum(logit, labels, pos_weight)], *gradients])


class Adam(NamedTuple):
    """Model parameters and their Adam optimizer state (Kingma and Ba, 2015)."""

    parameters: np.ndarray
    first_moment: np.ndarray
    second_moment: np.ndarray
    steps: int

    @classmethod
    def start(cls, parameters: np.ndarray) -> Adam:
        return cls(parameters, np.zeros_like(parameters), np.zeros_like(parameters), 0)

    def step(self, gradient: np.ndarray, lr: float = LEARNING_RATE) -> Adam:
        steps = self.steps + 1
        first_moment = BETA_1 * self.first_moment + (1 - BETA_1) * gradient
        second_moment = BETA_2 * self.second_moment + (1 - BETA_2) * gradient**2
        update = (
            lr
            * (first_moment / (1 - BETA_1**steps))
            / (np.sqrt(second_moment / (1 - BETA_2**steps)) + EPSILON)
        )
        return Adam(self.parameters - update, first_moment, second_moment, steps)


class Shard(NamedTuple):
    """The training and validation rows of one partition."""

    number: int
    train_inputs: np.ndarray
    train_labels: np.ndarray
    val_inputs: np.ndarray
    val_labels: np.ndarray

    @classmethod
    def of(cls, partition_id: int, rows: np.ndarray) -> Shard:
        """Build a shard from rows of features, label and split flag (1 for training, 0 for validation)."""
        training = rows[rows[:, -1] == 1]
        validation = rows[rows[:, -1] == 0]
        return cls(
            partition_id,
            training[:, :-2],
            training[:, -2],
            validation[:, :-2],
            validation[:, -2],
        )

    def val_loss_sum(self, parameters: np.ndarray, pos_weight: float) -> float:
        return loss_sum(
            logits(parameters, self.val_inputs), self.val_labels, pos_weight
        )

    def loss_sums(self, parameters: np.ndarray, pos_weight: float) -> np.ndarray:
        """Return the total training loss and the total validation loss."""
        train_loss = loss_sum(
            logits(parameters, self.train_inputs), self.train_labels, pos_weight
        )
        return np.array([train_loss, self.val_loss_sum(parameters, pos_weight)])

    def batches(
        self, batch_size: int, shuffle_seed: Sequence[int] = ()
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (inputs, labels) batches covering each training row once, shuffled if a seed is given."""
        indices = np.arange(len(self.train_labels))
        if shuffle_seed:
            np.random.default_rng([*shuffle_seed, self.number]).shuffle(indices)
        for start in range(0, len(indices), batch_size):
            batch_indices = indices[start : start + batch_size]
            yield self.train_inputs[batch_indices], self.train_labels[batch_indices]
