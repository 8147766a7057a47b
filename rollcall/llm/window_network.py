"""A small feed-forward network that predicts a masked token from the tokens on both sides of it."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

# Avoid a power of two: rows of that length all map to the same cache sets, which slows every matrix product.
BATCH_SIZE = 2000


class _Layers(NamedTuple):
    """Per-layer views of the flat weights. `group` and `member` store their biases as the weights of a constant-1 unit."""

    embedding: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    group: np.ndarray
    member: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Weights are held in one flat array so they can be averaged across tasks.

    The `reach` tokens on each side are embedded in `width` dimensions and feed `hidden` ReLU
    units. The output is a hierarchical softmax over `branches` groups and then over the group's
    `branches` members, which covers `branches` squared classes at the cost of twice `branches`.
    """

    reach: int = 2
    width: int = 8
    hidden: int = 24
    branches: int = 32

    def __post_init__(self) -> None:
        if not 1 < self.branches < 256:
            raise ValueError(
                "A class must fit in 16 bits, so there can be 2 to 255 branches"
            )

    @property
    def classes(self) -> int:
        """The number of token classes, which is also the padding id for positions outside the text."""
        return self.branches**2

    @property
    def steps(self) -> list[int]:
        """The context window offsets, relative to the masked token."""
        return [offset for offset in range(-self.reach, self.reach + 1) if offset]

    def initial_weights(self, class_counts: np.ndarray, seed: int) -> np.ndarray:
        """Initialize the weights to predict the class frequencies, regardless of context."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        layers = self._layers(weights)
        layers.embedding[:] = rng.normal(0, 0.1, layers.embedding.shape)
        layers.hidden[:] = rng.normal(
            0, (2 / layers.hidden.shape[1]) ** 0.5, layers.hidden.shape
        )
        counts = class_counts.reshape(self.branches, self.branches) + 1e-6
        layers.group[:, -1] = np.log(counts.sum(axis=1))
        layers.member[:, :, -1] = np.log(counts)
        return weights

    def log_probabilities(
        self, weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target class given its context window."""
        layers = self._layers(weights)
        log_probs = np.empty(len(targets))
        for batch in _iter_batches(np.argsort(targets, kind="stable")):
            batch_targets = targets.take(batch)
            _, _, scores = self._forward(
                layers, windows.take(batch, axis=0), batch_targets
            )
            probs = scores.take(self._true_cells(batch_targets)) / scores.sum(axis=1)
            log_probs[batch] = np.log(np.maximum(probs[0] * probs[1], 1e-30))
        return log_probs

    def train(
        self,
        weights: np.ndarray,
        examples: Iterable[tuple[np.ndarray, np.ndarray]],
        rate: float,
    ) -> tuple[np.ndarray, int]:
        """Run one RMSProp epoch over (windows, targets) pairs. Return the updated weights and the token count."""
        weights, mean_sq_grad = weights.copy(), np.zeros_like(weights)
        rng = np.random.default_rng(0)
        step = 0
        num_tokens = 0
        for windows, targets in examples:
            for batch in _iter_batches(rng.permutation(len(targets))):
                batch = batch.take(targets.take(batch).argsort(kind="stable"))
                gradient = self.gradient(
                    weights, windows.take(batch, axis=0), targets.take(batch)
                )
                step = step + 1
                num_tokens = num_tokens + len(batch)
                mean_sq_grad += (gradient**2 + 1e-4 - mean_sq_grad) / min(step, 100)
                weights -= (
                    gradient / np.sqrt(mean_sq_grad) * (rate / (1 + step / 100) ** 0.5)
                )
        return weights, num_tokens

    def gradient(
        self, weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the summed negative log-likelihood of `targets`, which must be sorted."""
        gradient = np.zeros_like(weights)
        layers = self._layers(weights)
        layer_grads = self._layers(gradient)
        inputs, activations, errors = self._forward(layers, windows, targets)
        errors *= 1 / errors.sum(axis=1, keepdims=True)
        errors.reshape(-1)[self._true_cells(targets)] -= 1
        group_errors, member_errors = errors

        hidden_errors = np.empty_like(activations)
        for group, span in self._runs(targets):
            np.matmul(
                member_errors[:, span],
                activations[:, span].T,
                out=layer_grads.member[group],
            )
            np.matmul(
                layers.member[group].T,
                member_errors[:, span],
                out=hidden_errors[:, span],
            )
        np.matmul(group_errors, activations.T, out=layer_grads.group)
        hidden_errors += layers.group.T @ group_errors
        hidden_errors = hidden_errors[:-1] * (activations[:-1] > 0)
        layer_grads.hidden[:], layer_grads.hidden_bias[:, 0] = (
            hidden_errors @ inputs,
            hidden_errors.sum(axis=1),
        )

        input_grads = (layers.hidden.T @ hidden_errors).reshape(
            len(self.steps), self.width, -1
        )
        for classes, position_grads in zip(
            windows.T.astype(np.intp, order="C"), input_grads
        ):
            for embedding_grad, dim_grads in zip(
                layer_grads.embedding.T, position_grads
            ):
                np.add.at(embedding_grad, classes, dim_grads)
        return gradient

    def _forward(
        self, layers: _Layers, windows: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the inputs, hidden activations, and unnormalized probabilities of all groups and each target group's members."""
        inputs = layers.embedding.take(windows, axis=0).reshape(len(windows), -1)
        activations = np.ones((self.hidden + 1, len(targets)), inputs.dtype)
        np.matmul(layers.hidden, inputs.T, out=activations[:-1])
        activations[:-1] += layers.hidden_bias
        # np.maximum is several times faster against a row of zeros than against a scalar zero.
        np.maximum(activations, np.zeros_like(activations[0]), out=activations)
        scores = np.empty((2, self.branches, len(targets)), inputs.dtype)
        np.matmul(layers.group, activations, out=scores[0])
        for group, span in self._runs(targets):
            np.matmul(
                layers.member[group], activations[:, span], out=scores[1, :, span]
            )
        scores -= scores.max(axis=1, keepdims=True)
        return inputs, activations, np.exp(scores, out=scores)

    def _runs(self, targets: np.ndarray) -> list[tuple[int, slice]]:
        """Return a (group, slice) pair for each group present in the sorted targets."""
        bounds = targets.searchsorted(
            np.arange(0, self.classes + 1, self.branches, targets.dtype)
        ).tolist()
        return [
            (group, slice(start, end))
            for group, (start, end) in enumerate(pairwise(bounds))
            if start < end
        ]

    def _true_cells(self, targets: np.ndarray) -> np.ndarray:
        """Return the indices of each target's group and member in the flattened output scores."""
        groups = targets // self.branches
        members = targets - groups * self.branches
        return np.array([groups, self.branches + members], np.intp) * len(
            targets
        ) + np.arange(len(targets))

    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.classes + 1, self.width),
            (self.hidden, 2 * self.reach * self.width),
            (self.hidden, 1),
            (self.branches, self.hidden + 1),
            (self.branches, self.branches, self.hidden + 1),
        ]

    def _layers(self, weights: np.ndarray) -> _Layers:
        bounds = pairwise(accumulate(map(math.prod, self._shapes()), initial=0))
        return _Layers(
            *(
                weights[start:end].reshape(shape)
                for (start, end), shape in zip(bounds, self._shapes())
            )
        )


def _iter_batches(indices: np.ndarray) -> Iterator[np.ndarray]:
    return (
        indices[start : start + BATCH_SIZE]
        for start in range(0, len(indices), BATCH_SIZE)
    )
