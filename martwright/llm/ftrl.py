"""Sparse multinomial logistic regression trained with FTRL-Proximal (McMahan et al., KDD 2013)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format with ``height`` rows, sorted by row."""

    height: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix that has one row per feature."""
        sums = [
            np.bincount(self.rows, self.values * column[self.features], self.height)
            for column in weights.T
        ]
        return np.stack(sums, axis=1)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-Regularised-Leader optimiser with per-weight learning rates and elastic net."""

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self,
        examples: SparseRows,
        labels: np.ndarray,
        shape: tuple[int, int],
        seed: int = 0,
    ) -> np.ndarray:
        """Fit a (features, classes) weight matrix. The L1 penalty leaves most weights exactly 0."""
        z = np.zeros(shape, np.float32)
        grad_sq_sum = np.zeros(shape, np.float32)
        row_offsets = np.searchsorted(examples.rows, np.arange(examples.height + 1))
        rng = np.random.default_rng(seed)
        for _ in range(self.epochs):
            for row in rng.permutation(examples.height):
                entries = slice(row_offsets[row], row_offsets[row + 1])
                features = examples.features[entries]
                values = examples.values[entries]
                active_z = z.take(features, 0)
                active_sq_sum = grad_sq_sum.take(features, 0)
                weights = self._leader(active_z, active_sq_sum)
                error = softmax(values @ weights)
                error[labels[row]] -= 1
                gradient = values[:, None] * error
                grad_sq_sum[features] = new_sq_sum = active_sq_sum + gradient**2
                sigma = (np.sqrt(new_sq_sum) - np.sqrt(active_sq_sum)) / self.alpha
                z[features] = active_z + gradient - sigma * weights
        return self._leader(z, grad_sq_sum)

    def _leader(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        thresholded_z = z - z.clip(-self.l1, self.l1)
        return -thresholded_z / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out examples, or 1 if there are none.

    Targets are smoothed as in Platt scaling, so perfect predictions do not drive it to zero.
    """
    num_examples, num_classes = logits.shape
    if num_examples == 0:
        return 1.0
    targets = (np.eye(num_classes)[labels] * num_examples + 1) / (
        num_examples + num_classes
    )

    def log_loss(temperature: float) -> float:
        return -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()

    return float(min(np.geomspace(1 / 16, 16, 161), key=log_loss))
