"""Multinomial logistic regression on sparse rows, with probability calibration."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from twinrank.llm.batches import Ragged, concat_ranges


@dataclass(frozen=True)
class SparseRows:
    """Sparse rows of feature indices and their values. Every row must be non-empty."""

    features: Ragged
    values: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        """Return the rows at ``indices``, in that order."""
        starts = self.features.offsets[indices]
        sizes = self.features.offsets[indices + 1] - starts
        entries = concat_ranges(starts, sizes)
        return type(self)(
            Ragged.of_sizes(self.features.values[entries], sizes), self.values[entries]
        )

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one per stored entry, within each row."""
        return np.add.reduceat(values, self.features.offsets[:-1])

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Return logits of shape (rows, classes) for ``weights`` of shape (classes, features)."""
        features = self.features.values
        return np.stack(
            [self.row_sums(self.values * row[features]) for row in weights], axis=1
        )


@dataclass(frozen=True)
class Ftrl:
    """The FTRL-Proximal (follow the regularised leader) optimiser (McMahan et al., 2013).

    ``alpha`` and ``beta`` set the per-coordinate learning rate. In the elastic net penalty, ``l1``
    keeps weights at exactly zero until their accumulated gradient exceeds it, and ``l2`` shrinks
    the rest. Training runs for ``epochs`` passes, or more if needed to see ``min_rows`` rows.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3
    min_rows: int = 2048
    batch_rows: int = 16

    def fit(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        train_idx: np.ndarray,
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Train on the ``train_idx`` rows and return weights of ``shape`` (classes, features)."""
        z = np.zeros(shape, np.float32)
        sq_grads = np.zeros(shape, np.float32)
        rng = np.random.default_rng(0)
        epochs = max(self.epochs, self.min_rows // len(train_idx))
        order = np.concatenate([rng.permutation(train_idx) for _ in range(epochs)])
        for start in range(0, len(order), self.batch_rows):
            batch_idx = order[start : start + self.batch_rows]
            batch = rows.take(batch_idx)
            active, columns = np.unique(batch.features.values, return_inverse=True)
            dense = np.zeros((len(batch_idx), len(active)), np.float32)
            dense[batch.features.owners, columns] = batch.values

            old_sq = sq_grads[:, active]
            weights = self._leader(z[:, active], old_sq)
            errors = softmax(dense @ weights.T)
            errors[np.arange(len(batch_idx)), labels[batch_idx]] -= 1
            gradient = errors.T @ dense
            sq_grads[:, active] = new_sq = old_sq + gradient**2
            z[:, active] += (
                gradient - (np.sqrt(new_sq) - np.sqrt(old_sq)) / self.alpha * weights
            )
        return self._leader(z, sq_grads)

    def _leader(self, z: np.ndarray, sq_grads: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss.

        ``z`` and ``sq_grads`` are the running sums of adjusted and squared gradients.
        """
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(sq_grads)) / self.alpha + self.l2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out logits (Guo et al., 2017).

    Label smoothing adds one pseudo-error to avoid overconfidence on a perfectly classified sample,
    and a prior keeps the result near 1 for small samples.
    """
    n_rows, n_classes = logits.shape
    smoothing = 1 / (n_rows + 2)
    targets = np.eye(n_classes)[labels] * (1 - smoothing) + smoothing / n_classes

    def loss(temperature: float) -> float:
        probabilities = softmax(logits.astype(float) / temperature)
        return 2 * np.log(temperature) ** 2 - np.sum(
            targets * np.log(probabilities + 1e-300)
        )

    return float(min(np.geomspace(0.02, 20, 241), key=loss))
