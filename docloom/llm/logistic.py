"""Sparse multinomial logistic regression with FTRL-Proximal training and temperature scaling."""

from dataclasses import dataclass
from itertools import batched

import numpy as np

from docloom.llm.features import SparseRows


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularized-leader with per-weight learning rates and elastic-net penalties (McMahan et al., 2013).

    The L1 penalty keeps a weight at exactly zero until its accumulated gradient exceeds ``l1`` in magnitude.
    """

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.001
    epochs: int = 3
    batch_size: int = 16

    def fit(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        num_features: int,
        num_classes: int,
        seed: int = 0,
    ) -> np.ndarray:
        """Fit and return a ``(num_classes, num_features)`` weight matrix. Labels must be in ``[0, num_classes)``."""
        linear_terms, grad_sq_sums = np.zeros(
            (2, num_classes, num_features), np.float32
        )
        rng = np.random.default_rng(seed)
        for _ in range(self.epochs):
            for batch_idx in map(
                np.array, batched(rng.permutation(len(rows)), self.batch_size)
            ):
                batch = rows.take(batch_idx)
                active_features, inverse_idx = np.unique(
                    batch.features, return_inverse=True
                )
                batch = SparseRows(batch.offsets, inverse_idx, batch.values)
                old_sums = grad_sq_sums[:, active_features]
                weights = self._leader(linear_terms[:, active_features], old_sums)
                errors = softmax(compute_logits(batch, weights))
                errors[np.arange(len(batch_idx)), labels[batch_idx]] -= 1
                gradient = np.stack(
                    [
                        batch.transposed_dot(error, len(active_features))
                        for error in errors.T
                    ]
                )
                grad_sq_sums[:, active_features] = new_sums = old_sums + gradient**2
                linear_terms[:, active_features] += (
                    gradient
                    - (np.sqrt(new_sums) - np.sqrt(old_sums)) / self.alpha * weights
                )
        return self._leader(linear_terms, grad_sq_sums)

    def _leader(self, linear_terms: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        """Compute the weights that minimize the cumulative linearized loss plus regularization."""
        soft_thresholded = linear_terms - np.clip(linear_terms, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )


def compute_logits(rows: SparseRows, weights: np.ndarray) -> np.ndarray:
    """Compute the class logits for each sparse row."""
    return np.column_stack([rows.dot(class_weights) for class_weights in weights])


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that maximizes the likelihood of the holdout labels (Guo et al., 2017).

    Labels are smoothed with a pseudocount of one error, so a model with no holdout errors does not become
    overconfident. Returns 1 if there are no examples or fewer than two classes.
    """
    num_examples, num_classes = logits.shape
    if not num_examples or num_classes < 2:
        return 1.0
    smoothing = 1 / (num_examples + 2)
    targets = np.where(
        np.arange(num_classes) == labels[:, None],
        1 - smoothing,
        smoothing / (num_classes - 1),
    )
    # The loss is convex in the inverse temperature, so bisect on the sign of its gradient.
    low, high = 0.01, 100.0
    for _ in range(40):
        mid = (low * high) ** 0.5
        is_overconfident = np.sum((softmax(logits / mid) - targets) * logits) > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return mid
