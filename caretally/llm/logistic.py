"""L2-regularised logistic regression on the sparse features of a bounded sample."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 30
_CONJUGATE_GRADIENT_STEPS = 25


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(logits / 2))


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @staticmethod
    def of(dense: np.ndarray) -> SparseMatrix:
        """Build a sparse matrix from a dense two-dimensional array."""
        rows, columns = np.nonzero(dense)
        return SparseMatrix(rows, columns, dense[rows, columns], dense.shape)

    def beside(self, other: SparseMatrix) -> SparseMatrix:
        """Stack this matrix horizontally with ``other``, which must have the same number of rows."""
        return SparseMatrix(
            np.concatenate([self.rows, other.rows]),
            np.concatenate([self.columns, other.columns + self.shape[1]]),
            np.concatenate([self.values, other.values]),
            (self.shape[0], self.shape[1] + other.shape[1]),
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def column_sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Return the row-weighted sum of each column, with values raised to ``power``."""
        return np.bincount(
            self.columns, self.values**power * row_weights[self.rows], self.shape[1]
        )


def fit_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: np.ndarray,
) -> np.ndarray:
    """Fit weights that minimise the weighted log loss plus ``l2_penalty * weight**2 / 2``, using truncated Newton."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features.times(weights)
        return (sample_weights * (np.logaddexp(0, logits) - targets * logits)).sum() + (
            l2_penalty * weights**2
        ).sum() / 2

    def compute_newton_step(weights: np.ndarray) -> np.ndarray:
        probabilities = sigmoid(features.times(weights))
        curvature = sample_weights * probabilities * (1 - probabilities)
        return _solve_conjugate_gradient(
            lambda vector: features.column_sums(curvature * features.times(vector))
            + l2_penalty * vector,
            features.column_sums(sample_weights * (targets - probabilities))
            - l2_penalty * weights,
            features.column_sums(curvature, power=2) + l2_penalty,
        )

    weights = np.zeros(features.shape[1])
    current_loss = compute_loss(weights)
    for _ in range(_NEWTON_STEPS):
        step = compute_newton_step(weights)
        while (new_loss := compute_loss(weights + step)) > current_loss:
            step /= 2
        weights, improvement, current_loss = (
            weights + step,
            current_loss - new_loss,
            new_loss,
        )
        if improvement <= 1e-4 * current_loss:
            break
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite system by conjugate gradients with a Jacobi (diagonal) preconditioner."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    initial_error = error = residual @ direction
    for _ in range(_CONJUGATE_GRADIENT_STEPS):
        if error <= 1e-3 * initial_error:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    return solution
