"""Sparse logistic regression on a bounded training sample."""

from dataclasses import dataclass

import numpy as np

_MAX_SWEEPS = 60
_TOLERANCE = 0.01
_SATURATION_MARGIN = 20.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def with_column(self, values: np.ndarray) -> "SparseMatrix":
        """Return a new matrix with ``values`` appended as the last column."""
        n_rows, n_columns = self.shape
        return SparseMatrix(
            np.append(self.rows, np.arange(n_rows)),
            np.append(self.columns, np.full(n_rows, n_columns)),
            np.append(self.values, values),
            (n_rows, n_columns + 1),
        )


@dataclass(frozen=True)
class LinearModel:
    """A model of log-odds as a weighted sum of features plus an intercept."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, x: SparseMatrix) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return sigmoid(
            self.intercept
            + np.bincount(x.rows, x.values * self.weights[x.columns], x.shape[0])
        )


def fit_logistic(
    x: SparseMatrix,
    labels: np.ndarray,
    counts: np.ndarray,
    l1: float,
    l2: float,
    default_label: int,
) -> LinearModel:
    """Minimize the total log loss plus ``l1 * |w| + l2 * w**2 / 2`` using coordinate descent with Newton steps.

    ``counts`` holds the sample weights, where 0 excludes a row. If only one label is present, the model always
    predicts that label. With no training rows, it predicts ``default_label``.
    """
    n_samples, n_features = x.shape
    n_positive = counts @ labels
    n_negative = counts @ (1 - labels)
    if not n_positive or not n_negative:
        label = n_positive > 0 if n_positive or n_negative else default_label
        return LinearModel(
            np.zeros(n_features), _SATURATION_MARGIN if label else -_SATURATION_MARGIN
        )

    x = x.with_column(np.ones(n_samples))
    order = np.argsort(x.columns, kind="stable")
    column_entries = np.split(
        order, np.searchsorted(x.columns[order], np.arange(1, n_features + 1))
    )
    l1_penalties, l2_penalties = (
        np.append(np.full(n_features, penalty), 0.0) for penalty in (l1, l2)
    )
    weights = np.append(np.zeros(n_features), np.log(n_positive / n_negative))
    margins = np.full(n_samples, weights[-1])
    for _ in range(_MAX_SWEEPS):
        abs_gradient = np.abs(
            np.bincount(
                x.columns,
                x.values * (counts * (sigmoid(margins) - labels))[x.rows],
                n_features + 1,
            )
        )
        active = np.flatnonzero((weights != 0) | (abs_gradient > l1_penalties))
        previous_margins = margins.copy()
        for j in active[np.argsort(-abs_gradient[active], kind="stable")]:
            rows = x.rows[column_entries[j]]
            values = x.values[column_entries[j]]
            probs = sigmoid(margins[rows])
            weighted_values = values * counts[rows]
            gradient = (
                weighted_values @ (probs - labels[rows]) + l2_penalties[j] * weights[j]
            )
            hessian = (
                (weighted_values * values) @ (probs * (1 - probs))
                + l2_penalties[j]
                + 1e-9
            )
            newton_weight = weights[j] - gradient / hessian
            soft_thresholded = np.sign(newton_weight) * max(
                abs(newton_weight) - l1_penalties[j] / hessian, 0.0
            )
            # Trust region: the quadratic approximation is only local, so no margin may change by more than 1.
            max_step = 1 / max(np.abs(values).max(), 1e-9)
            step = min(max(soft_thresholded - weights[j], -max_step), max_step)
            weights[j] += step
            margins[rows] += step * values
        if np.abs(margins - previous_margins).max() < _TOLERANCE:
            break
    return LinearModel(weights[:-1], float(weights[-1]))
