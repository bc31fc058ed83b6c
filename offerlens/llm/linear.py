"""Linear classifiers trained by dual coordinate descent on a bounded set of rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def rows_of(lists: pa.ChunkedArray) -> list[np.ndarray]:
    """The lists of a column without nulls, as views of their shared memory."""
    return [v for c in lists.chunks for v in np.split(c.flatten().to_numpy(), np.cumsum(c.value_lengths().to_numpy())[:-1]) if len(c)]


def fit_hinge(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, size: int, costs: np.ndarray, epochs: int = 20) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss; the last weight is the bias.

    ``rows`` are sparse: positions (below ``size``) and values. ``signs`` are +1 or -1, ``costs`` weigh the
    loss of each row. Each step solves the dual problem exactly for one row.
    """
    weights = np.zeros(size + 1)
    alphas = np.zeros(len(rows))
    curves = [float(v @ v) + 1.0 + 0.5 / c for (_, v), c in zip(rows, costs)]
    order = np.random.default_rng(11)
    for _ in range(epochs):
        largest = 0.0
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            slope = signs[i] * (weights[at] @ values + weights[-1]) - 1.0 + alphas[i] * 0.5 / costs[i]
            new = max(0.0, alphas[i] - slope / curves[i])
            step = (new - alphas[i]) * signs[i]
            if step:
                alphas[i] = new
                weights[at] += step * values
                weights[-1] += step
                largest = max(largest, abs(step))
        if largest < 1e-4:
            break
    return weights


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (logistic fit by Newton steps)."""
    if not len(margins) or labels.min() == labels.max():
        return 1.0, 0.0
    x = np.c_[margins, np.ones(len(margins))]
    target = np.where(labels > 0, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    fit = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (target - p))
        fit += step
        if np.abs(step).max() < 1e-8:
            break
    return float(fit[0]), float(fit[1])
