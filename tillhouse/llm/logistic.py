"""Logistic regression on sparse rows, for a training sample that fits in memory."""

from collections import deque
from collections.abc import Callable

import numpy as np

from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.labelled import sigmoid


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the L-BFGS search direction from recent (step, gradient difference) pairs."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction = direction + step * (
            alphas.pop() - grad_diff @ direction / (step @ grad_diff)
        )
    return direction


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], num_params: int
) -> np.ndarray:
    """Return the minimizer of a strictly convex ``objective`` that returns (value, gradient)."""
    point = np.zeros(num_params)
    history = deque(maxlen=10)
    value, gradient = objective(point)
    while -gradient @ (step := _lbfgs_direction(gradient, history)) > 1e-6 * (
        1 + value
    ):
        while (trial := objective(point + step))[0] > value + 1e-4 * (gradient @ step):
            step = step / 2
        history.append((step, trial[1] - gradient))
        point, (value, gradient) = point + step, trial
    return point


def fit_logistic(
    columns: RaggedArray,
    values: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias with an L2 ``penalty`` to sparse rows of ``columns`` and ``values``.

    The bias is regularized just enough to stay finite when all labels are the same.
    """
    rows = columns.rows
    penalties = np.append(np.full(num_features, penalty), 0.01)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = (
            columns.with_values(values * weights[columns.values]).sums() + weights[-1]
        )
        errors = sigmoid(log_odds) - labels
        loss = (np.logaddexp(0, log_odds) - labels * log_odds).sum()
        gradient = np.append(
            np.bincount(columns.values, values * errors[rows], num_features),
            errors.sum(),
        )
        return loss + penalties @ weights**2 / 2, gradient + penalties * weights

    weights = _minimize(objective, num_features + 1)
    return weights[:-1], float(weights[-1])
