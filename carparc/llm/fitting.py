"""Shared utilities for the small models: the logistic function, an optimiser and probability calibration."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray], learning_rate: float):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one gradient update to each parameter."""
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for parameter, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


@dataclass(frozen=True)
class Calibration:
    """A logistic curve that maps a model's raw scores to probabilities."""

    slope: float
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores.astype(np.float64) + self.intercept)


def fit_calibration(
    scores: np.ndarray, is_positive: np.ndarray, weights: np.ndarray | None = None
) -> Calibration:
    """Fit Platt scaling (1999) to at least one score. Label smoothing keeps the fit finite for separable classes."""
    weights = np.ones(len(scores)) if weights is None else weights
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    mean = float(scores.mean())
    std = max(float(scores.std()), 1e-9)
    inputs = np.column_stack([(scores - mean) / std, np.ones(len(scores))])

    def loss(coefs: np.ndarray) -> float:
        logits = inputs @ coefs
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    coefs = np.zeros(2)
    for _ in range(50):
        predicted = sigmoid(inputs @ coefs)
        hessian = (
            inputs.T * (weights * predicted * (1 - predicted))
        ) @ inputs + 1e-9 * np.eye(2)
        newton_step = np.linalg.solve(
            hessian, inputs.T @ (weights * (predicted - targets))
        )
        if np.abs(newton_step).max() < 1e-6:
            break
        coefs = min(
            (coefs - newton_step / 4**damping for damping in range(5)), key=loss
        )
    return Calibration(float(coefs[0] / std), float(coefs[1] - coefs[0] * mean / std))
