"""Gradient descent utilities shared by the classifiers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def softplus(logits: np.ndarray) -> np.ndarray:
    """Return log(1 + exp(logits)), the logistic loss for a negative label."""
    return np.logaddexp(0, logits)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float):
        self._state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._rate, self._n_steps = rate, 0

    def step(self, gradients: Sequence[np.ndarray], scale: float = 1.0) -> None:
        self._n_steps += 1
        rate = (
            scale
            * self._rate
            * (1 - 0.999**self._n_steps) ** 0.5
            / (1 - 0.9**self._n_steps)
        )
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)
