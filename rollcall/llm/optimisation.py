"""Shared training utilities for the small models."""

from collections.abc import Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """In-place Adam optimiser whose learning rate decays linearly to zero over ``steps`` steps."""

    MEAN_MEMORY, SQUARE_MEMORY = 0.9, 0.99

    def __init__(
        self, weights: Sequence[np.ndarray], rate: float, steps: int, decay: float = 0
    ):
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._rates = enumerate(np.linspace(rate, 0, steps, endpoint=False), start=1)
        self._decay = decay

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        t, rate = next(self._rates)
        for (weights, exp_avg, exp_avg_sq), gradient in zip(self._states, gradients):
            exp_avg += (1 - self.MEAN_MEMORY) * (gradient - exp_avg)
            exp_avg_sq += (1 - self.SQUARE_MEMORY) * (gradient**2 - exp_avg_sq)
            denom = np.sqrt(exp_avg_sq / (1 - self.SQUARE_MEMORY**t)) + 1e-8
            weights -= rate * (
                exp_avg / (1 - self.MEAN_MEMORY**t) / denom + self._decay * weights
            )
