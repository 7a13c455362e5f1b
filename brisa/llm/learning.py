"""Optimisation utilities shared by the two classifiers."""

from __future__ import annotations

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: np.ndarray, learning_rate: float | np.ndarray) -> None:
        self.weights = weights
        self.rate = learning_rate
        self.steps = 0
        self.mean = np.zeros_like(weights)
        self.square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        """Update the moment estimates with ``gradient`` and take one descent step."""
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient**2 - self.square)
        gradient_rms = np.sqrt(self.square / (1 - 0.99**self.steps))
        self.weights -= (
            self.rate * self.mean / (1 - 0.9**self.steps) / (gradient_rms + 1e-9)
        )
