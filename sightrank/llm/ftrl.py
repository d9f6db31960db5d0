"""Sparse linear models trained by follow-the-regularised-leader with an elastic-net penalty."""

from __future__ import annotations

import numpy as np


class Ftrl:
    """Weights of ``features`` rows for ``outputs`` scores, each with a learning rate of its own.

    A weight stays exactly 0 until its gradients add up to more than ``l1``.
    """

    def __init__(self, features: int, outputs: int, alpha: float, beta: float, l1: float, l2: float) -> None:
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros((features, outputs))
        self.n = np.zeros((features, outputs))

    def weights(self, rows) -> np.ndarray:
        z = self.z[rows]
        rate = (self.beta + np.sqrt(self.n[rows])) / self.alpha + self.l2
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / rate

    def learn(self, rows, weights: np.ndarray, gradient: np.ndarray) -> None:
        """Take in one example's gradient at ``weights``; ``rows`` hold no feature twice."""
        n = self.n[rows]
        grown = n + gradient**2
        self.z[rows] += gradient - (np.sqrt(grown) - np.sqrt(n)) / self.alpha * weights
        self.n[rows] = grown


def softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis."""
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)
