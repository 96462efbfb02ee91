"""Small numpy pieces shared by the models trained here."""

from __future__ import annotations

import numpy as np


class Adam:
    """Adam steps on a dict of float32 arrays, in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float = 3e-3):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        scale = self.rate * np.sqrt(1 - 0.999 ** self.steps) / (1 - 0.9 ** self.steps)
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.weights[k] -= (scale * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def platt(logits: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """(slope, shift) that turn logits into calibrated log odds, fitted with
    Newton steps and smoothed targets; the slope stays positive."""
    positive, negative = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (negative + 2))
    x = np.stack([logits, np.ones_like(logits)], axis=1).astype(float)
    w = np.array([1.0, 0.0])
    for _ in range(rounds):
        p = sigmoid(x @ w)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (p - target) + 1e-3 * (w - [1.0, 0.0]))
        w -= np.clip(step, -1, 1)
        w[0] = max(w[0], 1e-3)
    return float(w[0]), float(w[1])
