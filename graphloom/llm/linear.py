"""Logistic regression on a bounded training sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40.0, 40.0)))


def logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1.0 - 1e-6)
    return np.log(p / (1.0 - p))


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights + self.bias


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3,
                 steps: int = 300) -> LinearModel:
    """Fit ``P(y = 1)`` by accelerated gradient steps; ``y`` may be soft.

    Columns are scaled to unit variance for the fit; the returned weights apply
    to the columns as given.  Without rows the model answers one half.
    """
    rows, columns = x.shape
    if rows == 0:
        return LinearModel(np.zeros(columns), 0.0)
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale = np.where(scale > 1e-9, scale, np.inf)   # constant columns drop out
    z = np.hstack([(x - mean) / scale, np.ones((rows, 1))]).astype(np.float32)
    probe = np.ones(columns + 1, np.float32)
    for _ in range(20):                             # largest curvature
        probe = z.T @ (z @ probe) / rows
        size = float(np.linalg.norm(probe))
        probe /= size
    rate = 1.0 / (0.3 * size + ridge)
    w = look = np.zeros(columns + 1, np.float32)
    decay = np.append(np.full(columns, ridge), 0.0).astype(np.float32)
    for step in range(steps):
        gradient = z.T @ (sigmoid(z @ look) - y).astype(np.float32) / rows
        ahead = look - rate * (gradient + decay * look)
        look = ahead + (step / (step + 3.0)) * (ahead - w)
        w = ahead
    weights = w[:-1] / scale
    return LinearModel(weights, float(w[-1] - weights @ mean))
