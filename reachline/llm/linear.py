"""Linear models fitted with numpy on a bounded sample of feature rows."""

from __future__ import annotations

import numpy as np


def sigmoid(z):
    return 1.0 / (1.0 + np.exp(-np.clip(z, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, loss: str = "logistic", l2: float = 1e-3, steps: int = 300,
               weights: np.ndarray | None = None, pairs: np.ndarray | None = None,
               pair_penalty: float = 0.0) -> np.ndarray:
    """Weights of a linear separator of ``y`` in {0, 1}, the bias last.

    ``loss`` is ``logistic`` or ``hinge`` (squared hinge, a linear support
    vector machine). ``pairs`` holds differences between feature rows that
    should score alike; their squared score differences are penalised.
    Minimised by accelerated gradient descent.
    """
    n, d = x.shape
    x = np.hstack([x, np.ones((n, 1))])
    sign = np.where(y > 0, 1.0, -1.0)
    c = np.full(n, 1.0 / n) if weights is None else weights / weights.sum()
    penalty = np.full(d + 1, l2)
    penalty[-1] = l2 * 1e-2
    if pairs is not None and len(pairs):
        pairs = np.hstack([pairs, np.zeros((len(pairs), 1))])
    else:
        pairs = None

    def curvature(v):
        out = x.T @ (c * (x @ v)) * (0.25 if loss == "logistic" else 2.0) + penalty * v
        return out if pairs is None else out + 2 * pair_penalty / len(pairs) * (pairs.T @ (pairs @ v))

    v = np.ones(d + 1)
    for _ in range(20):
        v = curvature(v)
        top = np.linalg.norm(v)
        v = v / top
    step = 1.0 / (1.1 * top)

    w = z = np.zeros(d + 1)
    t = 1.0
    for _ in range(steps):
        margin = sign * (x @ z)
        slope = -sigmoid(-margin) if loss == "logistic" else -2.0 * np.maximum(0.0, 1.0 - margin)
        grad = x.T @ (c * sign * slope) + penalty * z
        if pairs is not None:
            grad += 2 * pair_penalty / len(pairs) * (pairs.T @ (pairs @ z))
        new = z - step * grad
        t_new = (1 + (1 + 4 * t * t) ** 0.5) / 2
        z = new + (t - 1) / t_new * (new - w)
        w, t = new, t_new
    return w
