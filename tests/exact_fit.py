"""An independent exact logistic-regression fit in NumPy, for comparisons."""

from __future__ import annotations

import numpy as np


def newton_fit(x: np.ndarray, y: np.ndarray, iterations: int = 100) -> np.ndarray:
    """Exact unpenalised logistic MLE with intercept, on standardised columns."""
    mu, sd = x.mean(0), x.std(0)
    sd[sd == 0] = 1.0
    z = np.hstack([np.ones((len(x), 1)), (x - mu) / sd])
    w = np.zeros(z.shape[1])
    for _ in range(iterations):
        p = 1 / (1 + np.exp(-z @ w))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z, z.T @ (y - p))
        w += step
        if np.abs(step).max() < 1e-12:
            break
    weights = w[1:] / sd
    return np.concatenate([[w[0] - (weights * mu).sum()], weights])
