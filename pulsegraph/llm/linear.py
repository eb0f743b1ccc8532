"""Logistic regression for feature tables that fit in memory."""

from __future__ import annotations

import numpy as np

# Rows that are standardised at a time, so that fitting needs little more memory
# than the features themselves.
_ROWS = 2048


def probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


class Logistic:
    """Weights of a logistic model on standardised features."""

    def __init__(self, features: np.ndarray, target: np.ndarray, ridge: float = 1.0, steps: int = 12,
                 weight: np.ndarray | None = None):
        """Fit by Newton steps. Without two classes the model gives the share
        of the one that there is. A row counts ``weight`` times, by default once."""
        weight = np.ones(len(target)) if weight is None else weight
        parts = [slice(i, i + _ROWS) for i in range(0, len(features), _ROWS)]
        n = max(1, len(features))
        self.mean = sum((features[i].sum(0, dtype=float) for i in parts), np.zeros(features.shape[1])) / n
        spread = np.sqrt(sum((np.square(features[i] - self.mean).sum(0) for i in parts), 0 * self.mean) / n)
        self.scale = np.where(spread > 1e-9, spread, 1.0)
        share = ((weight * target).sum() + 0.5) / (weight.sum() + 1)
        self.weights = np.zeros(features.shape[1] + 1)
        self.weights[0] = np.log(share / (1 - share))
        penalty = np.full(len(self.weights), ridge)
        penalty[0] = 1e-3
        for _ in range(steps if 0 < target.sum() < len(target) else 0):
            gradient, curvature = -penalty * self.weights, np.diag(penalty)
            for i in parts:
                x = (features[i] - self.mean) / self.scale
                x = np.column_stack((np.ones(len(x)), x))
                p = probability(x @ self.weights)
                gradient += x.T @ (weight[i] * (target[i] - p))
                curvature += (x * (weight[i] * p * (1 - p))[:, None]).T @ x
            move = np.linalg.solve(curvature, gradient)
            self.weights += move * min(1.0, 5 / max(1e-12, np.abs(move).max()))
            if np.abs(move).max() < 1e-4:
                break

    def logits(self, features: np.ndarray) -> np.ndarray:
        slopes = self.weights[1:] / self.scale
        parts = [features[i:i + _ROWS] @ slopes for i in range(0, len(features), _ROWS)]
        return np.concatenate([np.zeros(0), *parts]) + self.weights[0] - self.mean @ slopes

    def predict(self, features: np.ndarray) -> np.ndarray:
        return probability(self.logits(features))


def out_of_fold(features: np.ndarray, target: np.ndarray, folds: np.ndarray, weight: np.ndarray | None = None,
                **options) -> np.ndarray:
    """Logits of rows from models that did not see their fold."""
    out = np.zeros(len(features))
    for fold in np.unique(folds):
        own = folds == fold
        rest = None if weight is None else weight[~own]
        out[own] = Logistic(features[~own], target[~own], weight=rest, **options).logits(features[own])
    return out
