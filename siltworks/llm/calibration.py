"""Probability calibration for raw model scores."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_NEWTON_STEPS = 100


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def log_odds(positives: float, negatives: float) -> float:
    """Return the log odds, smoothed by adding 0.5 to each count so the result is always finite."""
    return float(np.log((positives + 0.5) / (negatives + 0.5)))


def fit_logistic(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a slope and intercept by Platt scaling. Label smoothing keeps both finite for separable classes.

    Uninformative or negatively correlated scores give a constant prediction at the positive class rate.
    """
    positives = counts @ labels
    negatives = counts @ (1 - labels)
    baseline = 0.0, log_odds(positives, negatives)
    if not positives or not negatives or not np.ptp(scores):
        return baseline
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.column_stack([scores, np.ones(len(scores))])
    weights = np.array(baseline)

    def loss(candidate: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, design @ candidate) - targets * (design @ candidate)
        )

    for _ in range(_NEWTON_STEPS):
        predictions = sigmoid(design @ weights)
        hessian = design.T @ (
            design * (counts * predictions * (1 - predictions))[:, None]
        ) + 1e-12 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (counts * (targets - predictions)))
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return (float(weights[0]), float(weights[1])) if weights[0] > 0 else baseline


@dataclass(frozen=True)
class IsotonicCurve:
    """An isotonic regression curve, linearly interpolated between the mean scores of its pooled blocks."""

    scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> Self:
        """Fit with the pool adjacent violators algorithm (PAVA). Empty input gives a constant zero curve."""
        unique_scores, inverse, counts = np.unique(
            scores, return_inverse=True, return_counts=True
        )
        blocks: list[tuple[float, float, float]] = []
        for count, positives, score_sum in zip(
            counts, np.bincount(inverse, labels), unique_scores * counts
        ):
            while blocks and blocks[-1][1] * count >= positives * blocks[-1][0]:
                previous = blocks.pop()
                count = count + previous[0]
                positives = positives + previous[1]
                score_sum = score_sum + previous[2]
            blocks.append((count, positives, score_sum))
        counts, positives, score_sums = np.array(blocks or [(1.0, 0.0, 0.0)]).T
        return cls(score_sums / counts, positives / counts)

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)
