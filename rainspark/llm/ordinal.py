"""Cumulative-link ordinal regression on sparse features.

Each row's score is the weighted sum of its features, and P(level <= k) is the logistic function
of `thresholds[k] - score` (McCullagh, "Regression Models for Ordinal Data", 1980). All thresholds
share the same weights, so the cumulative probabilities never cross.
"""

import numpy as np

from rainspark.llm.batches import counts_to_offsets

_MAX_ABS_THRESHOLD = 100.0
_BISECTION_STEPS = 32
_RIDGE_PENALTY = 0.01
_CONVERGENCE_TOLERANCE = 1e-4


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute 1 / (1 + exp(-x)) without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def level_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability of each level, with one row per score."""
    return np.diff(logistic(thresholds - scores[:, None]), prepend=0, append=1)


def fit_ordinal(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    levels: np.ndarray,
    num_features: int,
    sparsity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds to `levels`, which must include every integer from 0 to its max.

    Features are a sparse matrix in COO format with `num_features` columns. Coordinate descent
    minimises the negative log-likelihood plus an L1 penalty weighted by `sparsity` and a small
    ridge penalty.
    """
    order = np.argsort(columns, kind="stable")
    rows, values = rows[order], values[order]
    offsets = counts_to_offsets(np.bincount(columns, minlength=num_features))
    weights = np.zeros(num_features)
    trust_radius = np.ones(num_features)
    scores = np.zeros(len(levels))
    cutpoints = np.array([-np.inf, *range(levels.max()), np.inf])
    _fit_thresholds(cutpoints, scores, levels)

    loss = np.inf
    while True:
        for column in range(num_features):
            row_idx, x = (
                array[offsets[column] : offsets[column + 1]] for array in (rows, values)
            )
            upper = logistic(cutpoints[levels[row_idx] + 1] - scores[row_idx])
            lower = logistic(cutpoints[levels[row_idx]] - scores[row_idx])
            gradient = x @ (1 - upper - lower) + _RIDGE_PENALTY * weights[column]
            hessian = (x * x) @ (
                upper * (1 - upper) + lower * (1 - lower)
            ) + _RIDGE_PENALTY
            newton_weight = weights[column] - gradient / hessian
            proposed_step = (
                np.sign(newton_weight)
                * max(abs(newton_weight) - sparsity / hessian, 0.0)
                - weights[column]
            )
            if proposed_step:
                # Newton steps overshoot where curvature is low, so clip each to a trust region.
                step = min(
                    max(proposed_step, -trust_radius[column]), trust_radius[column]
                )
                trust_radius[column] = min(
                    max(2 * abs(step), trust_radius[column] / 2), 1.0
                )
                weights[column] += step
                scores[row_idx] += step * x
        _fit_thresholds(cutpoints, scores, levels)
        likelihoods = logistic(cutpoints[levels + 1] - scores) - logistic(
            cutpoints[levels] - scores
        )
        penalty = (
            sparsity * np.abs(weights).sum() + _RIDGE_PENALTY / 2 * weights @ weights
        )
        previous_loss = loss
        loss = penalty - np.log(likelihoods.clip(min=1e-300)).sum()
        if previous_loss - loss <= _CONVERGENCE_TOLERANCE * loss:
            return weights, cutpoints[1:-1]


def _fit_thresholds(
    cutpoints: np.ndarray, scores: np.ndarray, levels: np.ndarray
) -> None:
    """Fit each inner cutpoint in place by bisection between its neighbours, preserving order."""
    for k in range(1, len(cutpoints) - 1):
        scores_below = scores[levels == k - 1]
        scores_above = scores[levels == k]
        low, high = np.clip(
            cutpoints[[k - 1, k + 1]], -_MAX_ABS_THRESHOLD, _MAX_ABS_THRESHOLD
        )
        for _ in range(_BISECTION_STEPS):
            cutpoints[k] = (low + high) / 2
            gradient = (
                logistic(cutpoints[k] - scores_above).sum()
                - logistic(scores_below - cutpoints[k]).sum()
            )
            gradient += len(scores_above) / np.expm1(cutpoints[k + 1] - cutpoints[k])
            gradient -= len(scores_below) / np.expm1(cutpoints[k] - cutpoints[k - 1])
            low, high = (low, cutpoints[k]) if gradient > 0 else (cutpoints[k], high)
