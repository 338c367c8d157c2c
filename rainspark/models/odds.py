"""Estimate the odds ratio of missed rain for each sensor fault, controlling for the others."""

import numpy as np
from pyspark.sql import DataFrame

from rainspark.schemas import SENSORS
from rainspark.session import create_local_dataframe

_MAX_STEPS = 200
_STEP_TOLERANCE = 1e-10


def fit_ridge_logistic(
    design_matrix: np.ndarray, trials: np.ndarray, events: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the total log loss of grouped outcomes plus `penalty` / 2 times the squared L2 norm.

    Uses a damped Newton's method, so it converges from any starting point.
    """
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_STEPS):
        # Compute `q` directly, since `1 - p` loses precision when nearly all trials are events.
        p, q = (
            1 / (1 + np.exp(sign * design_matrix @ coefficients)) for sign in (-1, 1)
        )
        residuals = (trials - events) * p - events * q
        gradient = design_matrix.T @ residuals + penalty * coefficients
        hessian = (design_matrix.T * (trials * p * q)) @ design_matrix
        step = np.linalg.solve(hessian + penalty * np.eye(len(coefficients)), gradient)
        step_norm = np.abs(step).sum()
        if step_norm < _STEP_TOLERANCE:
            return coefficients
        coefficients -= step * np.log1p(step_norm) / step_norm
    raise ArithmeticError(f"the logistic fit has not settled after {_MAX_STEPS} steps")


def fit_missed_rain_odds(patterns_df: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit a logistic regression of missed rain to `count_fault_patterns` output (at most 64 rows).

    The L2 penalty, which also applies to the intercept, keeps the odds ratio finite for sensors
    that rarely fail.
    """
    rows = patterns_df.select("hours", "missed", *SENSORS).collect()
    data = np.array(rows, dtype=float).reshape(len(rows), 2 + len(SENSORS))
    hours, missed = data[:, 0], data[:, 1]
    design_matrix = np.column_stack([np.ones(len(rows)), data[:, 2:]])
    coefficients = fit_ridge_logistic(design_matrix, hours, missed, penalty)
    columns = (
        (hours @ design_matrix).astype(np.int64),
        coefficients,
        np.exp(coefficients),
    )
    return create_local_dataframe(
        patterns_df.sparkSession,
        zip(("intercept", *SENSORS), *columns, strict=True),
        "term string, hours bigint, coefficient double, odds_ratio double",
    )
