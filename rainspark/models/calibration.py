"""Calibrate device rainfall against gauges with least absolute deviations (LAD) regression.

Gauge data contains outliers that would skew a least-squares fit. The fit follows Park and
Klabjan (2016), "An aggregate and iterative disaggregate algorithm with proven optimality in
machine learning". Spark aggregates the pairs into the centroids of a bounded grid of cells, and
the optimal fit to those centroids gives a lower bound on any line's error on the pairs. Cells are
then split along the fitted line, which gives its exact error. Iteration stops when that error
converges to the lower bound.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, expr, greatest, least, lit, rint, struct

from rainspark.operators.joins import lookup_join
from rainspark.session import materialize

RELATIVE_GAP = 2e-4
ABSOLUTE_GAP = 1e-7
MAX_PASSES = 100

# Grid spacing is linear below the gauge resolution and logarithmic above it.
_RESOLUTION_MM = 0.1
_CELLS_PER_LOG_UNIT = 16
_MAX_CELL_INDEX = 200

_STATE_SCHEMA = (
    "precip_version string, pairs bigint, mae_before double, intercept double, slope double, "
    "mae_after double, settled boolean, intercepts array<double>, slopes array<double>"
)


def _minimize_convex(cost: Callable[[float], float], start: float) -> float:
    """Minimise a convex function by bracketing the minimum, then running a ternary search."""
    bounds = []
    for direction in (-1.0, 1.0):
        previous, step = start, direction
        while cost(start + step) < cost(previous) * (1 - 1e-12):
            previous, step = start + step, 2 * step
        bounds.append(start + step)
    low, high = bounds
    while not math.isclose(low, high, rel_tol=1e-13, abs_tol=1e-13):
        left = low + (high - low) / 3
        right = high - (high - low) / 3
        low, high = (low, right) if cost(left) < cost(right) else (left, high)
    return (low + high) / 2


def fit_lad_line(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Return the intercept and slope of a weighted LAD fit. Intended for a few thousand points."""

    def fit_intercept(slope: float) -> float:
        residuals = y - slope * x
        order = np.argsort(residuals)
        return residuals[
            order[np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)]
        ]

    def cost(slope: float) -> float:
        return weights @ np.abs(y - slope * x - fit_intercept(slope))

    slope = _minimize_convex(cost, 1.0) if np.ptp(x) > 0 else 1.0
    return float(fit_intercept(slope)), slope


def _refit_release(cells: pd.DataFrame) -> pd.DataFrame:
    """Score the candidate lines on one model release's grid cells and fit the next candidate."""
    x, y, pair_counts = (cells[name].to_numpy() for name in ("x", "y", "pairs"))
    first_row = cells.iloc[0]
    candidates = list(zip(first_row.intercepts, first_row.slopes, strict=True))

    def mae(line: tuple[float, float]) -> float:
        return np.average(np.abs(y - (line[0] + line[1] * x)), weights=pair_counts)

    best_line = min(candidates, key=mae)
    new_line = fit_lad_line(x, y, pair_counts)
    converged = mae(best_line) <= mae(new_line) * (1 + RELATIVE_GAP) + ABSOLUTE_GAP
    intercepts, slopes = map(list, zip(*candidates, new_line, strict=True))
    state = (
        pair_counts.sum(),
        mae(candidates[0]),
        *best_line,
        mae(best_line),
        converged,
        intercepts,
        slopes,
    )
    return pd.DataFrame([(first_row.precip_version, *state)])


def _grid_position(col_name: str) -> Column:
    position = rint(asinh(col(col_name) / _RESOLUTION_MM) * _CELLS_PER_LOG_UNIT)
    return greatest(lit(-_MAX_CELL_INDEX), least(position, lit(_MAX_CELL_INDEX)))


def _aggregate_grid_cells(points_df: DataFrame) -> DataFrame:
    """Aggregate points into centroids by grid position and side of each candidate line."""
    sides = expr("zip_with(intercepts, slopes, (a, b) -> ref_precip > a + b * precip)")
    cell = struct(_grid_position("precip"), _grid_position("ref_precip"), sides).alias(
        "cell"
    )
    return (
        points_df.groupBy("precip_version", "intercepts", "slopes", cell)
        .agg(
            F.sum("count").alias("pairs"),
            expr("sum(count * precip) / sum(count)").alias("x"),
            expr("sum(count * ref_precip) / sum(count)").alias("y"),
        )
        .drop("cell")
    )


def fit_gauge_calibration(pairs_df: DataFrame) -> DataFrame:
    """Fit a line per model release to the `build_gauge_pairs` rows where the device reported rain.

    `mae_after` is guaranteed to be within `RELATIVE_GAP` and `ABSOLUTE_GAP` of the optimum.
    """
    wet_df = pairs_df.where("precip > 0")
    points_df = materialize(
        wet_df.groupBy("precip_version", "precip", "ref_precip").count()
    )
    with_lines_df = points_df.withColumns(
        {"intercepts": lit([0.0]), "slopes": lit([1.0])}
    )
    for _ in range(MAX_PASSES):
        cells_by_release = _aggregate_grid_cells(with_lines_df).groupBy(
            "precip_version"
        )
        state_df = materialize(
            cells_by_release.applyInPandas(_refit_release, _STATE_SCHEMA)
        )
        if state_df.where("not settled").isEmpty():
            return state_df.drop("settled", "intercepts", "slopes")
        lines_df = state_df.select("precip_version", "intercepts", "slopes")
        with_lines_df = lookup_join(
            points_df, lines_df, ["precip_version"], "inner", match_nulls=True
        )
    raise ArithmeticError(f"the calibration did not settle in {MAX_PASSES} passes")
