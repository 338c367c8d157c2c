"""Fit the rainfall contributed by one drop in each bin, using non-negative least squares.

The fit depends only on the 34 x 34 Gram matrix of the bins, the label and a constant column.
Spark computes this matrix in a single pass, and the solver needs no further scan of the data.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from rainspark.functions.energy import BIN_LOWER_ENERGIES
from rainspark.functions.values import all_finite
from rainspark.models.labels import attach_labels
from rainspark.operators.layout import bin_sql_expressions
from rainspark.schemas import BIN_COLUMNS, READING_KEY
from rainspark.session import create_local_dataframe

_RESULT_SCHEMA = "bin int, n bigint, default_weight double, weight double, rmse double"


def _compute_partial_gram(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    matrices = (np.column_stack(batch.columns) for batch in batches)
    flat_gram = np.ravel(sum((matrix.T @ matrix for matrix in matrices), 0.0))
    yield pa.record_batch({"cell": np.arange(flat_gram.size), "product": flat_gram})


def compute_gram_matrix(df: DataFrame) -> np.ndarray:
    """Return the Gram matrix `X.T @ X` of the columns, which must all be finite doubles."""
    num_columns = len(df.columns)
    partial_grams = df.mapInArrow(_compute_partial_gram, "cell bigint, product double")
    flat_gram = np.zeros(num_columns * num_columns)
    for cell, total in partial_grams.groupBy("cell").agg(F.sum("product")).collect():
        flat_gram[cell] = total
    return flat_gram.reshape(num_columns, num_columns)


def non_negative_least_squares(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimise `w @ gram @ w - 2 * target @ w` over `w >= 0` (Lawson-Hanson active-set method)."""
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1
    gram = gram / np.outer(scale, scale)
    target = target / scale
    weights = np.zeros(len(target))
    passive = np.zeros(len(target), dtype=bool)
    for _ in range(10 * len(target)):
        neg_gradient = np.where(passive, -np.inf, target - gram @ weights)
        if neg_gradient.max() <= 1e-12 * np.abs(target).max():
            return weights / scale
        passive[neg_gradient.argmax()] = True
        while passive.any():
            trial = np.zeros(len(target))
            trial[passive] = np.linalg.lstsq(
                gram[np.ix_(passive, passive)], target[passive]
            )[0]
            infeasible = np.flatnonzero(trial < 0)
            if not infeasible.size:
                weights = trial
                break
            step_sizes = weights[infeasible] / (weights[infeasible] - trial[infeasible])
            weights = np.maximum(weights + step_sizes.min() * (trial - weights), 0)
            passive[infeasible[step_sizes.argmin()]] = False
    raise ArithmeticError("the least-squares fit keeps changing which weights are zero")


def fit_dsd_weights(observations: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per drop bin with its `weight`, fitted on labelled, complete histograms."""
    bin_columns = BIN_COLUMNS["dsd"]
    histograms = observations.selectExpr(
        *READING_KEY,
        *map("{} as {}".format, bin_sql_expressions(observations, "dsd"), bin_columns)
    ).where(all_finite(bin_columns))
    training_df = attach_labels(histograms, labels).where(isnotnull("label"))
    gram = compute_gram_matrix(
        training_df.selectExpr(*bin_columns, "label", "1D as one")
    )

    num_bins = len(bin_columns)
    row_count = int(gram[-1, -1])
    if not row_count:
        return create_local_dataframe(observations.sparkSession, [], _RESULT_SCHEMA)
    weights = non_negative_least_squares(
        gram[:num_bins, :num_bins], gram[:num_bins, num_bins]
    )
    residual_coeffs = np.concatenate([weights, [-1.0, 0.0]])
    rmse = math.sqrt(max(residual_coeffs @ gram @ residual_coeffs, 0.0) / row_count)
    result = [
        (i, row_count, BIN_LOWER_ENERGIES[i], weights[i], rmse) for i in range(num_bins)
    ]
    return create_local_dataframe(observations.sparkSession, result, _RESULT_SCHEMA)
