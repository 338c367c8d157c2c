"""Evaluate the rainfall model with early-stopping error curves and cross-validation by device."""

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import product
from statistics import fmean

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, isnotnull, lit, map_from_arrays

from rainspark.models.boosted import (
    COMPACT_PARAMS,
    PRODUCTION_PARAMS,
    BoostingParams,
    RainModel,
)
from rainspark.models.labels import TEST, TRAIN, filter_by_split
from rainspark.operators.joins import lookup_join
from rainspark.operators.windows import add_running_aggregates
from rainspark.session import create_local_dataframe, stage_as_parquet

_ERROR_CURVE_SCHEMA = (
    "trees int, train_rows bigint, test_rows bigint, train_mae double, test_mae double, "
    "best boolean"
)
_CV_RESULT_SCHEMA = (
    "max_depth int, fold int, train_rows bigint, test_rows bigint, baseline_mae double, "
    "mae double, chosen boolean"
)
# Tree counts at which to check for early stopping before fitting the full model.
_SHORTER_FITS = (60, 150)
_MAX_PARALLEL_FITS = 6


def trees_until_stall(
    errors: Sequence[float], patience: int, min_gain: float
) -> int | None:
    """Return the tree count at which early stopping triggers, or None if it never does.

    It triggers once `patience` consecutive trees fail to improve on the lowest error so far by
    more than `min_gain`.
    """
    best_error, stalled_rounds = math.inf, 0
    for num_trees, error in enumerate(errors, start=1):
        stalled_rounds = 0 if error < best_error - min_gain else stalled_rounds + 1
        best_error = min(best_error, error)
        if stalled_rounds == patience:
            return num_trees
    return None


def compute_error_curve(
    examples_df: DataFrame,
    features: Sequence[str],
    params: BoostingParams = PRODUCTION_PARAMS,
    patience: int = 10,
    min_gain: float = 1e-4,
) -> DataFrame:
    """Compute training and test MAE by number of trees, with early stopping on the test error.

    `examples_df` is the materialized output of `split_examples`. The result is empty if either
    split is empty.
    """
    train_df = filter_by_split(examples_df, TRAIN)
    test_df = filter_by_split(examples_df, TEST)
    row_counts = (train_df.count(), test_df.count())
    if not all(row_counts):
        return create_local_dataframe(examples_df.sparkSession, [], _ERROR_CURVE_SCHEMA)
    for model in RainModel.fit_in_steps(train_df, features, _SHORTER_FITS, params):
        test_errors = model.errors_by_trees(test_df)
        if stop_at := trees_until_stall(test_errors, patience, min_gain):
            test_errors = test_errors[:stop_at]
            break
    best_num_trees = test_errors.index(min(test_errors)) + 1
    errors = enumerate(
        zip(model.errors_by_trees(train_df), test_errors, strict=False), start=1
    )
    rows = [(n, *row_counts, *maes, n == best_num_trees) for n, maes in errors]
    return create_local_dataframe(examples_df.sparkSession, rows, _ERROR_CURVE_SCHEMA)


def assign_folds(examples_df: DataFrame, num_folds: int) -> DataFrame:
    """Add `fold`, assigning whole devices to folds round-robin in code point order."""
    devices_df = stage_as_parquet(
        examples_df.select("device").distinct(), "devices"
    ).withColumn("one", lit(1))
    numbered_df = add_running_aggregates(
        devices_df, F.sum, {"number": "one"}, by=[], order=["device"]
    )
    folds_df = numbered_df.select(
        "device", ((col("number") - 1) % num_folds).cast("int").alias("fold")
    )
    return lookup_join(examples_df, folds_df, ["device"], "inner")


def _compute_training_medians(
    cv_df: DataFrame, train_counts: dict[int, int]
) -> dict[int, float]:
    """Compute each fold's exact median training label from cumulative counts of distinct labels."""
    train_sizes = map_from_arrays(
        lit(list(train_counts)), lit(list(train_counts.values()))
    )
    counts_df = (
        cv_df.select("fold", "label", explode(train_sizes).alias("held_out", "total"))
        .where("fold != held_out")
        .groupBy("held_out", "total", "label")
        .count()
    )
    counts_df = stage_as_parquet(counts_df, "labels")
    cumulative_df = add_running_aggregates(
        counts_df, F.sum, {"through": "count"}, by=["held_out"], order=["label"]
    )
    median_rows_df = cumulative_df.where(
        "2 * through >= total and 2 * (through - count) <= total"
    )
    return dict(median_rows_df.groupBy("held_out").agg(avg("label")).collect())


def cross_validate_by_device(
    examples_df: DataFrame,
    features: Sequence[str],
    params: BoostingParams = COMPACT_PARAMS,
    depths: Sequence[int] = (3, 7),
    num_folds: int = 3,
) -> DataFrame:
    """Cross-validate each tree depth on held-out devices, against a constant median baseline.

    `examples_df` is a materialized DataFrame with a `label` column. `chosen` marks the depth with
    the lowest mean error; ties go to the smaller depth.
    """
    spark = examples_df.sparkSession
    cv_df = stage_as_parquet(
        assign_folds(examples_df.where(isnotnull("label")), num_folds), "folds"
    )
    test_counts = dict(cv_df.groupBy("fold").count().collect())
    if len(test_counts) < 2:
        return create_local_dataframe(spark, [], _CV_RESULT_SCHEMA)
    train_counts = {
        fold: sum(test_counts.values()) - n for fold, n in test_counts.items()
    }
    medians = _compute_training_medians(cv_df, train_counts)

    def evaluate_fold(depth: int, fold: int) -> tuple[float, float]:
        is_held_out = col("fold") == fold
        label = col("label")
        model = RainModel.fit(
            cv_df.where(~is_held_out), features, replace(params, max_depth=depth)
        )
        prediction_cols = (lit(medians[fold]), col("precip"))
        scored_df = model.predict(cv_df.where(is_held_out))
        return tuple(
            scored_df.agg(*(avg(F.abs(label - c)) for c in prediction_cols)).first()
        )

    with ThreadPoolExecutor(_MAX_PARALLEL_FITS) as pool:
        futures = {
            trial: pool.submit(inheritable_thread_target(spark)(evaluate_fold), *trial)
            for trial in product(depths, sorted(test_counts))
        }
    errors = {trial: future.result() for trial, future in futures.items()}
    best_depth = min(
        sorted(depths),
        key=lambda depth: fmean(errors[depth, f][1] for f in test_counts),
    )
    rows = [
        (depth, fold, train_counts[fold], test_counts[fold], *maes, depth == best_depth)
        for (depth, fold), maes in errors.items()
    ]
    return create_local_dataframe(spark, rows, _CV_RESULT_SCHEMA)
