"""Test that boosting on residual sign counts produces the same trees as MLlib."""

from dataclasses import replace

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from rainspark.models import evaluation, sign_boosting
from rainspark.models.boosted import PRODUCTION_PARAMS, RainModel
from rainspark.session import materialize

FEATURES = ["smooth", "coarse", "flat"]


def examples(spark, num_rows):
    """Generate synthetic features and a noisy label that depends on two of them."""
    df = spark.range(0, num_rows, 1, 2).selectExpr(
        "id",
        "randn(1) as smooth",
        "double(id % 7) as coarse",
        "1D as flat",
        "randn(9) as noise",
    )
    split_expr = "if(id % 5 = 0, 'test', 'train') as split"
    return materialize(
        df.selectExpr(*FEATURES, "smooth * coarse + noise as label", split_expr)
    )


def test_trees_match_mllib(spark, monkeypatch):
    monkeypatch.setattr(sign_boosting, "_TREES_PER_PASS", 2)
    monkeypatch.setattr(sign_boosting, "_FEWEST_ROWS_PER_TASK", 7_000)
    monkeypatch.setattr(sign_boosting, "_MOST_TASKS_PER_SUM", 2)
    # Use enough rows that MLlib computes its split thresholds from a sample.
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    df = assembler.transform(examples(spark, 20_000))
    estimator = replace(PRODUCTION_PARAMS, trees=4).estimator()
    actual = sign_boosting.SignBooster(estimator, df).grow_to(4)
    expected = estimator.fit(df)
    assert (
        actual.toDebugString.splitlines()[1:] == expected.toDebugString.splitlines()[1:]
    )
    assert list(actual.featureImportances) == pytest.approx(
        list(expected.featureImportances)
    )


def test_fit_uses_mllib_only_for_first_tree_and_leaves_no_cached_rdds(
    spark, monkeypatch
):
    original_fit, max_iters = GBTRegressor._fit, []

    def spy_fit(estimator, dataset):
        max_iters.append(estimator.getMaxIter())
        return original_fit(estimator, dataset)

    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    monkeypatch.setattr(GBTRegressor, "_fit", spy_fit)
    df = examples(spark, 500)
    cached_before = get_cached_rdd_ids()
    model = RainModel.fit(df, FEATURES, replace(PRODUCTION_PARAMS, trees=3))
    assert max_iters == [1]
    assert get_cached_rdd_ids() <= cached_before
    assert len(model.errors_by_trees(df)) == 3


def test_error_curve_fits_each_tree_once(spark, monkeypatch):
    original_grow = sign_boosting.SignBooster._grow
    fitted_trees = []

    def spy_grow(booster, sample):
        fitted_trees.append(original_grow(booster, sample))
        return fitted_trees[-1]

    monkeypatch.setattr(sign_boosting.SignBooster, "_grow", spy_grow)
    monkeypatch.setattr(evaluation, "_SHORTER_FITS", (2,))
    curve = evaluation.compute_error_curve(
        examples(spark, 500), FEATURES, replace(PRODUCTION_PARAMS, trees=4)
    )
    assert [row.trees for row in curve.collect()] == [1, 2, 3, 4]
    assert len(fitted_trees) == 3
