"""Check the smaller model fits against brute-force solutions or their optimality conditions."""

from itertools import combinations

import numpy as np
import pytest

from rainspark.models.calibration import fit_gauge_calibration
from rainspark.models.odds import fit_ridge_logistic
from rainspark.models.plausibility import PlausibilityCurve
from rainspark.models.weights import fit_dsd_weights, non_negative_least_squares
from rainspark.queries import models, validation
from rainspark.queries.common_sql import finite_bins
from rainspark.queries.models_sql import ATTACH_LABELS
from rainspark.queries.validation_sql import GAUGE_PAIRS, WET_HOURS
from rainspark.session import create_local_dataframe
from tests.support import NAN, run_sql, table, values


def min_absolute_error(x, y):
    """Return the minimum mean absolute error (MAE) of a linear fit, found by brute force.

    At least one optimal line passes through two data points, or through the median of y if x is constant.
    """
    errors = [np.abs(y - np.median(y)).mean()]
    for (x1, y1), (x2, y2) in combinations(set(zip(x, y, strict=True)), 2):
        if x1 != x2:
            errors.append(np.abs(y - y1 - (y2 - y1) / (x2 - x1) * (x - x1)).mean())
    return min(errors)


def check_calibration(calibration_df, pairs):
    fits = calibration_df.collect()
    assert len(fits) == len({version for version, _, _ in pairs})
    for fit in fits:
        x, y = np.array([pair[1:] for pair in pairs if pair[0] == fit.precip_version]).T
        assert (fit.pairs, fit.mae_before) == (
            len(x),
            pytest.approx(np.abs(y - x).mean()),
        )
        mae = np.abs(y - fit.intercept - fit.slope * x).mean()
        assert fit.mae_after == pytest.approx(mae, abs=1e-10)
        assert mae <= min_absolute_error(x, y) * 1.001 + 1e-6


def test_calibration_minimizes_absolute_error(spark, rough_fleet):
    wet_pairs_sql = f"select precip_version, precip, ref_precip from ({GAUGE_PAIRS}) where precip > 0"
    pairs = [
        tuple(row.values()) for row in run_sql(rough_fleet, wet_pairs_sql).to_pylist()
    ]
    check_calibration(validation.gauge_calibration_fit(spark, rough_fleet), pairs)


def test_calibration_handles_edge_cases(spark):
    rng = np.random.default_rng(0)
    pairs = [
        (None, 2.0, 5.0),
        *(("one x", 0.3, y) for y in (0.1, 0.7, 0.7, 0.7, 9.0, 11.0)),
        *(("exact", x, 3 - 40 * x) for x in (0.1, 0.2, 0.4, 7.0)),
        *(("outlier", x, 2 * x + 900 * (x == 5)) for x in map(float, range(1, 20))),
        *(
            ("one cell", 10 + x / 20, 10 + (x + y) / 40)
            for x, y in rng.random((60, 2)).tolist()
        ),
    ]
    df = create_local_dataframe(
        spark, pairs, "precip_version string, precip double, ref_precip double"
    )
    check_calibration(fit_gauge_calibration(df), pairs)
    assert fit_gauge_calibration(df.where("precip < 0")).isEmpty()


def test_odds_fit_converges_to_optimum(spark, rough_fleet):
    wet_hours = run_sql(rough_fleet, WET_HOURS).to_pandas().to_numpy(dtype=float)
    missed = wet_hours[:, 0]
    design_matrix = np.column_stack([np.ones(len(wet_hours)), wet_hours[:, 1:]])
    fitted = validation.missed_rain_odds(spark, rough_fleet).toPandas()
    coefficients = fitted.coefficient.to_numpy()
    gradient = (
        design_matrix.T @ (1 / (1 + np.exp(-design_matrix @ coefficients)) - missed)
        + coefficients
    )
    assert gradient == pytest.approx(0, abs=1e-6)
    assert fitted.hours.tolist() == design_matrix.sum(axis=0).tolist()
    assert fitted.odds_ratio.to_numpy() == pytest.approx(np.exp(coefficients))


def test_odds_stay_finite_under_perfect_separation():
    design_matrix = np.array([[1.0, 0], [1, 1]])
    trials = np.array([1e9, 1e9])
    events = np.array([0, 1e9])
    coefficients = fit_ridge_logistic(design_matrix, trials, events, penalty=1.0)
    gradient = (
        design_matrix.T
        @ (trials / (1 + np.exp(-design_matrix @ coefficients)) - events)
        + coefficients
    )
    assert gradient == pytest.approx(0, abs=1e-4)


def test_dsd_weights_satisfy_kkt_conditions(spark, rough_fleet):
    statement = f"""
        select {finite_bins("dsd")} as drops, label
        from merged_history join ({ATTACH_LABELS}) using (row_id)
        where list_count(drops) = 32 and label is not null"""
    examples = run_sql(rough_fleet, statement).to_pydict()
    drops = np.array(examples["drops"])
    labels = np.array(examples["label"])
    fitted = models.fit_dsd_weights(spark, rough_fleet).toPandas()
    weights = fitted.weight.to_numpy()
    residuals = drops @ weights - labels
    gradient = drops.T @ residuals
    assert set(fitted.n) == {len(labels)} and weights.min() >= 0
    assert fitted.rmse.to_numpy() == pytest.approx(
        np.sqrt(np.mean(residuals**2)), rel=1e-9
    )
    assert gradient.min() > -1e-6 and gradient[weights > 0] == pytest.approx(
        0, abs=1e-6
    )


def test_weights_handle_empty_collinear_and_negatively_correlated_bins(spark):
    drops = np.array([[1.0, 0, 1, 0], [2, 0, 2, 1], [0, 0, 0, 3]])
    labels = np.array([2.0, 4, -1])
    weights = non_negative_least_squares(drops.T @ drops, drops.T @ labels)
    assert (weights[0] + weights[2], weights[1], weights[3]) == pytest.approx((2, 0, 0))
    empty_labels_df = table(spark, "rain_labels")
    assert fit_dsd_weights(
        table(spark, "merged_history", {}), empty_labels_df
    ).isEmpty()


def test_plausibility_curve_is_non_decreasing_in_humidity(spark):
    examples = [
        (40.0, 0.0),
        (60.0, 3.0),
        (70.0, 1.0),
        (90.0, 10.0),
        (NAN, 99.0),
        (95.0, None),
    ]
    train_df = create_local_dataframe(spark, examples, "rh double, label double")
    test_df = create_local_dataframe(
        spark, [(rh,) for rh in (-5.0, 50.5, 65.0, 100.0, NAN, None)], "rh double"
    )
    actual = values(
        PlausibilityCurve.fit(train_df).add_to(test_df), "rh_plausibility_curve"
    )
    assert actual == pytest.approx([0, 1.05, 2, 10, None, None])
    empty_fit_df = PlausibilityCurve.fit(train_df.limit(0)).add_to(test_df)
    assert values(empty_fit_df, "rh_plausibility_curve") == [None] * 6


def test_plausibility_curve_bounds_nearly_all_labels(spark, fleet):
    curve_df = models.rh_plausibility_curve(spark, fleet)
    labelled_df = curve_df.join(models.attach_labels(spark, fleet), "row_id")
    assert (
        labelled_df.selectExpr("avg(int(label <= rh_plausibility_curve))").first()[0]
        > 0.95
    )
