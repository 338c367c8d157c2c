"""Tests for training, persisting, scoring and evaluating the gradient-boosted tree model."""

import json
import pickle
from dataclasses import replace
from functools import partial
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from rainspark.models import evaluation
from rainspark.models.boosted import COMPACT_PARAMS, PRODUCTION_PARAMS, RainModel
from rainspark.models.plausibility import CURVE_FEATURE, PlausibilityCurve
from rainspark.plans import release, scoring, training
from rainspark.plans.features import SCORING_FEATURES, TRAINING_FEATURES
from rainspark.queries import models
from rainspark.queries.alignment import load_feeds
from rainspark.queries.features_sql import SCORING_INPUTS
from rainspark.queries.history import load_history
from rainspark.session import create_local_dataframe
from rainspark.sources.storage import StoragePath
from rainspark.sources.tables import load_table
from tests.support import NAN, assert_same_rows, records, run_sql, table, values

WEATHER_FEATURES = TRAINING_FEATURES[TRAINING_FEATURES.index("rh_roc") :]


def mae_ratio_to_median_baseline(predictions):
    pdf = predictions.select("split", "label", "precip").toPandas()
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    assert len(train) >= 500
    baseline_mae = (train.label.median() - test.label).abs().mean()
    return (test.precip - test.label).abs().mean() / baseline_mae


def rank_correlation(hourly):
    return (
        hourly.select("model_precip", "ref_precip")
        .dropna()
        .toPandas()
        .rank()
        .corr()
        .iloc[0, 1]
    )


def test_every_fifth_utc_hour_is_held_out(trained):
    for row in trained.examples.select("time", "label", "split").toArrow().to_pylist():
        if row["label"] is None:
            assert row["split"] == "unlabelled"
        else:
            assert row["split"] == ("train" if row["time"].hour % 5 else "test")


def test_model_halves_baseline_mae_and_predicts_identically_after_reload(
    spark, trained
):
    assert mae_ratio_to_median_baseline(trained.predictions()) < 0.5
    reloaded = RainModel.load(spark, trained.path)
    assert reloaded.features == list(SCORING_FEATURES)
    rescored_df = reloaded.predict(trained.predictions(), "again")
    assert rescored_df.where("precip = again").count() == trained.examples.count()


def test_scoring_matches_training_predictions_and_ranks_importances(
    spark, fleet, trained
):
    result = scoring.score_rainfall(load_history(spark, fleet), trained.path)
    assert_same_rows(result.predictions, trained.predictions().drop("split", "label"))
    assert_same_rows(
        trained.examples.drop("split", "label"), run_sql(fleet, SCORING_INPUTS)
    )

    ranked = result.importances.collect()
    importances = [row.importance for row in ranked]
    assert [row.importance_rank for row in ranked] == list(range(1, 17))
    assert importances == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)
    assert (
        sum(row.importance for row in ranked if row.feature in WEATHER_FEATURES) < 0.5
    )


def test_scoring_rejects_missing_column_unknown_override_and_missing_model(
    spark, fleet, trained
):
    history = load_history(spark, fleet)
    with pytest.raises(ValueError, match="lacks: swdw"):
        scoring.score_rainfall(history.drop("swdw"), trained.path)
    with pytest.raises(ValueError, match="no feature 'slp'"):
        scoring.score_rainfall(history, trained.path, {"slp": "0"})
    with pytest.raises(FileNotFoundError):
        scoring.score_rainfall(history, f"{trained.path}-absent")


def test_what_if_changes_predictions_only_where_overrides_change_features(trained):
    scenarios_df = scoring.what_if(trained.examples, trained.path, models.SCENARIOS)
    assert scenarios_df.count() == 3 * trained.examples.count()
    assert scenarios_df.where(
        "old_value = new_value and precip != base_precip"
    ).isEmpty()
    half_energy_df = scenarios_df.where("scenario = 'half_energy'")
    assert half_energy_df.selectExpr("sum(precip) < sum(base_precip)").first()[0]
    override = {"weighted_dsd_sum": "weighted_dsd_sum * 0.5"}
    expected = scoring.score_rainfall(
        trained.examples, trained.path, override
    ).predictions
    assert_same_rows(
        half_energy_df.select("row_id", "precip"), expected.select("row_id", "precip")
    )


def test_hourly_rain_correlates_with_gauges_and_is_idempotent(
    spark, fleet, trained, tmp_path
):
    gauges = load_table(spark, fleet, "gauge_hourly")
    hourly = scoring.hourly_rain(trained.predictions(), gauges)
    comparison = scoring.compare_with_backend(
        hourly, load_table(spark, fleet, "hourly_weather")
    )
    assert rank_correlation(comparison) > 0.7
    run = partial(
        scoring.feeds_to_hourly_rain, *load_feeds(spark, fleet), gauges, trained.path
    )
    first_run = run(str(tmp_path))
    assert rank_correlation(first_run) > 0.6
    assert {device[:3] for device in values(first_run, "device")} == {"RS2", "RS3"}
    assert_same_rows(run(str(tmp_path)), first_run)


def test_save_overwrites_existing_model_unless_new_model_is_untrained(spark, tmp_path):
    path, features = str(tmp_path / "model"), ["swdw"]
    observations = table(spark, "merged_history", {"swdw": 1.0})
    labels = table(spark, "rain_labels")
    untrained = training.train_rain_model(observations, labels, path, features)
    assert values(untrained.predictions(), "precip") == [0]
    assert values(untrained.model.importances(), "importance") == [0]

    examples = spark.range(60).selectExpr(
        "double(id) as tair", "double(id div 30) as label"
    )
    RainModel.fit(examples, ["tair"], replace(COMPACT_PARAMS, trees=1)).save(path)
    with pytest.raises(ValueError, match="no training rows"):
        training.train_rain_model(observations, labels, path, features)
    input_df = create_local_dataframe(
        spark, [(3.0,), (50.0,), (None,), (NAN,)], "tair double"
    )
    predictions = values(RainModel.load(spark, path).predict(input_df), "precip")
    assert predictions == pytest.approx([0, 1, None, None])


def test_early_stopping_returns_tree_count_when_patience_is_exhausted():
    early_stop = partial(evaluation.trees_until_stall, patience=2, min_gain=0.1)
    assert early_stop([5, 4, 3.95, 3.0, 3.2, 2.95, 1]) == 6
    assert early_stop([5, 4.94, 4.88]) == 3
    assert early_stop([5, 4, 4, 3]) is None


def test_error_curve_matches_model_fitted_with_production_params(trained):
    params = replace(PRODUCTION_PARAMS, trees=4)
    curve = evaluation.compute_error_curve(
        trained.examples, TRAINING_FEATURES, params
    ).toPandas()
    assert curve.trees.tolist() == [1, 2, 3, 4]
    assert curve.best.tolist() == (curve.index == curve.test_mae.idxmin()).tolist()

    train_df = trained.examples.where("split = 'train'").orderBy("swdw")
    three_tree_model = RainModel.fit(
        train_df, TRAINING_FEATURES, replace(params, trees=3)
    )
    three_tree_result = replace(trained, model=three_tree_model)
    assert mae_ratio_to_median_baseline(three_tree_result.predictions()) < 0.5
    for split, num_rows, mae in (
        three_tree_result.errors().where("mae is not null").collect()
    ):
        assert (curve[f"{split}_rows"][2], curve[f"{split}_mae"][2]) == (
            num_rows,
            pytest.approx(mae),
        )
    assert evaluation.compute_error_curve(train_df, TRAINING_FEATURES).isEmpty()


def test_cross_validation_groups_folds_by_device(trained):
    params = replace(COMPACT_PARAMS, trees=2)
    trials_df = evaluation.cross_validate_by_device(
        trained.examples, TRAINING_FEATURES, params
    )
    trials = trials_df.toPandas()
    labels = trained.examples.select("device", "label").dropna().toPandas()
    folds = labels.device.map(
        {device: i % 3 for i, device in enumerate(sorted(set(labels.device)))}
    )
    assert len(trials) == 6
    for trial in trials.itertuples():
        train = labels.label[folds != trial.fold]
        test = labels.label[folds == trial.fold]
        assert (trial.train_rows, trial.test_rows) == (len(train), len(test))
        assert trial.baseline_mae == pytest.approx((test - train.median()).abs().mean())
        assert trial.mae < trial.baseline_mae / 2
        assert trial.chosen == (
            trial.max_depth == trials.groupby("max_depth").mae.mean().idxmin()
        )


def test_pickled_model_receives_features_in_order(spark, tmp_path):
    path = tmp_path / "outside.pkl"
    # Stub estimator that predicts the second feature minus the first.
    path.write_bytes(pickle.dumps(SimpleNamespace(predict=np.diff)))
    rows = (
        {"row_id": 1, "tair": 3.0, "tdew": 1.0, "swdw": 10.0},
        {"row_id": 2, "tair": 3.0},
    )
    history = table(spark, "merged_history", *rows)
    scored = scoring.score_with_imported_model(
        history, str(path), ["dew_temp_difference", "swdw"]
    )
    assert [(row.row_id, row.precip) for row in scored.collect()] == [(1, 8.0)]
    with pytest.raises(ValueError, match="unknown model format"):
        scoring.score_with_imported_model(history, "model.h5")


def test_json_tree_dump_is_evaluated_as_column_expressions(spark, tmp_path):
    def make_split(feature, threshold, left, right):
        children = {"left_child": left, "right_child": right}
        return {
            "split_feature": feature,
            "threshold": threshold,
            "decision_type": "<=",
            **children,
        }

    # Two synthetic trees: a single leaf and an unbalanced tree.
    low, middle, high = ({"leaf_value": value} for value in (1.0, 10.0, 100.0))
    trees = [
        {"leaf_value": 0.5},
        make_split(1, 5.0, low, make_split(0, 0.0, middle, high)),
    ]
    dump = {"objective": "regression", "feature_names": ["a", "b"]}
    path = tmp_path / "outside.json"
    path.write_text(
        json.dumps({**dump, "tree_info": [{"tree_structure": t} for t in trees]})
    )
    input_df = create_local_dataframe(
        spark, [(9.0, 5.0), (0.0, 6.0), (1.0, 7.0)], "tair double, swdw double"
    )
    scored = scoring.score_with_imported_model(input_df, str(path), ["tair", "swdw"])
    assert values(scored, "precip", "swdw") == [1.5, 10.5, 100.5]
    with pytest.raises(ValueError, match="takes 2 features"):
        scoring.score_with_imported_model(input_df, str(path), ["tair"])


def test_absolute_loss_is_robust_to_label_outliers(trained):
    train_df = trained.examples.where("split = 'train'")
    outlier_ids = values(train_df, "row_id", "row_id")[::200]
    corrupted_df = train_df.withColumn(
        "label", expr(f"if(row_id in {tuple(outlier_ids)}, 999D, label)")
    )
    model = RainModel.fit(
        corrupted_df, TRAINING_FEATURES, replace(PRODUCTION_PARAMS, trees=20)
    )
    assert mae_ratio_to_median_baseline(model.predict(trained.examples)) < 0.5
    errors = model.errors_by_trees(train_df)
    assert errors[-1] < 0.9 * errors[0]


def test_plausibility_curve_is_saved_with_model_and_ignores_holdout_labels(
    spark, fleet, tmp_path
):
    history = load_history(spark, fleet)
    labels = load_table(spark, fleet, "rain_labels")
    is_holdout = "unix_seconds(time) div 3600 % 24 % 5 = 0"
    corrupted_labels = labels.withColumn(
        "label", expr(f"if({is_holdout}, 999D, label)")
    )
    features = [CURVE_FEATURE, "dsd_max"]
    params = replace(COMPACT_PARAMS, trees=2)
    result = training.train_rain_model(
        history, corrupted_labels, str(tmp_path), features, params
    )
    assert RainModel.load(spark, str(tmp_path)).curve == PlausibilityCurve.learn(
        history, labels
    )
    scored = scoring.score_rainfall(history, str(tmp_path)).predictions
    assert_same_rows(scored, result.predictions().drop("split", "label"))


def test_promotion_is_atomic_and_requires_a_better_model(
    spark, fleet, trained, tmp_path
):
    weak_path = str(tmp_path / "weak")
    serving_path = str(tmp_path / "served")
    model = RainModel.fit(
        trained.examples.dropna(), ["swdw"], replace(COMPACT_PARAMS, trees=1)
    )
    for path in (weak_path, serving_path):
        model.save(path)
    labels = load_table(spark, fleet, "rain_labels")
    promote = partial(
        release.promote_rain_model, trained.examples.drop("split", "label")
    )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        AttributeError, match="publish"
    ):
        patch.delattr(StoragePath, "publish_text")
        promote(labels, serving_path, trained.path)
    assert promote(labels.limit(0), serving_path, trained.path).isEmpty()
    assert RainModel.load(spark, serving_path).features == ["swdw"]

    for candidate_path, expected_col in (
        (trained.path, "candidate_precip"),
        (weak_path, "current_precip"),
    ):
        rows = records(promote(labels, serving_path, candidate_path))
        assert len(rows) == trained.examples.where("split = 'test'").count()
        assert {row["promoted"] for row in rows} == {candidate_path != weak_path}
        assert all(row["served_precip"] == row[expected_col] for row in rows)


@pytest.mark.slow
def test_full_production_model_halves_baseline_mae(spark, fleet):
    assert mae_ratio_to_median_baseline(models.train_rain_model(spark, fleet)) < 0.5
