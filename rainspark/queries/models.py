"""Queries that train, apply and evaluate rainfall models.

Queries that need a saved model first train a compact one on the history's training split.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rainspark.models import evaluation, labels, weights
from rainspark.models.boosted import (
    COMPACT_PARAMS,
    PRODUCTION_PARAMS,
    BoostingParams,
    RainModel,
)
from rainspark.models.plausibility import PlausibilityCurve
from rainspark.operators import humidity
from rainspark.plans import release, scoring, training
from rainspark.plans.features import SCORING_FEATURES, TRAINING_FEATURES
from rainspark.queries.alignment import load_feeds
from rainspark.queries.history import load_history
from rainspark.session import new_scratch_path
from rainspark.sources.tables import load_table

SCENARIOS = (
    scoring.Scenario("unchanged", "dsd_peak_count", "dsd_peak_count"),
    scoring.Scenario("no_peaks", "dsd_peak_count", "0"),
    scoring.Scenario("half_energy", "weighted_dsd_sum", "weighted_dsd_sum / 2"),
)


def _load_history_and_labels(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return load_history(spark, folder), load_table(spark, folder, "rain_labels")


def train_and_save_model(
    spark: SparkSession,
    folder: str,
    feature_cols: Sequence[str] = SCORING_FEATURES,
    params: BoostingParams = COMPACT_PARAMS,
) -> training.TrainingResult:
    """Train a model on the history and labels in `folder` and save it to shared scratch storage."""
    model_path = new_scratch_path(spark, "model")
    return training.train_rain_model(
        *_load_history_and_labels(spark, folder), model_path, feature_cols, params
    )


def attach_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Join each observation to its training labels on device and time."""
    history_df, labels_df = _load_history_and_labels(spark, folder)
    return labels.attach_labels(
        history_df.select("row_id", "device", "time"), labels_df
    )


def train_rain_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the production model, then score every observation with complete features."""
    predictions_df = train_and_save_model(
        spark, folder, TRAINING_FEATURES, PRODUCTION_PARAMS
    ).predictions()
    return predictions_df.select("row_id", "device", "time", "split", "label", "precip")


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Return a model's predictions before and after a save/load round trip."""
    training_result = train_and_save_model(spark, folder, TRAINING_FEATURES)
    comparison_df = RainModel.load(spark, training_result.path).predict(
        training_result.predictions(), "precip_reloaded"
    )
    return comparison_df.select("row_id", "precip", "precip_reloaded")


def score_rainfall(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 16 features and the saved model's prediction for every complete observation."""
    model_path = train_and_save_model(spark, folder).path
    return scoring.score_rainfall(load_history(spark, folder), model_path).predictions


def what_if_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how each prediction changes under the three `SCENARIOS`."""
    training_result = train_and_save_model(spark, folder)
    return scoring.what_if(
        training_result.examples, training_result.path, SCENARIOS
    ).drop("device", "time")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the saved model's features by importance."""
    return RainModel.load(spark, train_and_save_model(spark, folder).path).importances()


def boosting_error_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute error by tree count for the production parameters, until holdout error plateaus."""
    examples_df = training.prepare_examples(*_load_history_and_labels(spark, folder))
    return evaluation.compute_error_curve(examples_df, TRAINING_FEATURES)


def cross_validate_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate shallow and deep trees, measuring error on held-out devices."""
    examples_df = training.prepare_examples(*_load_history_and_labels(spark, folder))
    return evaluation.cross_validate_by_device(examples_df, TRAINING_FEATURES)


def feeds_to_hourly_rain(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each device's hourly rainfall from the raw feeds, joined with its gauge readings."""
    return scoring.feeds_to_hourly_rain(
        *load_feeds(spark, folder),
        load_table(spark, folder, "gauge_hourly"),
        model_path=train_and_save_model(spark, folder, TRAINING_FEATURES).path,
        store=new_scratch_path(spark, "hourly-rain"),
    )


def model_vs_backend_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the backend's published hourly rainfall with the saved model and the gauge."""
    training_result = train_and_save_model(spark, folder)
    predictions_df = scoring.score_rainfall(
        training_result.examples, training_result.path
    ).predictions
    hourly_df = scoring.hourly_rain(
        predictions_df, load_table(spark, folder, "gauge_hourly")
    )
    return scoring.compare_with_backend(
        hourly_df, load_table(spark, folder, "hourly_weather")
    )


def promote_rain_model(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate a ten-feature challenger against the champion model on the holdout hours."""
    champion = train_and_save_model(spark, folder)
    challenger = train_and_save_model(spark, folder, TRAINING_FEATURES)
    history_and_labels = _load_history_and_labels(spark, folder)
    return release.promote_rain_model(
        *history_and_labels, champion.path, challenger.path
    )


def model_input_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure feature drift between the feeds and the history baseline, per device type."""
    return scoring.check_input_drift(
        load_history(spark, folder), load_feeds(spark, folder)
    )


def fit_dsd_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fit non-negative per-bin weights that predict rain rate from drop counts."""
    return weights.fit_dsd_weights(*_load_history_and_labels(spark, folder))


def rh_plausibility_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum plausible rainfall at each observation's humidity, using a saved curve."""
    history_df, labels_df = _load_history_and_labels(spark, folder)
    curve_path = new_scratch_path(spark, "curve")
    PlausibilityCurve.learn(history_df, labels_df).save(spark, curve_path)
    observations_df = humidity.to_percent(
        history_df.select("row_id", "rh"), {"rh": humidity.DETECT}
    )
    return PlausibilityCurve.load(spark, curve_path).add_to(observations_df)
