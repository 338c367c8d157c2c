"""The scoring jobs: apply a saved rainfall model, run what-if analyses and aggregate rain by hour."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from rainspark.functions.clock import utc_hour
from rainspark.models.boosted import RainModel
from rainspark.models.drift import compute_input_drift
from rainspark.models.imported import ImportedModel
from rainspark.operators.cleaning import drop_missing_spectrum
from rainspark.operators.feeds import merge_feeds
from rainspark.operators.gauges import (
    HOUR_KEY,
    aggregate_gauges_hourly,
    select_published_rain,
)
from rainspark.operators.humidity import coalesce_internal_rh
from rainspark.operators.joins import drop_null_keys
from rainspark.operators.layout import union_by_name
from rainspark.plans.features import (
    SCORING_FEATURES,
    TRAINING_FEATURES,
    get_key_columns,
    build_model_inputs,
)
from rainspark.schemas import READING_KEY
from rainspark.session import stage_as_parquet
from rainspark.sources.store import publish


@dataclass(frozen=True)
class ScoringResult:
    """Keys, features and `precip` of every complete observation, plus ranked feature importances."""

    predictions: DataFrame
    importances: DataFrame


@dataclass(frozen=True)
class Scenario:
    """A what-if scenario that sets `feature` to `value`, a SQL expression over the row's features."""

    name: str
    feature: str
    value: str


def build_inputs_for_model(model: RainModel, observations: DataFrame) -> DataFrame:
    """Call `build_model_inputs` with the model's own feature list and curve."""
    return build_model_inputs(observations, model.features, curve=model.curve)


def _require_features(model: RainModel, names: Sequence[str]) -> None:
    unknown = [name for name in names if name not in model.features]
    if unknown:
        raise ValueError(f"the model has no feature {unknown[0]!r} to override")


def score_rainfall(
    observations: DataFrame, model_path: str, overrides: Mapping[str, str] | None = None
) -> ScoringResult:
    """Derive the saved model's features and predict rain for every complete observation.

    `overrides` replaces features with SQL expressions before predicting. Nothing is fitted. Raises
    an error if the model's features cannot be derived from the data.
    """
    overrides = overrides or {}
    model = RainModel.load(observations.sparkSession, model_path)
    _require_features(model, list(overrides))
    inputs = build_inputs_for_model(model, observations)
    inputs = inputs.withColumns(
        {name: expr(value) for name, value in overrides.items()}
    )
    return ScoringResult(model.predict(inputs), model.importances())


def score_with_imported_model(
    observations: DataFrame, model_file: str, features: Sequence[str] = SCORING_FEATURES
) -> DataFrame:
    """Predict rain for every complete observation with an externally trained model."""
    model = ImportedModel(observations.sparkSession, model_file, features)
    return model.predict(build_model_inputs(observations, features))


def score_fleet_with_imported_model(
    history: DataFrame,
    feeds: Sequence[DataFrame],
    model_file: str,
    features: Sequence[str] = SCORING_FEATURES,
) -> DataFrame:
    """Score the stored history and the three merged feeds, from either hardware generation.

    Unit detection and slopes run separately for each `source`. `source_id` is the `row_id` for
    `history` rows, and the weather reading's `msg_id` for `feeds` rows.
    """
    model = ImportedModel(history.sparkSession, model_file, features)
    calibrated, dsd_raw, internal = feeds
    merged = merge_feeds(
        stage_as_parquet(calibrated.distinct(), "readings"), dsd_raw, internal
    )
    sources = (
        ("history", "row_id", history),
        ("feeds", "msg_id", stage_as_parquet(merged, "merged")),
    )
    inputs = (
        build_model_inputs(coalesce_internal_rh(df), features).selectExpr(
            f"'{source}' as source",
            f"{id_column} as source_id",
            *READING_KEY,
            *features,
        )
        for source, id_column, df in sources
    )
    return model.predict(union_by_name(inputs))


def what_if(
    observations: DataFrame, model_path: str, scenarios: Sequence[Scenario]
) -> DataFrame:
    """Return the baseline and overridden predictions for each complete observation and scenario."""
    model = RainModel.load(observations.sparkSession, model_path)
    _require_features(model, [scenario.feature for scenario in scenarios])
    scenario_structs = (
        struct(
            lit(scenario.name).alias("scenario"),
            lit(scenario.feature).alias("feature"),
            col(scenario.feature).cast("double").alias("old_value"),
            expr(scenario.value).cast("double").alias("new_value"),
        )
        for scenario in scenarios
    )
    overrides = {
        name: when(col("feature") == name, col("new_value")).otherwise(col(name))
        for name in {scenario.feature for scenario in scenarios}
    }
    baseline_df = model.predict(
        build_inputs_for_model(model, observations), "base_precip"
    )
    scenario_df = model.predict(
        baseline_df.select("*", inline(array(*scenario_structs))).withColumns(overrides)
    )
    output_cols = (
        "scenario",
        "feature",
        "old_value",
        "new_value",
        "base_precip",
        "precip",
    )
    return scenario_df.select(*get_key_columns(observations), *output_cols)


def hourly_rain(predictions: DataFrame, gauge_hourly: DataFrame) -> DataFrame:
    """Compute hourly rain per device as the mean predicted rate, and left join the gauge readings."""
    return (
        drop_null_keys(predictions, READING_KEY)
        .groupBy("device", utc_hour().alias("date"))
        .agg(count("*").alias("scored"), avg("precip").alias("model_precip"))
        .join(aggregate_gauges_hourly(gauge_hourly), HOUR_KEY, "left")
    )


def compare_with_backend(hourly: DataFrame, hourly_weather: DataFrame) -> DataFrame:
    """Left join the backend's published rain to the model and gauge values from `hourly_rain`."""
    backend_df = select_published_rain(hourly_weather).withColumnRenamed(
        "precip", "backend_precip"
    )
    return hourly.join(backend_df, HOUR_KEY, "left").select(
        *HOUR_KEY,
        "scored",
        "model_precip",
        "backend_precip",
        "precip_version",
        "ref_precip",
    )


def _merge_distinct(
    calibrated: DataFrame, dsd_raw: DataFrame, internal: DataFrame
) -> DataFrame:
    readings = stage_as_parquet(
        drop_null_keys(calibrated, READING_KEY).distinct(), "readings"
    )
    return merge_feeds(readings, dsd_raw, internal)


def check_input_drift(
    history: DataFrame,
    feeds: Sequence[DataFrame],
    features: Sequence[str] = TRAINING_FEATURES,
) -> DataFrame:
    """Compute the drift between the history's model inputs and those derived from the three feeds."""
    with_spectrum_df = stage_as_parquet(
        drop_missing_spectrum(_merge_distinct(*feeds)), "merged"
    )
    new_inputs = build_model_inputs(coalesce_internal_rh(with_spectrum_df), features)
    return compute_input_drift(
        build_model_inputs(history, features), new_inputs, features
    )


def feeds_to_hourly_rain(
    calibrated: DataFrame,
    dsd_raw: DataFrame,
    internal: DataFrame,
    gauge_hourly: DataFrame,
    model_path: str,
    store: str,
) -> DataFrame:
    """Merge, clean, score and aggregate a fleet's feeds, from either hardware generation.

    The stages are written under `store` as `merged`, `predictions` and `hourly`. Each is fully
    overwritten and then read by the next, so rerunning after a failure writes the same rows.
    """
    model = RainModel.load(calibrated.sparkSession, model_path)
    merged = publish(_merge_distinct(calibrated, dsd_raw, internal), f"{store}/merged")
    inputs = build_inputs_for_model(
        model, coalesce_internal_rh(drop_missing_spectrum(merged))
    )
    predictions = publish(model.predict(inputs), f"{store}/predictions")
    return publish(hourly_rain(predictions, gauge_hourly), f"{store}/hourly")
