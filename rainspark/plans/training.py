"""The training job: derive features, fit the rainfall model and save it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from rainspark.models.boosted import PRODUCTION_PARAMS, BoostingParams, RainModel
from rainspark.models.labels import TRAIN, filter_by_split, split_examples
from rainspark.models.plausibility import CURVE_FEATURE, PlausibilityCurve
from rainspark.plans.features import TRAINING_FEATURES, build_model_inputs
from rainspark.session import stage_as_parquet


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, its path, and every complete observation with its split and label."""

    model: RainModel
    path: str
    examples: DataFrame

    def predictions(self) -> DataFrame:
        """Return the examples with the model's prediction in `precip`."""
        return self.model.predict(self.examples)

    def errors(self) -> DataFrame:
        """Return the row count and mean absolute error of each split."""
        mae = avg(F.abs(col("precip") - col("label")))
        by_split = self.predictions().groupBy("split")
        return by_split.agg(count("*").alias("rows"), mae.alias("mae"))


def prepare_examples(
    observations: DataFrame,
    labels: DataFrame,
    features: Sequence[str] = TRAINING_FEATURES,
    curve: PlausibilityCurve | None = None,
) -> DataFrame:
    """Derive, label and split the model inputs, and materialize them for reuse across training passes."""
    inputs = build_model_inputs(observations, features, curve=curve)
    return stage_as_parquet(split_examples(inputs, labels), "examples")


def train_rain_model(
    observations: DataFrame,
    labels: DataFrame,
    model_path: str,
    features: Sequence[str] = TRAINING_FEATURES,
    params: BoostingParams = PRODUCTION_PARAMS,
) -> TrainingResult:
    """Fit on the training split and save the model with its feature list, overwriting any existing one.

    Raises `ValueError` instead of overwriting an existing model if the training split is empty. If
    the features include the plausibility curve, it is also fitted on the training split and saved
    with the model.
    """
    curve = (
        PlausibilityCurve.learn(observations, labels)
        if CURVE_FEATURE in features
        else None
    )
    examples = prepare_examples(observations, labels, features, curve)
    train_df = filter_by_split(examples, TRAIN)
    if (
        RainModel.is_stored(observations.sparkSession, model_path)
        and train_df.isEmpty()
    ):
        raise ValueError(
            f"there are no training rows, so the model at {model_path} stays"
        )
    model = RainModel.fit(train_df, features, params, curve)
    model.save(model_path)
    return TrainingResult(model, model_path, examples)
