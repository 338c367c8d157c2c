"""The release job: promote a retrained rainfall model only if it outperforms the served one."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rainspark.models.boosted import RainModel
from rainspark.models.labels import TEST, TRAIN, filter_by_split
from rainspark.models.plausibility import CURVE_FEATURE
from rainspark.plans.features import get_key_columns
from rainspark.plans.training import prepare_examples
from rainspark.session import stage_as_parquet

# Minimum reduction in mean absolute error, in mm/h. Anything smaller is rounding noise.
MIN_IMPROVEMENT = 1e-9


def promote_rain_model(
    observations: DataFrame,
    labels: DataFrame,
    served_path: str,
    candidate_path: str,
    least_gain: float = MIN_IMPROVEMENT,
) -> DataFrame:
    """Compare two saved models on the held-out rows that both can score, and serve the better one.

    Returns those rows with both predictions, a `promoted` flag, and `served_precip` from the model
    at `served_path` after the decision. If the job fails at any point, one of the two models can
    still be loaded from that path. If the training or test split is empty, nothing is promoted and
    the result is empty.
    """
    spark = observations.sparkSession
    current, candidate = (
        RainModel.load(spark, path) for path in (served_path, candidate_path)
    )
    # Each model derives the curve feature from `rh` using its own curve.
    required_cols = (
        "rh" if n == CURVE_FEATURE else n
        for n in (*current.features, *candidate.features)
    )
    examples = prepare_examples(
        observations, labels, list(dict.fromkeys(required_cols))
    )
    test_df = filter_by_split(examples, TEST).where(
        lit(not filter_by_split(examples, TRAIN).isEmpty())
    )

    def add_prediction(df: DataFrame, model: RainModel, output_col: str) -> DataFrame:
        return model.predict(model.curve.add_to(df) if model.curve else df, output_col)

    scored_df = add_prediction(
        add_prediction(test_df, current, "current_precip"),
        candidate,
        "candidate_precip",
    )
    scored_df = stage_as_parquet(scored_df, "comparison")
    improvement_df = scored_df.selectExpr(
        "avg(abs(current_precip - label) - abs(candidate_precip - label))"
    )
    promoted = (improvement_df.first()[0] or 0.0) > least_gain
    if promoted:
        candidate.save(served_path)
    return add_prediction(
        scored_df, RainModel.load(spark, served_path), "served_precip"
    ).select(
        *get_key_columns(observations),
        "label",
        "current_precip",
        "candidate_precip",
        lit(promoted).alias("promoted"),
        "served_precip",
    )
