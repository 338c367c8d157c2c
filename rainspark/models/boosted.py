"""The rainfall model: gradient-boosted regression trees, stored and applied with MLlib."""

import logging
import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, try_divide, when

from rainspark.functions.values import all_finite
from rainspark.models.plausibility import PlausibilityCurve
from rainspark.models.sign_boosting import SignBooster
from rainspark.schemas import require_columns
from rainspark.session import materialize, create_local_dataframe
from rainspark.sources.storage import CommitLog, StoragePath

_log = logging.getLogger(__name__)

# Each tree level runs as a Spark job, so tasks need enough rows to offset scheduling overhead.
_FEWEST_ROWS_PER_TASK = 5_000
_MAX_ROWS_PER_TASK = 2_000_000
# MLlib fits the first tree with squared error, and under absolute loss each later tree changes a
# prediction by at most the learning rate. Trees are therefore fitted to asinh(label) / _LABEL_UNIT.
# This transform preserves medians, dampens outliers without dropping them, and makes each update
# proportional to the rain rate, so later trees can reach any rate.
_LABEL_UNIT = 0.1


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters. The defaults match the production model."""

    loss: str = "absolute"
    trees: int = 350
    max_depth: int = 7
    learning_rate: float = 0.1
    subsample: float = 0.78
    min_rows_per_leaf: int = 25
    min_gain: float = 5.37e-05
    split_candidates: int = 128
    seed: int = 42

    def estimator(self) -> GBTRegressor:
        """Build an MLlib estimator with these hyperparameters."""
        return GBTRegressor(
            featuresCol="_features",
            predictionCol="_scaled",
            lossType=self.loss,
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.subsample,
            minInstancesPerNode=self.min_rows_per_leaf,
            minInfoGain=self.min_gain,
            maxBins=self.split_candidates,
            featureSubsetStrategy="all",
            seed=self.seed,
        )


PRODUCTION_PARAMS = BoostingParams()
# A smaller model with similar accuracy, for experiments that need many fits or a fast one.
COMPACT_PARAMS = BoostingParams(
    loss="squared",
    trees=10,
    max_depth=5,
    learning_rate=0.15,
    subsample=1.0,
    min_rows_per_leaf=5,
)


class RainModel:
    """A fitted MLlib pipeline that stores its feature names and predicts rain in label units.

    `curve` is used to compute the plausibility curve feature, if the model has that feature.
    """

    def __init__(
        self,
        spark: SparkSession,
        pipeline: PipelineModel,
        curve: PlausibilityCurve | None = None,
    ):
        self._spark = spark
        self._pipeline = pipeline
        self._assembler, self._trees, _ = pipeline.stages
        self.curve = curve

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        params: BoostingParams = PRODUCTION_PARAMS,
        curve: PlausibilityCurve | None = None,
    ) -> "RainModel":
        """Fit a model to rows that have a `label` and no missing values.

        `train_df` is scanned twice, so it should be materialized. Rows are partitioned and sorted
        by value, so the fit is deterministic regardless of input order or cluster. Empty input
        produces a model with no splits that predicts 0.
        """
        return next(cls.fit_in_steps(train_df, features, (), params, curve))

    @classmethod
    def fit_in_steps(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        tree_counts: Sequence[int],
        params: BoostingParams = PRODUCTION_PARAMS,
        curve: PlausibilityCurve | None = None,
    ) -> Iterator["RainModel"]:
        """Like `fit`, but yield an intermediate model at each of `tree_counts` before the full one.

        Under absolute loss each model warm-starts from the previous one, so no tree is refitted.
        """
        spark = train_df.sparkSession
        num_rows = train_df.count()
        if not num_rows:
            _log.warning(
                "there are no training rows; the model will predict 0 everywhere"
            )
            train_df = spark.range(1).selectExpr(
                *(f"0D as {c}" for c in (*features, "label"))
            )
            params = BoostingParams(trees=1)

        num_tasks = max(
            1,
            math.isqrt(num_rows // _FEWEST_ROWS_PER_TASK),
            num_rows // _MAX_ROWS_PER_TASK,
        )
        all_cols = train_df.columns
        partitioned_df = train_df.repartition(
            num_tasks, *all_cols
        ).sortWithinPartitions(*all_cols)
        assembler = VectorAssembler(
            inputCols=list(features), outputCol="_features", handleInvalid="keep"
        )
        label = (asinh("label") / _LABEL_UNIT).alias("label")
        scaled_df = materialize(
            assembler.transform(partitioned_df).select("_features", label)
        )
        inverse_transform = SQLTransformer(
            statement=f"SELECT *, sinh(_scaled * {_LABEL_UNIT}D) AS _rain FROM __THIS__"
        )
        ensemble_sizes = (*(n for n in tree_counts if n < params.trees), params.trees)
        if params.loss == "absolute" and params.trees > 1:
            gbt_models = map(
                SignBooster(params.estimator(), scaled_df).grow_to, ensemble_sizes
            )
        else:
            gbt_models = (
                replace(params, trees=n).estimator().fit(scaled_df)
                for n in ensemble_sizes
            )
        for gbt_model in gbt_models:
            yield cls(
                spark, PipelineModel([assembler, gbt_model, inverse_transform]), curve
            )

    @staticmethod
    def is_stored(spark: SparkSession, path: str) -> bool:
        """Return whether a model has been saved at `path`."""
        return _releases(spark, path).latest() is not None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RainModel":
        """Load the latest saved model, preserving the feature order used in training."""
        release = _releases(spark, path).latest()
        if release is None:
            raise FileNotFoundError(f"there is no stored model at {path}")
        curve = (
            None
            if release["curve"] is None
            else PlausibilityCurve(tuple(release["curve"]))
        )
        return cls(spark, PipelineModel.load(f"{path}/{release['folder']}"), curve)

    def save(self, path: str) -> None:
        """Publish a new release atomically. `load` returns the previous one until it commits."""
        StoragePath(self._spark, path).require_only(["release-*", "_releases"])
        release_dir = f"release-{uuid.uuid4().hex}"
        self._pipeline.save(f"{path}/{release_dir}")
        rates = self.curve and self.curve.rates
        _releases(self._spark, path).publish({"folder": release_dir, "curve": rates})

    @property
    def features(self) -> list[str]:
        """The feature column names, in order."""
        return self._assembler.getInputCols()

    def predict(self, df: DataFrame, output_col: str = "precip") -> DataFrame:
        """Add an unclamped prediction column, which is null where any feature is missing."""
        require_columns(df, self.features, "this model")
        prediction = when(all_finite(self.features), col("_rain"))
        predictions_df = self._pipeline.transform(df).withColumn(output_col, prediction)
        return predictions_df.drop("_features", "_scaled", "_rain")

    def importances(self) -> DataFrame:
        """Return feature importances (share of total split gain), ranked in descending order."""
        scores = self._trees.featureImportances.toArray().tolist()
        ranked = sorted(
            zip(self.features, scores, strict=True), key=lambda row: (-row[1], row[0])
        )
        return create_local_dataframe(
            self._spark,
            [(name, score, rank) for rank, (name, score) in enumerate(ranked, start=1)],
            "feature string, importance double, importance_rank int",
        )

    def errors_by_trees(self, labelled_df: DataFrame) -> list[float]:
        """Return the mean absolute error after each boosting iteration, computed in one pass."""
        leaf_values = [
            _parse_leaf_values(tree) * weight * _LABEL_UNIT
            for tree, weight in zip(
                self._trees.trees, self._trees.treeWeights, strict=True
            )
        ]

        def sum_partition_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            error_sums = np.zeros(len(leaf_values))
            num_rows = 0
            for batch in batches:
                leaves = (
                    batch["leaves"]
                    .flatten()
                    .to_numpy()
                    .reshape(-1, len(leaf_values))
                    .astype(int)
                )
                updates = [
                    values[leaf]
                    for values, leaf in zip(leaf_values, leaves.T, strict=True)
                ]
                predictions = np.sinh(np.cumsum(updates, axis=0))
                error_sums += np.abs(predictions - batch["label"].to_numpy()).sum(
                    axis=1
                )
                num_rows += len(batch)
            tree_ids = range(len(leaf_values))
            yield pa.record_batch(
                {
                    "tree": tree_ids,
                    "total": error_sums,
                    "rows": [num_rows] * len(leaf_values),
                }
            )

        leaves_df = self._trees.transform(
            self._assembler.transform(labelled_df), {self._trees.leafCol: "_leaves"}
        )
        mae_df = (
            leaves_df.select("label", vector_to_array(col("_leaves")).alias("leaves"))
            .mapInArrow(sum_partition_errors, "tree bigint, total double, rows bigint")
            .groupBy("tree")
            .agg(try_divide(F.sum("total"), F.sum("rows")))
        )
        return [mae for _, mae in sorted(mae_df.collect())]


def _releases(spark: SparkSession, path: str) -> CommitLog:
    return CommitLog(spark, f"{path}/_releases")


def _parse_leaf_values(tree: DecisionTreeRegressionModel) -> np.ndarray:
    """Parse predictions by leaf index from `toDebugString`, MLlib's only public API for them."""
    lines = (
        line.strip().partition("Predict: ") for line in tree.toDebugString.splitlines()
    )
    return np.array([float(value) for _, is_leaf, value in lines if is_leaf])
