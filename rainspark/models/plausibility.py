"""Estimate the highest plausible rain rate at a given relative humidity.

A heavy rain reading in dry air is far more likely to be caused by wind or a bird than by rain. The
curve is fitted to labelled observations and can be used as a feature or to validate predictions.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    rint,
    when,
)

from rainspark.functions.values import all_finite
from rainspark.models.labels import TRAIN, filter_by_split, split_examples
from rainspark.operators.humidity import DETECT, PERCENT_LIMIT, to_percent
from rainspark.operators.profiles import QUANTILE_ACCURACY
from rainspark.schemas import READING_KEY
from rainspark.session import materialize
from rainspark.sources.storage import CommitLog

CURVE_FEATURE = "rh_plausibility_curve"


def _clamp_rh(rh_col: str) -> Column:
    return greatest(lit(0.0), least(col(rh_col), lit(float(PERCENT_LIMIT))))


@dataclass(frozen=True)
class PlausibilityCurve:
    """The plausible rain rate at each integer humidity percentage; empty without training data."""

    rates: tuple[float, ...]

    @classmethod
    def fit(cls, train_df: DataFrame, quantile: float = 0.99) -> "PlausibilityCurve":
        """Fit the curve to the `rh` (in percent) and `label` columns.

        Computes a high quantile of the labels at each integer percentage, then fits a
        non-decreasing isotonic regression weighted by row count.
        """
        quantiles_df = materialize(
            train_df.where(all_finite(["rh", "label"]))
            .groupBy(rint(_clamp_rh("rh")).alias("features"))
            .agg(
                percentile_approx("label", quantile, QUANTILE_ACCURACY).alias("label"),
                count("*").alias("rows"),
            )
        )
        min_rate, max_rate = quantiles_df.agg(F.min("label"), F.max("label")).first()
        if min_rate is None:
            return cls(())
        model = IsotonicRegression(weightCol="rows").fit(quantiles_df)
        rh_grid = np.arange(PERCENT_LIMIT + 1)
        rates = np.interp(
            rh_grid, model.boundaries.toArray(), model.predictions.toArray()
        )
        return cls(tuple(rates.clip(min_rate, max_rate).tolist()))

    @classmethod
    def learn(
        cls, observations_df: DataFrame, labels_df: DataFrame
    ) -> "PlausibilityCurve":
        """Detect the humidity unit, convert to percent and `fit` on the training split only."""
        humidity_df = to_percent(
            observations_df.select(*READING_KEY, "rh"), {"rh": DETECT}
        )
        return cls.fit(filter_by_split(split_examples(humidity_df, labels_df), TRAIN))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PlausibilityCurve":
        """Load the latest saved curve."""
        commit = CommitLog(spark, path).latest()
        if commit is None:
            raise FileNotFoundError(f"there is no stored curve at {path}")
        return cls(tuple(commit["rates"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the curve so it can be applied to unlabelled data."""
        CommitLog(spark, path).publish({"rates": self.rates})

    def add_to(
        self, observations_df: DataFrame, output_col: str = CURVE_FEATURE
    ) -> DataFrame:
        """Add the rate interpolated at each row's `rh` (in percent), or null if `rh` is missing."""
        rates = lit([*self.rates, *self.rates[-1:]]).cast("array<double>")
        humidity = _clamp_rh("rh")
        index = floor(humidity).cast("int")
        lower = get(rates, index)
        upper = get(rates, index + 1)
        rate = least(lower + (upper - lower) * (humidity - index), upper)
        return observations_df.withColumn(output_col, when(all_finite(["rh"]), rate))
