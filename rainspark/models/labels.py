"""Join observations to ground-truth rain rates and split them into training and test sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnull, when

from rainspark.functions.clock import utc_hour_of_day
from rainspark.functions.values import finite_or_null
from rainspark.operators.joins import lookup_join
from rainspark.schemas import READING_KEY

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
# Hold out whole hours, because adjacent minutes are too correlated for an independent test set.
HOLDOUT_INTERVAL_HOURS = 5


def attach_labels(observations_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Add `label` (the mean of finite labels), `label_count` and `conflict` by device and time."""
    finite_label = finite_or_null("label")
    label_stats_df = labels_df.groupBy(*READING_KEY).agg(
        avg(finite_label).alias("label"),
        count(finite_label).alias("label_count"),
        (F.min(finite_label) < F.max(finite_label)).alias("conflict"),
    )
    return lookup_join(observations_df, label_stats_df, READING_KEY).fillna(
        {"label_count": 0, "conflict": False}
    )


def split_examples(inputs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Add `split` (`train`, `test` or `unlabelled`) and `label` to the model inputs."""
    split = (
        when(isnull("label"), UNLABELLED)
        .when(utc_hour_of_day() % HOLDOUT_INTERVAL_HOURS == 0, TEST)
        .otherwise(TRAIN)
    )
    return attach_labels(inputs_df, labels_df).select(
        *inputs_df.columns, split.alias("split"), "label"
    )


def filter_by_split(examples_df: DataFrame, split: str) -> DataFrame:
    """Return the examples in the given split."""
    return examples_df.where(col("split") == split)
