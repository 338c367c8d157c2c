"""Equi-join helpers that let Spark split partitions with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column, using filters that support predicate pushdown."""
    for key in keys:
        df = df.where(isnotnull(key))
    return df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `lookup_df` to `df` on `keys`. Null keys match only if `match_nulls` is set.

    Adaptive query execution splits a skewed join only if both sides read directly from a shuffle,
    which is not the case for a side that was just grouped by the join keys. Null-safe equality
    requires a different partitioning, so joins against such aggregates stay eligible for skew
    handling. Whether to broadcast `lookup_df` is left to Spark's broadcast threshold.
    """
    if not match_nulls:
        lookup_df = drop_null_keys(lookup_df, keys)
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [col(key).eqNullSafe(col(key_aliases[key])) for key in keys]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
