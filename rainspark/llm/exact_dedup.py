"""Exact deduplication by a tree-merge of sorted digest runs, using only DataFrame operations."""

import string
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    floor,
    isnotnull,
    length,
    lower,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from rainspark.llm.steps import store, text_or_empty

# The text length and a second, independent hash guard against digest collisions.
_DEDUP_KEY_COLUMNS = ["digest", "length", "witness"]


def fold_ascii_case(text: Column) -> Column:
    """Lowercase only A to Z, using `lower` as a fast path for pure ASCII text."""
    folded = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(folded)


def find_exact_duplicates(
    docs: DataFrame,
    content: str | Column = "text",
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = 8,
) -> DataFrame:
    """Group documents with identical `content` and select one to keep per group.

    Each input partition is reduced to a run of digests. The runs are then merged in a binomial
    tree, `fan_in` at a time, until one remains. Texts are read once and never shuffled, and no
    merge sees more than `fan_in` entries per text, regardless of the number of duplicates.

    Returns one row per input row: `doc_id`, `keep_id` (the group's smallest or largest id),
    `group_size`, `kept` and the SHA-256 `digest`. Null and empty content are treated as equal.
    Repeated rows each count towards `group_size` and are all kept if their id is selected. A row
    with a null id is kept only if every id in its group is null.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    if fan_in < 2:
        raise ValueError("a merge needs a fan_in of at least 2")

    def rank(value: Column) -> Column:
        """Map ids so that the one to keep sorts first. The mapping is its own inverse."""
        return value if keep == "smallest" else bitwise_not(value)

    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty(content).alias("text")
    )
    digests = texts.select(
        "doc_id",
        spark_partition_id().alias("run"),
        unhex(sha2("text", 256)).alias("digest"),
        octet_length("text").alias("length"),
        xxhash64("text").alias("witness"),
    )
    digests = store(digests, "digests")
    leaf_runs = digests.groupBy("run", *_DEDUP_KEY_COLUMNS).agg(
        F.min(rank(col("doc_id"))).alias("rank"), count("*").alias("group_size")
    )

    merged = leaf_runs
    max_run_id = digests.agg(F.max("run")).first()[0]
    while max_run_id:
        merged = _merge_runs(merged, fan_in)
        max_run_id = max_run_id // fan_in

    # Join back through the leaf runs so that `run` salts the join key of heavily skewed groups.
    group_stats = leaf_runs.select("run", *_DEDUP_KEY_COLUMNS).join(
        merged.drop("run"), _DEDUP_KEY_COLUMNS
    )
    keep_id = rank(col("rank"))
    return digests.join(group_stats, ["run", *_DEDUP_KEY_COLUMNS]).select(
        "doc_id",
        keep_id.alias("keep_id"),
        "group_size",
        col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "digest",
    )


def _merge_runs(runs: DataFrame, fan_in: int) -> DataFrame:
    """Merge every `fan_in` adjacent runs into one, forming the next level of the tree.

    Each output run is partitioned by digest, so even the root merge uses the whole cluster. Each
    task sorts its partition and aggregates rows with equal keys, keeping the minimum rank.
    """
    group_keys = ["run", *_DEDUP_KEY_COLUMNS]
    parent_runs = runs.withColumn("run", floor(col("run") / fan_in))
    # Aggregating a struct makes Spark use a sort-based aggregate, with no hash table to spill.
    min_rank = F.min(when(isnotnull("rank"), struct("rank")))["rank"]
    return (
        parent_runs.repartition("run", "digest")
        .sortWithinPartitions(*group_keys)
        .groupBy(*group_keys)
        .agg(min_rank.alias("rank"), F.sum("group_size").alias("group_size"))
    )
