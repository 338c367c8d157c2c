"""Histogram-based gradient boosting for absolute loss.

Under absolute loss a tree depends only on the sign of each residual. One Spark job per tree level
therefore counts rows by node, feature, bin and sign, and splits are chosen from those histograms.
Rows stay on the executors in compact binary blocks, avoiding MLlib's overhead of several objects
per row. Thresholds, subsamples and gains match MLlib's, so the resulting trees do too.
"""

import json
import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, rand, shiftleft

from rainspark.session import new_scratch_path, create_local_dataframe

# Blocks are rebuilt after this many trees, which keeps the RDD lineage short and lets one 64-bit
# mask record which of those trees sample a row.
_TREES_PER_PASS = 50
_BATCHES_PER_BLOCK = 32
_FEWEST_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 2_000_000
_MOST_TASKS_PER_SUM = 64


@dataclass
class Node:
    """A tree node holding its sampled row count and the sum of their residual signs.

    Rows with a bin up to and including `cut` go to node `left`; the rest go to node `left + 1`.
    """

    rows: float
    total: float
    feature: int = -1
    cut: int = -1
    gain: float = -1.0
    left: int = -1

    @property
    def mean(self) -> float:
        """The node's prediction: the mean residual sign, or 0 for an empty node."""
        return self.total / max(self.rows, 1)


Tree = list[Node]
# Binned features, labels, predictions and sample masks for a batch of rows. The lowest bit of a
# row's mask indicates whether it is in the next tree's subsample.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


class SignBooster:
    """Fits an absolute-loss `estimator` to a checkpointed `train_df`, one tree at a time."""

    def __init__(self, estimator: GBTRegressor, train_df: DataFrame):
        self._estimator = estimator
        self._examples = train_df
        self._first = estimator.fit(train_df, {estimator.maxIter: 1})
        self._thresholds = _get_split_candidates(estimator, train_df)
        self._trees: list[Tree] = []
        num_rows = train_df.count()
        num_cores = train_df.sparkSession.sparkContext.defaultParallelism
        parallelism = min(num_cores, math.ceil(num_rows / _FEWEST_ROWS_PER_TASK))
        self._tasks = parallelism * math.ceil(
            num_rows / (parallelism * _MAX_ROWS_PER_TASK)
        )

    def grow_to(self, trees: int) -> GBTRegressionModel:
        """Return a model with the given number of trees, reusing those fitted by earlier calls."""
        while (remaining := trees - 1 - len(self._trees)) > 0:
            self._add_trees(min(remaining, _TREES_PER_PASS))
        extra_trees = self._trees[: trees - 1]
        return _append_trees(
            self._examples.sparkSession, self._first, extra_trees, self._thresholds
        )

    def _add_trees(self, count: int) -> None:
        blocks, cached_rdds = self._blocks(count), []
        try:
            for _ in range(count):
                sampled_rdd = blocks.persist(StorageLevel.MEMORY_AND_DISK).map(
                    _get_sampled_rows
                )
                cached_rdds += [
                    blocks,
                    sampled_rdd.persist(StorageLevel.MEMORY_AND_DISK),
                ]
                self._trees.append(tree := self._grow(sampled_rdd))
                while len(cached_rdds) > 2:
                    cached_rdds.pop(0).unpersist()
                blocks = blocks.map(
                    partial(_update_block, tree, self._estimator.getStepSize())
                )
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()

    def _blocks(self, count: int) -> RDD:
        """Build blocks with current predictions and sample masks for the next `count` trees."""
        estimator = self._estimator
        thresholds = self._thresholds
        trees = tuple(self._trees)
        learning_rate = estimator.getStepSize()
        fraction = estimator.getSubsamplingRate()
        # `rand(seed + n)` reproduces MLlib's subsample for its n-th tree.
        seed = estimator.getSeed() + len(trees) + 2
        mask_bits = (
            shiftleft((rand(seed + n) < fraction).cast("long"), n) for n in range(count)
        )
        scored_df = self._first.transform(self._examples).select(
            vector_to_array(col(estimator.getFeaturesCol())),
            estimator.getLabelCol(),
            estimator.getPredictionCol(),
            reduce(Column.bitwiseOR, mask_bits).alias("draws"),
        )
        bin_dtype = np.min_scalar_type(estimator.getMaxBins() - 1)

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in batched(batches, _BATCHES_PER_BLOCK):
                features, *other_cols = (
                    c.combine_chunks() for c in pa.Table.from_batches(chunk)
                )
                feature_values = (
                    features.flatten().to_numpy().reshape(-1, len(thresholds)).T
                )
                bins = np.array(
                    list(map(np.searchsorted, thresholds, feature_values)), bin_dtype
                )
                label, prediction, sample_mask = (
                    column.to_numpy() for column in other_cols
                )
                for tree in trees:
                    prediction = prediction + _predict(tree, bins) * learning_rate
                yield pa.record_batch(
                    {"block": [pickle.dumps((bins, label, prediction, sample_mask))]}
                )

        blocks_df = scored_df.repartition(self._tasks).mapInArrow(
            serialize_blocks, "block binary"
        )
        return blocks_df.rdd.map(lambda row: pickle.loads(row.block))

    def _grow(self, sampled_rdd: RDD) -> Tree:
        """Fit one tree, counting only the smaller sibling and deriving the other by subtraction."""
        shape = (len(self._thresholds), self._estimator.getMaxBins(), 2)
        reduce_depth = math.ceil(math.log(self._tasks, _MOST_TASKS_PER_SUM))

        def compute_histograms(tree: Tree, numbers: list[int]) -> np.ndarray:
            partials = sampled_rdd.mapPartitions(
                partial(_build_sign_histograms, tree, numbers, shape)
            )
            add = partial(np.add, dtype=np.int64)
            return (
                partials.treeReduce(add, reduce_depth)
                if reduce_depth > 1
                else partials.reduce(add)
            ).astype(int)

        frontier = {0: compute_histograms([Node(0, 0)], [0])[0]}
        num_negative, num_positive = frontier[0][0].sum(axis=0, dtype=float).tolist()
        tree = [Node(num_positive + num_negative, num_positive - num_negative)]
        for remaining_depth in reversed(range(self._estimator.getMaxDepth())):
            splits = []
            for node_id, counts in frontier.items():
                if children := self._split(tree, node_id, counts):
                    splits.append(
                        (counts, *sorted(children, key=lambda n: tree[n].rows))
                    )
            if not (splits and remaining_depth):
                break
            frontier = {}
            histograms = compute_histograms(tree, [smaller for _, smaller, _ in splits])
            for (counts, smaller, larger), smaller_counts in zip(
                splits, histograms, strict=True
            ):
                frontier |= {smaller: smaller_counts, larger: counts - smaller_counts}
        return tree

    def _split(self, tree: Tree, number: int, counts: np.ndarray) -> tuple[int, ...]:
        """Apply the valid split with the greatest variance reduction, if any; return child IDs."""
        node = tree[number]
        cum_counts = counts.cumsum(axis=1, dtype=float)
        rows, total = (
            cum_counts[..., 1] + cum_counts[..., 0],
            cum_counts[..., 1] - cum_counts[..., 0],
        )
        child_stats = ((rows, total), (node.rows - rows, node.total - total))
        gains = _variance(node.rows, node.total)
        for rows, total in child_stats:
            gains = gains - rows / max(node.rows, 1) * _variance(rows, total)
            gains[rows < self._estimator.getMinInstancesPerNode()] = -np.inf
        best = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] <= 0 or gains[best] < self._estimator.getMinInfoGain():
            return ()
        node.feature, node.cut = map(int, best)
        node.gain, node.left = gains.item(best), len(tree)
        tree += [Node(rows.item(best), total.item(best)) for rows, total in child_stats]
        return node.left, node.left + 1


def _variance[Counts: (float, np.ndarray)](rows: Counts, total: Counts) -> Counts:
    divisor = np.maximum(rows, 1)
    return (rows - total * total / divisor) / divisor


def _iter_leaf_rows(tree: Tree, bins: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf's node ID and the indices of the rows that reach it."""
    stack = [(0, np.arange(bins.shape[1]))]
    while stack:
        node_id, indices = stack.pop()
        node = tree[node_id]
        if node.left < 0:
            yield node_id, indices
        else:
            is_left = bins[node.feature].take(indices) <= node.cut
            stack += [
                (node.left, indices.compress(is_left)),
                (node.left + 1, indices.compress(~is_left)),
            ]


def _predict(tree: Tree, bins: np.ndarray) -> np.ndarray:
    predictions = np.empty(bins.shape[1])
    for node_id, indices in _iter_leaf_rows(tree, bins):
        predictions[indices] = tree[node_id].mean
    return predictions


def _update_block(tree: Tree, rate: float, block: Block) -> Block:
    bins, label, prediction, sample_mask = block
    return bins, label, prediction + _predict(tree, bins) * rate, sample_mask >> 1


def _get_sampled_rows(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the bins of the next tree's subsample and whether each residual is non-negative."""
    bins, label, prediction, sample_mask = block
    indices = np.flatnonzero(sample_mask & 1 == 1)
    return bins.take(indices, axis=1), (label >= prediction).take(indices)


def _build_sign_histograms(
    tree: Tree,
    numbers: Sequence[int],
    shape: tuple[int, int, int],
    blocks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[np.ndarray]:
    """Count a partition's rows by leaf, feature, bin and sign, for the leaf IDs in `numbers`."""
    counts = np.zeros((len(numbers), *shape), np.int64)
    counts_by_leaf = dict(
        zip(numbers, counts.reshape(len(numbers), shape[0], -1), strict=True)
    )
    key_dtype = np.min_scalar_type(2 * shape[1] - 1)
    for bins, is_nonnegative in blocks:
        for node_id, indices in _iter_leaf_rows(tree, bins):
            if node_id in counts_by_leaf:
                keys = bins.take(indices, axis=1).astype(
                    key_dtype, copy=False
                ) * 2 + is_nonnegative.take(indices)
                for histogram, feature_keys in zip(
                    counts_by_leaf[node_id], keys, strict=True
                ):
                    histogram += np.bincount(feature_keys, minlength=len(histogram))
    yield counts.astype(np.min_scalar_type(counts.max()))


def _get_split_candidates(
    estimator: GBTRegressor, train_df: DataFrame
) -> list[np.ndarray]:
    """Return MLlib's candidate thresholds for each feature, which only the JVM API exposes."""
    jvm = train_df.sparkSession._jvm
    dataset_utils, strategy_factory, tree_metadata, random_forest = (
        getattr(getattr(jvm, f"org.apache.spark.{name}$"), "MODULE$")
        for name in (
            "ml.util.DatasetUtils",
            "mllib.tree.configuration.Strategy",
            "ml.tree.impl.DecisionTreeMetadata",
            "ml.tree.impl.RandomForest",
        )
    )
    instances = dataset_utils.extractInstances(
        estimator._to_java(), train_df._jdf, jvm.scala.Option.empty()
    )
    strategy = strategy_factory.defaultStrategy("Regression")
    strategy.setMaxBins(estimator.getMaxBins())
    splits = random_forest.findSplits(
        instances, tree_metadata.buildMetadata(instances, strategy), estimator.getSeed()
    )
    return [
        np.array([split.threshold() for split in feature_splits])
        for feature_splits in splits
    ]


def _append_trees(
    spark: SparkSession,
    first: GBTRegressionModel,
    trees: list[Tree],
    thresholds: list[np.ndarray],
) -> GBTRegressionModel:
    """Append trees to a single-tree model by extending its saved MLlib tables and reloading it."""
    source_path = new_scratch_path(spark, "first-tree")
    target_path = new_scratch_path(spark, "trees")
    first.save(source_path)
    metadata = json.loads(spark.read.text(f"{source_path}/metadata").first().value)
    metadata["numTrees"] = metadata["paramMap"]["maxIter"] = len(trees) + 1
    create_local_dataframe(spark, [(json.dumps(metadata),)], "value string").write.text(
        f"{target_path}/metadata"
    )

    def serialize_node(number: int, node: Node) -> tuple:
        impurity_stats = [node.rows, node.total, node.rows]
        is_leaf = node.left < 0
        stats = (
            node.mean,
            float(_variance(node.rows, node.total)),
            impurity_stats,
            int(node.rows),
            node.gain,
        )
        split = (
            node.feature,
            [] if is_leaf else [thresholds[node.feature].item(node.cut)],
            -1,
        )
        return number, *stats, node.left, -1 if is_leaf else node.left + 1, split

    _, tree_metadata, _ = spark.read.parquet(f"{source_path}/treesMetadata").first()
    indexed_trees = list(enumerate(trees, start=1))
    new_rows_by_table = {
        "treesMetadata": [
            (n, tree_metadata, first.getStepSize()) for n, _ in indexed_trees
        ],
        "data": [
            (n, serialize_node(*node))
            for n, tree in indexed_trees
            for node in enumerate(tree)
        ],
    }
    for table, rows in new_rows_by_table.items():
        saved_df = spark.read.parquet(f"{source_path}/{table}")
        saved_df.union(spark.createDataFrame(rows, saved_df.schema)).write.parquet(
            f"{target_path}/{table}"
        )
    return GBTRegressionModel.load(target_path)
