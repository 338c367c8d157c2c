"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step joins
the edges to one pre-aggregated row per node, so adaptive query execution can split the skewed
partitions of high-degree nodes, and no task has to hold a node's adjacency list in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from rainspark.llm.steps import store
from rainspark.operators.joins import lookup_join


def connected_components(links: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as a two-column edge list.

    Returns `node` and `root`, the smallest id in its component, for every node other than the
    roots themselves. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    pairs = links.toDF("a", "b").where(col("a") != col("b"))
    edges = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = store(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)), "edges")
    return edges


def add_component_id(
    df: DataFrame, key: str, components: DataFrame, output_column: str
) -> DataFrame:
    """Add `output_column` with the component root of each row's `key`, defaulting to the key."""
    labelled = df.join(components.toDF(key, output_column), key, "left")
    return labelled.withColumn(output_column, coalesce(output_column, key))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = lookup_join(edges, _min_neighbours(edges).toDF("root", "least"), ["root"])
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = lookup_join(edges, _min_neighbours(edges), ["node"], "inner")
    return joined.select(child.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.where((col("points") == 1) & (col("edges") > 1)).count() == 0
