"""Find near-duplicate embeddings with an inverted multi-index and exact cosine verification."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    size,
    when,
)

from rainspark.llm.components import connected_components, add_component_id
from rainspark.llm.multi_index import MultiIndex, fit_multi_index, normalize_rows
from rainspark.llm.steps import bounded_sample, assign_tiles, store, stores_result


@dataclass(frozen=True)
class CosineSearchConfig:
    """Similarity threshold and index settings for near-duplicate search.

    The codebooks are fitted on at most `sample_rows` vectors and sized for about `cell_rows`
    vectors per cell. `target_recall` applies to pairs exactly at the threshold; more similar pairs
    have higher recall. Each task compares blocks of about `block_rows` vectors, regardless of
    cell skew.
    """

    threshold: float = 0.95
    target_recall: float = 0.99
    sample_rows: int = 32_768
    cell_rows: int = 128
    block_rows: int = 1024

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.target_recall <= 1):
            raise ValueError(
                "the threshold must lie in (0, 1) and the target recall in (0, 1]"
            )


@stores_result
def find_near_vectors(
    vectors: DataFrame, search: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Link rows of `vec_id` and `embedding` whose cosine similarity meets the threshold.

    Each distinct vector is indexed once and probes its nearest cells. Links are counted and
    reduced to local components within each tile, so the full edge list is never materialized.

    Returns one row per id: `vec_id`, `n_links` (number of directly linked vectors), `component_id`
    (the smallest id in the connected component) and `kept`. Vectors of different dimensions are
    never linked, nor are those that are null, empty or zero or have a null or non-finite element.
    Duplicate ids resolve to the greatest embedding, and rows with a null id are dropped.
    """
    rows = _deduplicate_by_id(vectors)
    distinct = rows.where(_is_valid_embedding()).groupBy("embedding")
    distinct = distinct.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    distinct = store(distinct, "distinct-vectors")
    indexed = store(
        _add_probe_cells(distinct, _fit(distinct, search)), "indexed-vectors"
    )

    postings = indexed.select(
        "node", col("cells")[0].alias("cell"), lit(False).alias("is_left")
    )
    probes = indexed.select("node", explode("cells"), lit(True))
    tiles = assign_tiles(postings.union(probes), "cell", "node", search.block_rows)

    def find_links(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, search.threshold)

    tile_links = tiles.join(indexed, "node").groupBy("cell", "tile")
    tile_links = store(
        tile_links.applyInArrow(find_links, "node long, root long, links long"),
        "tile-links",
    )
    components = connected_components(tile_links.select("node", "root"))
    link_counts = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = add_component_id(
        distinct.join(link_counts, "node", "left"), "node", components, "root"
    )

    component_id = coalesce("root", "vec_id")
    n_links = coalesce("links", lit(0)) + coalesce(col("copies") - 1, lit(0))
    return rows.join(nodes, "embedding", "left").select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        (col("vec_id") == component_id).alias("kept"),
    )


def measure_recall(
    vectors: DataFrame,
    results: DataFrame,
    search: CosineSearchConfig = CosineSearchConfig(),
    every: int = 100,
) -> float:
    """Return the fraction of true links counted in `results`, the output of `find_near_vectors`.

    The ground truth is a blocked brute-force comparison of all vectors with those whose id is
    divisible by `every`. Recall is 1 if the sampled vectors have no true links.
    """

    def count_links(tile: pa.Table) -> pa.Table:
        return pa.table(
            {
                "links": [
                    int(
                        _similarity_mask(
                            *_split_tile_sides(tile), search.threshold
                        ).sum()
                    )
                ]
            }
        )

    rows = (
        _deduplicate_by_id(vectors)
        .where(_is_valid_embedding())
        .withColumn("length", size("embedding"))
    )
    is_query = col("vec_id") % every == 0
    sides = when(is_query, lit([True, False])).otherwise(lit([False]))
    rows = rows.withColumn("is_left", explode(sides))
    tiles = assign_tiles(rows, "length", "vec_id", search.block_rows).groupBy(
        "length", "tile"
    )
    true_links = (
        tiles.applyInArrow(count_links, "links long").agg(F.sum("links")).first()[0]
    )
    return (
        results.where(is_query).agg(F.sum("n_links")).first()[0] / true_links
        if true_links
        else 1.0
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    with_ids = vectors.select(col("vec_id").cast("long"), "embedding").where(
        isnotnull("vec_id")
    )
    return with_ids.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return is_finite & exists("embedding", lambda value: value != 0)


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _fit(distinct: DataFrame, search: CosineSearchConfig) -> MultiIndex | None:
    """Fit an index on vectors of the most common dimension, or return None for empty input."""
    dimension_counts = distinct.groupBy(size("embedding").alias("length")).count()
    most_common = dimension_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        return None
    dimension, num_vectors = most_common
    indexable = distinct.where(size("embedding") == dimension)
    sample = bounded_sample(
        indexable, col("node"), num_vectors, search.sample_rows
    ).toArrow()
    num_centroids = math.ceil(math.sqrt(num_vectors / search.cell_rows))
    points = _to_matrix(sample["embedding"])
    return fit_multi_index(
        points, num_centroids, search.threshold, search.target_recall
    )


def _add_probe_cells(distinct: DataFrame, index: MultiIndex | None) -> DataFrame:
    """Add the `cells` to probe, starting with the vector's primary cell.

    Each dimension not covered by the index gets a single cell, which is searched exhaustively.
    """
    dimension = size("embedding").cast("long")
    fallback = distinct.withColumn("cells", array(-dimension))
    if index is None:
        return fallback
    broadcast_index = distinct.sparkSession.sparkContext.broadcast(index)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cells = broadcast_index.value.nearest_cells(
                normalize_rows(_to_matrix(batch["embedding"]))
            )
            yield batch.append_column(
                "cells", pa.array(list(cells), pa.list_(pa.int64()))
            )

    indexed = distinct.where(dimension == index.dimension).mapInArrow(
        assign_cells, fallback.schema
    )
    return indexed.union(fallback.where(dimension != index.dimension))


def _split_tile_sides(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    return tile.filter(tile["is_left"]), tile.filter(pc.invert(tile["is_left"]))


def _similarity_mask(left: pa.Table, right: pa.Table, threshold: float) -> np.ndarray:
    """Return a mask of row pairs meeting the threshold, excluding equal ids (the first column)."""
    if not (len(left) and len(right)):
        return np.zeros((len(left), len(right)), bool)
    cosines = (
        normalize_rows(_to_matrix(left["embedding"]))
        @ normalize_rows(_to_matrix(right["embedding"])).T
    )
    return (cosines >= threshold) & (left[0].to_numpy()[:, None] != right[0].to_numpy())


def _find_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked `node` with its `links` count and component `root` within the tile."""
    queries, candidates = _split_tile_sides(tile)
    matches = _similarity_mask(queries, candidates, threshold)
    query_ids = queries["node"].to_numpy()
    candidate_ids = candidates["node"].to_numpy()
    if matches.any():
        # Vectors that probe each other's primary cell match twice; keep the smaller id's match.
        primary_cells, cell_indices = np.unique(
            _to_matrix(queries["cells"])[:, 0], return_inverse=True
        )
        probed_cells = _to_matrix(candidates["cells"])
        is_mutual = np.array(
            [(probed_cells == cell).any(axis=1) for cell in primary_cells]
        )[cell_indices]
        matches &= ~is_mutual | (query_ids[:, None] < candidate_ids)

    nodes, node_indices = np.unique(
        np.concatenate([query_ids, candidate_ids]), return_inverse=True
    )
    query_rows, candidate_rows = np.nonzero(matches)
    src = node_indices[query_rows]
    dst = node_indices[len(queries) + candidate_rows]
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, src, candidates["copies"].to_numpy()[candidate_rows])
    np.add.at(link_counts, dst, queries["copies"].to_numpy()[query_rows])
    roots = nodes[_label_components(len(nodes), src, dst)]
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to `num_nodes` - 1 with the smallest node in their connected component."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        src_labels, dst_labels = labels[src], labels[dst]
        np.minimum.at(
            labels,
            np.maximum(src_labels, dst_labels),
            np.minimum(src_labels, dst_labels),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
