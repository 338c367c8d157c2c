"""Inverted multi-index (Babenko and Lempitsky, 2012) for unit vectors.

Each half of a vector is quantised with a separate codebook. Two codebooks of k centroids define a
grid of k * k cells while requiring only 2k distance computations per vector.
"""

from dataclasses import dataclass, replace

import numpy as np

# Vectors are processed in blocks sized to produce about this many distance values each.
_BLOCK_VALUES = 1 << 21
_KMEANS_ITERATIONS = 12
_CALIBRATION_VECTORS = 4096


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision without overflow. Zero rows remain zero."""
    tiny = np.finfo(np.float64).smallest_subnormal
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True).clip(min=tiny)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(min=1)


@dataclass(frozen=True)
class MultiIndex:
    """A pair of codebooks and the number of nearest cells to probe per search (`visits`)."""

    first: np.ndarray
    second: np.ndarray
    visits: int = 1

    @property
    def dimension(self) -> int:
        """Dimensionality of the indexed vectors."""
        return self.first.shape[1] + self.second.shape[1]

    def nearest_cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's `visits` nearest cells in order, starting with its assigned cell."""
        blocks = _blocks(unit_vectors, max(len(self.first), self.visits))
        return np.concatenate([self._traverse(block) for block in blocks])

    def _traverse(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Run the multi-sequence algorithm on a batch of vectors.

        With the centroids of both halves sorted by distance, the next nearest cell is always the
        first unvisited cell of some grid row, so only that frontier needs to be compared.
        """
        halves = np.hsplit(unit_vectors, [self.first.shape[1]])
        rows, row_distances = _nearest_centroids(halves[0], self.first, self.visits)
        columns, column_distances = _nearest_centroids(
            halves[1], self.second, self.visits
        )
        column_distances = np.pad(
            column_distances, ((0, 0), (0, 1)), constant_values=np.inf
        )
        vector_idx = np.arange(len(unit_vectors))
        next_column = np.zeros_like(rows)
        frontier = row_distances + column_distances[:, :1]
        cells = np.empty((len(unit_vectors), self.visits), np.int64)
        for probe in range(self.visits):
            row = frontier.argmin(axis=1)
            column = next_column[vector_idx, row]
            cells[:, probe] = (
                rows[vector_idx, row] * len(self.second) + columns[vector_idx, column]
            )
            next_column[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                row_distances[vector_idx, row]
                + column_distances[vector_idx, column + 1]
            )
        return cells


def fit_multi_index(
    sample: np.ndarray,
    num_centroids: int,
    threshold: float,
    target_recall: float,
    seed: int = 0,
) -> MultiIndex:
    """Train the codebooks on a sample and calibrate the probe count to reach `target_recall`.

    Recall is measured on worst-case pairs: each sampled query gets a synthetic neighbour at exactly
    the similarity threshold, displaced along a direction in which the data varies. A pair counts as
    found when either vector probes the other's assigned cell.
    """
    rng = np.random.default_rng(seed)
    unit_vectors = normalize_rows(sample)
    halves = np.hsplit(unit_vectors, [unit_vectors.shape[1] // 2])
    index = MultiIndex(
        *(
            _fit_kmeans(half, min(num_centroids, len(unit_vectors)), rng)
            for half in halves
        )
    )

    queries, sources, targets = unit_vectors[
        rng.integers(len(unit_vectors), size=(3, _CALIBRATION_VECTORS))
    ]
    directions = targets - sources + 1e-6 * rng.standard_normal(queries.shape)
    directions = normalize_rows(
        directions - queries * (directions * queries).sum(axis=1, keepdims=True)
    )
    neighbours = threshold * queries + np.sqrt(1 - threshold**2) * directions
    while True:
        query_cells = index.nearest_cells(queries)
        neighbour_cells = index.nearest_cells(neighbours)
        hits = (query_cells == neighbour_cells[:, :1]) | (
            neighbour_cells == query_cells[:, :1]
        )
        meets_recall = (
            np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= target_recall
        )
        if meets_recall.any():
            return replace(index, visits=int(meets_recall.argmax()) + 1)
        index = replace(
            index, visits=min(4 * index.visits, len(index.first) * len(index.second))
        )


def _blocks(points: np.ndarray, values_per_point: int) -> list[np.ndarray]:
    return np.array_split(points, len(points) * values_per_point // _BLOCK_VALUES + 1)


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = _relative_squared_distances(points, centroids)
    order = np.argsort(distances, axis=1, kind="stable")[:, :top_k]
    return order, np.take_along_axis(distances, order, axis=1)


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        labels = [
            _relative_squared_distances(block, centroids).argmin(axis=1)
            for block in _blocks(points, num_clusters)
        ]
        labels = np.concatenate(labels)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=num_clusters)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(sizes > 0, sums / sizes.clip(min=1), centroids)
    return centroids
