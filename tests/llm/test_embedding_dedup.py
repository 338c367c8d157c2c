from dataclasses import replace

import numpy as np
import pytest

from rainspark.llm.embedding_dedup import (
    CosineSearchConfig,
    find_near_vectors,
    measure_recall,
)
from rainspark.llm.multi_index import fit_multi_index, normalize_rows
from rainspark.llm.queries import embedding_near_dedup
from rainspark.session import create_local_dataframe
from rainspark.sources.tables import load_table
from tests.llm.corpora import (
    CLASHING_NAMES,
    find_connected_components,
    with_clashing_columns,
)
from tests.support import INF, NAN, records, values

SCHEMA = "vec_id long, embedding array<double>"


@pytest.fixture(scope="module")
def points():
    """Generate clusters that straddle the similarity threshold, a dense cluster and duplicates."""
    rng = np.random.default_rng(0)
    centroids = normalize_rows(rng.standard_normal((300, 32)))
    loose_clusters = np.repeat(centroids, 5, axis=0) + 0.04 * rng.standard_normal(
        (1500, 32)
    )
    dense_cluster = centroids[0] + 0.01 * rng.standard_normal((400, 32))
    return rng.permutation(
        np.concatenate(
            [loose_clusters, 3 * dense_cluster, np.tile(loose_clusters[7], (100, 1))]
        )
    )


@pytest.fixture(scope="module")
def true_links(points):
    unit_vectors = normalize_rows(points)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(points), dtype=bool)


def test_nearest_cells_are_sorted_by_distance(points):
    index = replace(fit_multi_index(points, 6, 0.95, 0.9), visits=36)
    cell_centroids = np.array(
        [np.concatenate([a, b]) for a in index.first for b in index.second]
    )
    unit_vectors = normalize_rows(points[:50])
    distances = ((unit_vectors[:, None] - cell_centroids) ** 2).sum(axis=2)
    assert (index.nearest_cells(unit_vectors) == distances.argsort(axis=1)).all()


def test_single_cell_with_multiple_blocks_matches_brute_force(
    spark, points, true_links
):
    vectors_df = create_local_dataframe(spark, enumerate(points.tolist()), SCHEMA)
    single_cell_config = CosineSearchConfig(cell_rows=10**6, block_rows=500)
    actual = records(find_near_vectors(vectors_df, single_cell_config), "vec_id")
    assert [row["n_links"] for row in actual] == true_links.sum(axis=1).tolist()
    components = find_connected_components(
        range(len(points)), np.argwhere(true_links).tolist()
    )
    assert [row["component_id"] for row in actual] == list(components.values())


def test_fine_grained_index_meets_recall_target_without_false_positives(
    spark, points, true_links
):
    vectors_df = create_local_dataframe(spark, enumerate(points.tolist()), SCHEMA)
    result_df = find_near_vectors(
        vectors_df, CosineSearchConfig(cell_rows=8, block_rows=100)
    )
    actual_counts = np.array(values(result_df, "n_links", "vec_id"))
    true_counts = true_links.sum(axis=1)
    assert (actual_counts <= true_counts).all()
    assert (
        actual_counts[true_counts < 5].sum()
        >= 0.97 * true_counts[true_counts < 5].sum()
    )
    expected_recall = actual_counts[::10].sum() / true_counts[::10].sum()
    assert measure_recall(vectors_df, result_df, every=10) == pytest.approx(
        expected_recall
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [INF, 1.0],
    ]
    valid_vectors = [
        [1e300, 1e300],
        [1e-300, 1.1e-300],
        [1.0, 1.0, 0.0],
        [2.0, 2.0, 0.1],
        [-1.0, -1.0],
    ]
    rows = [
        *enumerate(invalid_vectors + valid_vectors),
        (8, [1e300, 1e300]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = with_clashing_columns(
        create_local_dataframe(spark, rows, SCHEMA), CLASHING_NAMES
    )
    actual = [
        tuple(row.values())[1:]
        for row in records(find_near_vectors(vectors_df), "vec_id")
    ]
    assert actual[:8] == [(0, vec_id, True) for vec_id in range(8)]
    assert actual[8:] == [
        (1, 8, True),
        (1, 8, False),
        (1, 10, True),
        (1, 10, False),
        (0, 12, True),
    ]
    assert find_near_vectors(vectors_df.limit(0)).count() == 0


def test_query_returns_every_vector(spark, tiny_fleet):
    ids = values(load_table(spark, tiny_fleet, "embeddings"), "vec_id", "vec_id")
    assert values(embedding_near_dedup(spark, tiny_fleet), "vec_id", "vec_id") == ids
