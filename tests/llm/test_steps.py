import random
from collections import Counter
from pathlib import Path

from pyspark.sql.functions import col

from rainspark.llm.components import connected_components
from rainspark.llm.steps import bounded_sample, assign_tiles, store, stores_result
from rainspark.session import ensure_shared_folder, create_local_dataframe
from tests.llm.corpora import find_connected_components
from tests.support import values


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(300, 600)),
        (700, 701),
        (701, 700),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, [*edges, (800, None)], "a long, b long")
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(components_df.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_tiled_join_yields_each_pair_once_with_bounded_tile_size(spark):
    is_left_expr = "id % 3 = 0 and id < 300 as is_left"
    df = spark.range(330).selectExpr("id", "id div 300 as g", is_left_expr)
    tiled_df = assign_tiles(df, "g", "id", block_rows=20).cache()
    pairs = (
        tiled_df.where("is_left")
        .join(tiled_df.where("not is_left"), ["g", "tile"])
        .collect()
    )
    assert set(Counter((pair[2], pair[4]) for pair in pairs).values()) == {1}
    assert len(pairs) == 100 * 200
    assert max(values(tiled_df.groupBy("g", "tile").count(), "count")) < 70
    tiled_df.unpersist()


def test_bounded_sample_caps_row_count_and_keeps_all_rows_of_small_table(spark):
    assert bounded_sample(spark.range(50), col("id"), 50, 100).count() == 50
    assert 70 < bounded_sample(spark.range(5000), col("id"), 5000, 100).count() <= 100


def test_stores_result_cleans_up_intermediates_and_preserves_spark_conf(spark):
    @stores_result
    def double_ids(df):
        return store(df, "halfway").selectExpr("2 * id as id")

    original_conf = spark.conf.getAll
    assert values(double_ids(spark.range(3)), "id", "id") == [0, 2, 4]
    assert not list(Path(ensure_shared_folder(spark)).rglob("halfway-*"))
    assert spark.conf.getAll == original_conf
