"""Tests for query plan and session properties that matter at cluster scale."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import count

from rainspark.functions.clock import Period
from rainspark.operators.asof import asof_join
from rainspark.operators.feeds import merge_feeds
from rainspark.operators.joins import lookup_join
from rainspark.plans.features import build_model_inputs
from rainspark.queries import alignment, features, health, history
from rainspark.session import (
    CHECKPOINT_DIR_KEY,
    new_scratch_path,
    ensure_shared_folder,
    stage_as_parquet,
)
from tests.support import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "work").startswith(
        spark.conf.get(CHECKPOINT_DIR_KEY)
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        ensure_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_lookup_join_with_aggregate_uses_adaptive_skew_join(spark, configure, plan_of):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "20")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = spark.range(60_000).selectExpr(
        "xxhash64(id) as load", "nullif(id * (id % 2), 1) as key"
    )
    counts_df = (
        spark.range(500)
        .selectExpr("nullif(id, 1) as key")
        .groupBy("key")
        .agg(count("*"))
    )
    joined = lookup_join(skewed_df, counts_df, ["key"])
    assert joined.toArrow().num_rows == 60_000
    assert "skew=true" in plan_of(joined)


def test_band_integrals_prune_unused_bins_and_do_not_shuffle(spark, fleet, plan_of):
    plan = plan_of(features.band_integrals(spark, fleet))
    assert "dsd0" not in plan and "Exchange" not in plan


def test_incomplete_row_filter_does_not_inline_feature_expressions(
    spark, fleet, plan_of
):
    inputs = build_model_inputs(
        history.load_history(spark, fleet), ["dsd_kurtosis", "fft_peak_count"]
    )
    plan = plan_of(inputs.where("row_id > 5"))
    assert "GreaterThan(row_id,5)" in plan
    assert not any(
        "dsd0" in line for line in plan.splitlines() if line.startswith("Condition")
    )


def test_study_period_filter_is_pushed_down(spark, fleet, plan_of):
    assert "GreaterThanOrEqual(time" in plan_of(health.study_readings(spark, fleet))


def test_deduplication_uses_partial_aggregation_without_sorting(spark, fleet, plan_of):
    plan = plan_of(history.clean_history(spark, fleet))
    assert "partial_min" in plan and "Sort" not in plan


def test_merge_feeds_scans_bins_once_and_pushes_down_device_and_period(
    spark, fleet, plan_of
):
    feeds = alignment.load_feeds(spark, fleet)
    period = Period.parse("2022-11-01", "2023-03-01")
    assert plan_of(merge_feeds(*feeds)).count("dsd_raw.parquet") == 1
    filtered_df = merge_feeds(*feeds, devices=["RS2A0000000"], period=period)
    pushed_filters = [
        line
        for line in plan_of(filtered_df).splitlines()
        if line.startswith("PushedFilters")
    ]
    assert pushed_filters and all(
        "EqualTo(device" in line and "OrEqual(time" in line for line in pushed_filters
    )
    expected = (
        merge_feeds(*feeds).where(period.contains()).where("device = 'RS2A0000000'")
    )
    assert filtered_df.count() > 0
    assert_same_rows(filtered_df, expected)


def test_asof_join_rescans_only_skewed_timestamps(spark, plan_of):
    time_expr = "timestamp_seconds(if(id % 2 = 0, 0, 600 * id)) as time"
    df = stage_as_parquet(
        spark.range(4000).selectExpr("id", "'hot' as device", time_expr), "crowded"
    )
    plan = plan_of(asof_join(df, df))
    assert plan.count("ReadSchema") == 3
    pushed_filters = plan.split("PushedFilters")[-1].splitlines()[0]
    assert (
        "EqualTo(device,hot)" in pushed_filters
        and "GreaterThanOrEqual(time" in pushed_filters
    )


def test_operators_do_not_modify_session_config(spark, fleet):
    session = spark.newSession()
    session.conf.unset("spark.sql.codegen.maxFields")
    original_conf = session.conf.getAll
    features.engineered_features(session, fleet)
    alignment.merge_feeds(session, fleet)
    assert session.conf.getAll == original_conf
