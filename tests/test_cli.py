"""End-to-end tests that run the jobs through the CLI."""

import pytest

from rainspark.cli import main
from rainspark.schemas import ALL_BIN_COLUMNS
from tests.support import write_files


def run(*args):
    main([str(arg) for arg in args])


def test_ingest_then_features(spark, tiny_fleet, tmp_path, capsys):
    # Synthetic CSV chunk with one malformed line.
    chunk = "time,device\n2023-07-01 00:00:00,a\njunk,a\n"
    write_files(tmp_path / "july", {"a_calibrated.csv": chunk})
    initial_history_path = f"{tiny_fleet}/merged_history.parquet"
    run(
        "ingest",
        tmp_path / "july",
        tmp_path / "store",
        "--start-from",
        initial_history_path,
    )
    assert "merged 1 readings, quarantined 1 lines" in capsys.readouterr().out

    feature_args = (
        "--mixed-fleet",
        "--on",
        "slp_slope",
        "--off",
        "weighted_dsd",
        "fft_stats",
    )
    feature_args += ("--plausibility", f"{tiny_fleet}/rain_labels.parquet")
    run("features", tmp_path / "store/history", tmp_path / "features", *feature_args)
    features_df = spark.read.parquet(str(tmp_path / "features"))
    assert features_df.count() == spark.read.parquet(initial_history_path).count() + 1
    assert {"slp_roc", "rh_plausibility_curve"} < set(features_df.columns)
    assert "weighted_dsd_sum" not in features_df.columns


def test_train_then_score(spark, tiny_fleet, tmp_path, capsys):
    history_path = f"{tiny_fleet}/merged_history.parquet"
    model_path = tmp_path / "model"
    run(
        "train",
        history_path,
        f"{tiny_fleet}/rain_labels.parquet",
        model_path,
        "--trees",
        2,
    )
    run("score", history_path, model_path, tmp_path / "rain", "--override", "swdw=0")
    assert "importance_rank" in capsys.readouterr().out
    scored_df = spark.read.parquet(str(tmp_path / "rain"))
    assert (
        scored_df.where("swdw = 0 and precip is not null").count()
        == scored_df.count()
        > 0
    )


def test_validate_writes_all_views(spark, tiny_fleet, tmp_path):
    common_args = ("--start", "2022-10-01", "--end", "2023-03-01", "--format", "csv")
    run("validate", tiny_fleet, tmp_path / "store", tmp_path / "out", *common_args)
    assert len(list((tmp_path / "out").glob("*/_SUCCESS"))) == 6
    health_args = (*common_args, "--devices", "RS2A0000000", "--by-device")
    run(
        "health",
        tmp_path / "no tables",
        tmp_path / "store",
        tmp_path / "report",
        *health_args,
    )
    assert len(spark.read.csv(str(tmp_path / "report"), header=True).columns) == 34


def test_stream_processes_available_data(spark, tiny_fleet, tmp_path):
    output_args = ("--compact", "--output", tmp_path / "out")
    run("stream", tiny_fleet, tmp_path / "store", "events", *output_args)
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0
    with pytest.raises(SystemExit):
        run("stream", tiny_fleet, tmp_path / "store", "score")


def test_export_without_device_column_is_checked_and_merged_by_time(spark, tmp_path):
    chunks = {
        "calibrated.csv": "time,wind\n2023-07-01 00:01:00,gusty\n",
        "internal.csv": "time,rh_u21\n2023-07-01 00:00:00,40\n",
    }
    write_files(tmp_path / "july", chunks)
    run("check", tmp_path / "july", tmp_path / "report")
    assert (
        spark.read.parquet(str(tmp_path / "report"))
        .where("accepted and not ok")
        .count()
        == 2
    )
    run("merge", tmp_path / "july", tmp_path / "out", "--one-series", "--keep", "wind")
    (row,) = spark.read.csv(str(tmp_path / "out/batch"), header=True).collect()
    assert (row.wind_x, row.rh_u21) == ("gusty", "40.0")


def test_invalid_input_exits_with_single_line_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("ingest", tmp_path / "typo", tmp_path / "store")
    assert capsys.readouterr().err == f"rainspark: there is no folder {tmp_path}/typo\n"


def test_migrate_with_custom_csv_dialect_is_idempotent(spark, tmp_path, capsys):
    header = ";".join(["device", "time", *ALL_BIN_COLUMNS])
    write_files(tmp_path, {"old.csv": f"{header}\na;2023-07-01T00:00:00-07:00;1\n"})
    csv_args = ("--format", "csv", "--option", "sep=;")
    for _ in range(2):
        run("migrate", tmp_path / "old.csv", tmp_path / "store", *csv_args)
        assert "the history has 1 rows" in capsys.readouterr().out
