"""Test that streaming jobs match batch results regardless of arrival order and restarts."""

import re
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rainspark.plans.scoring import score_rainfall
from rainspark.queries import streams_sql
from rainspark.queries.history import load_history
from rainspark.queries.streams import load_table_streams
from rainspark.schemas import TABLE_SCHEMAS
from rainspark.session import ensure_shared_folder
from rainspark.sources.storage import StoragePath
from rainspark.streaming.aggregates import (
    CleanHistory,
    MissedRainAlerts,
    SensorFailures,
)
from rainspark.streaming.events import RainEvents
from rainspark.streaming.feeds import FeedMerge, ReadingUpsert
from rainspark.streaming.job import read_stream
from rainspark.streaming.trends import RainfallScores, RollingSlopes
from tests.support import assert_same_rows, at, records, run_sql, table

FEEDS = ("calibrated", "dsd_raw", "internal_rh")
JOBS = {
    FeedMerge: (FEEDS, streams_sql.STREAM_MERGE_FEEDS),
    ReadingUpsert: (("calibrated",), streams_sql.STREAM_READING_UPSERT),
    RollingSlopes: (("calibrated",), streams_sql.STREAM_ROLLING_SLOPE),
    RainEvents: (("dsd_raw",), streams_sql.STREAM_RAIN_EVENTS),
    CleanHistory: (("merged_history",), streams_sql.STREAM_CLEAN_HISTORY),
    SensorFailures: (("raw_readings",), streams_sql.STREAM_SENSOR_FAILURES),
    MissedRainAlerts: (
        ("hourly_weather", "gauge_hourly"),
        streams_sql.STREAM_MISSED_RAIN,
    ),
}


class StreamJobHarness:
    """Write files to landing directories and restart the job from persisted state on every run."""

    def __init__(self, spark, folder, job_factory, names):
        self.spark = spark
        self.folder = folder
        self.names = names
        self.new_job = partial(job_factory, spark, str(folder / "store"))
        for name in names:
            (folder / f"{name}.parquet").mkdir()

    def land(self, name, arrow_table):
        folder = self.folder / f"{name}.parquet"
        pq.write_table(arrow_table, folder / f"{len(list(folder.iterdir()))}.parquet")

    def send(self, name, *rows):
        self.land(name, table(self.spark, name, *rows).toArrow())
        return self.catch_up()

    def catch_up(self):
        return self.new_job().catch_up(
            *load_table_streams(self.spark, str(self.folder), *self.names)
        )

    def stop_after_the_first_commit(self):
        original_publish = StoragePath.publish_text

        def publish_then_fail(*args):
            original_publish(*args)
            raise InterruptedError("stopped on purpose")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(StoragePath, "publish_text", publish_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                self.catch_up()

    def replay(self, source_dir):
        """Replay the tables in three random splits, with a failure and compaction in the second."""
        tables = {
            name: pq.read_table(f"{source_dir}/{name}.parquet") for name in self.names
        }
        for split_index, (low, high) in enumerate([(0, 0.5), (0.5, 0.98), (0.98, 1)]):
            for name, arrow_table in tables.items():
                random_values = np.random.default_rng(0).random(arrow_table.num_rows)
                self.land(
                    name,
                    arrow_table.filter((low <= random_values) & (random_values < high)),
                )
            if split_index == 1:
                self.stop_after_the_first_commit()
                self.new_job().compact()
            result = self.catch_up()
        return result


@pytest.mark.parametrize("job", JOBS)
def test_stream_matches_batch_despite_out_of_order_data_and_restart(
    spark, rough_fleet, tmp_path, job
):
    names, sql = JOBS[job]
    expected = run_sql(rough_fleet, sql)
    result = StreamJobHarness(spark, tmp_path, job, names).replay(rough_fleet)
    assert_same_rows(result.select(*expected.column_names), expected)


def test_streaming_predictions_match_batch(spark, rough_fleet, trained, tmp_path):
    job_factory = partial(RainfallScores, model_path=trained.path)
    stream_result = StreamJobHarness(
        spark, tmp_path, job_factory, ["merged_history"]
    ).replay(rough_fleet)
    batch_result = score_rainfall(load_history(spark, rough_fleet), trained.path)
    assert_same_rows(stream_result, batch_result.predictions)


def make_message(msg_id, time, **fields):
    return {"msg_id": msg_id, "device": "a", "time": time, **fields}


def test_late_record_merges_two_rain_events(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, RainEvents, ["dsd_raw"])
    first, last, late = (
        make_message(n, at(minute), dsd0=1.0) for n, minute in enumerate((-30, 30, 0))
    )
    assert harness.send("dsd_raw", first, last).count() == 2
    (event,) = records(harness.send("dsd_raw", late, first))
    assert (event["started"], event["ended"], event["records"]) == (at(-30), at(30), 3)


def test_late_reading_updates_only_affected_slopes_across_long_gaps(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, RollingSlopes, ["calibrated"])
    readings = [make_message(n, at(days=10 * n), rh=float(n)) for n in range(10)]
    harness.send("calibrated", *readings[:4], *readings[5:])
    slopes = records(harness.send("calibrated", readings[4]), "msg_id")
    assert [row["rh_roc"] for row in slopes] == [None] + [1] * 9
    upserted_rows = records(harness.new_job().table.read_newest(), "msg_id")
    assert [row["msg_id"] for row in upserted_rows] == [4, 5, 6, 7]


def test_late_record_joins_to_reading_across_midnight(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, FeedMerge, FEEDS)
    assert (
        harness.send("calibrated", make_message(1, at(4))).first().internal_msg_id
        is None
    )
    assert (
        harness.send("internal_rh", make_message(7, at(-1))).first().internal_msg_id
        == 7
    )


def test_long_running_job_compacts_batches_and_cleans_up_scratch_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rainspark.streaming.job.BATCHES_PER_FOLD", 2)
    harness = StreamJobHarness(spark, tmp_path, RainEvents, ["dsd_raw"])
    for msg_id, minute in enumerate((0, 60, 120, 180, 30, 150)):
        message_df = table(spark, "dsd_raw", make_message(msg_id, at(minute), dsd0=1.0))
        harness.land("dsd_raw", message_df.toArrow())
    job = harness.new_job()
    rate_limited_stream = read_stream(
        spark, f"{tmp_path}/dsd_raw.parquet", TABLE_SCHEMAS["dsd_raw"], 1
    )
    events = records(job.catch_up(rate_limited_stream), "started")
    assert [(event["started"], event["records"]) for event in events] == [
        (at(0), 3),
        (at(120), 3),
    ]
    assert (
        len({path.split("batch=")[1][:17] for path in job.log.read().inputFiles()}) == 2
    )
    assert not list(Path(ensure_shared_folder(spark)).glob("scratch-*"))


def test_clean_history_keys_state_by_fingerprint_and_stores_bins_once(
    spark, tmp_path, capsys
):
    harness = StreamJobHarness(spark, tmp_path, CleanHistory, ["merged_history"])
    harness.send("merged_history", {"row_id": 2, "time": at(5), "fft1": 0.0})
    (row,) = records(
        harness.send("merged_history", {"row_id": 3, "time": at(0), "fft1": -0.0})
    )
    assert (row["row_id"], row["copies"], row["fft"][1]) == (3, 2, 0)
    assert harness.new_job().values.read().count() == 1
    harness.new_job().prepare(table(spark, "merged_history", {"fft1": 1.0})).explain()
    assert set(re.findall(r"keys=\[(\w+)#\d+\]", capsys.readouterr().out)) == {
        "fingerprint"
    }
