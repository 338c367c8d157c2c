"""Tests for ingesting a delivery folder into the history store. The malformed chunks are synthetic."""

import pytest
from pyspark.errors import PySparkException

from rainspark.plans import ingest
from rainspark.schemas import ALL_BIN_COLUMNS, REPAIRS_SCHEMA
from rainspark.session import create_local_dataframe
from rainspark.sources.store import BatchTable
from rainspark.streaming.job import read_stream
from rainspark.streaming.replay import QuarantineReplay
from tests.support import (
    assert_same_rows,
    at,
    records,
    spread,
    table,
    values,
    write_files,
)

CHUNKS = {
    "a_calibrated_1.csv": (
        "time,device,tair,tdew,rh,swdw\n"
        "2023-01-05 00:05:00,a,1,ERR,NaN,inf\n"
        "\n"
        "no clock,a,2,2,2,2\n"
        "time,device,tair,tdew,rh,swdw\n"
        ",a,3\n"
        "2023-01-05T05:50:00+05:30,a,4,5f,4,4,surplus"
    ),
    "b_internal_calibrated.v2.csv": 'tair,note,device,time\r\n5,"x, y",b,2023-01-05 00:05:00Z\r\n',
    "a_dsd_raw_1.csv": (
        "device,fft2,time,dsd0\n"
        "a,7,2023-01-05 00:04:00,\n"
        "a,6,2023-01-05 00:04:00,0\n"
        "a,9,2023-01-05 00:03:00,9\n"
        "b,8,2023-01-05 00:00:00,1\n"
    ),
    "a_internal_1 (1).csv": "time,device,rh_u21,spec_rh_1\n2023-01-05 00:05:00,a,40,\n",
    "c_internal_2.csv": "time,device,spec_rh_1\n",
    "d_dsd_raw_3.csv": "",
}
IGNORED_FILES = (
    "b.calibrated.csv",
    "c_dsd_raw.CSV",
    "old/a_calibrated.csv",
    "a_internal.done",
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("export") / "july"
    write_files(
        path, CHUNKS | dict.fromkeys(IGNORED_FILES, CHUNKS["a_calibrated_1.csv"])
    )
    return path


def test_ingest_raises_on_missing_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest.ingest_delivery(spark, str(tmp_path / "absent"), str(tmp_path / "store"))


def test_ingest_merges_quarantines_and_is_idempotent(spark, folder, tmp_path):
    store_path = str(tmp_path)
    initial_df = table(
        spark, "merged_history", {"device": "b", "time": at(5), **spread(fft=[0, 1.0])}
    )
    ingest.open_history(spark, store_path).start_from(initial_df.drop("row_id"))
    first_history = ingest.ingest_delivery(
        spark, str(folder), store_path
    ).history.toArrow()
    rerun = ingest.ingest_delivery(spark, str(folder), store_path)

    batch = records(rerun.batch, "tair")
    assert [
        (row["tair"], row["dsd"][0], row["fft"][2], row["rh_u21"]) for row in batch
    ] == [
        (1, 0, 6, 40),
        (4, None, None, None),
        (5, 1, 8, None),
    ]
    header = (
        next((tmp_path / "deliveries/july/batch").glob("*.csv"))
        .read_text()
        .split("\n")[0]
    )
    assert set(ALL_BIN_COLUMNS) < set(header.split(","))
    assert values(rerun.quarantine, "time", "time") == [None, "no clock", "time"]
    assert_same_rows(rerun.history, first_history)
    assert values(rerun.history, "tair", "tair") == [None, 1, 4]
    assert values(rerun.preview, "device", "position") == ["a", "b"]


def test_empty_delivery_returns_empty_batch(spark, tmp_path):
    (tmp_path / "quiet").mkdir()
    merged = ingest.merge_delivery(
        spark, str(tmp_path / "quiet"), str(tmp_path / "out")
    )
    assert merged.batch.isEmpty()


def test_ingest_can_join_on_time_only(spark, folder, tmp_path):
    history_df = ingest.ingest_delivery(
        spark, str(folder), str(tmp_path), by=()
    ).history
    actual = [(row["device"], row["rh_u21"]) for row in records(history_df, "tair")]
    assert actual == [("a", 40), ("a", None), ("b", 40)]


def test_replay_applies_latest_valid_repair_regardless_of_arrival_order(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "july"
    repairs_dir = str(tmp_path / "repairs")
    path = "july/a_calibrated_1.csv"
    landing_dir.mkdir()

    def run_replay(*repairs):
        rows = [
            (repair_id, None, path, line_no, line)
            for repair_id, line_no, line in repairs
        ]
        create_local_dataframe(spark, rows, REPAIRS_SCHEMA.toDDL()).coalesce(
            1
        ).write.mode("append").parquet(repairs_dir)
        job = QuarantineReplay(spark, str(tmp_path / "store"), str(landing_dir))
        return job, job.catch_up(
            job.arrivals(), read_stream(spark, repairs_dir, REPAIRS_SCHEMA)
        )

    early_repair = (5, 4, "2023-01-05 01:00:00,a,50,51")
    assert run_replay(early_repair, (6, 2, "2023-01-05 02:00:00,a,60"))[1].isEmpty()
    write_files(landing_dir, {"a_calibrated_1.csv": CHUNKS["a_calibrated_1.csv"]})
    original_append = BatchTable.append

    def fail_on_quarantine_append(self, df, batch_id):
        assert not self.path.endswith("quarantine"), "stopped"
        original_append(self, df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="stopped"
    ):
        patch.setattr(BatchTable, "append", fail_on_quarantine_append)
        run_replay()
    invalid_repairs = (
        (9, 4, "still no clock,a,90"),
        (10, 5, "2023-01-05 03:00:00,a\n"),
        (11, 6, None),
    )
    job, lines_df = run_replay(
        early_repair, (7, 4, "2023-02-01 00:00:00,a,70"), *invalid_repairs
    )

    columns = ("line_no", "status", "repair_id", "tair", "tdew")
    assert [tuple(map(row.get, columns)) for row in records(lines_df, "line_no")] == [
        (2, "ingested", None, 1, None),
        (4, "replayed", 7, 70, None),
        (5, "quarantined", None, None, None),
        (6, "quarantined", None, None, None),
        (7, "ingested", None, 4, None),
    ]
    assert values(job.quarantine.read(), "line", "line_no") == [
        CHUNKS[path[5:]].split()[0],
        ",a,3",
    ]
