"""Tests for reading and writing files. All malformed input here is synthetic."""

import gzip

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from rainspark.plans.history import export_history, export_sorted_by_time
from rainspark.plans.migration import HistoryFiles, import_history
from rainspark.session import create_local_dataframe
from rainspark.sources.tables import read_csv_files, read_table, write_table
from tests.support import INF, NAN, at, records, spread, table, values, write_files


def test_columns_resolve_by_name_and_unknown_columns_are_read_as_strings(
    spark, tmp_path
):
    files = {
        "a+b 100%.csv": "time,tair,rh\n2023-01-04 17:00:00-07:00,1,2\n",
        "sub=1/é#[1].csv": '\ufeffrh,"tair",time,note\r\n4,3,junk,"a ""b"", c"\r\n\r\n',
        "empty.csv": "",
    }
    write_files(tmp_path, files)
    assert records(read_table(spark, str(tmp_path)), "tair") == [
        {"time": at(), "tair": 1, "rh": 2, "note": None},
        {"time": None, "tair": 3, "rh": 4, "note": 'a "b", c'},
    ]


def test_reader_options_apply_to_single_compressed_file(spark, tmp_path):
    path = tmp_path / "one.csv.gz"
    path.write_bytes(
        gzip.compress("# exported\ntair;device\n1.5;grêle\n-;b".encode("latin-1"))
    )
    options = {"sep": ";", "encoding": "ISO-8859-1", "comment": "#", "nullValue": "b"}
    assert records(read_table(spark, str(path), **options), "tair") == [
        {"tair": None, "device": None},
        {"tair": 1.5, "device": "grêle"},
    ]


def test_large_csv_is_split_into_multiple_partitions(spark, configure, tmp_path):
    num_rows = 20_000
    write_files(
        tmp_path,
        {"big.csv": "rh,tair\n" + "".join(f"1,{i}\n" for i in range(num_rows))},
    )
    configure("spark.sql.files.maxPartitionBytes", "16k")
    df = read_csv_files(spark, str(tmp_path))
    actual = records(df.selectExpr("tair", "spark_partition_id() as task"))
    assert sorted(row["tair"] for row in actual) == list(range(num_rows))
    assert len({row["task"] for row in actual}) > 4


def test_naive_parquet_timestamps_are_read_as_utc(spark, tmp_path):
    df = create_local_dataframe(spark, [("2023-01-05 00:00:00",)], "time string")
    write_table(
        df.selectExpr("time", "cast(time as timestamp_ntz) as ref_time"), str(tmp_path)
    )
    actual = records(read_table(spark, str(tmp_path), "parquet"))
    assert actual == [{"time": at(), "ref_time": at()}]


def test_rejects_unknown_formats_and_missing_paths(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown format"):
        read_table(spark, str(tmp_path), "xlsx")
    with pytest.raises(ValueError, match="unknown format"):
        write_table(spark.range(1), str(tmp_path), "xlsx")
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "absent.csv"))


def test_write_overwrites_only_previous_output_and_keeps_a_backup(spark, tmp_path):
    written_df = write_table(spark.range(3), str(tmp_path / "out"))
    with pytest.raises(ValueError, match="read from it"):
        write_table(written_df, str(tmp_path / "out"))
    with pytest.raises(FileExistsError, match="will not replace"):
        write_table(spark.range(3), str(tmp_path))
    assert write_table(spark.range(5), str(tmp_path / "out")).count() == 5
    (backup_path,) = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_path)).count() == 3


@pytest.mark.parametrize("format", ["csv", "parquet"])
def test_export_round_trips_values_and_overwrites_target(spark, tmp_path, format):
    devices = [" padded ", 'a,"b"\\', "two\nlines", "cr\r\nlf", "#雨", "null", "", None]
    rows = [
        {
            "row_id": i,
            "device": device,
            "time": at(seconds=i + 0.000001) if device else None,
        }
        | {
            "tair": 0.1 + 0.2,
            "rh": NAN,
            "swdw": -INF,
            "slp": 5e-324,
            **spread(fft=[1e300, NAN]),
        }
        for i, device in enumerate(devices)
    ]
    history = table(spark, "merged_history", *rows)
    export_history(history, str(tmp_path), format)
    exported = records(export_history(history, str(tmp_path), format), "row_id")
    expected_empty = {"csv": None, "parquet": ""}[format]
    assert [row["device"] for row in exported] == [*devices[:-2], expected_empty, None]
    assert [row["time"] for row in exported] == [row["time"] for row in rows]
    for row in exported:
        assert (row["tair"], row["rh"], row["swdw"], row["slp"]) == (
            0.1 + 0.2,
            None,
            -INF,
            5e-324,
        )
        assert row["fft"] == [1e300] + [None] * 37


def test_sorted_export_positions_are_contiguous_across_files(
    spark, configure, tmp_path
):
    time_expr = "timestamp_seconds(nullif(id % 3, 0)) as time"
    df = spark.range(3000).selectExpr("id as row_id", time_expr)
    configure("spark.sql.files.maxRecordsPerFile", "400")
    sorted_rows = records(export_sorted_by_time(df, str(tmp_path)), "position")
    assert [row["position"] for row in sorted_rows] == list(range(1, 3001))
    assert [row["row_id"] for row in sorted_rows] == sorted(
        range(3000), key=lambda i: i % 3 or 3
    )


@pytest.mark.parametrize(
    ("text", "options"),
    [
        (
            "time, device, tair\n2023-01-05 00:00, a b, 1.5\n",
            {"ignoreLeadingWhiteSpace": "true"},
        ),
        ("time||device||tair\n2023-01-05 00:00||a b||1.5\n", {"sep": "||"}),
        ("time\tdevice\ttair\n2023-01-05 00:00\ta b\t1.5\n", {"sep": "\\t"}),
        ("time\tdevice\ttair\n2023-01-05 00:00\ta b\t1.5\n", {"delimiter": "\t"}),
        (
            "time,'device',tair;2023-01-05 00:00,'a b',1.5",
            {"quote": "'", "lineSep": ";"},
        ),
        ("time,device,tair\r\n2023-01-05 00:00,a b,1.5\r\n", {"encoding": "UTF-16"}),
    ],
)
def test_csv_options_apply_to_header_and_data_rows(spark, tmp_path, text, options):
    (tmp_path / "_one.csv").write_bytes(text.encode(options.get("encoding", "UTF-8")))
    actual = records(read_table(spark, str(tmp_path / "_one.csv"), **options))
    assert actual == [{"time": at(), "device": "a b", "tair": 1.5}]


def test_read_skips_only_writer_metadata_files(spark, tmp_path):
    write_table(
        create_local_dataframe(spark, [('two\r\n"lines"',)], "note string"),
        str(tmp_path),
        "csv",
    )
    write_files(tmp_path, {"_old/x.csv": "note\nold\n", ".y.csv": "note\ndotted\n"})
    actual = values(read_table(spark, str(tmp_path), multiLine="true"), "note", "note")
    assert actual == ["dotted", "old", 'two\r\n"lines"']


@pytest.mark.parametrize("zone", [None, "America/Denver"])
def test_nanosecond_timestamps_are_floored_to_microseconds(spark, tmp_path, zone):
    timestamp_strings = [
        "1969-12-31 23:59:59.999999001",
        "2023-01-05 00:00:00.000001999",
        None,
    ]
    timestamps = pd.to_datetime(timestamp_strings, utc=True).tz_convert(zone)
    pd.DataFrame({"row_id": range(3), "time": timestamps}).to_parquet(
        tmp_path / "a b.parquet"
    )
    original_conf = spark.conf.getAll
    actual = values(read_table(spark, str(tmp_path), "parquet"), "time", "row_id")
    assert actual == [pd.Timestamp(-1000, tz="UTC"), at(seconds=0.000001), None]
    assert spark.conf.getAll == original_conf


def test_failed_write_preserves_previous_output(spark, tmp_path):
    target = str(tmp_path / "out")
    write_table(spark.range(3), target)
    with pytest.raises(PySparkException, match="stopped"):
        write_table(
            spark.range(3).selectExpr("bigint(raise_error('stopped' || id))"), target
        )
    assert spark.read.parquet(target).count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["out"]


def test_import_is_idempotent_and_preserves_source_duplicates(spark, tmp_path):
    df = table(
        spark, "merged_history", *[{"device": "", "tair": NAN, "time": at()}] * 2, {}
    )
    sources = {
        fmt: HistoryFiles(str(tmp_path / fmt), fmt) for fmt in ("csv", "parquet")
    }
    for source in sources.values():
        write_table(df, source.path, source.format)
    import_history(spark, {"csv": sources["csv"]}, str(tmp_path / "store"))
    imported = records(
        import_history(spark, sources, str(tmp_path / "store")), "form", "time"
    )
    assert [
        (row["form"], row["time"], row["device"], row["tair"]) for row in imported
    ] == [(fmt, time, None, None) for fmt in sources for time in (None, at(), at())]
    with pytest.raises(ValueError, match="unknown format"):
        import_history(
            spark, {"sheet": HistoryFiles(str(tmp_path), "xlsx")}, str(tmp_path)
        )
