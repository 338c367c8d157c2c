from datetime import date

import pytest

from rainspark.session import create_local_dataframe
from rainspark.sources.storage import CommitLog, StoragePath
from rainspark.sources.store import (
    TOMBSTONE_COLUMN,
    BatchTable,
    PartitionRange,
    KeyedTable,
)
from tests.support import at, values


def collect_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()), key=repr)


def test_append_is_idempotent_per_batch_id_and_merges_schemas(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(create_local_dataframe(spark, [(1, "x")], "a int, b string"), 0)
    table.append(create_local_dataframe(spark, [(9, "again")], "a int, b string"), 0)
    table.append(create_local_dataframe(spark, [(2, 0.5)], "a int, c double"), 1)
    assert collect_sorted_rows(table) == [(1, "x", None), (2, None, 0.5)]
    with pytest.raises(TypeError, match="stores a as int"):
        table.append(create_local_dataframe(spark, [("text",)], "a string"))


def test_write_interrupted_before_commit_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    table = BatchTable(spark, str(tmp_path))
    table.replace(spark.range(2))

    def fail_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(StoragePath, "publish_text", fail_commit)
        for write in (table.replace, table.append):
            with pytest.raises(InterruptedError):
                write(spark.range(10, 12))
    assert collect_sorted_rows(table) == [(0,), (1,)]
    table.replace(table.read().where("id = 1"))
    assert collect_sorted_rows(table) == [(1,)]
    assert sum("batch=" in path for path in table.unused_paths()) == 3


def test_read_prunes_date_partitions_before_listing_files(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "odd name [1]"), day_of="time")
    table.append(create_local_dataframe(spark, [], "id int, time timestamp"))
    assert table.read({None}).count() == 0
    rows = [(1, at()), (2, at(days=1)), (3, None)]
    table.append(create_local_dataframe(spark, rows, "id int, time timestamp"))
    assert values(table.read({date(2023, 1, 6), None}), "id", "id") == [2, 3]
    assert table.read(set()).count() == 0
    assert len(table.read({date(2023, 1, 5), date(2024, 1, 1)}).inputFiles()) == 1


def test_later_batches_upsert_and_delete_by_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    batches = (
        [("a", 1, False), ("b", 1, False), ("c", 1, False), (None, 1, False)],
        [("a", 2, False), ("b", None, True), ("c", None, True), (None, 2, False)],
        [("a", 3, False), ("c", 3, False)],
    )
    for batch in batches:
        table.append(
            create_local_dataframe(
                spark, batch, f"key string, value int, {TOMBSTONE_COLUMN} boolean"
            )
        )
    expected = [("a", 3), ("c", 3), (None, 2)]
    assert collect_sorted_rows(table) == expected
    for since, num_unused_paths in ((1, 2), (0, 4)):
        table.compact(since)
        assert collect_sorted_rows(table) == expected
        assert len(table.unused_paths()) == num_unused_paths
    assert table.holds(2) and not table.holds(3)


def test_opening_table_does_not_scan_full_commit_log(spark, tmp_path, monkeypatch):
    BatchTable(spark, str(tmp_path)).append(spark.range(2), 9_999)
    first_commit, *later_commits = (
        tmp_path / "_journal" / CommitLog.name_of(n) for n in range(1, 10_001)
    )
    first_commit.rename(later_commits[-1])
    for commit_path in (first_commit, *later_commits[:-1]):
        commit_path.touch()
    exists_calls = []
    original_exists = StoragePath.exists
    monkeypatch.setattr(
        StoragePath,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    monkeypatch.delattr(StoragePath, "names")
    table = BatchTable(spark, str(tmp_path))
    assert table.holds(9_999) and collect_sorted_rows(table) == [(0,), (1,)]
    assert len(exists_calls) < 40


def test_partition_range_prunes_to_bucket_and_hour_of_late_row(spark, tmp_path, capsys):
    table = BatchTable(spark, str(tmp_path), day_of="time", by_device=True)
    rows = [(f"d{n}", at(minutes=60 * hour)) for n in range(8) for hour in range(72)]
    table.append(
        create_local_dataframe(
            spark, [*rows, ("d0", None)], "device string, time timestamp"
        )
    )
    late_df = create_local_dataframe(
        spark, [("d0", at(minutes=1510))], "device string, time timestamp"
    )
    pruned_df = table.read(PartitionRange(late_df))
    assert len(pruned_df.inputFiles()) == 1 < len(table.read().inputFiles()) / 3
    assert set(values(pruned_df, "time")) == {at(minutes=1500)} and "d0" in values(
        pruned_df, "device"
    )
    pruned_df.explain("formatted")
    assert "GreaterThanOrEqual(time" in capsys.readouterr().out
    assert (
        table.read(PartitionRange(late_df, end=None)).where("device = 'd0'").count()
        == 47
    )
    assert (
        table.read(
            PartitionRange(late_df.selectExpr("device", "timestamp(null) as time"))
        ).count()
        == 1
    )
