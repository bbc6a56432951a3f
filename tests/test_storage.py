"""Tests for atomic table writes, input validation and scratch folders."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.comparing import collect_sorted_rows
from ticketlake.errors import MissingTableError, StorageError
from ticketlake.sources.files import FileSystems
from ticketlake.sources.scratch import create_scratch_folder, get_shared_folder
from ticketlake.sources.staged import BatchTable, DayTable, KeyedTable, SnapshotTable


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int").coalesce(1)


def test_snapshot_replace_is_idempotent_per_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    reader = SnapshotTable(spark, str(tmp_path))
    table.replace(pairs(spark, ("old", 0)))
    assert collect_sorted_rows(reader.read()) == [("old", 0)]
    table.replace(pairs(spark, ("a", 1)), version=4)
    table.replace(pairs(spark, ("repeated", 2)), version=4)
    assert collect_sorted_rows(reader.read()) == [("a", 1)]
    assert reader.has(4) and not reader.has(5)


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    reader = BatchTable(spark, str(tmp_path))
    for batch_id, key in ((0, "a"), (1, "b"), (1, "repeated")):
        table.append(pairs(spark, (key, batch_id)), batch_id)
    assert collect_sorted_rows(reader.read()) == [("a", 0), ("b", 1)]
    assert collect_sorted_rows(reader.read_batch(1)) == [("b", 1)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(pairs(spark, ("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            pairs(spark, ("b", 2)).withColumn("value", raise_error("lost").cast("int"))
        )
    assert collect_sorted_rows(SnapshotTable(spark, str(tmp_path)).read()) == [("a", 1)]
    assert [folder.name for folder in tmp_path.iterdir()] == ["version-0"]


def test_replace_days_rewrites_only_affected_partitions(spark, tmp_path):
    unchanged_day = date(2026, 3, 1)
    replaced_day = date(1969, 12, 31)
    table = DayTable(spark, str(tmp_path), "day", {"day": "date", "n": "int"})
    table.replace_days(
        spark.createDataFrame(
            [(unchanged_day, 1), (replaced_day, 2), (None, 3)], "day date, n int"
        )
    )
    files_before = set(table.read().inputFiles())
    table.replace_days(
        spark.createDataFrame([(replaced_day, 20), (None, 30)], "day date, n int")
    )
    assert collect_sorted_rows(table.read()) == [
        (None, 30),
        (replaced_day, 20),
        (unchanged_day, 1),
    ]
    assert [
        Path(file).parent.name for file in files_before & set(table.read().inputFiles())
    ] == ["day=2026-03-01"]
    assert [Path(folder).parent.name for folder in table.unused_folders()] == [
        "version=0"
    ] * 2


def test_writer_deletes_only_its_own_expired_versions(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).replace(pairs(spark, ("earlier run", 0)))
    table = SnapshotTable(spark, str(tmp_path), keep_replaced=timedelta(0))
    for value in range(4):
        table.replace(pairs(spark, ("a", value)))
    assert table.numbers() == [0, 3, 4]
    assert table.folder(0) in table.unused_folders()
    assert collect_sorted_rows(table.read()) == [("a", 3)]


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    fs = FileSystems(spark)
    fs.create_text(f"{tmp_path}/note", "première")
    with pytest.raises(StorageError):
        fs.create_text(f"{tmp_path}/note", "second")
    assert fs.read_text(f"{tmp_path}/note") == "première"


def test_upsert_replaces_rows_by_key_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], merge_every=3)
    expected, folder_counts = {}, []
    for changes in (
        {"a": 1, "b": 1, None: 1},
        {"a": 2, "c": 2},
        {"a": 3, None: 3},
        {"": 4},
        {},
        {"c": 6},
    ):
        table.upsert(pairs(spark, *changes.items()))
        expected |= changes
        folder_counts.append(
            len({Path(file).parent for file in table.read().inputFiles()})
        )
        assert sorted(collect_sorted_rows(table.read()), key=repr) == sorted(
            expected.items(), key=repr
        )
    assert folder_counts == [1, 2, 3, 1, 2, 3]


def test_missing_or_empty_input_raises_with_table_name(spark, tmp_path):
    fs = FileSystems(spark)
    with pytest.raises(MissingTableError, match="landing events is missing"):
        fs.require_data(f"{tmp_path}/absent", "landing events")
    (tmp_path / "day=1").mkdir()
    (tmp_path / "_SUCCESS").write_text("hidden")
    with pytest.raises(MissingTableError, match="landing events has no data files"):
        fs.require_data(str(tmp_path), "landing events")
    (tmp_path / "day=1" / "part.parquet").write_text("data")
    fs.require_data(str(tmp_path), "landing events")
    with pytest.raises(MissingTableError, match="totals is missing"):
        SnapshotTable(spark, f"{tmp_path}/totals").read()


def test_scratch_folder_is_created_in_shared_folder_and_deleted_on_exit(spark):
    with create_scratch_folder(spark, "trial") as path:
        spark.range(1).write.parquet(path)
        assert path.startswith(get_shared_folder(spark))
    assert not FileSystems(spark).exists(path)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(StorageError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(cluster_spark)
