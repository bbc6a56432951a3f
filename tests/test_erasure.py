"""Tests for erasing inactive users from stored layers. All user names are synthetic."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.builders import NOON, append_table_file, make_df, message, write_tables
from tests.comparing import collect_sorted_rows
from tests.scans import count_rows_read
from ticketlake.errors import StorageError, VerificationError
from ticketlake.maintenance.erasure import (
    ERASED_NAME,
    LAYERS_WITH_USER_NAMES,
    erase_inactive_users,
    inactive_user_erasure,
)
from ticketlake.operators.layers import to_silver
from ticketlake.plans.feeds import BOOKINGS
from ticketlake.plans.layers import BRONZE, LANDING, SILVER
from ticketlake.sources.files import ManagedFolder
from ticketlake.sources.lake import Lake
from ticketlake.sources.pace import DRAIN
from ticketlake.sources.staged import DayTable
from ticketlake.streaming.flow import start_layers

BEFORE_CUTOFF = NOON - timedelta(microseconds=1)
OLD_MESSAGES = [
    message(user_name=name, kafka_timestamp=BEFORE_CUTOFF)
    for name in (" ada", "Bo", "BO ", "", None)
]
# Not a valid sale, but still counts as user activity exactly at the cutoff.
AT_CUTOFF = message(user_name="ADA", price=0)


def read_user_names(root):
    files = (
        file
        for layer in LAYERS_WITH_USER_NAMES
        for file in Path(root, layer).rglob("*.parquet")
    )
    return {
        row.get("user_name")
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    }


def append_to_layers(lake, rows):
    bronze_df = make_df(lake.spark, "bronze_bookings", rows)
    bronze_df.write.parquet(lake.target(BRONZE, BOOKINGS).table, mode="append")
    to_silver(bronze_df, BOOKINGS).write.parquet(
        lake.target(SILVER, BOOKINGS).table, mode="append"
    )


def test_erasure_job_removes_inactive_user_names_from_all_files(
    spark, tmp_path, monkeypatch
):
    lake = Lake(spark, str(tmp_path / "lake"))
    monkeypatch.setattr(Lake, "for_job", lambda *_: lake)
    data_dir = write_tables(
        tmp_path, bronze_bookings=OLD_MESSAGES, landed_bookings=[AT_CUTOFF]
    )
    counts_df = inactive_user_erasure(spark, data_dir, NOON)
    assert collect_sorted_rows(counts_df) == [
        (BRONZE, NOON.date(), 5, 2, 1, None),
        (SILVER, NOON.date(), 4, 2, 1, 800),
    ]
    assert read_user_names(lake.root) == {" ada", "Ada", ERASED_NAME, "", None}


def test_interrupted_erasure_can_be_retried_and_streams_resume(
    spark, tmp_path, monkeypatch
):
    lake = Lake(spark, str(tmp_path))
    original_publish = ManagedFolder.publish_as

    def ingest(*messages):
        append_table_file(
            lake.target(LANDING, BOOKINGS).table, "landed_bookings", messages
        )
        start_layers(lake, None, [BOOKINGS], LAYERS_WITH_USER_NAMES, DRAIN).await_end()

    def run_erasure():
        erase_inactive_users(lake, make_df(spark, "landed_bookings", []), NOON)

    def collect_user_names(layer):
        return [
            name
            for (name,) in collect_sorted_rows(
                lake.source(layer, BOOKINGS).read(), "user_name"
            )
        ]

    def publish_with_silver_failure(folder, path):
        if path.startswith(f"{lake.root}/{SILVER}"):
            raise StorageError("a failure that is staged for the test")
        original_publish(folder, path)

    ingest(*OLD_MESSAGES, AT_CUTOFF)
    with monkeypatch.context() as patch, pytest.raises(StorageError):
        patch.setattr(ManagedFolder, "publish_as", publish_with_silver_failure)
        run_erasure()
    assert collect_user_names(SILVER) == ["", "Ada", "Bo", "Bo"]

    run_erasure()
    for source in (lake.source(layer, BOOKINGS) for layer in LAYERS_WITH_USER_NAMES):
        assert source.days.numbers() == [0]
        for path in source.replaced_paths():
            Path(urlparse(path).path).unlink()
    ingest(message(user_name="Cy"))
    assert collect_user_names(BRONZE) == [
        None,
        "",
        " ada",
        "ADA",
        "Cy",
        ERASED_NAME,
        ERASED_NAME,
    ]
    assert collect_user_names(SILVER) == ["", "Ada", "Cy", ERASED_NAME, ERASED_NAME]
    assert read_user_names(tmp_path).isdisjoint({"Bo", "BO "})


def test_erasure_scans_each_layer_once_per_plan_write_and_verify_step(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    landed_df = make_df(spark, "landed_bookings", [])
    row_count = 500
    append_to_layers(
        lake,
        [
            message(user_name=f"user {i}", kafka_timestamp=BEFORE_CUTOFF)
            for i in range(row_count)
        ],
    )
    scan_count = (
        count_rows_read(spark, lambda: erase_inactive_users(lake, landed_df, NOON))
        // row_count
    )
    # Finding active users takes one extra scan, unless file statistics let Spark skip the data.
    assert scan_count - 3 * len(LAYERS_WITH_USER_NAMES) in (0, 1)


@pytest.mark.parametrize("session", ["spark", "split_spark"])
def test_later_cutoff_covers_compacted_and_new_files_and_keeps_edge_case_rows(
    request, session, tmp_path
):
    spark = request.getfixturevalue(session)
    one_day = timedelta(days=1)
    lake = Lake(spark, str(tmp_path))
    landed_df = make_df(spark, "landed_bookings", [])
    duplicate_row = message(user_name=" éva", kafka_timestamp=NOON - one_day)
    anonymous_rows = [
        message(user_name=name, price=None, kafka_timestamp=NOON - 2 * one_day)
        for name in (None, " ", ERASED_NAME)
    ]
    append_to_layers(lake, [duplicate_row, duplicate_row, *anonymous_rows])
    erase_inactive_users(lake, landed_df, NOON - one_day)
    append_to_layers(
        lake, [message(user_name="ÉVA", kafka_timestamp=BEFORE_CUTOFF), message()]
    )
    erase_inactive_users(lake, landed_df, NOON)
    bronze_source, silver_source = (
        lake.source(layer, BOOKINGS) for layer in LAYERS_WITH_USER_NAMES
    )
    assert collect_sorted_rows(bronze_source.read(), "user_name") == [
        (None,),
        (" ",),
        ("Ada",),
        *[(ERASED_NAME,)] * 4,
    ]
    assert collect_sorted_rows(silver_source.read(), "user_name") == [
        ("Ada",),
        *[(ERASED_NAME,)] * 3,
    ]
    assert [Path(folder).name for folder in bronze_source.days.unused_folders()] == [
        "sent_date=2026-03-01"
    ]


@pytest.mark.parametrize(
    ("column", "value", "error"),
    [("price", 1, "revenue"), ("user_name", "Bo", "differs")],
)
def test_erasure_is_not_published_when_verification_fails(
    spark, tmp_path, monkeypatch, column, value, error
):
    lake = Lake(spark, str(tmp_path))
    original_write = DayTable._write

    # Simulate data corruption during the write.
    def write_corrupted(table, df, *args, **kwargs):
        original_write(table, df.withColumn(column, lit(value)), *args, **kwargs)

    append_to_layers(lake, OLD_MESSAGES)
    monkeypatch.setattr(DayTable, "_write", write_corrupted)
    with pytest.raises(VerificationError, match=error):
        erase_inactive_users(lake, make_df(spark, "landed_bookings", []), NOON)
    assert not any(
        lake.source(layer, BOOKINGS).days.exists() for layer in LAYERS_WITH_USER_NAMES
    )
