"""Tests for rewriting stored layers: repairing bronze and backfilling a new field. The corruption is synthetic."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest

from tests.builders import NOON, append_table_file, make_df, message, make_payload
from tests.comparing import collect_sorted_rows
from tests.scans import count_rows_read
from ticketlake.errors import UsageError, VerificationError
from ticketlake.maintenance import reconciliation
from ticketlake.maintenance.compaction import amend_days, compact_by_day
from ticketlake.maintenance.new_field import backfill_field
from ticketlake.maintenance.reconciliation import reconcile_layers, reconcile
from ticketlake.plans.feeds import BOOKINGS
from ticketlake.plans.layers import BRONZE, LANDING, SILVER
from ticketlake.sources.lake import Lake
from ticketlake.sources.pace import DRAIN
from ticketlake.streaming.flow import start_layers


def test_reconcile_detects_and_repairs_each_discrepancy_type(spark, tmp_path):
    intact, lost, altered, duplicated, pending = (
        message(msg_offset=offset, city=None) for offset in range(1, 6)
    )
    bronze_only = message(msg_offset=0, price=7)
    unprocessed = message(msg_partition=1, msg_offset=0)
    corrupted = {**altered, "price": None, "kafka_timestamp": NOON - timedelta(days=3)}
    lake = Lake(spark, str(tmp_path))
    bronze_rows = [bronze_only, intact, intact, corrupted, duplicated, duplicated]
    append_table_file(
        lake.target(BRONZE, BOOKINGS).table, "bronze_bookings", bronze_rows
    )
    landing_df = make_df(
        spark,
        "landed_bookings",
        [intact, intact, lost, altered, duplicated, pending, unprocessed],
    )
    assert collect_sorted_rows(reconcile(lake, BOOKINGS, landing_df, mend=True)) == [
        (0, 2, "lost", 1, 0),
        (0, 3, "altered", 1, 1),
        (0, 4, "miscounted", 1, 2),
        (0, 5, "pending", 1, 0),
        (1, 0, "pending", 1, 0),
    ]
    repaired_rows = collect_sorted_rows(
        lake.source(BRONZE, BOOKINGS).read(), "msg_offset", "price"
    )
    assert repaired_rows == [(0, 7), *((offset, 100) for offset in (1, 1, 2, 3, 4))]


def test_repair_computes_offset_bounds_and_file_sizes_once(spark, tmp_path):
    lake, row_count = Lake(spark, str(tmp_path)), 500
    lost = message(kafka_timestamp=NOON - timedelta(days=1))
    intact_rows = [message() for _ in range(row_count)]
    append_table_file(
        lake.target(BRONZE, BOOKINGS).table, "bronze_bookings", intact_rows
    )
    landing_df = make_df(spark, "landed_bookings", [lost, *intact_rows])
    # One scan for the offset bounds, one for each comparison, and three to plan, write and verify the compaction.
    assert (
        count_rows_read(spark, lambda: reconcile(lake, BOOKINGS, landing_df, mend=True))
        // row_count
        == 6
    )


@pytest.mark.parametrize("session", ["spark", "split_spark"])
def test_repairs_compacted_bronze_with_null_and_unmatched_partitions(
    request, session, tmp_path
):
    lake = Lake(request.getfixturevalue(session), str(tmp_path))
    bronze = lake.source(BRONZE, BOOKINGS)
    null_partition_row, duplicated, bronze_only, landing_only = (
        message(msg_partition=n, msg_offset=5) for n in (None, 0, 1, 2)
    )
    null_payload_row = {**message(msg_offset=4), "msg_value": None}
    append_table_file(
        bronze.path, "bronze_bookings", [null_partition_row, duplicated, bronze_only]
    )
    compact_by_day(bronze)
    landing_df = make_df(
        lake.spark,
        "landed_bookings",
        [null_partition_row, null_payload_row, duplicated, duplicated, landing_only],
    )
    assert collect_sorted_rows(reconcile(lake, BOOKINGS, landing_df, mend=True)) == [
        (None, 5, "pending", 1, 0),
        (0, 4, "lost", 1, 0),
        (0, 5, "miscounted", 2, 1),
        (2, 5, "pending", 1, 0),
    ]
    assert collect_sorted_rows(bronze.read(), "msg_partition", "price") == [
        (None, 100),
        (0, None),
        (0, 100),
        (0, 100),
        (1, 100),
    ]
    assert (
        collect_sorted_rows(
            reconcile_layers(landing_df, bronze.read(), BOOKINGS), "finding"
        )
        == [("pending",)] * 2
    )


@pytest.mark.parametrize(("in_landing", "in_bronze"), [(0, 0), (0, 1), (1, 0)])
def test_empty_layer_needs_no_repair(spark, tmp_path, in_landing, in_bronze):
    lake, row = Lake(spark, str(tmp_path)), message()
    append_table_file(
        lake.target(BRONZE, BOOKINGS).table, "bronze_bookings", [row] * in_bronze
    )
    findings_df = reconcile(
        lake, BOOKINGS, make_df(spark, "landed_bookings", [row] * in_landing), mend=True
    )
    assert collect_sorted_rows(findings_df, "finding") == [("pending",)] * in_landing


def test_repair_that_drops_latest_message_fails_verification(
    spark, tmp_path, monkeypatch
):
    def amend_and_drop_latest(source, days, transform):
        amend_days(source, days, lambda df: transform(df).filter("msg_offset = 1"))

    lake = Lake(spark, str(tmp_path))
    intact = message(msg_offset=1)
    duplicated = message(msg_offset=2)
    append_table_file(
        lake.target(BRONZE, BOOKINGS).table,
        "bronze_bookings",
        [intact, duplicated, duplicated],
    )
    monkeypatch.setattr(reconciliation, "amend_days", amend_and_drop_latest)
    with pytest.raises(VerificationError, match="still differ"):
        reconcile(
            lake,
            BOOKINGS,
            make_df(spark, "landed_bookings", [intact, duplicated]),
            mend=True,
        )


def test_backfill_is_idempotent_and_streams_do_not_reprocess_rows(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))

    def ingest(*sales):
        rows = [
            (message(booking_id=booking_id), screen) for booking_id, screen in sales
        ]
        messages = [
            {**row, "msg_value": json.dumps({**make_payload(row), "screen": screen})}
            for row, screen in rows
        ]
        append_table_file(
            lake.target(LANDING, BOOKINGS).table, "landed_bookings", messages
        )
        start_layers(lake, None, [BOOKINGS], [BRONZE, SILVER], DRAIN).await_end()
        return lake.source(SILVER, BOOKINGS)

    existing_sales = [("a", 1), ("a", 1), ("b", None), ("b", 2), ("b", 3), ("c", None)]
    rows_before = collect_sorted_rows(ingest(*existing_sales).read())
    lake.add_field(BOOKINGS, "screen", "int")
    for _ in range(2):
        backfill_field(lake, BOOKINGS, "screen")
    silver = ingest(("d", 4))
    assert collect_sorted_rows(silver.read(), "booking_id", "screen") == [
        *existing_sales,
        ("d", 4),
    ]
    assert (
        collect_sorted_rows(silver.read().filter("booking_id != 'd'").drop("screen"))
        == rows_before
    )
    assert silver.days.numbers() == [0, 1]


@pytest.mark.parametrize(
    ("name", "kind"),
    [("Price", "int"), ("user", "string"), ("a b", "string"), ("new", "date")],
)
def test_add_field_requires_unique_valid_name_and_supported_type(
    spark, tmp_path, name, kind
):
    with pytest.raises(UsageError):
        Lake(spark, str(tmp_path)).add_field(BOOKINGS, name, kind)
