"""Tests for table maintenance: upserts, incremental refreshes, compaction and quarantine."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tests.builders import (
    NOON,
    append_table_file,
    make_df,
    message,
    make_sale,
    write_tables,
)
from tests.comparing import assert_same_rows, run_reference_sql, collect_sorted_rows
from tests.crashes import remove_last_commit
from ticketlake.errors import CheckpointMismatchError, VerificationError
from ticketlake.functions.times import utc_date
from ticketlake.maintenance.compaction import compact_by_day, silver_compaction
from ticketlake.maintenance.daily_revenue import DailyRevenue
from ticketlake.maintenance.upsert import CurrentBookings, booking_upsert
from ticketlake.operators.layers import to_bronze, to_silver
from ticketlake.plans.feeds import BOOKINGS, EVENTS
from ticketlake.plans.layers import BRONZE, LANDING, SILVER
from ticketlake.quality.rejects import RejectSplitter, payload_quarantine
from ticketlake.sources.lake import Lake
from ticketlake.sources.pace import DRAIN
from ticketlake.streaming.layers import silver_events_stream
from ticketlake.tables import Tables

DAY = timedelta(days=1)


def make_lossy_table(table):
    """Patch the table to drop duplicate rows on write, simulating data loss."""
    original_write = table._write
    table._write = lambda df, *args, **kwargs: original_write(
        df.distinct(), *args, **kwargs
    )
    return table


def test_merge_is_independent_of_batching_and_order(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    current = CurrentBookings(spark, str(tmp_path))
    landed = tables.landed(BOOKINGS)
    current.merge_landed(landed.filter("msg_partition > 0"))
    current.merge_bronze(tables.bronze(BOOKINGS))
    current.merge_landed(landed)
    assert_same_rows(current.read(), run_reference_sql(booking_upsert, awkward_dir))


def test_merge_writes_only_inserted_and_updated_rows(spark, tmp_path):
    current = CurrentBookings(spark, str(tmp_path))
    existing_rows = [
        make_sale(booking_id=booking_id, msg_offset=1)
        for booking_id in ("corrected", "stale", "invalid", "tied")
    ]
    current.merge_bronze(make_df(spark, "bronze_bookings", existing_rows))
    incoming_rows = [
        message(booking_id="corrected", kafka_timestamp=NOON + DAY, city=None),
        message(booking_id="stale", kafka_timestamp=NOON - DAY),
        message(booking_id="invalid", kafka_timestamp=NOON + DAY, seats=0),
        message(booking_id="tied", msg_offset=1),
        message(booking_id="new"),
    ]
    current.merge_landed(make_df(spark, "landed_bookings", incoming_rows))
    written = collect_sorted_rows(
        current.table.read_last_upsert(), "booking_id", "city"
    )
    assert written == [("corrected", None), ("new", "Port Ash"), ("tied", "Port Ash")]
    current.merge_landed(make_df(spark, "landed_bookings", incoming_rows))
    assert current.table.read_last_upsert().isEmpty()
    assert current.read().count() == 5


def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    old_rows = [
        make_sale(),
        make_sale(movie="other"),
        make_sale(booking_timestamp=NOON - DAY),
        make_sale(booking_timestamp=None),
    ]
    new_rows = [
        make_sale(ingested_at=NOON),
        make_sale(ingested_at=NOON - DAY, booking_timestamp=None),
    ]
    tables = Tables(spark, write_tables(tmp_path / "data", bronze_bookings=old_rows))
    daily_revenue = DailyRevenue(spark, f"{tmp_path}/daily")
    bronze = tables.source(BRONZE, BOOKINGS)
    daily_revenue.refresh(bronze)
    first_files = set(daily_revenue.table.read().inputFiles())
    append_table_file(bronze.path, "bronze_bookings", new_rows)
    daily_revenue.refresh(bronze)
    second_files = set(daily_revenue.table.read().inputFiles())
    remove_last_commit(daily_revenue.target)
    daily_revenue.refresh(bronze)

    assert [Path(file).parent.name for file in first_files & second_files] == [
        "booking_date=2026-03-01"
    ]
    assert set(daily_revenue.table.read().inputFiles()) == second_files
    assert collect_sorted_rows(
        daily_revenue.table.read(),
        "booking_date",
        "movie",
        "total_bookings",
        "refreshed",
    ) == [
        (None, "Nebula", 2, True),
        (date(2026, 3, 1), "Nebula", 1, False),
        (date(2026, 3, 2), "Nebula", 2, True),
        (date(2026, 3, 2), "Other", 1, True),
    ]


def test_refresh_rejects_rebuilt_bronze_table(spark, tmp_path):
    lake = Lake(spark, f"{tmp_path}/lake")
    daily_revenue = DailyRevenue(spark, f"{tmp_path}/daily")
    append_table_file(
        lake.target(BRONZE, BOOKINGS).table, "bronze_bookings", [make_sale()]
    )
    daily_revenue.refresh(lake.source(BRONZE, BOOKINGS))
    lake.reset(BRONZE, BOOKINGS)
    append_table_file(
        lake.target(BRONZE, BOOKINGS).table,
        "bronze_bookings",
        [make_sale(ingested_at=NOON + DAY)],
    )
    with pytest.raises(CheckpointMismatchError):
        daily_revenue.refresh(lake.source(BRONZE, BOOKINGS))
    assert collect_sorted_rows(daily_revenue.read(), "total_bookings") == [(1,)]


@pytest.fixture
def scattered(spark, tmp_path):
    """Create a bronze table of 40 small files spanning two days, where half the rows are duplicates of one row."""
    lake = Lake(spark, str(tmp_path))
    duplicate_row = make_sale()
    for file_index in range(40):
        rows = [
            make_sale(kafka_timestamp=NOON + (file_index % 2) * DAY, city=None)
            for _ in range(5)
        ]
        append_table_file(
            lake.target(BRONZE, BOOKINGS).table,
            "bronze_bookings",
            rows + [duplicate_row] * 5,
        )
    return lake.source(BRONZE, BOOKINGS)


@pytest.mark.parametrize(
    ("target_bytes", "file_counts"), [(1 << 30, [2]), (2_000, range(20, 400))]
)
def test_readers_switch_to_compacted_files_of_target_size(
    scattered, target_bytes, file_counts
):
    expected = scattered.read().toArrow()
    for _ in range(2):
        compact_by_day(scattered, target_bytes)
    assert_same_rows(scattered.read(), expected)
    assert len(scattered.read().inputFiles()) in file_counts


def test_compaction_splits_skewed_partition_with_duplicates_evenly(scattered):
    compact_by_day(scattered, scattered.size() // 8 + 1)
    rows_per_file = (
        scattered.days.read().groupBy("sent_date", "_metadata.file_path").count()
    )
    assert (
        collect_sorted_rows(rows_per_file, "sent_date")
        == [(date(2026, 3, 2),)] * 6 + [(date(2026, 3, 3),)] * 2
    )
    assert all(
        20 < row_count < 90
        for (row_count,) in collect_sorted_rows(rows_per_file, "count")
    )


def test_readers_see_appended_rows_but_not_failed_compaction(scattered):
    compact_by_day(scattered)
    append_table_file(scattered.path, "bronze_bookings", [make_sale()])
    make_lossy_table(scattered.days)
    with pytest.raises(VerificationError):
        compact_by_day(scattered)
    assert (scattered.days.read().count(), scattered.read().count()) == (400, 401)


def test_compaction_tolerates_metrics_double_counted_by_task_retries(
    scattered, monkeypatch
):
    original_get = Observation.get.fget

    def get_with_doubled_checksum(observation):
        return {
            name: 2 * value if name == "checksum" else value
            for name, value in original_get(observation).items()
        }

    monkeypatch.setattr(Observation, "get", property(get_with_doubled_checksum))
    compact_by_day(scattered)
    assert_same_rows(
        scattered.days.read().drop("sent_date"), scattered.read_as_stored()
    )


@pytest.mark.parametrize("times", [[None], [None, NOON]])
def test_compaction_fails_instead_of_dropping_null_timestamp_rows(
    spark, tmp_path, times
):
    bronze = Lake(spark, str(tmp_path)).source(BRONZE, BOOKINGS)
    append_table_file(
        bronze.path,
        "bronze_bookings",
        [make_sale(kafka_timestamp=timestamp) for timestamp in times],
    )
    with pytest.raises(VerificationError):
        compact_by_day(bronze)
    assert bronze.read().count() == len(times)


def test_incremental_compaction_rewrites_only_partitions_with_new_rows(scattered):
    compact_by_day(scattered)
    files_before = set(scattered.read().inputFiles())
    append_table_file(
        scattered.path,
        "bronze_bookings",
        [make_sale(), make_sale(kafka_timestamp=NOON + 5 * DAY)],
    )
    compact_by_day(scattered)
    assert [
        Path(file).parent.name
        for file in files_before & set(scattered.read().inputFiles())
    ] == ["sent_date=2026-03-03"]
    assert_same_rows(scattered.read(), scattered.read_as_stored())


def test_silver_compaction_preserves_daily_totals(spark, awkward_dir):
    daily_totals = silver_compaction(spark, awkward_dir)
    expected = (
        Tables(spark, awkward_dir).sales(EVENTS).groupBy(utc_date("kafka_timestamp"))
    )
    expected = expected.agg(
        count("*"), count_distinct("event_id"), F.sum("total_revenue")
    )
    assert collect_sorted_rows(daily_totals.drop("file_count")) == collect_sorted_rows(
        expected
    )
    assert collect_sorted_rows(daily_totals.select("file_count").distinct()) == [(1,)]


def test_quarantine_writes_valid_messages_to_silver(spark, awkward_dir, tmp_path):
    for _ in range(2):
        payload_quarantine(spark, awkward_dir, str(tmp_path))
    silver = Lake(spark, str(tmp_path)).source(SILVER, EVENTS)
    audit_columns = ("bronze_ingested_at", "silver_ingested_at")
    expected = to_silver(
        to_bronze(Tables(spark, awkward_dir).landed(EVENTS), EVENTS), EVENTS
    )
    assert_same_rows(silver.read().drop(*audit_columns), expected.drop(*audit_columns))


def test_quarantine_rejects_silver_table_written_by_another_stream(
    spark, empty_dir, tmp_path
):
    silver_events_stream(spark, empty_dir, str(tmp_path))
    with pytest.raises(CheckpointMismatchError):
        payload_quarantine(spark, empty_dir, str(tmp_path))


def test_quarantine_detects_missing_messages(spark, awkward_dir, tmp_path):
    splitter = RejectSplitter(Lake(spark, str(tmp_path)), EVENTS)
    make_lossy_table(splitter.quarantine)
    with pytest.raises(StreamingQueryException, match="VerificationError"):
        splitter.start(
            Tables(spark, awkward_dir).source(LANDING, EVENTS), DRAIN
        ).awaitTermination()
