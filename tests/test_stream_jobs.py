"""The stateful streaming jobs: restarts, batching, and what each batch writes."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import NOON, append_table_file, make_sale, utc, write_tables
from tests.comparing import assert_same_rows, run_reference_sql, collect_sorted_rows
from tests.crashes import get_committed_batch_ids, remove_last_commit
from ticketlake import session
from ticketlake.equivalent_sql import build_equivalent_sql
from ticketlake.errors import CheckpointMismatchError
from ticketlake.plans.feeds import BOOKINGS, EVENTS, MATCHES
from ticketlake.plans.layers import BRONZE
from ticketlake.sketches.audience import MovieAudience, approx_users_per_movie
from ticketlake.sources.lake import Lake
from ticketlake.sources.pace import DRAIN, Pace
from ticketlake.streaming import totals
from ticketlake.streaming.daily_close import DailyClose, stream_daily_close
from ticketlake.streaming.dedup import FirstBookings, stream_booking_dedup
from ticketlake.streaming.price_check import PriceAlerts, stream_price_check
from ticketlake.streaming.replay import (
    BATCH_BYTES_SETTING,
    run_replays,
    replay_in_spans,
)
from ticketlake.streaming.runner import StreamGroup
from ticketlake.streaming.sessions import UserSessions, stream_user_sessions
from ticketlake.streaming.stadium_records import StadiumRecords, stream_stadium_records
from ticketlake.tables import Tables

UNINTERRUPTED_RUNS = {
    totals.HourlyRevenue: totals.stream_hourly_revenue,
    totals.SlidingEventTickets: totals.stream_sliding_event_tickets,
    totals.ArtistLocationTotals: totals.stream_artist_upsert,
    totals.CrowdedPlaces: totals.stream_place_day_join,
    UserSessions: stream_user_sessions,
    FirstBookings: stream_booking_dedup,
    DailyClose: stream_daily_close,
    PriceAlerts: stream_price_check,
    StadiumRecords: stream_stadium_records,
    MovieAudience: approx_users_per_movie,
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Adds bronze rows to a lake, runs a job on them as one batch in a new query, and returns the job."""
    lake = Lake(spark, f"{tmp_path}/lake")

    def run_batch(job_class, *rows):
        (feed,) = job_class.feeds
        append_table_file(lake.target(BRONZE, feed).table, f"bronze_{feed.name}", rows)
        job = job_class(spark, f"{tmp_path}/job")
        job.follow(lake, pace=DRAIN).await_end()
        return job

    return run_batch


@pytest.mark.parametrize(
    "job_class", UNINTERRUPTED_RUNS, ids=lambda job_class: job_class.__name__
)
def test_a_crash_and_other_batch_cuts_change_nothing(
    spark, awkward_dir, tmp_path, job_class
):
    tables = Tables(spark, awkward_dir)
    order = "ingested_at" if job_class.layer == BRONZE else "kafka_timestamp"
    halves = [
        replay_in_spans(
            tables.source(job_class.layer, feed),
            order,
            f"{tmp_path}/{feed.name}",
            spans=2,
        )
        for feed in job_class.feeds
    ]

    def started():
        job = job_class(spark, f"{tmp_path}/job")
        if isinstance(job, PriceAlerts):
            job.learn(tables.sales(*job.feeds))
        return job, StreamGroup(
            [job.start(*(half.stream() for half in halves), pace=halves[0].pace)]
        )

    for half in halves:
        half.release()
    job, streams = started()
    with streams:
        streams.catch_up()
    remove_last_commit(job.target)
    job, streams = started()
    with streams:
        for half in halves:
            run_replays([half], streams)
    if isinstance(job, DailyClose):
        job.close_all()

    whole = UNINTERRUPTED_RUNS[job_class]
    assert len(get_committed_batch_ids(job.target)) == 1 + len(halves)
    expected = (
        run_reference_sql(whole, awkward_dir)
        if build_equivalent_sql(whole)
        else whole(spark, awkward_dir)
    )
    assert_same_rows(job.read(), expected)


@pytest.mark.parametrize(
    "job_class", [totals.HourlyRevenue, FirstBookings], ids=["in place", "from a copy"]
)
def test_a_backfill_resumes_after_a_failure_and_is_never_repeated(
    spark, awkward_dir, tmp_path, job_class
):
    class FailsInSecondBatch(job_class):
        def store(self, batch, batch_id):
            if batch_id == 1:
                raise OSError("disk gone")
            super().store(batch, batch_id)

    failing = FailsInSecondBatch(spark, str(tmp_path))
    with pytest.raises(StreamingQueryException, match="disk gone"):
        failing.backfill(Tables(spark, awkward_dir))
    whole = UNINTERRUPTED_RUNS[job_class]
    for _ in range(2):
        assert_same_rows(
            whole(spark, awkward_dir, str(tmp_path)),
            run_reference_sql(whole, awkward_dir),
        )
    assert get_committed_batch_ids(failing.target) == [0, 1, 2]


def test_a_backfill_removes_its_copy_takes_new_files_and_refuses_other_input(
    spark, tmp_path, deliver
):
    data = write_tables(tmp_path / "data", bronze_bookings=[make_sale(booking_id="a")])
    for new_ids, expected in (("", "a"), ("", "a"), ("ab", "ab")):
        if new_ids:
            append_table_file(
                f"{data}/bronze_bookings.parquet",
                "bronze_bookings",
                [make_sale(booking_id=key) for key in new_ids],
            )
        assert collect_sorted_rows(
            stream_booking_dedup(spark, data, f"{tmp_path}/job"), "booking_id"
        ) == list(zip(expected))
    assert not list((tmp_path / "job" / "replay").rglob("*.parquet"))
    with pytest.raises(CheckpointMismatchError):
        deliver(FirstBookings, make_sale())
    assert not spark.streams.active


def test_batches_and_state_partitions_follow_the_size_of_the_input(
    spark, awkward_dir, tmp_path, monkeypatch
):
    small = spark.newSession()
    size = Tables(small, awkward_dir).source(BRONZE, BOOKINGS).size()
    small.conf.set(BATCH_BYTES_SETTING, size // 5 + 1)
    monkeypatch.setattr(session, "_STORED_BYTES_PER_STATE_PARTITION", size // 6)
    job = FirstBookings(small, str(tmp_path))
    assert_same_rows(
        job.backfill(Tables(small, awkward_dir)),
        run_reference_sql(stream_booking_dedup, awkward_dir),
    )
    assert len(get_committed_batch_ids(job.target)) == 5
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 6


def test_a_file_limit_holds_without_splitting_a_bronze_batch(spark, tmp_path):
    lake = Lake(spark, f"{tmp_path}/lake")
    for minute in range(3):
        for offset in (2, 1):
            arrival = NOON + timedelta(minutes=minute)
            row = make_sale(
                booking_id=str(minute),
                msg_offset=offset,
                seats=offset,
                ingested_at=arrival,
            )
            append_table_file(
                lake.target(BRONZE, BOOKINGS).table, "bronze_bookings", [row]
            )
    job = FirstBookings(spark, f"{tmp_path}/job")
    with job.follow(lake, pace=Pace(seconds=0, max_files=3)) as streams:
        streams.catch_up()
    assert get_committed_batch_ids(job.target) == [0, 1, 2]
    assert collect_sorted_rows(job.read(), "seats") == [(1,)] * 3


def test_a_batch_writes_only_the_keys_that_it_changes(deliver):
    deliver(
        totals.ArtistLocationTotals,
        make_sale(EVENTS, artist="quiet"),
        make_sale(EVENTS, artist="busy", price=1),
    )
    job = deliver(
        totals.ArtistLocationTotals,
        make_sale(EVENTS, artist="busy", price=2),
        make_sale(EVENTS, artist="new"),
    )
    columns = ("artist", "total_events", "avg_ticket_price")
    assert collect_sorted_rows(job.table.read_last_upsert(), *columns) == [
        ("Busy", 2, 1.5),
        ("New", 1, 100),
    ]
    assert collect_sorted_rows(job.read(), *columns) == [
        ("Busy", 2, 1.5),
        ("New", 1, 100),
        ("Quiet", 1, 100),
    ]


def test_a_late_booking_joins_two_sessions(deliver):
    gap = timedelta(minutes=30)
    tick = timedelta(microseconds=1)
    times = [NOON, NOON + 2 * gap, NOON + 3 * gap + tick]
    assert (
        deliver(UserSessions, *(make_sale(booking_timestamp=time) for time in times))
        .read()
        .count()
        == 3
    )
    job = deliver(UserSessions, make_sale(booking_timestamp=NOON + gap))
    spans = collect_sorted_rows(
        job.read(), "session_start", "session_end", "total_bookings"
    )
    assert spans == [(times[0], times[1], 3), (times[2], times[2], 1)]
    assert collect_sorted_rows(
        job.table.read_last_upsert(), "session_start", "total_bookings"
    ) == [(times[0], 3), (times[1], 0)]


def test_an_id_passes_once_and_an_invalid_row_does_not_use_it_up(deliver):
    deliver(
        FirstBookings,
        make_sale(booking_id="a", seats=1),
        make_sale(booking_id="a", seats=2),
        make_sale(booking_id="b", seats=0),
    )
    out_of_order = make_sale(
        booking_id="a", seats=3, ingested_at=NOON - timedelta(days=400)
    )
    job = deliver(FirstBookings, out_of_order, make_sale(booking_id="b", seats=4))
    assert collect_sorted_rows(job.table.read_batch(1), "booking_id") == [("b",)]
    assert collect_sorted_rows(job.read(), "booking_id", "seats") == [
        ("a", 1),
        ("b", 4),
    ]


def test_a_day_closes_at_six_and_stays_as_it_was(deliver):
    closing = utc("2026-03-03T06:00:00")
    far_ahead = make_sale(booking_timestamp=utc("2036-01-01T00:00:00"))
    job = deliver(
        DailyClose,
        make_sale(),
        far_ahead,
        make_sale(ingested_at=closing - timedelta(microseconds=1)),
    )
    assert job.closed.read().isEmpty()

    job = deliver(DailyClose, make_sale(booking_id="late", ingested_at=closing))
    closed = collect_sorted_rows(
        job.closed.read(), "booking_date", "closed_bookings", "closed_revenue"
    )
    assert closed == [(date(2026, 3, 2), 2, 400)]

    job = deliver(
        DailyClose,
        make_sale(booking_id="later", ingested_at=closing + timedelta(days=9)),
    )
    assert job.closed.read_batch(2).isEmpty()
    assert collect_sorted_rows(job.late.read(), "booking_id") == [("late",), ("later",)]
    job.close_all()
    job.close_all()
    assert collect_sorted_rows(job.read(), "closed_bookings", "late_bookings") == [
        (1, 0),
        (2, 2),
    ]


def test_a_record_is_announced_in_the_batch_that_brings_it(deliver):
    deliver(
        StadiumRecords,
        *(make_sale(MATCHES, tickets_sold=tickets) for tickets in (5, 9, 7)),
    )
    job = deliver(
        StadiumRecords,
        *(make_sale(MATCHES, tickets_sold=tickets) for tickets in (9, 12, 11, 12, 13)),
    )
    announced = collect_sorted_rows(
        job.table.read_batch(1), "record_number", "tickets_sold", "previous_record"
    )
    assert announced == [(3, 12, 9), (4, 13, 12)]
