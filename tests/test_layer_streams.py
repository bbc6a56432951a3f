"""Streaming tests for the four layers: restarts, validation checks, resets, gold modes and rate limits."""

from __future__ import annotations

import os
import shutil
import time
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql.functions import explode, lit, nullif, raise_error, sequence

from tests.builders import (
    NOON,
    TABLE_COLUMNS,
    append_table_file,
    make_arrow_table,
    make_df,
    message,
    make_sale,
    write_tables,
)
from tests.comparing import assert_same_rows, run_reference_sql, collect_sorted_rows
from tests.crashes import get_committed_batch_ids, remove_last_commit
from tests.scans import count_rows_read
from ticketlake.errors import (
    CheckpointMismatchError,
    MissingTableError,
    UsageError,
    VerificationError,
)
from ticketlake.operators.layers import to_silver
from ticketlake.plans.feeds import BOOKINGS, MATCHES
from ticketlake.plans.gold import GOLD_TABLES, REVENUE_PER_MOVIE, SEATS_PER_MOVIE
from ticketlake.plans.layers import (
    BRONZE,
    GOLD,
    LANDING,
    LAYERS,
    SILVER,
    get_upstream_layer,
)
from ticketlake.reports.gold import rebuild_gold
from ticketlake.reports.inspection import compute_layer_totals
from ticketlake.sources.broker import FolderBroker
from ticketlake.sources.lake import Lake, StreamTarget
from ticketlake.sources.pace import IMMEDIATE, DRAIN, Pace
from ticketlake.sources.plain import PlainTable
from ticketlake.streaming import drills
from ticketlake.streaming.backlog import BacklogCatchUp, backlog_catch_up
from ticketlake.streaming.flow import (
    broker_to_gold_bookings,
    broker_to_gold_matches,
    start_layers,
)
from ticketlake.streaming.gold import (
    CUMULATIVE,
    LATEST_BATCH,
    GoldWriter,
    read_combined_gold,
)
from ticketlake.streaming.layers import landing_bookings_stream, silver_bookings_stream
from ticketlake.streaming.live_display import LiveDisplay, gold_live_display
from ticketlake.streaming.routing import start_routing
from ticketlake.tables import Tables


class LakeHarness:
    """Test harness that runs a lake's streams against a file-based broker of booking records."""

    def __init__(self, spark, base_dir):
        self.lake = Lake(spark, f"{base_dir}/lake")
        self.broker = FolderBroker(spark, f"{base_dir}/records")

    def send(self, *messages):
        append_table_file(self.broker.path, "broker_records", messages)

    def run(self, layers=LAYERS, trigger=DRAIN, **options):
        with start_layers(
            self.lake, self.broker, [BOOKINGS], layers, trigger, **options
        ) as streams:
            streams.await_end()

    def target(self, layer):
        return self.lake.target(layer, BOOKINGS)

    def row_counts(self):
        counts = dict(
            collect_sorted_rows(
                compute_layer_totals(self.lake, [BOOKINGS]), "layer", "row_count"
            )
        )
        return [counts[layer] for layer in LAYERS]

    def revenue(self, *extra_columns):
        return collect_sorted_rows(
            self.lake.gold_table(REVENUE_PER_MOVIE).read(),
            "movie",
            "total_revenue",
            *extra_columns,
        )


@pytest.fixture
def site(spark, tmp_path):
    return LakeHarness(spark, tmp_path)


def test_batch_replay_after_crash_is_idempotent(site):
    site.send(message(), message(seats=0), message(topic="Movies"))
    site.run()
    site.send(message(price=1))
    site.run()
    for layer in LAYERS:
        remove_last_commit(site.target(layer))
    site.send(message(movie="other"))
    site.run()
    assert site.row_counts() == [4, 4, 3, 3]
    assert site.revenue() == [("Nebula", 202), ("Other", 200)]
    assert [get_committed_batch_ids(site.target(layer)) for layer in LAYERS] == [
        [0, 1, 2]
    ] * 4


def test_max_files_limits_batch_size_and_rows_get_batch_timestamps(site):
    for _ in range(3):
        site.send(message(), message())
    site.run(LAYERS[:3], Pace(drain=True, max_files=1))
    timestamps = collect_sorted_rows(
        site.lake.source(SILVER, BOOKINGS).read(),
        "bronze_ingested_at",
        "silver_ingested_at",
    )
    assert len(timestamps) == 6 and len(set(timestamps)) == 3
    assert all(bronze_ts < silver_ts for bronze_ts, silver_ts in timestamps)


def test_latest_batch_gold_keeps_last_non_empty_batch(site):
    reports = []
    for movie in ("first", "second"):
        site.send(message(movie=movie), message(movie=movie, seats=1))
        site.run(gold_mode=LATEST_BATCH, report=reports.append)
    revenue_before = site.revenue("gold_updated_at")
    site.send(message(price=0))
    site.run(gold_mode=LATEST_BATCH, report=reports.append)
    assert site.revenue() == [("Second", 300)]
    assert site.revenue("gold_updated_at") == revenue_before
    assert [(report.batch_id, report.row_count) for report in reports] == [
        (0, 2),
        (1, 2),
        (2, 0),
    ]
    with pytest.raises(CheckpointMismatchError):
        site.run([GOLD], gold_mode=CUMULATIVE)


def test_empty_first_batch_preserves_rebuilt_tables_and_allows_restart(spark, site):
    rebuild_gold(
        make_df(spark, "bronze_bookings", [make_sale(movie="rebuilt")]),
        GOLD_TABLES[BOOKINGS],
        site.lake,
    )
    site.send(message(seats=0))
    site.run(gold_mode=LATEST_BATCH)
    assert site.revenue() == [("Rebuilt", 200)]
    site.send(message())
    site.run(gold_mode=LATEST_BATCH)
    assert site.revenue() == [("Nebula", 200)]


def test_broker_to_gold_resumes_after_gold_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def fail_publish(*_):
        raise OSError("disk gone")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk gone"
    ):
        patch.setattr(GoldWriter, "_publish", fail_publish)
        broker_to_gold_matches(spark, awkward_dir, str(tmp_path))
    resumed_df = broker_to_gold_matches(spark, awkward_dir, str(tmp_path))
    assert_same_rows(resumed_df, run_reference_sql(broker_to_gold_matches, awkward_dir))


def test_batch_report_contains_top_rows_of_each_table(spark, site):
    rows = [
        make_sale(
            movie=f"m{n}",
            city=f"c{n}",
            price=n + 1,
            booking_timestamp=NOON + timedelta(hours=n),
        )
        for n in range(30)
    ]
    reports = []
    silver_df = to_silver(
        make_df(
            spark,
            "bronze_bookings",
            [*rows, make_sale(price=1, booking_timestamp=None)],
        ),
        BOOKINGS,
    )
    GoldWriter(site.lake, BOOKINGS, CUMULATIVE, reports.append).apply(silver_df, 0)
    top_rows = reports[0].leading
    assert [len(rows) for rows in top_rows.values()] == [20, 10, 20, 24]
    assert [row.city for row in top_rows["revenue_per_city"]] == [
        f"C{n}" for n in range(29, 19, -1)
    ]
    assert [row.booking_hour for row in top_rows["bookings_by_hour"]] == [
        None,
        *range(23),
    ]
    for table in GOLD_TABLES[BOOKINGS]:
        assert site.lake.gold_table(table).read().columns == [
            table.key,
            *table.measures,
            "gold_updated_at",
        ]


def test_cumulative_gold_scans_new_batch_once(spark, site):
    row_count = 500
    site.send(*(message() for _ in range(row_count)))
    site.run(LAYERS[:3])
    assert count_rows_read(spark, lambda: site.run([GOLD])) // row_count == 1


def test_cumulative_gold_handles_null_keys_duplicates_replays_and_empty_batches(
    spark, site
):
    row = make_sale(city=None, booking_timestamp=None)
    reports = []
    silver_df = to_silver(
        make_df(spark, "bronze_bookings", [row, row, make_sale(movie="other")]),
        BOOKINGS,
    )
    null_key_df = silver_df.withColumn("movie", nullif("movie", lit("Nebula")))
    empty_df = silver_df.filter("price = 1")
    writer = GoldWriter(site.lake, BOOKINGS, CUMULATIVE, reports.append)
    for batch_id, batch_df in [
        (0, empty_df),
        (1, null_key_df),
        (1, null_key_df),
        (2, empty_df),
        (3, null_key_df),
    ]:
        writer.apply(batch_df, batch_id)
    assert [report.row_count for report in reports] == [0, 3, 3, 0, 3]
    assert not writer.totals.has(2) and not reports[3].leading
    assert site.revenue("total_bookings") == [(None, 800, 4), ("Other", 400, 2)]


def test_retry_completes_partially_written_gold_batch(spark, site, monkeypatch):
    silver_df = to_silver(make_df(spark, "bronze_bookings", [make_sale()]), BOOKINGS)
    GoldWriter(site.lake, BOOKINGS, CUMULATIVE).apply(silver_df, 0)
    original_replace = PlainTable.replace

    def replace_with_partial_failure(table, *args):
        if table.name == SEATS_PER_MOVIE.name:
            raise OSError("disk gone")
        original_replace(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PlainTable, "replace", replace_with_partial_failure)
        GoldWriter(site.lake, BOOKINGS, CUMULATIVE).apply(silver_df, 1)
    GoldWriter(site.lake, BOOKINGS, CUMULATIVE).apply(silver_df, 1)
    assert (
        collect_sorted_rows(read_combined_gold(site.lake, BOOKINGS), "total_rows")
        == [(2,)] * 4
    )


@pytest.mark.parametrize("layer", [BRONZE, SILVER, GOLD])
def test_layer_raises_when_upstream_table_is_missing(site, layer):
    with pytest.raises(
        MissingTableError, match=f"{get_upstream_layer(layer)} bookings is missing"
    ):
        site.run([layer])


def test_landing_requires_broker(site):
    with pytest.raises(UsageError, match="broker"):
        start_layers(site.lake, None)


@pytest.mark.parametrize("lost", ["checkpoint", "table"])
def test_table_checkpoint_mismatch_raises_until_both_are_reset(spark, site, lost):
    site.send(message(), message())
    site.run()
    for layer in (GOLD, SILVER):
        shutil.rmtree(getattr(site.target(layer), lost))
        with pytest.raises(CheckpointMismatchError, match="reset both"):
            site.run()
        assert not spark.streams.active
    for layer in (GOLD, SILVER):
        site.lake.reset(layer, BOOKINGS)
    site.run()
    assert site.row_counts() == [2, 2, 2, 2]


def test_reset_preserves_other_layers_and_downstream_rejects_stale_checkpoint(site):
    site.send(message())
    site.run(LAYERS[:3])
    files_before = {
        layer: site.lake.source(layer, BOOKINGS).read().inputFiles()
        for layer in (LANDING, SILVER)
    }
    site.lake.reset(BRONZE, BOOKINGS)
    with pytest.raises(MissingTableError):
        site.lake.source(BRONZE, BOOKINGS).read()
    site.run([BRONZE])
    assert site.lake.source(BRONZE, BOOKINGS).read().count() == 1
    assert {
        layer: site.lake.source(layer, BOOKINGS).read().inputFiles()
        for layer in files_before
    } == files_before
    with pytest.raises(CheckpointMismatchError, match="generation-1"):
        site.run([SILVER])


def test_streams_use_per_layer_trigger_intervals_and_stop_together(spark, site):
    site.send(message())
    with start_layers(site.lake, site.broker, [BOOKINGS]) as streams:
        intervals_ms = [
            query._jsq.streamingQuery().trigger().intervalMs()
            for query in streams.queries
        ]
    assert intervals_ms == [5000, 10000, 15000, 20000]
    assert not spark.streams.active


def test_layer_job_on_existing_lake_processes_only_new_files(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", bronze_bookings=[make_sale(price=1)])
    lake_root = f"{tmp_path}/lake"
    silver_bookings_stream(spark, data_dir, lake_root)
    append_table_file(
        f"{data_dir}/bronze_bookings.parquet", "bronze_bookings", [make_sale(price=2)]
    )
    assert collect_sorted_rows(
        silver_bookings_stream(spark, data_dir, lake_root), "price"
    ) == [(1,), (2,)]


def test_routing_resumes_from_checkpoint(spark, site, tmp_path):
    target = StreamTarget.under(f"{tmp_path}/routes")
    for record in (message(), message(topic="parking", msg_value=b"\xff")):
        site.send(record)
        start_routing(site.broker, target, DRAIN).awaitTermination()
    routes = collect_sorted_rows(spark.read.parquet(target.table), "route", "parsed_ok")
    assert routes == [("MOVIE BOOKING", True), ("UNKNOWN TOPIC", False)]


def test_each_display_refresh_shows_only_new_rows(spark, site, tmp_path):
    display = LiveDisplay(spark, BOOKINGS, f"{tmp_path}/watch")
    for prices in ((10, 20), (7,)):
        site.send(*(message(price=price) for price in prices))
        site.run(LAYERS[:3])
        display.start(site.lake.source(SILVER, BOOKINGS), DRAIN).awaitTermination()
    display_df = display.looks.read()
    movie_revenue_df = display_df.filter("gold_table = 'revenue_per_movie'")
    assert display_df.count() == 8
    assert collect_sorted_rows(
        movie_revenue_df, "look_number", "total_rows", "total_revenue", "average"
    ) == [(1, 2, 60, 15), (2, 1, 14, 7)]


def test_interrupted_catch_up_resumes_without_duplicates_or_copying_source(
    spark, awkward_dir, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    bronze_source = Tables(spark, awkward_dir).source(BRONZE, MATCHES)
    first_run = BacklogCatchUp(lake, MATCHES, bronze_source)
    week_queue = first_run.queue()
    assert all(
        "match_id" not in pq.read_schema(file).names
        for file in tmp_path.rglob("*.parquet")
    )
    with first_run.start(week_queue) as streams:
        assert len(streams.queries) == 1
        for _ in range(2):
            week_queue.release()
            streams.catch_up()
    remove_last_commit(lake.target(SILVER, MATCHES))

    batch_log_df = BacklogCatchUp(lake, MATCHES, bronze_source).run()
    assert_same_rows(batch_log_df, run_reference_sql(backlog_catch_up, awkward_dir))
    silver_df = lake.source(SILVER, MATCHES).read().drop("silver_ingested_at")
    assert_same_rows(
        silver_df, to_silver(bronze_source.read(), MATCHES).drop("silver_ingested_at")
    )
    assert (
        len(get_committed_batch_ids(lake.target(SILVER, MATCHES)))
        == batch_log_df.count()
    )


def test_catch_up_rerun_processes_new_week_and_feeds_gold(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", bronze_matches=[make_sale(MATCHES)])
    lake = Lake(spark, f"{tmp_path}/lake")
    backlog_catch_up(spark, data_dir, lake.root)
    append_table_file(
        f"{data_dir}/bronze_matches.parquet",
        "bronze_matches",
        [make_sale(MATCHES, ingested_at=NOON + timedelta(days=7))],
    )
    batch_log_df = backlog_catch_up(spark, data_dir, lake.root)
    assert collect_sorted_rows(batch_log_df) == [
        (date(2026, 3, 2), 1, 1, 1, 200, 1),
        (date(2026, 3, 9), 2, 1, 1, 200, 2),
    ]
    start_layers(lake, None, [MATCHES], [GOLD], DRAIN).await_end()
    assert (
        collect_sorted_rows(read_combined_gold(lake, MATCHES), "total_rows")
        == [(2,)] * 4
    )


def test_catch_up_accepts_bronze_table_from_another_lake(spark, tmp_path):
    harness = LakeHarness(spark, tmp_path / "with space")
    harness.send(message(), message(seats=0))
    harness.run(LAYERS[:2])
    catch_up = BacklogCatchUp(
        Lake(spark, f"{tmp_path}/other"),
        BOOKINGS,
        harness.lake.source(BRONZE, BOOKINGS),
    )
    assert collect_sorted_rows(catch_up.run(), "input_rows", "silver_rows") == [(2, 1)]


def test_broker_to_gold_rerun_processes_new_records(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", broker_records=[message()])
    lake_root = f"{tmp_path}/lake"
    broker_to_gold_bookings(spark, data_dir, lake_root)
    append_table_file(
        f"{data_dir}/broker_records.parquet", "broker_records", [message(), message()]
    )
    assert (
        collect_sorted_rows(
            broker_to_gold_bookings(spark, data_dir, lake_root), "total_rows"
        )
        == [(3,)] * 4
    )
    with pytest.raises(CheckpointMismatchError):
        broker_to_gold_bookings(spark, write_tables(tmp_path / "other"), lake_root)


def test_landing_ingests_file_with_old_modification_time(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", broker_records=[message()])
    lake_root = f"{tmp_path}/lake"
    landing_bookings_stream(spark, data_dir, lake_root)
    records_dir = append_table_file(
        f"{data_dir}/broker_records.parquet", "broker_records", [message(), message()]
    )
    old_mtime = time.time() - timedelta(days=8).total_seconds()
    os.utime(max(Path(records_dir).iterdir()), (old_mtime, old_mtime))
    assert landing_bookings_stream(spark, data_dir, lake_root).count() == 3


def test_display_refreshes_are_independent_of_input_file_layout(spark, tmp_path):
    records = [message(kafka_timestamp=NOON + timedelta(hours=n**2)) for n in range(9)]
    pq.write_table(
        make_arrow_table(TABLE_COLUMNS["broker_records"], records),
        tmp_path / "broker_records.parquet",
    )
    for data_dir in (
        str(tmp_path),
        write_tables(tmp_path / "split", files=3, broker_records=records),
    ):
        display_df = gold_live_display(spark, data_dir, pace=IMMEDIATE).filter(
            "gold_table = 'revenue_per_movie'"
        )
        assert collect_sorted_rows(display_df, "look_number", "total_rows") == [
            (1, 6),
            (2, 3),
        ]


def test_display_refreshes_every_twenty_seconds(spark, tmp_path, monkeypatch):
    queries, original_start = [], LiveDisplay.start
    monkeypatch.setattr(
        LiveDisplay,
        "start",
        lambda *args: queries.append(original_start(*args)) or queries[-1],
    )
    gold_live_display(spark, write_tables(tmp_path, broker_records=[message()]))
    assert [
        query._jsq.streamingQuery().trigger().intervalMs() for query in queries
    ] == [20_000]


def test_gold_is_plain_parquet_at_stable_path_across_batches_restarts_and_resets(
    spark, site
):
    path = f"{site.lake.root}/gold/bookings/revenue_per_movie"
    for booking_count in (1, 2, 3):
        site.send(message())
        if booking_count == 3:
            site.lake.reset(GOLD, BOOKINGS)
        site.run()
        assert pq.read_table(path).column_names == [
            "movie",
            *REVENUE_PER_MOVIE.measures,
            "gold_updated_at",
        ]
        assert collect_sorted_rows(pq.read_table(path), "total_bookings") == [
            (booking_count,)
        ]
    with pytest.raises(PySparkException):
        site.lake.gold_table(REVENUE_PER_MOVIE).replace(
            spark.range(1).select(raise_error("lost").cast("int"))
        )
    assert collect_sorted_rows(spark.read.parquet(path), "total_bookings") == [(3,)]


def test_small_batch_rewrites_small_fraction_of_large_gold_table(spark, site):
    def make_silver_df(movies):
        template_df = to_silver(
            make_df(spark, "bronze_bookings", [make_sale()]), BOOKINGS
        )
        return template_df.withColumn("movie", explode(movies.cast("array<string>")))

    def get_file_sizes():
        return {
            file: file.stat().st_size
            for file in Path(site.lake.root).rglob("*.parquet")
        }

    reports = []
    writer = GoldWriter(site.lake, BOOKINGS, CUMULATIVE, reports.append)
    writer.apply(make_silver_df(lit([7, 7])), 0)
    writer.apply(make_silver_df(sequence(lit(1), lit(200_000))), 1)
    sizes_before = get_file_sizes()
    writer.apply(make_silver_df(lit([5, 0])), 2)
    bytes_written = sum(
        size for file, size in get_file_sizes().items() if file not in sizes_before
    )
    assert bytes_written < sum(sizes_before.values()) / 8
    assert [row.movie for row in reports[-1].leading["revenue_per_movie"][:4]] == [
        "7",
        "5",
        "0",
        "1",
    ]

    GoldWriter(site.lake, BOOKINGS, CUMULATIVE).apply(make_silver_df(lit([5, 0])), 2)
    table = pq.read_table(site.lake.gold_table(REVENUE_PER_MOVIE).path)
    assert table.column_names == [
        "movie",
        *REVENUE_PER_MOVIE.measures,
        "gold_updated_at",
    ]
    assert (table.num_rows, sum(table["total_bookings"].to_pylist())) == (
        200_001,
        200_004,
    )


def test_bigint_sum_overflow_yields_null_without_failing_stream(site):
    site.send(
        *(message(movie="absurd", seats=2**31 - 1, price=2**31 - 1) for _ in range(3)),
        message(),
    )
    site.run()
    site.send(message(movie="absurd"), message())
    site.run()
    assert site.revenue("total_bookings") == [("Absurd", None, 4), ("Nebula", 400, 2)]
    assert site.row_counts() == [6] * 4


def test_restart_drill_fails_when_no_batch_is_interrupted(
    spark, empty_dir, monkeypatch
):
    monkeypatch.setattr(drills, "_stop_bookings_gold", lambda report: None)
    with pytest.raises(VerificationError, match="no gold batch open"):
        drills.restart_all_feeds(spark, empty_dir)
