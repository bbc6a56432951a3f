"""Tests for the command-line interface."""

from __future__ import annotations

import logging
import re
import shlex
import signal
import subprocess
import sys
import threading
from pathlib import Path

import pytest

import ticketlake
from tests.builders import append_table_file, message, make_sale, write_tables
from tests.comparing import collect_sorted_rows
from tests.crashes import get_committed_batch_ids
from ticketlake.cli import build_parser, execute
from ticketlake.plans.feeds import BOOKINGS
from ticketlake.plans.layers import GOLD
from ticketlake.sources.lake import Lake


@pytest.fixture
def run(spark, capsys, caplog):
    """Provide a function that runs a CLI command in the test Spark session and returns its output and logs."""
    caplog.set_level(logging.INFO, "ticketlake")

    def run_command(command, exit_code=0):
        caplog.clear()
        assert (
            execute(spark, build_parser().parse_args(shlex.split(command))) == exit_code
        )
        return "".join(capsys.readouterr()) + caplog.text

    return run_command


def test_end_to_end_from_publish_to_reports(spark, run, tmp_path):
    input_dir = write_tables(
        tmp_path / "data",
        bronze_bookings=[
            make_sale(),
            make_sale(movie="ember ", price=7),
            make_sale(seats=0),
        ],
    )
    lake_arg = f"--lake {tmp_path}/lake"
    records_arg = f"--records {tmp_path}/records"
    run(f"publish --data {input_dir} {records_arg}")
    assert "bookings batch 0: 2 rows" in run(
        f"run {lake_arg} {records_arg} --feeds bookings --drain"
    )

    assert "total_amount:bigint" in run(f"inspect bookings {lake_arg} --layers silver")
    assert "|bookings|gold   |2        |214" in run(
        f"totals {lake_arg} --feeds bookings"
    )
    assert "look 1" in run(f"watch bookings {lake_arg} --drain")
    assert "|2026-03-02  |Ember " in run(f"refresh-daily {lake_arg}")
    assert re.search(
        r'MOVIE BOOKING .*"movie":"Nebula"',
        run(f"route {lake_arg} {records_arg} --drain"),
    )
    assert "|movies|bookings|" in run(
        f"broker-report topic_summary {records_arg} --data {input_dir}"
    )
    run(f"export {records_arg} --data {tmp_path}/copy")
    assert "|movies|bookings|" in run(f"job topic_summary --data {tmp_path}/copy")
    run(f"compact bookings silver {lake_arg}")
    run(f"follow hourly-revenue {lake_arg} --drain")
    assert "Ember" in run(f"show hourly-revenue {lake_arg}")
    assert "lake/bronze/bookings/generation-1/table/" in run(
        f"erase {lake_arg} --cutoff 2020-01-01"
    )

    run(f"reset bookings gold {lake_arg}")
    assert "revenue_per_movie is missing" in run(
        f"report bookings {lake_arg}", exit_code=1
    )
    assert run(f"unused {lake_arg}").split() == [
        f"{tmp_path}/lake/gold/bookings/generation-1"
    ]
    run(f"rebuild-gold bookings {lake_arg}")
    assert "|revenue_per_movie|2       |Ember" in run(f"report bookings {lake_arg}")

    run(f"job top_movies_per_city --data {tmp_path}/lake --output {tmp_path}/top")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/top"), "row_rank", "movie"
    ) == [(1, "Nebula"), (2, "Ember")]


def test_catch_up_processes_backlog_by_period(run, tmp_path):
    input_dir = write_tables(tmp_path / "data", bronze_bookings=[make_sale()])
    assert "|2026-03-01 |1" in run(
        f"catch-up bookings --data {input_dir} --lake {tmp_path}/lake --period month"
    )


def test_job_handles_cutoff_and_keep_in_options(run, tmp_path):
    input_dir = write_tables(tmp_path / "data", bronze_bookings=[make_sale()])
    command = f"job daily_gold_late_refresh --data {input_dir}"
    assert "|true " in run(f"{command} --cutoff 2026-03-01 --keep-in {tmp_path}/daily")
    assert list((tmp_path / "daily").glob("table/*/booking_date=2026-03-02"))
    assert "takes no --keep-in" in run(
        f"job offset_lag --data {input_dir} --keep-in {tmp_path}/lag", exit_code=1
    )


def test_usage_errors_report_message_and_exit_with_code_1(run, tmp_path):
    assert "landing events is missing" in run(
        f"inspect events --lake {tmp_path}", exit_code=1
    )
    assert "needs a broker" in run(f"run --lake {tmp_path}", exit_code=1)


def test_run_finishes_batch_and_stops_gracefully_on_sigint(spark, tmp_path):
    records_path = append_table_file(
        tmp_path / "records", "broker_records", [message()]
    )
    command = f"--local 2 run --lake {tmp_path}/lake --records {records_path} --feeds bookings --every 0.5"
    with subprocess.Popen(
        [sys.executable, "-m", "ticketlake", *shlex.split(command)],
        cwd=Path(ticketlake.__file__).parents[1],
        stdout=subprocess.PIPE,
        stderr=subprocess.DEVNULL,
        text=True,
    ) as process:
        watchdog = threading.Timer(180, process.kill)
        watchdog.start()
        reached_landing = any(
            "landing/bookings/generation-1/table: batch 0 scanned 1 rows" in line
            for line in process.stdout
        )
        reached_gold = any(
            "bookings batch 0: 1 rows" in line for line in process.stdout
        )
        process.send_signal(signal.SIGINT)
        process.wait()
        watchdog.cancel()
    assert reached_landing and reached_gold and process.returncode == 0
    assert get_committed_batch_ids(
        Lake(spark, f"{tmp_path}/lake").target(GOLD, BOOKINGS)
    ) == [0]
