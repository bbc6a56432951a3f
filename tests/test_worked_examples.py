"""Tests that run reports on small edge-case inputs and compare them with hand-calculated results."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from tests.builders import NOON, message, make_sale, utc, write_tables
from tests.comparing import collect_sorted_rows
from ticketlake.jobs import discover_jobs
from ticketlake.plans.feeds import EVENTS, MATCHES

TICK, SECOND, HOUR, DAY = (
    timedelta(**{unit: 1}) for unit in ("microseconds", "seconds", "hours", "days")
)
MONDAY = NOON.date()


def make_commit(offset, committed_at=NOON, **overrides):
    defaults = {"consumer_group": "g", "topic": "movies", "msg_partition": 0}
    return {
        **defaults,
        "committed_offset": offset,
        "committed_at": committed_at,
        **overrides,
    }


def make_sale_with_amount(amount, **overrides):
    return make_sale(seats=1, price=amount, **overrides)


# Maps each job name to (input tables, expected rows). The default sale is 2 tickets at a price of 100.
EXAMPLES = {
    "offset_lag": (
        {
            "landed_bookings": [
                message(msg_offset=9),
                message(msg_partition=1, msg_offset=0),
            ],
            "bronze_bookings": [make_sale(msg_offset=11), make_sale(msg_partition=2)],
        },
        [("movies", 0, 9, 11, -2), ("movies", 1, 0, -1, 1)],
    ),
    "consumer_group_lag": (
        {
            "broker_records": [message(msg_offset=offset) for offset in (3, 5, 9)],
            "consumer_commits": [
                make_commit(9, NOON - HOUR),
                make_commit(4),
                make_commit(5),
                make_commit(1, topic="gone"),
            ],
        },
        [
            ("g", "gone", 0, 1, NOON, None, None, 0),
            ("g", "movies", 0, 5, NOON, 10, 5, 2),
        ],
    ),
    "consumer_lag_history": (
        {
            "broker_records": [
                message(msg_offset=9),
                message(msg_offset=19, kafka_timestamp=NOON + TICK),
                message(msg_offset=12, kafka_timestamp=NOON + 2 * SECOND),
                message(msg_offset=29, kafka_timestamp=NOON + 59 * SECOND),
            ],
            "consumer_commits": [
                make_commit(0, NOON - TICK),
                *(make_commit(offset) for offset in (4, 4, 50)),
                make_commit(6, NOON + 3 * SECOND),
                make_commit(5, NOON + 60 * SECOND),
            ],
        },
        [("g", "movies", MONDAY, 5, 25, (0 + 6 + 0 + 14 + 25) / 5)],
    ),
    "offset_gaps": (
        {
            "bronze_bookings": [make_sale(msg_offset=60), make_sale(msg_offset=62)],
            "landed_bookings": [message(msg_offset=63), message(msg_offset=64)],
            "broker_records": [message(msg_offset=2**33)],
        },
        [("movies", 0, 61, 61, 1), ("movies", 0, 65, 2**33 - 1, 2**33 - 65)],
    ),
    "partition_balance": (
        {
            "broker_records": [
                *(
                    message(msg_key=key, msg_value=b"12")
                    for key in (b"\xff", b"z", None)
                ),
                message(msg_partition=1, msg_value=None),
            ]
        },
        [
            ("movies", 0, 3, 6, 0.75, 1, 2, "z", 1),
            ("movies", 1, 1, 0, 0.25, 1, 0, None, 0),
        ],
    ),
    "topic_summary": (
        {
            "broker_records": [
                message(
                    topic="Movies",
                    msg_partition=partition,
                    kafka_timestamp=NOON + delta,
                    msg_value=value,
                )
                for partition, delta, value in (
                    (0, -TICK, b"1"),
                    (0, 0 * TICK, None),
                    (5, 59 * SECOND, b"22"),
                )
            ]
        },
        [("Movies", None, 2, 3, 3, NOON - TICK, NOON + 59 * SECOND, 2)],
    ),
    "routing_key_audit": (
        {
            "bronze_matches": [
                make_sale(MATCHES, msg_offset=1, msg_key="Ada_vs_Nebula"),
                make_sale(MATCHES, msg_offset=2, msg_key="ada_vs_nebula"),
                make_sale(MATCHES, msg_offset=3),
                make_sale(MATCHES, msg_offset=4, team2=None),
            ]
        },
        [
            ("matches", 0, status, 1, offset)
            for status, offset in {
                "mismatch": 2,
                "missing": 3,
                "ok": 1,
                "unknown": 4,
            }.items()
        ],
    ),
    "ingest_latency": (
        {
            "bronze_bookings": [
                *(
                    make_sale(msg_offset=n, ingested_at=NOON + (n - 2) * TICK)
                    for n in range(1, 21)
                ),
                make_sale(msg_offset=1, ingested_at=NOON + DAY),
            ]
        },
        [("bookings", MONDAY, 20, 8, 17, 18)],
    ),
    "event_time_lateness": (
        {
            "bronze_bookings": [
                make_sale(booking_timestamp=None),
                *(
                    make_sale(booking_timestamp=NOON - delay)
                    for delay in (-TICK, 60 * SECOND, 60 * SECOND + TICK, 7 * DAY)
                ),
            ]
        },
        [
            ("bookings", bucket, 1, share)
            for bucket, share in (
                ("ahead", 0.25),
                ("hour", 0.75),
                ("minute", 0.5),
                ("no_time", None),
                ("week", 1),
            )
        ],
    ),
    "feed_silences": (
        {
            "bronze_bookings": [
                make_sale(kafka_timestamp=NOON + delta)
                for delta in (
                    -2 * HOUR,
                    0 * HOUR,
                    *(2 * HOUR + TICK + n * SECOND for n in (0, 59, 60)),
                )
            ]
        },
        [("bookings", NOON, NOON + 2 * HOUR + TICK, 7200, 2)],
    ),
    "revenue_calendar_rollup": (
        {
            "bronze_bookings": [
                make_sale_with_amount(1, booking_timestamp=utc("2026-02-28T23:59:59")),
                make_sale_with_amount(2, booking_timestamp=utc("2026-03-01T00:00:00")),
                make_sale_with_amount(4, booking_timestamp=None),
            ]
        },
        [
            ("bookings", "all", None, None, None, 3, 3, 7),
            ("bookings", "day", 2026, 2, 28, 1, 1, 1),
            ("bookings", "day", 2026, 3, 1, 1, 1, 2),
            ("bookings", "month", 2026, 2, None, 1, 1, 1),
            ("bookings", "month", 2026, 3, None, 1, 1, 2),
            ("bookings", "undated", None, None, None, 1, 1, 4),
            ("bookings", "year", 2026, None, None, 2, 2, 3),
        ],
    ),
    "revenue_per_place": (
        {
            "bronze_bookings": [
                make_sale_with_amount(300, city=None),
                make_sale_with_amount(100, city=" "),
            ],
            "bronze_events": [make_sale(EVENTS)],
            "bronze_matches": [make_sale(MATCHES, stadium="PORT ASH")],
        },
        [
            (None, 300, 0, 0, 300, 0.375),
            ("", 100, 0, 0, 100, 0.125),
            ("Port Ash", 0, 200, 200, 400, 0.5),
        ],
    ),
    "team_revenue_both_sides": (
        {
            "bronze_matches": [
                make_sale(MATCHES, team1=home, team2=away)
                for home, away in ("AC", "BA", "CC")
            ]
        },
        [
            ("A", 1, 1, 200, 200, "B", 200),
            ("B", 1, 0, 200, 0, "A", 200),
            ("C", 1, 2, 200, 400, "C", 400),
        ],
    ),
    "top_movies_per_city": (
        {
            "bronze_bookings": [
                *(
                    make_sale_with_amount(amount, movie=movie)
                    for movie, amount in zip("DCBA", (4, 1, 1, 2))
                ),
                make_sale_with_amount(9, city=None),
            ]
        },
        [
            ("Port Ash", 1, "D", 4, 0.5),
            ("Port Ash", 2, "A", 2, 0.25),
            ("Port Ash", 3, "B", 1, 0.125),
        ],
    ),
    "movie_revenue_trend": (
        {
            "bronze_bookings": [
                make_sale_with_amount(amount, booking_timestamp=NOON + days * DAY)
                for amount, days in ((1, 0), (2, 6), (8, 7))
            ]
        },
        [
            ("Nebula", MONDAY, 1, 1, 1, 1),
            ("Nebula", date(2026, 3, 8), 2, 3, 3, 2),
            ("Nebula", date(2026, 3, 9), 8, 10, 11, 6),
        ],
    ),
    "duplicate_audit": (
        {
            "bronze_bookings": [
                *[make_sale(booking_id="a")] * 2,
                *(make_sale(booking_id="b", city=None) for _ in range(2)),
                make_sale_with_amount(5, booking_id="c", kafka_timestamp=NOON + TICK),
                make_sale_with_amount(7, booking_id="c"),
                make_sale(booking_id="d"),
                make_sale(booking_id="d", seats=0),
            ]
        },
        [
            ("bookings", "a", 2, 1, 1, "replayed", 200),
            ("bookings", "b", 2, 2, 1, "resent", 200),
            ("bookings", "c", 2, 2, 2, "corrected", 7),
        ],
    ),
    "net_revenue_per_movie": (
        {
            "bronze_bookings": [
                make_sale_with_amount(5, booking_id="moved", movie="A"),
                make_sale_with_amount(7, booking_id="moved"),
                *[make_sale_with_amount(1)] * 2,
            ]
        },
        [("A", 1, 5, 0, 0), ("Nebula", 3, 9, 2, 8)],
    ),
    "movie_audience_pairs": (
        {
            "bronze_bookings": [
                make_sale(user_name=f"U\0{n}", movie=movie)
                for n in range(3)
                for movie in ("M\0a", "M\0b")
            ]
        },
        [("M\0a", "M\0b", 3, 1, 1)],
    ),
    "silver_reject_reasons": (
        {
            "bronze_bookings": [
                make_sale(booking_id=None, seats=0),
                make_sale(movie=None, price=None),
                make_sale(city=None, movie="", booking_timestamp=None),
                make_sale(price=-1, booking_timestamp=None),
            ]
        },
        [("bookings", MONDAY, 4, 1, 1, 1, 2, 1, 1)],
    ),
    "name_spelling_variants": (
        {
            "bronze_bookings": [
                make_sale(movie=name, seats=0)
                for name in ("ember", "EMBER", "", " ", " ", "\tember")
            ]
        },
        [("movie", "", 2, 3, " ", 2), ("movie", "Ember", 2, 2, "EMBER", 1)],
    ),
    "booking_price_outliers": (
        {
            "bronze_bookings": [
                *(
                    make_sale(booking_id="flat", movie="A", price=price)
                    for price in (100, 100, 100, 101)
                ),
                *(
                    make_sale(booking_id="wide", movie="B", price=price)
                    for price in (70, 100, 100, 100, 110, 110, 140, 141)
                ),
            ]
        },
        [("flat", "A", 101, 100, 100), ("wide", "B", 141, 100, 110)],
    ),
    "user_spend_ranking": (
        {
            "bronze_bookings": [
                make_sale_with_amount(3, user_name="A", booking_timestamp=None),
                make_sale_with_amount(1, user_name="B", movie="Other"),
                make_sale_with_amount(2, user_name="B"),
                make_sale_with_amount(2, user_name="C"),
            ]
        },
        [
            ("A", 1, 1, 3, None, 1, 0.75),
            ("B", 2, 2, 3, NOON, 1, 0.75),
            ("C", 1, 1, 2, NOON, 3, 1),
        ],
    ),
    "weekly_cohort_retention": (
        {
            "bronze_bookings": [
                *(
                    make_sale(
                        user_name=name, booking_timestamp=utc("2026-03-08T23:59:59")
                    )
                    for name in "AAB"
                ),
                make_sale(user_name="A", booking_timestamp=utc("2026-03-09T00:00:00")),
            ]
        },
        [(MONDAY, 0, 2, 2, 1), (MONDAY, 1, 1, 2, 0.5)],
    ),
    "bookings_around_matches": (
        {
            "bronze_matches": [
                make_sale(MATCHES, match_id="m"),
                make_sale(MATCHES, match_id="n", stadium=""),
            ],
            "bronze_bookings": [
                make_sale(city=""),
                *(
                    make_sale(seats=2**n, booking_timestamp=NOON + delta)
                    for n, delta in enumerate(
                        (
                            -3 * HOUR - TICK,
                            -3 * HOUR,
                            -TICK,
                            0 * HOUR,
                            3 * HOUR - TICK,
                            3 * HOUR,
                        )
                    )
                ),
            ],
        },
        [("m", "Port Ash", NOON, 2 + 4, 8 + 16), ("n", "", NOON, 0, 0)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples in a thread pool and yield their futures, keyed by job name."""
    jobs = discover_jobs()
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_example
    ]
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **EXAMPLES[name][0])
        for name in names
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda name: collect_sorted_rows(jobs[name](spark, data_dirs[name])),
                name,
            )
            for name in names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_example(results, name):
    assert results[name].result() == EXAMPLES[name][1]


def test_column_profile_measures_length_in_code_points_and_distinguishes_empty_from_null(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        bronze_bookings=[
            make_sale(city=city, seats=None) for city in ("", None, "é😀", "É😀")
        ],
    )
    profile_df = discover_jobs()["bronze_column_profile"](spark, data_dir)
    assert collect_sorted_rows(
        profile_df.filter("column_name IN ('city', 'seats', 'artist')")
    ) == [
        ("bookings", "city", 4, 1, 3, 0, 2),
        ("bookings", "seats", 4, 4, 0, None, None),
        ("events", "artist", 0, 0, 0, None, None),
    ]
