"""Tests for the transformations between layers. The malformed payloads are synthetic."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tests.builders import make_df, message, make_sale, utc, write_tables
from tests.comparing import assert_same_rows, collect_sorted_rows
from ticketlake.maintenance.publishing import publish_feed_messages
from ticketlake.operators.gold import (
    merge_totals,
    compute_totals_from_bronze,
    compute_totals,
)
from ticketlake.operators.layers import to_bronze, to_landing, to_records, to_silver
from ticketlake.plans.feeds import BOOKINGS, EVENTS, FEEDS
from ticketlake.plans.gold import GOLD_TABLES
from ticketlake.plans.layers import BRONZE, SILVER, layer_columns
from ticketlake.reports.gold import gold_bookings_by_hour, gold_revenue_per_city
from ticketlake.tables import Tables

parametrize_feeds = pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)

UNREADABLE = (None, None, None)

# Maps each raw payload to the expected (booking_id, user_name, seats) in bronze.
PAYLOADS = {
    '{"booking_id": "a", "user": "u", "seats": 2}': ("a", "u", 2),
    "{'booking_id': 'a', 'seats': 2} sent twice": ("a", None, 2),
    '{"extra": {"seats": 9}, "booking_id": "a", "seats": 2}': ("a", None, 2),
    '{"BOOKING_ID": "a", "seats": 2}': (None, None, 2),
    '{"booking_id": 5, "user": {"x":1}}': ("5", '{"x":1}', None),
    '{"booking_id": "a", "booking_id": "b", "seats": 1, "seats": 2}': ("b", None, 2),
    '{"booking_id": "a", "seats": 1, "seats": "2"}': ("a", None, None),
    '{"booking_id": "a", "seats": 1, "seats": 2.0}': ("a", None, None),
    '{"booking_id": "a", "seats": 1, "seats": {"a": 1, "a": 2}}': ("a", None, None),
    '{"booking_id": 12345678901234567890.5, "user": ": 1.50", "seats": 2}': (
        "12345678901234567890.5",
        ": 1.50",
        2,
    ),
    '{"booking_id": "1.50", "user": 1e2, "seats": 1e2}': ("1.50", "1e2", None),
    '{"booking_id": "a", "seats": "x", "seats": 2}': ("a", None, 2),
    '{"booking_id": "seats", "seats": -2147483648}': ("seats", None, -(2**31)),
    '{"seats": "2", "user": "after"}': (None, "after", None),
    '{"booking_id": "a", "seats": 2.0}': ("a", None, None),
    '{"booking_id": "a", "seats": true}': ("a", None, None),
    '{"booking_id": "a", "seats": 2147483648}': ("a", None, None),
    '{"booking_id": "a", "seats": 2,': UNREADABLE,
    '{"booking_id": "a", "seats": "x", "user": "cut': UNREADABLE,
    '{"booking_id": "a", "user": {"x": 1,}, "seats": 2}': UNREADABLE,
    '[{"booking_id": "a"}]': UNREADABLE,
    "null": UNREADABLE,
    "words": UNREADABLE,
    "": UNREADABLE,
    None: UNREADABLE,
}


@pytest.mark.parametrize("ansi", [True, False])
def test_bronze_parses_payloads_permissively(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    landed_df = make_df(
        session, "landed_bookings", [message(msg_value=payload) for payload in PAYLOADS]
    )
    parsed_rows = collect_sorted_rows(
        to_bronze(landed_df, BOOKINGS), "msg_offset", "booking_id", "user_name", "seats"
    )
    assert (
        dict(zip(PAYLOADS, (row[1:] for row in parsed_rows), strict=True)) == PAYLOADS
    )


def test_silver_drops_only_invalid_rows(spark):
    valid_rows = [
        make_sale(),
        make_sale(city=None),
        make_sale(booking_timestamp=None),
        make_sale(user_name="  "),
        make_sale(booking_id=""),
    ]
    invalid_rows = [
        make_sale(booking_id=None),
        make_sale(user_name=None),
        make_sale(movie=None),
    ]
    invalid_rows += [
        make_sale(**{column: value})
        for column in ("seats", "price")
        for value in (None, 0, -1)
    ]
    silver_df = to_silver(
        make_df(spark, "bronze_bookings", valid_rows * 2 + invalid_rows), BOOKINGS
    )
    assert collect_sorted_rows(silver_df, "booking_id") == sorted(
        (row["booking_id"],) for row in valid_rows * 2
    )


def test_silver_drops_events_with_null_location(spark):
    assert to_silver(
        make_df(spark, "bronze_events", [make_sale(EVENTS, location_name=None)]), EVENTS
    ).isEmpty()


def test_silver_adds_bigint_amount_and_utc_date_parts(spark):
    row = make_sale(
        seats=2**31 - 1, price=2**31 - 1, booking_timestamp=utc("2025-12-31T23:30:00")
    )
    silver_df = to_silver(make_df(spark, "bronze_bookings", [row]), BOOKINGS)
    date_part_columns = ("booking_year", "booking_month", "booking_day", "booking_hour")
    assert collect_sorted_rows(silver_df, "total_amount", *date_part_columns) == [
        ((2**31 - 1) ** 2, 2025, 12, 31, 23)
    ]


@parametrize_feeds
def test_layers_match_declared_schemas(spark, feed):
    bronze_df = to_bronze(make_df(spark, f"landed_{feed.name}", []), feed)
    assert bronze_df.dtypes == list(layer_columns(BRONZE, feed).items())
    assert to_silver(bronze_df, feed).dtypes == list(
        layer_columns(SILVER, feed).items()
    )


@parametrize_feeds
def test_bronze_rows_round_trip_through_broker_records(spark, awkward_dir, feed):
    bronze_df = Tables(spark, awkward_dir).bronze(feed)
    round_trip_df = to_bronze(to_landing(to_records(bronze_df, feed)), feed)
    assert_same_rows(
        round_trip_df.drop("msg_key", "ingested_at"),
        bronze_df.drop("msg_key", "ingested_at"),
    )


def test_published_messages_are_keyed_standard_json(spark, awkward_dir):
    published_rows = collect_sorted_rows(publish_feed_messages(spark, awkward_dir))
    for feed in FEEDS:
        expected = []
        for row in Tables(spark, awkward_dir).bronze(feed).toArrow().to_pylist():
            key_parts = [row[column] for column in feed.key_columns]
            values = [row[column] for column in feed.payload_types]
            values[-1] = values[-1] and values[-1].timestamp()
            key = None if None in key_parts else "_vs_".join(key_parts)
            expected.append((row["msg_partition"], row["msg_offset"], key, *values))

        actual = []
        for _, partition, offset, key, payload in (
            row for row in published_rows if row[0] == feed.topic
        ):
            values = [
                json.loads(payload).get(feed.json_name(column))
                for column in feed.payload_types
            ]
            assert (
                values[-1] is None or datetime.fromisoformat(values[-1]).tzinfo is None
            )
            values[-1] = values[-1] and utc(values[-1]).timestamp()
            actual.append((partition, offset, key, *values))
        assert sorted(actual, key=repr) == sorted(expected, key=repr)


@parametrize_feeds
def test_merged_partial_totals_match_full_aggregation(spark, awkward_dir, feed):
    tables = Tables(spark, awkward_dir)
    subset_dfs = (
        tables.sales(feed).filter(predicate)
        for predicate in (col("price") > 100, col("price") <= 100)
    )
    merged_df = merge_totals(
        *(compute_totals(subset_df, GOLD_TABLES[feed]) for subset_df in subset_dfs)
    )
    assert_same_rows(
        merged_df, compute_totals_from_bronze(tables.bronze(feed), GOLD_TABLES[feed])
    )


def test_rebuild_overwrites_existing_gold_table(spark, tmp_path):
    for city in ("Ash", "Elm"):
        data_dir = write_tables(tmp_path / city, bronze_bookings=[make_sale(city=city)])
        assert collect_sorted_rows(
            gold_revenue_per_city(spark, data_dir, f"{tmp_path}/lake"), "city"
        ) == [(city,)]


def test_gold_reports_are_sorted(spark, awkward_dir):
    revenue = [
        row.total_revenue for row in gold_revenue_per_city(spark, awkward_dir).collect()
    ]
    hours = [
        row.booking_hour for row in gold_bookings_by_hour(spark, awkward_dir).collect()
    ]
    assert revenue == sorted(revenue, reverse=True)
    assert hours == [None, *range(24)]
