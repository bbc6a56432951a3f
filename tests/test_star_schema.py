"""Tests for the star schema: conformed dimensions, stable surrogate keys and idempotent loads."""

from __future__ import annotations

import pytest

from tests.builders import message, make_sale, make_sales_df, write_tables
from tests.comparing import collect_sorted_rows
from ticketlake.errors import VerificationError
from ticketlake.maintenance.star_schema import StarSchema, sales_star_schema
from ticketlake.plans.feeds import BOOKINGS, EVENTS, MATCHES


def test_surrogate_keys_are_stable_and_facts_are_counted_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        bronze_bookings=[make_sale(city=None), make_sale(user_name=" ")],
        bronze_matches=[make_sale(MATCHES, team1="Owls", team2="OWLS ")],
        landed_events=[message(EVENTS, price=1)],
    )
    members = sales_star_schema(spark, data_dir).toArrow()
    assert collect_sorted_rows(
        members, "dimension", "member_name", "first_load", "fact_rows", "total_revenue"
    ) == [
        ("artist", "Nebula", 2, 1, 2),
        ("event_type", "Ada", 2, 1, 2),
        ("movie", "Nebula", 1, 2, 400),
        ("place", "Port Ash", 1, 3, 402),
        ("team", "Owls", 1, 1, 200),
        ("user", "", 1, 1, 200),
        ("user", "Ada", 1, 1, 200),
    ]
    keys = collect_sorted_rows(members, "member_key", "earlier_key", "first_load")
    assert len({key for key, _, _ in keys}) == 7
    assert all(
        earlier_key == (key if first_load == 1 else None)
        for key, earlier_key, first_load in keys
    )


def test_load_is_idempotent_and_duplicate_member_keys_raise(spark, tmp_path):
    star_schema = StarSchema(spark, str(tmp_path))
    for _ in range(2):
        star_schema.load(1, {BOOKINGS: make_sales_df(spark, [make_sale()])})
    assert collect_sorted_rows(
        star_schema.facts.read(), "feed", "quantity", "price", "amount"
    ) == [("bookings", 2, 100, 200)]
    star_schema.members.append(star_schema.members.read(), 2)
    with pytest.raises(VerificationError):
        star_schema.member_totals()
