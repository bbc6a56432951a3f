"""Tests for repairing rejected messages. The corrupted payloads are synthetic."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.builders import make_df, message, make_payload, make_sale
from tests.comparing import collect_sorted_rows
from ticketlake.operators.layers import is_valid, with_payload
from ticketlake.plans.feeds import BOOKINGS, FEEDS
from ticketlake.quality.rejects import with_reject_reason
from ticketlake.quality.repair import repaired_messages
from ticketlake.tables import Tables

EXPECTED_PAYLOAD = make_payload(make_sale(booking_id="a"))


def sent(**overrides):
    return json.dumps({**EXPECTED_PAYLOAD, **overrides})


REPAIRABLE_PAYLOADS = {
    sent(seats="2"): "bad_quantity",
    sent(seats=2.0, price=" 100.00 "): "bad_quantity",
    sent(price="100", PRICE=7): "bad_price",
    sent().replace('"movie"', '"Movie"'): "missing_name",
    json.dumps(
        {name.upper(): value for name, value in EXPECTED_PAYLOAD.items()}
    ): "unreadable",
    f"[{sent()}]": "unreadable",
}
UNCHANGED_PAYLOADS = [
    sent(),
    *(sent(seats=seats) for seats in (2.5, "two", "-2", 0, True, 2**31, None)),
    sent(price=-1, PRICE=7),
    sent().replace('"movie"', '"film"'),
    sent()[:-5],
    f"[{sent()}, {sent()}]",
    *("[]", "[7]", "words", "", None),
]


def test_repairs_only_formatting_errors(spark):
    landed = make_df(
        spark,
        "landed_bookings",
        [
            message(msg_value=payload)
            for payload in (*REPAIRABLE_PAYLOADS, *UNCHANGED_PAYLOADS)
        ],
    )
    repaired = collect_sorted_rows(
        repaired_messages(landed, BOOKINGS),
        "msg_offset",
        "reason",
        "amount",
        "repaired_value",
    )
    assert [
        (reason, amount, json.loads(payload)) for _, reason, amount, payload in repaired
    ] == [(reason, 200, EXPECTED_PAYLOAD) for reason in REPAIRABLE_PAYLOADS.values()]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_repaired_messages_were_rejected_and_now_pass_validation(
    spark, awkward_dir, feed
):
    landed = Tables(spark, awkward_dir).landed(feed)
    repaired = repaired_messages(landed, feed)
    key_columns = ("msg_partition", "msg_offset", "reason")
    repaired_counts = Counter(collect_sorted_rows(repaired, *key_columns))
    assert repaired_counts and repaired_counts < Counter(
        collect_sorted_rows(
            with_reject_reason(landed, feed).dropna(subset="reason"), *key_columns
        )
    )
    reparsed = with_payload(
        repaired.select(col("repaired_value").alias("msg_value")), feed
    )
    assert reparsed.filter(is_valid(feed)).count() == repaired_counts.total()
