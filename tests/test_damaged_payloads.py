"""Fuzz tests comparing the payload parsers with Python's JSON parser. The payloads and corruption are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.builders import make_df, message
from tests.comparing import collect_sorted_rows
from ticketlake.functions.payloads import is_standard_json
from ticketlake.operators.layers import with_payload
from ticketlake.plans.feeds import BOOKINGS
from ticketlake.quality.drift import field_usage

VALID_PAYLOAD = r'{"booking_id": "aé", "tags": [1, {"x": null}], "seats": 2, "user": "say \"hi\"", "price": 350}'
CORRUPTION_FRAGMENTS = [
    *'{}[]",:\\ \n\t-.0e',
    "",
    "",
    "null",
    "true",
    ', "seats": 7',
    ', "price": "7"',
    '"user"',
    "9999999999",
]
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
}


@pytest.fixture(scope="module")
def texts():
    rng, mutated_payloads = Random(6), set()
    for _ in range(20_000):
        text = VALID_PAYLOAD
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(CORRUPTION_FRAGMENTS)
                + text[position + rng.choice([0, 0, 1, 1, 2, 5]) :]
            )
        mutated_payloads.add(text)
    return sorted(mutated_payloads)


@pytest.fixture(scope="module")
def landed(spark, texts):
    return make_df(
        spark, "landed_bookings", [message(msg_value=text) for text in texts]
    )


def parse_leading_object(text):
    """Parse the JSON object at the start of the text, or return an empty dict if there is none."""
    try:
        value, _ = json.JSONDecoder().raw_decode(text.lstrip())
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def is_json(text):
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def test_is_standard_json_matches_python_parser(landed, texts):
    valid_df = landed.filter(is_standard_json(col("msg_value").cast("binary")))
    assert {text for (text,) in collect_sorted_rows(valid_df, "msg_value")} == set(
        filter(is_json, texts)
    )


def test_bronze_fields_match_python_parser(landed):
    for text, user, *parsed_numbers in collect_sorted_rows(
        with_payload(landed, BOOKINGS), "msg_value", "user_name", "seats", "price"
    ):
        fields = parse_leading_object(text)
        raw_values = [fields.get("seats"), fields.get("price")]
        assert parsed_numbers == [
            n if type(n) is int and -(2**31) <= n < 2**31 else None for n in raw_values
        ], text
        assert user == fields.get("user") or json.loads(user) == fields["user"], text


def test_schema_drift_field_counts_match_python_parser(landed, texts):
    fields = (field for text in texts for field in parse_leading_object(text).items())
    expected = Counter(
        (name, JSON_TYPES.get(type(value), "null")) for name, value in fields
    )
    usage_rows = collect_sorted_rows(
        field_usage(landed, BOOKINGS), "field_name", "json_type", "messages"
    )
    assert {
        (name, json_type): message_count
        for name, json_type, message_count in usage_rows
    } == expected
