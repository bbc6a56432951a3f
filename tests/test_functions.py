"""Tests for scalar column expressions. The malformed JSON inputs are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, concat, lit, map_values

from tests.builders import utc
from tests.comparing import collect_sorted_rows
from ticketlake.functions.numbers import floor_div, mean_to_cents
from ticketlake.functions.payloads import (
    is_standard_json,
    mark_strings,
    marked_type,
    parse_json_map,
)
from ticketlake.functions.text import clean_name, utf8_text
from ticketlake.functions.times import parse_iso_time, utc_date, utc_hour, utc_period


def assert_maps(spark, input_type, expression, cases):
    """Assert that `expression` maps each input key in `cases` to its expected value."""
    input_df = spark.createDataFrame(
        list(enumerate(cases)), f"position int, value {input_type}"
    )
    output_rows = collect_sorted_rows(
        input_df.select("position", expression(col("value")).alias("result"))
    )
    assert dict(zip(cases, (result for _, result in output_rows))) == cases


@pytest.mark.parametrize("icu", [True, False])
def test_clean_name_trims_spaces_and_capitalizes_each_word(spark, icu):
    session = spark.newSession()
    session.conf.set("spark.sql.icu.caseMappings.enabled", icu)
    cases = {
        "\U0001e922\U0001e901 \U00010428": "\U0001e900\U0001e923 \U00010400",
        "ßa": "Ssa",
        "ÖZ-ÇELIK": "Öz-çelik",
        "VKH": "Vkh",
        "  o'lor del-VESH ": "O'lor Del-vesh",
        "\tada  lin": "\tada  Lin",
        "éCOLE ЛЕС": "École Лес",
        "a b": "A b",
        "   ": "",
        None: None,
    }
    assert_maps(session, "string", clean_name, cases)


def test_invalid_bytes_become_replacement_characters(spark):
    cases = {
        b"a\xffb": "a�b",
        "é".encode(): "é",
        "é".encode()[:1]: "�",
        b"": "",
        None: None,
    }
    assert_maps(spark, "binary", utf8_text, cases)


def test_parse_iso_time_assumes_utc_unless_offset_is_given(spark):
    cases = {
        "2026-03-01T10:20:30": utc("2026-03-01T10:20:30"),
        " 2026-03-01 10:20:30.123456 ": utc("2026-03-01T10:20:30.123456"),
        "2026-03-01T10:20:30.123456789Z": utc("2026-03-01T10:20:30.123456"),
        "2026-03-01T10:20:30+05:30": utc("2026-03-01T04:50:30"),
        "2026-03-01T22:20:30-0400": utc("2026-03-02T02:20:30"),
        "2026-03-01T10:20": utc("2026-03-01T10:20:00"),
        "2026-03-01T10:20+01": utc("2026-03-01T09:20:00"),
        "2026-03-01": utc("2026-03-01T00:00:00"),
    }
    assert_maps(spark, "string", parse_iso_time, cases)


def test_parse_iso_time_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        "2026-02-30T00:00:00",
        "2026-03-01T25:00:00",
        "01/03/2026 19:30",
        "12:34",
        "now",
        "",
        None,
    ]
    assert_maps(spark, "string", parse_iso_time, dict.fromkeys(invalid_inputs))


def test_date_parts_use_utc_before_and_after_epoch(spark):
    post_epoch = utc("2026-03-01T23:59:59.999999")
    pre_epoch = utc("1969-12-31T23:00:00")
    assert_maps(
        spark,
        "timestamp",
        utc_date,
        {post_epoch: date(2026, 3, 1), pre_epoch: date(1969, 12, 31), None: None},
    )
    assert_maps(
        spark, "timestamp", utc_hour, {post_epoch: 23, pre_epoch: 23, None: None}
    )
    assert_maps(
        spark,
        "timestamp",
        lambda ts: utc_period(ts, "week"),
        {post_epoch: date(2026, 2, 23)},
    )
    assert_maps(
        spark,
        "timestamp",
        lambda ts: utc_period(ts, "month"),
        {pre_epoch: date(1969, 12, 1)},
    )


def test_floor_div_is_exact_beyond_double_precision(spark):
    assert_maps(
        spark,
        "bigint",
        lambda value: floor_div(value, 10),
        {-1: -1, 2**62 + 7: (2**62 + 7) // 10},
    )


def test_mean_to_cents_rounds_half_up_without_precision_loss(spark):
    cases = {
        (201, 200): 1.01,
        (1, 3): 0.33,
        (201 * 10**16 - 1, 200 * 10**16): 1.0,
        (2**63 - 1, 2**40): 8388608.0,
    }
    assert_maps(
        spark,
        "struct<total: bigint, n: bigint>",
        lambda pair: mean_to_cents(pair["total"], pair["n"]),
        cases,
    )


def test_is_standard_json_requires_exactly_one_valid_value(spark):
    valid = [
        b'{"a": 1, "a": 2}',
        b" [1, {}] \n",
        b"null",
        b"-1.5e3",
        b'"text"',
        '"é"'.encode(),
        b"[]",
    ]
    invalid = [
        None,
        b"",
        b" ",
        b'{"a": 1',
        b"{'a': 1}",
        b'{"a": 1} x',
        b"1, 2",
        b"1] x",
        b"{} {}",
        b'"\xff"',
    ]
    invalid += [
        b"[1,]",
        b"01",
        b'"a\nb"',
        b'"\\q"',
        b"word",
        b'{"a": {"b": 1,}}',
        b"/* c */ 1",
    ]
    assert_maps(
        spark,
        "binary",
        is_standard_json,
        {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)},
    )


def test_marked_type_distinguishes_strings_from_other_json_types(spark):
    def get_json_type(value):
        payload = concat(lit('{"a": '), value, lit("}"))
        return marked_type(map_values(parse_json_map(mark_strings(payload)))[0])

    cases = {
        "2": "number",
        "-2.5e3": "number",
        "true": "boolean",
        "null": "null",
        "{}": "object",
        '["x"]': "array",
    }
    string_cases = dict.fromkeys(['"2"', "'true'", '"{}"', '""', '"\\""'], "string")
    assert_maps(spark, "string", get_json_type, cases | string_cases)
