"""Generate random low-cardinality tables with frequent ties, duplicates and boundary values.

All names and malformed payloads are synthetic.
"""

from __future__ import annotations

import json
from datetime import timedelta
from random import Random

from tests.builders import Values, make_payload, utc
from ticketlake.plans.feeds import FEEDS, Feed

_TICK = timedelta(microseconds=1)
_DAYS = [
    utc(day)
    for day in (
        "2026-02-28",
        "2026-03-01",
        "2026-03-02",
        "2026-03-15",
        "2026-03-22",
        "2026-03-23",
    )
]
_DELAYS = [
    timedelta(seconds=seconds)
    for seconds in (-5, 0, 0, 0, 60, 1800, 3600, 10800, 86400, 604800, 9e7)
]
_NAMES = [
    None,
    "",
    "   ",
    "ADA",
    " ada ",
    "\tada",
    "o'lor del-VESH",
    "Zoë",
    "Zoë",
    "ЛЕС",
    "a  b",
    "𝒳 y",
]
_PLACES = [
    None,
    "",
    " ",
    "Ash",
    "ash ",
    "Asp",
    "As",
    "Wasp",
    "Åsh",
    "Port Elm",
    "Port\nElm",
    "Portelm",
    "x",
    "y",
]
_LONG_PLACES = ["lo" * 400, "lo" * 400 + "w", "ol" * 400]
_FIRST_OFFSETS = (0, 65_500, 3_000_000_000)


def generate_edge_case_tables(
    seed: int, num_rows: int = 400
) -> dict[str, list[Values]]:
    """Generate edge-case rows for all eight input tables."""
    rng = Random(seed)
    tables = {"broker_records": []}
    for feed in FEEDS:
        bronze, landed, unconsumed = (
            _generate_sales(rng, feed, num_rows, stage * 3 * num_rows)
            for stage in range(3)
        )
        replays = [
            {**row, "ingested_at": row["ingested_at"] + timedelta(hours=9)}
            for row in bronze[::15]
        ]
        duplicates = bronze[::20] + [
            {**bronze[0], **_valid_values(feed), "msg_partition": 8}
        ] * (num_rows // 2)
        tables[f"bronze_{feed.name}"] = bronze + replays + duplicates
        landed = [{**row, "msg_value": _payload(rng, row, feed)} for row in landed]
        tables[f"landed_{feed.name}"] = [
            *landed,
            *landed[::10],
            {**landed[0], "msg_partition": 9},
        ]
        tables["broker_records"] += [
            _generate_broker_record(rng, row, feed) for row in unconsumed
        ]
    tables["consumer_commits"] = [
        _generate_commit(rng, rng.choice(tables["broker_records"]))
        for _ in range(num_rows)
    ]
    tables["consumer_commits"] += tables["consumer_commits"][::5]
    for table in tables.values():
        rng.shuffle(table)
    return tables


def _valid_values(feed: Feed) -> Values:
    return {
        feed.id_column: "copied",
        **dict.fromkeys(feed.name_columns, "Ash"),
        feed.quantity: 3,
        "price": 101,
    }


def _generate_sales(
    rng: Random, feed: Feed, num_rows: int, offset_shift: int
) -> list[Values]:
    next_offsets = [start_offset + offset_shift for start_offset in _FIRST_OFFSETS]
    first_column, second_column, place_column = feed.name_columns
    rows = []
    for _ in range(num_rows):
        partition = rng.randrange(len(next_offsets))
        next_offsets[partition] += (
            1 if partition == 0 else rng.choice([1] * 30 + [2, 2, 3, 70])
        )
        sent_at = rng.choice(_DAYS) + timedelta(minutes=30 * rng.randrange(48))
        sent_at += rng.choice([0, 0, 0, 1, -1, 59_999_999, 60_000_000]) * _TICK
        row = {
            "topic": feed.topic,
            "msg_partition": partition,
            "msg_offset": next_offsets[partition],
            "kafka_timestamp": sent_at,
            "ingested_at": sent_at
            + timedelta(seconds=rng.choice([-1, 0, 0, 7, 21600])),
            feed.id_column: rng.choice(
                [
                    None,
                    "",
                    "ID-1",
                    *(f"id-{rng.randrange(num_rows)}" for _ in range(20)),
                ]
            ),
            first_column: _random_name(rng, _NAMES, 30),
            second_column: _random_name(rng, _NAMES, 12),
            place_column: _random_name(rng, _PLACES + _LONG_PLACES, 25),
            feed.quantity: rng.choice([None, 0, -1, 50_000, *range(1, 30)]),
            "price": rng.choice(
                [None, 0, -7, 2**31 - 1, 50, 200, 201, 49, *[100] * 20, *range(95, 105)]
            ),
            feed.event_time: rng.choice(
                [
                    None,
                    utc("1969-12-31T23:59:59"),
                    *(sent_at - delay for delay in _DELAYS),
                ]
            ),
        }
        key = rng.choice(
            [
                None,
                row[first_column],
                row[second_column],
                f"{row[first_column]}_vs_{row[second_column]}",
            ]
        )
        rows.append({**row, "msg_key": key})
    return rows


def _random_name(
    rng: Random, edge_case_names: list[str | None], num_regular_names: int
) -> str | None:
    suffix = rng.randrange(num_regular_names)
    return rng.choice(["Ash", rng.choice(edge_case_names), f"name {suffix} {suffix}"])


def _payload(rng: Random, row: Values, feed: Feed) -> str | None:
    fields = make_payload(row, feed)
    payload = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    if rng.random() < 0.6:
        return payload
    overrides = [
        {"price": "100"},
        {"price": 100.0},
        {feed.quantity: True},
        {feed.quantity: 2**31},
        {feed.id_column: 12345},
        {feed.json_name(feed.name_columns[0]): {"ref": [1]}},
        {
            "timestamp": rng.choice(
                ["2026-03-01", " 2026-03-01 10:00:00 ", "2026-03-01T03:00:00.5+05:30"]
            )
        },
        {
            "timestamp": rng.choice(
                ["2026-02-30T00:00:00", "01/03/2026 19:30", "", "n/a"]
            )
        },
        {"note": "a } 'b' \" c", "it's": [1, "2"], "PRICE": None, "": "true"},
    ]
    return rng.choice(
        [
            *(
                json.dumps({**fields, **override}, separators=(",", ":"))
                for override in overrides
            ),
            *(
                None,
                "",
                " \t\n",
                "null",
                "{}",
                "12",
                "plain text",
                f"[{payload}]",
                payload[: len(payload) // 2],
            ),
            f"{payload} # again }}",
            json.dumps(fields, indent=2),
            payload.replace("'", "").replace('"', "'"),
            '{"price": 1, ' + payload[1:],
            payload[:-1] + ', "price": "later"}',
            '{"promo": {"price": 1, "price": 2}, ' + payload[1:],
        ]
    )


def _generate_broker_record(rng: Random, row: Values, feed: Feed) -> Values:
    def encode_with_corruption(text: str | None) -> bytes | None:
        return (
            None
            if text is None
            else text.encode().replace(b"Ash", rng.choice([b"Ash"] * 5 + [b"A\xffsh"]))
        )

    topic = rng.choice([feed.topic] * 20 + [feed.topic.title(), f"{feed.topic} "])
    key = encode_with_corruption(row["msg_key"])
    return {
        **row,
        "topic": topic,
        "msg_key": key,
        "msg_value": encode_with_corruption(_payload(rng, row, feed)),
    }


def _generate_commit(rng: Random, record: Values) -> Values:
    return {
        "consumer_group": rng.choice(["audit", "Audit", "mail"]),
        "topic": rng.choice([record["topic"]] * 9 + ["retired"]),
        "msg_partition": record["msg_partition"],
        "committed_offset": max(
            0, record["msg_offset"] + rng.choice([0, 0, 1, -40, -70_000, 500])
        ),
        "committed_at": rng.choice(
            [
                record["kafka_timestamp"],
                _DAYS[0] - _TICK * 2,
                _DAYS[-1] + timedelta(days=2),
            ]
        ),
    }
