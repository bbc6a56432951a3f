"""The layers that every feed passes through, with their schemas and default trigger intervals."""

from __future__ import annotations

from ticketlake.plans.feeds import Feed

BROKER = "broker"
LANDING, BRONZE, SILVER, GOLD = LAYERS = ("landing", "bronze", "silver", "gold")

# Default micro-batch trigger interval for each layer, in seconds. Callers can override it.
TRIGGER_SECONDS = {LANDING: 5, BRONZE: 10, SILVER: 15, GOLD: 20}

TIME_PARTS = ("year", "month", "day", "hour")

_BROKER_METADATA_COLUMNS = {
    "topic": "string",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "kafka_timestamp": "timestamp",
}

RECORD_COLUMNS = {
    "msg_key": "binary",
    "msg_value": "binary",
    **_BROKER_METADATA_COLUMNS,
}

COMMIT_COLUMNS = {
    "consumer_group": "string",
    "topic": "string",
    "msg_partition": "int",
    "committed_offset": "bigint",
    "committed_at": "timestamp",
}


def layer_columns(layer: str, feed: Feed) -> dict[str, str]:
    """Return the stored columns of a feed's landing, bronze or silver table, with their SQL types."""
    if layer == LANDING:
        return {"msg_key": "string", "msg_value": "string", **_BROKER_METADATA_COLUMNS}
    if layer == BRONZE:
        payload = {**feed.payload_types, **feed.added_fields}
        return {
            "msg_key": "string",
            **_BROKER_METADATA_COLUMNS,
            **payload,
            "ingested_at": "timestamp",
        }
    if layer == SILVER:
        return {
            **{
                name: data_type
                for name, data_type in feed.payload_types.items()
                if name != feed.event_time
            },
            **feed.added_fields,
            feed.amount: "bigint",
            feed.event_time: "timestamp",
            **{feed.time_part(part): "int" for part in TIME_PARTS},
            **dict.fromkeys(
                ("kafka_timestamp", "bronze_ingested_at", "silver_ingested_at"),
                "timestamp",
            ),
        }
    raise ValueError(f"{layer!r} is not a layer with one schema per feed")


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def get_upstream_layer(layer: str) -> str:
    """Return a layer's source: the previous layer, or the broker for landing."""
    return (BROKER, *LAYERS)[LAYERS.index(layer)]
