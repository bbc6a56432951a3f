"""Transformations from broker records to landing, bronze and silver, and back to records.

Every step is a row-level transformation that needs no shuffle and supports both streaming and batch input.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    dayofmonth,
    explode,
    lit,
    month,
    struct,
    to_json,
    year,
)

from ticketlake.functions.payloads import parse_typed_fields
from ticketlake.functions.text import clean_name, routing_key, utf8_text
from ticketlake.functions.times import parse_iso_time, utc_date, utc_hour
from ticketlake.plans.feeds import Feed
from ticketlake.plans.layers import BRONZE, RECORD_COLUMNS, SILVER, layer_columns

_PAYLOAD_TIME_FORMAT = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def to_landing(records: DataFrame) -> DataFrame:
    """Decode the key and value of broker records as UTF-8, leaving other columns unchanged."""
    return records.withColumns(
        {name: utf8_text(col(name)) for name in ("msg_key", "msg_value")}
    )


def with_payload(landing: DataFrame, feed: Feed) -> DataFrame:
    """Parse landing messages, appending the feed's seven payload columns and any added fields.

    All of these are null if the message is not a JSON object. A missing or mistyped field nulls only its own column.
    """
    column_types = {
        **feed.payload_types,
        **feed.added_fields,
        feed.event_time: "string",
    }
    json_types = {
        feed.json_name(column): data_type for column, data_type in column_types.items()
    }
    fields = {
        column: col("_payload")[feed.json_name(column)] for column in column_types
    }
    fields[feed.event_time] = parse_iso_time(fields[feed.event_time])
    # The explode blocks predicate pushdown, which would otherwise re-parse the JSON for each downstream filter.
    parsed = landing.withColumn(
        "_payload", explode(array(parse_typed_fields(col("msg_value"), json_types)))
    )
    return parsed.select(
        *landing.columns, *(value.alias(column) for column, value in fields.items())
    )


def to_bronze(landing: DataFrame, feed: Feed) -> DataFrame:
    """Convert each landing message to a typed but uncleaned row with its batch's ingestion timestamp."""
    ingested = with_payload(landing, feed).withColumn(
        "ingested_at", current_timestamp()
    )
    return ingested.select(*layer_columns(BRONZE, feed))


def validation_rules(feed: Feed) -> dict[str, Column]:
    """Return the predicates a sale must pass to reach silver, keyed by rejection reason. They are never null."""
    quantity = col(feed.quantity)
    price = col("price")
    return {
        "missing_id": col(feed.id_column).isNotNull(),
        "missing_name": reduce(
            operator.and_, (col(name).isNotNull() for name in feed.required_names)
        ),
        "bad_quantity": quantity.isNotNull() & (quantity > 0),
        "bad_price": price.isNotNull() & (price > 0),
    }


def is_valid(feed: Feed) -> Column:
    """Return whether a bronze row satisfies every validation rule."""
    return reduce(operator.and_, validation_rules(feed).values())


def sale_amount(feed: Feed) -> Column:
    """Return quantity times price as a bigint."""
    return col(feed.quantity).cast("bigint") * col("price")


def filter_valid_sales(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Keep valid bronze rows and add their amount and UTC date parts. Names are not cleaned."""
    date = utc_date(feed.event_time)
    return bronze.filter(is_valid(feed)).withColumns(
        {
            feed.amount: sale_amount(feed),
            feed.time_part("year"): year(date),
            feed.time_part("month"): month(date),
            feed.time_part("day"): dayofmonth(date),
            feed.time_part("hour"): utc_hour(feed.event_time),
        }
    )


def clean_names(df: DataFrame, feed: Feed) -> DataFrame:
    """Clean the feed's name columns that are present in `df`."""
    return df.withColumns(
        {name: clean_name(name) for name in feed.name_columns if name in df.columns}
    )


def clean_sales(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Apply silver's validation, cleaning and enrichment, keeping the broker metadata and `ingested_at`."""
    return clean_names(filter_valid_sales(bronze, feed), feed)


def to_silver(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Validate, clean and enrich sales. Rows and ids are not deduplicated."""
    audit_columns = {
        "bronze_ingested_at": col("ingested_at"),
        "silver_ingested_at": current_timestamp(),
    }
    return (
        clean_sales(bronze, feed)
        .withColumns(audit_columns)
        .select(*layer_columns(SILVER, feed))
    )


def to_records(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Serialize bronze rows as keyed JSON records for the feed's topic. Values round-trip through parsing."""
    payload = struct(
        *(col(column).alias(feed.json_name(column)) for column in feed.payload_types)
    )
    encoded = {
        "msg_key": routing_key(feed).cast("binary"),
        "msg_value": to_json(payload, _PAYLOAD_TIME_FORMAT).cast("binary"),
        "topic": lit(feed.topic),
    }
    return bronze.withColumns(encoded).select(*RECORD_COLUMNS)
