"""Schema drift detection for new, renamed and retyped payload fields that the fixed bronze schema hides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    count,
    explode,
    get,
    lit,
    map_keys,
    map_values,
    posexplode,
    size,
    substr,
    transform,
    when,
)

from ticketlake.functions.payloads import mark_strings, marked_type, parse_json_map
from ticketlake.plans.feeds import Feed
from ticketlake.tables import Tables, union_across_feeds


def field_usage(landed: DataFrame, feed: Feed) -> DataFrame:
    """Return the message count and first/last seen timestamps per top-level field and JSON type.

    Duplicate keys within a message count once, using the last value. Most messages share a schema,
    so they are aggregated by schema before being exploded into fields.
    """
    schemas = _extract_payload_schemas(landed).groupBy("names", "types")
    schemas = schemas.agg(
        count("*").alias("messages"),
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
    )
    names = col("names")
    position = col("position")
    has_later_duplicate = array_contains(
        F.slice(names, position + 2, size(names)), col("field_name")
    )
    usage = (
        schemas.select("*", posexplode(names).alias("position", "field_name"))
        .filter(~has_later_duplicate)
        .groupBy("field_name", get("types", position).alias("json_type"))
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    return usage.withColumn(
        "declared", col("field_name").isin(*map(feed.json_name, feed.payload_types))
    )


def _extract_payload_schemas(landed: DataFrame) -> DataFrame:
    """Extract each payload's field `names` and `types`, including duplicates; null if it is not a JSON object."""
    raw_payload = col("msg_value")
    messages = landed.withColumn(
        "marked", explode(array(parse_json_map(mark_strings(raw_payload))))
    )
    marked_names = map_keys("marked")
    # mark_strings prefixes each name with a space. It alters names containing quotes further,
    # so parse those from the raw payload.
    has_quotes = array_join(marked_names, "").rlike("[\"']")
    unmarked_names = transform(marked_names, lambda name: substr(name, lit(2)))
    return messages.select(
        "kafka_timestamp",
        when(has_quotes, map_keys(parse_json_map(raw_payload)))
        .otherwise(unmarked_names)
        .alias("names"),
        transform(map_values("marked"), marked_type).alias("types"),
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types in each feed's landed messages, flagging fields in the bronze schema."""
    return union_across_feeds(Tables(spark, data_dir).landed, field_usage)
