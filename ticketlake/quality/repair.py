"""Repair rejected messages with unambiguous formatting errors so they can be resent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    lower,
    map_entries,
    regexp_extract,
    struct,
    to_json,
    try_element_at,
    when,
)

from ticketlake.functions.payloads import parse_json_map
from ticketlake.operators.layers import is_valid, sale_amount, with_payload
from ticketlake.plans.feeds import Feed
from ticketlake.quality.rejects import with_reject_reason
from ticketlake.tables import Tables, union_across_feeds

_WHOLE_NUMBER_PATTERN = r"\A\s*(\d+)(?:\.0+)?\s*\z"


def repaired_messages(landed: DataFrame, feed: Feed) -> DataFrame:
    """Return rejected messages that pass validation after repair, with the recoverable `amount` of each.

    Handles three errors: an object wrapped in a single-element array, a field name in the wrong
    case, and an integer encoded as "2" or 2.0. Values are never imputed or rounded.
    """
    rejects = with_reject_reason(landed, feed).filter(col("reason").isNotNull())
    fields = explode(
        array(map_entries(parse_json_map(_unwrap_singleton_array(col("msg_value")))))
    )
    payload = struct(
        *(
            _repair_field(col("fields"), feed.json_name(column), dtype).alias(
                feed.json_name(column)
            )
            for column, dtype in feed.payload_types.items()
        )
    )
    parsed_rejects = rejects.select(*landed.columns, "reason", fields.alias("fields"))
    return (
        with_payload(parsed_rejects.withColumn("msg_value", to_json(payload)), feed)
        .filter(is_valid(feed))
        .select(
            "msg_partition",
            "msg_offset",
            "reason",
            col(feed.id_column).alias("record_id"),
            sale_amount(feed).alias("amount"),
            col("msg_value").alias("repaired_value"),
        )
    )


def _unwrap_singleton_array(raw_payload: Column) -> Column:
    elements = from_json(raw_payload, "array<string>")
    return when(array_size(elements) == 1, get(elements, 0)).otherwise(raw_payload)


def _repair_field(fields: Column, name: str, dtype: str) -> Column:
    """Return a field's last value, preferring an exact name match over a case-insensitive one."""
    case_insensitive_matches = F.filter(
        fields, lambda field: lower(field["key"]) == name
    )
    exact_matches = F.filter(fields, lambda field: field["key"] == name)
    raw_value = try_element_at(
        concat(case_insensitive_matches, exact_matches), lit(-1)
    )["value"]
    return (
        regexp_extract(raw_value, _WHOLE_NUMBER_PATTERN, 1).try_cast("int")
        if dtype == "int"
        else raw_value
    )


def payload_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected messages that have only formatting errors and report the recoverable revenue."""
    return union_across_feeds(Tables(spark, data_dir).landed, repaired_messages)
