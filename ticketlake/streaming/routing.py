"""A single consumer for all topics that labels each record instead of failing on invalid ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from ticketlake.functions.payloads import is_standard_json
from ticketlake.plans.feeds import FEEDS
from ticketlake.plans.layers import LANDING, TRIGGER_SECONDS
from ticketlake.sources.broker import Broker
from ticketlake.sources.lake import StreamTarget
from ticketlake.sources.pace import DRAIN, LIVE, Pace
from ticketlake.sources.scratch import resolve_output_folder
from ticketlake.streaming.runner import start_append_stream
from ticketlake.tables import Tables

UNKNOWN_ROUTE = "UNKNOWN TOPIC"


def route_label_column() -> Column:
    """Map a record's topic to its feed's route label, defaulting to `UNKNOWN_ROUTE`."""
    return coalesce(
        *(when(col("topic") == feed.topic, feed.route) for feed in FEEDS),
        lit(UNKNOWN_ROUTE),
    )


def label_records(records_df: DataFrame) -> DataFrame:
    """Return each record's topic, partition, offset and `route`, and whether its payload is valid JSON."""
    return records_df.select(
        "topic",
        "msg_partition",
        "msg_offset",
        route_label_column().alias("route"),
        is_standard_json(col("msg_value")).alias("parsed_ok"),
    )


def start_routing(
    broker: Broker,
    target: StreamTarget,
    trigger: Pace = LIVE,
    topics: Sequence[str] | None = None,
) -> StreamingQuery:
    """Start labelling records from the given topics (all by default) using a single subscription."""
    return start_append_stream(
        label_records(broker.subscribe(topics, trigger)),
        target,
        trigger,
        TRIGGER_SECONDS[LANDING],
    )


def route_by_topic(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Stream every broker record and label it with its feed and whether its payload can be decoded."""
    target = StreamTarget.under(resolve_output_folder(spark, keep_in, "routes"))
    start_routing(Tables(spark, data_dir).broker, target, DRAIN).awaitTermination()
    return spark.read.parquet(target.table)
