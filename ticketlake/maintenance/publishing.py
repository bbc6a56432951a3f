"""Republish stored rows to their topics for a replay or backfill."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ticketlake.operators.frames import union_all
from ticketlake.operators.layers import to_landing, to_records
from ticketlake.plans.feeds import FEEDS, Feed
from ticketlake.sources.broker import Broker, FolderBroker
from ticketlake.sources.scratch import create_scratch_folder
from ticketlake.tables import Tables


def publish_rows(bronze_by_feed: Mapping[Feed, DataFrame], broker: Broker) -> None:
    """Publish one keyed JSON message per bronze row in a single job, including invalid and duplicate rows."""
    broker.publish(
        union_all(to_records(df, feed) for feed, df in bronze_by_feed.items())
    )


def publish_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all bronze rows to a replay folder and return the messages read back from it."""
    tables = Tables(spark, data_dir)
    broker = FolderBroker(spark, create_scratch_folder(spark, "published").path)
    publish_rows({feed: tables.bronze(feed) for feed in FEEDS}, broker)
    return to_landing(broker.records.read()).select(
        "topic",
        col("msg_partition").alias("source_partition"),
        col("msg_offset").alias("source_offset"),
        "msg_key",
        "msg_value",
    )
