"""A consumer that logs every decoded message with its route."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from ticketlake.display import format_table
from ticketlake.functions.payloads import is_standard_json, normalize_json
from ticketlake.functions.text import utf8_text
from ticketlake.plans.layers import LANDING, TRIGGER_SECONDS
from ticketlake.sources.lake import StreamTarget
from ticketlake.sources.pace import IMMEDIATE, LIVE, Pace
from ticketlake.sources.scratch import resolve_output_folder
from ticketlake.sources.staged import BatchTable
from ticketlake.streaming.guards import require_same_input
from ticketlake.streaming.replay import run_replays_to_completion, replay_in_any_order
from ticketlake.streaming.routing import UNKNOWN_ROUTE, route_label_column
from ticketlake.streaming.runner import StreamGroup, start_foreach_batch_stream
from ticketlake.tables import Tables

log = logging.getLogger(__name__)


def build_log_entries(records: DataFrame) -> DataFrame:
    """Return each record's topic, partition, offset, `route` and `log_level`, plus `message` (if JSON) or `raw_text`.

    Records from unknown topics are always warnings; on known topics, a non-JSON value is an error.
    """
    value = col("msg_value")
    is_decodable = col("decodable")
    level = (
        when(col("route") == UNKNOWN_ROUTE, "WARNING")
        .when(is_decodable, "INFO")
        .otherwise("ERROR")
    )
    return records.withColumns(
        {"route": route_label_column(), "decodable": is_standard_json(value)}
    ).select(
        "topic",
        "msg_partition",
        "msg_offset",
        "route",
        level.alias("log_level"),
        when(is_decodable, normalize_json(value.cast("string"))).alias("message"),
        when(~is_decodable, utf8_text(value)).alias("raw_text"),
    )


class MessageLog:
    """Appends each record's entry to `entries` exactly once, and logs each batch's first `max_messages` messages."""

    def __init__(
        self, spark: SparkSession, folder: str, max_messages: int = 20
    ) -> None:
        self.target = StreamTarget.under(folder)
        self.entries = BatchTable(spark, self.target.table)
        self._shown = max_messages

    def start(self, records: DataFrame, pace: Pace = LIVE) -> StreamingQuery:
        """Start or resume logging a stream of broker records."""
        return start_foreach_batch_stream(
            build_log_entries(records),
            self._add,
            self.entries,
            self.target,
            pace,
            TRIGGER_SECONDS[LANDING],
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        self.entries.append(batch_df, batch_id)
        entries_df = self.entries.read_batch(batch_id)
        # Safe to collect: at most two rows per topic.
        counts = sorted(
            entries_df.groupBy("route", "log_level", "topic")
            .agg(count("*").alias("records"))
            .collect()
        )
        messages = (
            entries_df.filter(col("message").isNotNull())
            .select("route", "message")
            .take(self._shown)
        )
        log.info(
            "%s\n%s",
            format_table(f"batch {batch_id}", counts),
            format_table("messages", messages),
        )
        for row in counts:
            if row.route == UNKNOWN_ROUTE:
                log.warning(
                    "batch %d: %d records of the unknown topic %r",
                    batch_id,
                    row.records,
                    row.topic,
                )


def consumer_message_log(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Stream every broker record into a log of decoded messages and their routes."""
    folder = resolve_output_folder(spark, keep_in, "message-log")
    consumer = MessageLog(spark, folder)
    replay = replay_in_any_order(
        Tables(spark, data_dir).broker.records, f"{folder}/replay"
    )
    require_same_input(consumer.target, replay.source)
    run_replays_to_completion(
        [replay], StreamGroup([consumer.start(replay.stream(), IMMEDIATE)])
    )
    return consumer.entries.read()
