"""Count silver validation failures by rule and quarantine rejected messages with their raw payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ticketlake.errors import VerificationError
from ticketlake.functions.times import utc_date
from ticketlake.operators.frames import union_all
from ticketlake.operators.layers import (
    is_valid,
    to_silver,
    validation_rules,
    with_payload,
)
from ticketlake.plans.feeds import FEEDS, Feed
from ticketlake.plans.layers import LANDING, SILVER, TRIGGER_SECONDS
from ticketlake.sources.lake import Lake
from ticketlake.sources.pace import DRAIN, LIVE, Pace
from ticketlake.sources.parquet import ParquetSource
from ticketlake.sources.scratch import create_scratch_folder, store_and_count
from ticketlake.sources.staged import BatchTable
from ticketlake.streaming.guards import require_same_input
from ticketlake.streaming.runner import start_foreach_batch_stream, starting_together
from ticketlake.tables import Tables, union_across_feeds


def daily_rejects(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Count valid rows and failures of each validation rule per day. A row can fail multiple rules."""
    rules = validation_rules(feed)
    is_valid_row = is_valid(feed)
    return bronze.groupBy(utc_date("kafka_timestamp").alias("sent_date")).agg(
        count("*").alias("bronze_rows"),
        count_if(~rules["missing_id"]).alias("null_id"),
        count_if(~rules["missing_name"]).alias("null_name"),
        count_if(~rules["bad_quantity"]).alias("bad_quantity"),
        count_if(~rules["bad_price"]).alias("bad_price"),
        count_if(is_valid_row).alias("silver_rows"),
        count_if(is_valid_row & col(feed.event_time).isNull()).alias(
            "kept_without_time"
        ),
    )


def with_reject_reason(landed: DataFrame, feed: Feed) -> DataFrame:
    """Parse messages and add the first silver validation failure as `reason` (null for valid messages)."""
    raw_payload = col("msg_value")
    values = (
        col(column).cast("string")
        for column in feed.payload_types
        if column != feed.event_time
    )
    reason = when(raw_payload.isNull() | raw_payload.rlike(r"\A[ \t\r\n]*+\z"), "empty")
    reason = reason.when(coalesce(*values).isNull(), "unreadable")
    for name, rule in validation_rules(feed).items():
        reason = reason.when(~rule, name)
    return with_payload(landed, feed).withColumn("reason", reason)


class RejectSplitter:
    """Routes valid landed messages directly to the silver table and invalid ones to `quarantine`.

    Replaces the feed's bronze and silver streams, and fails to start if they populate the target table.
    """

    def __init__(self, lake: Lake, feed: Feed) -> None:
        self._feed = feed
        self._target = lake.target(SILVER, feed)
        self._silver = BatchTable(lake.spark, self._target.table)
        self.quarantine = BatchTable(
            lake.spark, f"{lake.layer_folder(SILVER, feed)}/quarantine"
        )

    def start(self, landing: ParquetSource, pace: Pace = LIVE) -> StreamingQuery:
        """Start or resume the streaming query. Each micro-batch is applied exactly once."""
        landed = landing.stream(pace)
        require_same_input(self._target, landing, mode="with quarantine")
        return start_foreach_batch_stream(
            landed,
            self._split,
            self._silver,
            self._target,
            pace,
            TRIGGER_SECONDS[SILVER],
        )

    def _split(self, landed: DataFrame, batch_id: int) -> None:
        """Parse each message once, write it to silver or quarantine, and reconcile the row counts."""
        feed = self._feed
        is_rejected = col("reason").isNotNull()
        parsed = with_reject_reason(landed, feed).withColumns(
            {
                "msg_value": when(is_rejected, col("msg_value")),
                "ingested_at": current_timestamp(),
                "outcome": when(is_rejected, "rejected").otherwise("accepted"),
            }
        )
        with create_scratch_folder(landed.sparkSession, "parsed") as folder:
            parsed, n_landed = store_and_count(
                parsed.drop("msg_key", "topic"), folder, partition_by="outcome"
            )
            rejects = parsed.filter("outcome = 'rejected'").select(
                lit(feed.name).alias("feed"),
                "msg_partition",
                "msg_offset",
                "kafka_timestamp",
                "msg_value",
                "reason",
            )
            self.quarantine.append(rejects, batch_id)
            self._silver.append(
                to_silver(parsed.filter("outcome = 'accepted'"), feed), batch_id
            )
        n_written = sum(
            table.read_batch(batch_id).count()
            for table in (self._silver, self.quarantine)
        )
        if n_written != n_landed:
            raise VerificationError(
                f"{n_landed} {feed.name} were landed but {n_written} are in silver or quarantine"
            )


def payload_quarantine(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Split every feed's landed messages into silver and quarantine, and return the quarantined ones."""
    tables = Tables(spark, data_dir)
    lake = Lake.for_job(spark, "quarantine", keep_in)
    splitters = {feed: RejectSplitter(lake, feed) for feed in FEEDS}
    with starting_together() as streams:
        for feed, splitter in splitters.items():
            streams.queries.append(splitter.start(tables.source(LANDING, feed), DRAIN))
        streams.await_end()
    return union_all(splitter.quarantine.read() for splitter in splitters.values())


def silver_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that fail silver validation by feed, day and rule."""
    return union_across_feeds(Tables(spark, data_dir).bronze, daily_rejects)
