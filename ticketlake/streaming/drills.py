"""Recovery drills: inject failures into a scratch lake, recover it and measure the result.

Exactly-once recovery depends on the file system's rename and listing semantics, so these drills are
worth running on the same cluster and storage as the production lake.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from ticketlake.errors import CheckpointMismatchError, VerificationError
from ticketlake.functions.times import utc_date
from ticketlake.operators.layers import to_bronze
from ticketlake.plans.feeds import BOOKINGS, EVENTS, FEEDS
from ticketlake.plans.layers import BRONZE, GOLD, LANDING, TRIGGER_SECONDS
from ticketlake.reports.inspection import compute_layer_totals
from ticketlake.sources.lake import Lake
from ticketlake.sources.pace import DRAIN
from ticketlake.sources.scratch import create_scratch_folder
from ticketlake.streaming.flow import start_layers
from ticketlake.streaming.gold import BatchReport
from ticketlake.streaming.guards import get_last_logged_batch_id
from ticketlake.streaming.layers import start_bronze
from ticketlake.streaming.replay import replay_in_spans
from ticketlake.streaming.runner import start_append_stream
from ticketlake.tables import Tables

log = logging.getLogger(__name__)


class PlannedStop(Exception):
    """Raised to fail a gold batch after its tables are written but before its checkpoint is committed."""


def _stop_bookings_gold(report: BatchReport) -> None:
    if report.feed == BOOKINGS:
        raise PlannedStop(
            f"the restart drill stops gold batch {report.batch_id} here on purpose"
        )


def _count_distinct_kafka_timestamps(spark: SparkSession, data_dir: str) -> int:
    return (
        Tables(spark, data_dir).records().select("kafka_timestamp").distinct().count()
    )


def restart_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop all twelve layer streams halfway (one mid-batch), restart them and return the totals per layer."""
    lake = Lake.for_job(spark, "restart-drill")
    with create_scratch_folder(spark, "replay") as folder:
        replay = replay_in_spans(
            Tables(spark, data_dir).broker.records, "kafka_timestamp", folder, spans=2
        )
        replay.release()
        broker = replay.as_broker()
        with start_layers(
            lake, broker, pace=DRAIN, report=_stop_bookings_gold
        ) as streams:
            for query in streams.queries:
                try:
                    query.awaitTermination()
                except StreamingQueryException as exc:
                    if PlannedStop.__name__ not in str(exc):
                        raise
        checkpoint = lake.target(GOLD, BOOKINGS).checkpoint
        started_id, committed_id = (
            get_last_logged_batch_id(spark, f"{checkpoint}/{name}")
            for name in ("offsets", "commits")
        )
        if started_id == committed_id:
            raise VerificationError(
                "the drill left no gold batch open, so a restart would prove nothing"
            )
        if (
            not replay.release()
            and _count_distinct_kafka_timestamps(spark, data_dir) > 1
        ):
            raise VerificationError("the drill held no records back for the restart")
        with start_layers(lake, broker, pace=DRAIN) as streams:
            streams.await_end()
    return compute_layer_totals(lake, FEEDS)


def reset_and_rebuild_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop a bronze checkpoint, verify the restart fails, reset and rebuild the layer, and return partition stats."""
    lake = Lake.for_job(spark, "reset-drill")
    landing_source = Tables(spark, data_dir).source(LANDING, EVENTS)
    with create_scratch_folder(spark, "first-attempt") as folder:
        (first_date,) = (
            landing_source.read().agg(F.min(utc_date("kafka_timestamp"))).first()
        )
        first_day_df = landing_source.stream(DRAIN).filter(
            utc_date("kafka_timestamp") == lit(first_date)
        )
        target = replace(lake.target(BRONZE, EVENTS), checkpoint=f"{folder}/checkpoint")
        start_append_stream(
            to_bronze(first_day_df, EVENTS), target, DRAIN, TRIGGER_SECONDS[BRONZE]
        ).awaitTermination()

    try:
        start_bronze(landing_source, EVENTS, lake.target(BRONZE, EVENTS), DRAIN).stop()
    except CheckpointMismatchError as exc:
        log.info("refused, as it should be: %s", exc)
    else:
        raise VerificationError("bronze started although its checkpoint was lost")

    lake.reset(BRONZE, EVENTS)
    start_bronze(
        landing_source, EVENTS, lake.target(BRONZE, EVENTS), DRAIN
    ).awaitTermination()
    rebuilt_df = lake.source(BRONZE, EVENTS).read()
    return rebuilt_df.groupBy("msg_partition").agg(
        count("*").alias("row_count"),
        count_distinct("msg_offset").alias("distinct_offsets"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count(EVENTS.id_column).alias("rows_with_id"),
    )
