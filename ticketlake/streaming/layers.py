"""Streams for the append-only layers: landing, bronze and silver.

The jobs at the end of this module process all available data and stop. When rerun with the same lake as
`keep_in`, they process only the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticketlake.operators.layers import to_bronze, to_landing, to_silver
from ticketlake.plans.feeds import BOOKINGS, EVENTS, MATCHES, Feed
from ticketlake.plans.layers import BRONZE, LANDING, SILVER, TRIGGER_SECONDS
from ticketlake.sources.broker import Broker
from ticketlake.sources.lake import Lake, StreamTarget
from ticketlake.sources.pace import DRAIN, LIVE, Pace
from ticketlake.sources.parquet import ParquetSource
from ticketlake.streaming.guards import require_same_input
from ticketlake.streaming.runner import start_append_stream
from ticketlake.tables import Tables


def start_landing(
    broker: Broker, feed: Feed, target: StreamTarget, pace: Pace = LIVE
) -> StreamingQuery:
    """Start ingesting records from the feed's topic as text."""
    landing_df = to_landing(broker.subscribe([feed.topic], pace))
    return start_append_stream(landing_df, target, pace, TRIGGER_SECONDS[LANDING])


def start_bronze(
    landing: ParquetSource, feed: Feed, target: StreamTarget, pace: Pace = LIVE
) -> StreamingQuery:
    """Start parsing landed messages into typed rows."""
    bronze_df = to_bronze(landing.stream(pace), feed)
    require_same_input(target, landing)
    return start_append_stream(bronze_df, target, pace, TRIGGER_SECONDS[BRONZE])


def start_silver(
    bronze: ParquetSource, feed: Feed, target: StreamTarget, pace: Pace = LIVE
) -> StreamingQuery:
    """Start validating, cleaning and enriching bronze rows."""
    silver_df = to_silver(bronze.stream(pace), feed)
    require_same_input(target, bronze)
    return start_append_stream(silver_df, target, pace, TRIGGER_SECONDS[SILVER])


def _build_landing_table(
    spark: SparkSession, data_dir: str, feed: Feed, keep_in: str | None
) -> DataFrame:
    lake = Lake.for_job(spark, f"landing-{feed.name}", keep_in)
    start_landing(
        Tables(spark, data_dir).broker, feed, lake.target(LANDING, feed), DRAIN
    ).awaitTermination()
    return lake.source(LANDING, feed).read()


def _build_bronze_table(
    spark: SparkSession, data_dir: str, feed: Feed, keep_in: str | None
) -> DataFrame:
    lake = Lake.for_job(spark, f"bronze-{feed.name}", keep_in)
    landing = Tables(spark, data_dir).source(LANDING, feed)
    start_bronze(landing, feed, lake.target(BRONZE, feed), DRAIN).awaitTermination()
    return lake.source(BRONZE, feed).read().drop("ingested_at")


def _build_silver_table(
    spark: SparkSession, data_dir: str, feed: Feed, keep_in: str | None
) -> DataFrame:
    lake = Lake.for_job(spark, f"silver-{feed.name}", keep_in)
    bronze = Tables(spark, data_dir).source(BRONZE, feed)
    start_silver(bronze, feed, lake.target(SILVER, feed), DRAIN).awaitTermination()
    return lake.source(SILVER, feed).read().drop("silver_ingested_at")


def landing_bookings_stream(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Stream the broker's booking records into a landing table and return it."""
    return _build_landing_table(spark, data_dir, BOOKINGS, keep_in)


def landing_events_stream(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Stream the broker's event records into a landing table and return it."""
    return _build_landing_table(spark, data_dir, EVENTS, keep_in)


def landing_matches_stream(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Stream the broker's match records into a landing table and return it."""
    return _build_landing_table(spark, data_dir, MATCHES, keep_in)


def bronze_bookings_stream(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Stream landed bookings into a bronze table and return it without `ingested_at`."""
    return _build_bronze_table(spark, data_dir, BOOKINGS, keep_in)


def bronze_events_stream(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Stream landed events into a bronze table and return it without `ingested_at`."""
    return _build_bronze_table(spark, data_dir, EVENTS, keep_in)


def bronze_matches_stream(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Stream landed matches into a bronze table and return it without `ingested_at`."""
    return _build_bronze_table(spark, data_dir, MATCHES, keep_in)


def silver_bookings_stream(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Stream bronze bookings into a silver table and return it without `silver_ingested_at`."""
    return _build_silver_table(spark, data_dir, BOOKINGS, keep_in)


def silver_events_stream(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Stream bronze events into a silver table and return it without `silver_ingested_at`."""
    return _build_silver_table(spark, data_dir, EVENTS, keep_in)


def silver_matches_stream(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Stream bronze matches into a silver table and return it without `silver_ingested_at`."""
    return _build_silver_table(spark, data_dir, MATCHES, keep_in)
