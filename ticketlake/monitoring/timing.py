"""Ingestion latency, event-time lateness and feed outages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    get,
    lag,
    lit,
    unix_micros,
    when,
)

from ticketlake.functions.numbers import floor_div
from ticketlake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    WEEK,
    to_micros,
    period_number,
    utc_date,
)
from ticketlake.operators.joins import prepare_lookup
from ticketlake.operators.quantiles import exact_percentiles
from ticketlake.plans.feeds import Feed
from ticketlake.sources.scratch import materialize
from ticketlake.tables import Tables, union_across_feeds

# Inclusive upper bound, in microseconds, of each band of delay from event time to broker timestamp.
LATENESS_BANDS = {
    "ahead": -1,
    "minute": to_micros(MINUTE),
    "hour": to_micros(HOUR),
    "day": to_micros(DAY),
    "week": to_micros(WEEK),
}


def message_times(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Select the partition, offset and event, broker and ingestion timestamps in a schema common to all feeds."""
    event_time = col(feed.event_time).alias("event_time")
    return bronze.select(
        "msg_partition", "msg_offset", event_time, "kafka_timestamp", "ingested_at"
    )


def compute_daily_latency(timestamps: DataFrame) -> DataFrame:
    """Compute exact broker-to-bronze latency percentiles per feed and day. Replayed messages are deduplicated."""
    latency = unix_micros(F.min("ingested_at")) - unix_micros("kafka_timestamp")
    messages = timestamps.groupBy(
        "feed", "msg_partition", "msg_offset", "kafka_timestamp"
    ).agg(utc_date("kafka_timestamp").alias("sent_date"), latency.alias("latency"))
    latencies = materialize(messages.select("feed", "sent_date", "latency"))
    stats = exact_percentiles(
        latencies,
        ["feed", "sent_date"],
        "latency",
        p50_micros=50,
        p95_micros=95,
        max_micros=100,
    )
    return stats.withColumnRenamed("row_count", "messages")


def profile_lateness(timestamps: DataFrame) -> DataFrame:
    """Count rows per feed and lateness band, with the cumulative share of the rows that have an event time."""
    delay = unix_micros("kafka_timestamp") - unix_micros("event_time")
    band_index = sum(
        (delay > upper_bound).cast("int") for upper_bound in LATENESS_BANDS.values()
    )
    band_counts = timestamps.groupBy("feed", band_index.alias("position")).agg(
        count("*").alias("row_count")
    )
    timed_rows = F.sum(when(col("position").isNotNull(), col("row_count")))
    feed_window = Window.partitionBy("feed")
    return band_counts.select(
        "feed",
        coalesce(
            get(lit([*LATENESS_BANDS, "older"]), "position"), lit("no_time")
        ).alias("band"),
        "row_count",
        (
            timed_rows.over(feed_window.orderBy(asc_nulls_first("position")))
            / timed_rows.over(feed_window)
        ).alias("covered_share"),
    )


def find_idle_periods(
    timestamps: DataFrame,
    min_gap: timedelta = 2 * HOUR,
    burst_window: timedelta = MINUTE,
) -> DataFrame:
    """Find gaps longer than `min_gap` in each feed and count the messages in the burst that follows each one.

    No such gap fits inside a time bucket of size `min_gap`, so each bucket is first aggregated to its
    earliest and latest timestamp. By default the window function then sees 12 rows per feed and day.
    """
    buckets = timestamps.groupBy("feed", period_number("kafka_timestamp", min_gap)).agg(
        F.min("kafka_timestamp").alias("silent_until"),
        F.max("kafka_timestamp").alias("last_sent"),
    )
    gap_micros = unix_micros("silent_until") - unix_micros("silent_from")
    gaps = (
        buckets.withColumn(
            "silent_from",
            lag("last_sent").over(Window.partitionBy("feed").orderBy("last_sent")),
        )
        .filter(gap_micros > to_micros(min_gap))
        .select(
            "feed",
            "silent_from",
            "silent_until",
            floor_div(gap_micros, to_micros(SECOND)).alias("silent_seconds"),
        )
    )
    first_slot = period_number("silent_until", burst_window)
    burst_slots = gaps.withColumn("slot", explode(array(first_slot, first_slot + 1)))
    micros_since_gap = unix_micros("kafka_timestamp") - unix_micros("silent_until")
    return (
        timestamps.withColumn("slot", period_number("kafka_timestamp", burst_window))
        .join(prepare_lookup(burst_slots), ["feed", "slot"])
        .filter((micros_since_gap >= 0) & (micros_since_gap < to_micros(burst_window)))
        .groupBy(gaps.columns)
        .agg(count_distinct("msg_partition", "msg_offset").alias("burst_messages"))
    )


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feed's daily p50, p95 and max latency from broker to bronze."""
    return compute_daily_latency(
        union_across_feeds(Tables(spark, data_dir).bronze, message_times)
    )


def event_time_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how late sales reach the broker, to help choose a watermark delay."""
    return profile_lateness(
        union_across_feeds(Tables(spark, data_dir).bronze, message_times)
    )


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages (over two hours without a message) and count the messages in the first minute after each."""
    return find_idle_periods(
        union_across_feeds(Tables(spark, data_dir).bronze, message_times)
    )
