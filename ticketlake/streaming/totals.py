"""Streaming aggregations by time window, artist and place. None uses a watermark, so late rows are always counted.

Revenue totals that overflow 64 bits are null, as in the gold layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_sum, window

from ticketlake.functions.numbers import mean_to_cents, sum_where
from ticketlake.functions.times import HOUR, period_start, utc_date
from ticketlake.plans.feeds import BOOKINGS, EVENTS, MATCHES, Feed
from ticketlake.plans.layers import BROKER
from ticketlake.streaming.job import UpsertJob
from ticketlake.tables import Tables


class HourlyRevenue(UpsertJob):
    """Bookings, seats and revenue per movie in hourly tumbling windows of booking time."""

    feeds = (BOOKINGS,)
    keys = ("window_start", "movie")

    def changes(self, bookings_df: DataFrame) -> DataFrame:
        """Aggregate bookings with a non-null timestamp by hour and movie."""
        return (
            bookings_df.filter(col("booking_timestamp").isNotNull())
            .groupBy(
                period_start("booking_timestamp", HOUR).alias("window_start"), "movie"
            )
            .agg(
                count("*").alias("total_bookings"),
                F.sum("seats").alias("total_seats"),
                try_sum("total_amount").alias("total_revenue"),
            )
        )


class SlidingEventTickets(UpsertJob):
    """Ticket sales per event type in one-hour windows sliding every 15 minutes, read directly from the broker."""

    feeds = (EVENTS,)
    layer = BROKER
    keys = ("window_start", "event_type")

    def changes(self, events_df: DataFrame) -> DataFrame:
        """Aggregate each event into the four sliding windows that contain its broker timestamp."""
        totals_df = events_df.groupBy(
            window("kafka_timestamp", "60 minutes", "15 minutes"), "event_type"
        ).agg(
            count("*").alias("total_events"),
            F.sum("tickets").alias("total_tickets"),
            try_sum("total_revenue").alias("total_revenue"),
        )
        return totals_df.select(
            col("window.start").alias("window_start"), *totals_df.columns[1:]
        )


class ArtistLocationTotals(UpsertJob):
    """Totals per artist and location. Key cardinality is too high to rewrite the whole table on every batch."""

    feeds = (EVENTS,)
    keys = ("artist", "location_name")

    def changes(self, events_df: DataFrame) -> DataFrame:
        """Aggregate all events seen so far by artist and location."""
        return events_df.groupBy(*self.keys).agg(
            count("*").alias("total_events"),
            F.sum("tickets").alias("total_tickets_sold"),
            try_sum("total_revenue").alias("total_revenue"),
            mean_to_cents(F.sum("price"), count("*")).alias("avg_ticket_price"),
            F.max("event_timestamp").alias("last_event"),
        )


class CrowdedPlaces(UpsertJob):
    """Totals for each place and day with both event and match sales.

    The join is implemented as a union and aggregation. A stream-stream join would keep every row in state
    and pair each event with every match for its place and day; this keeps four aggregates per key.
    """

    feeds = (EVENTS, MATCHES)
    keys = ("place", "sale_date")

    def changes(self, events_df: DataFrame, matches_df: DataFrame) -> DataFrame:
        """Aggregate both feeds by place and day, keeping only the keys present in both."""
        is_event = col("feed") == EVENTS.name
        return (
            self._crowds(events_df, EVENTS)
            .unionByName(self._crowds(matches_df, MATCHES))
            .groupBy(*self.keys)
            .agg(
                count_if(is_event).alias("event_rows"),
                count_if(~is_event).alias("match_rows"),
                sum_where(is_event, "tickets").alias("event_tickets"),
                sum_where(~is_event, "tickets").alias("match_tickets"),
            )
            .filter((col("event_rows") > 0) & (col("match_rows") > 0))
        )

    @staticmethod
    def _crowds(sales_df: DataFrame, feed: Feed) -> DataFrame:
        return sales_df.filter(
            (col(feed.place_column) != "") & col(feed.event_time).isNotNull()
        ).select(
            lit(feed.name).alias("feed"),
            col(feed.place_column).alias("place"),
            utc_date(feed.event_time).alias("sale_date"),
            col(feed.quantity).alias("tickets"),
        )


def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Stream bookings into hourly totals per movie."""
    return HourlyRevenue(spark, keep_in).backfill(Tables(spark, data_dir))


def stream_sliding_event_tickets(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Stream events from the broker into ticket totals per event type and one-hour sliding window."""
    return SlidingEventTickets(spark, keep_in).backfill(Tables(spark, data_dir))


def stream_artist_upsert(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Stream events into totals per artist and location, upserting only the rows that each batch changes."""
    return ArtistLocationTotals(spark, keep_in).backfill(Tables(spark, data_dir))


def stream_place_day_join(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Stream events and matches to find the places and days that have both."""
    return CrowdedPlaces(spark, keep_in).backfill(Tables(spark, data_dir))
