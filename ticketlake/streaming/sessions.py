"""Sessionize each user's bookings by inactivity gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    unix_micros,
    when,
)

from ticketlake.functions.numbers import sum_or_null_on_overflow
from ticketlake.functions.times import MINUTE, to_micros, period_number
from ticketlake.operators.joins import prepare_lookup
from ticketlake.plans.feeds import BOOKINGS
from ticketlake.sources.scratch import materialize
from ticketlake.streaming.job import UpsertJob
from ticketlake.tables import Tables

# A gap longer than this between a user's consecutive bookings starts a new session.
SESSION_GAP = 30 * MINUTE


class UserSessions(UpsertJob):
    """User sessions that can be extended or merged by arbitrarily late bookings.

    Spark's session windows either need a watermark, which drops late rows, or emit every session on
    every batch. This job uses the stored sessions as state instead. Each batch is pre-aggregated to one row
    per user and `SESSION_GAP` time slot, so even the busiest user has at most 48 rows a day. These partial
    sessions are merged with the stored sessions within `SESSION_GAP`, and only changed sessions are written.
    A session merged into an earlier one is stored as a tombstone with zero bookings.
    """

    feeds = (BOOKINGS,)
    keys = ("user_name", "session_start")

    def changes(self, bookings_df: DataFrame) -> DataFrame:
        """Convert each booking with a non-null timestamp into a single-booking session."""
        return bookings_df.filter(col("booking_timestamp").isNotNull()).select(
            "user_name",
            col("booking_timestamp").alias("session_start"),
            col("booking_timestamp").alias("session_end"),
            lit(1).alias("total_bookings"),
            "total_amount",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the sessions that the batch starts, extends or merges."""
        partial_sessions_df = batch_df.groupBy(
            "user_name", period_number("session_start", SESSION_GAP).alias("slot")
        ).agg(*_session_aggregations())
        if self.table.exists():
            partial_sessions_df = materialize(partial_sessions_df)
            partial_sessions_df = partial_sessions_df.unionByName(
                self._stored_near(partial_sessions_df), allowMissingColumns=True
            )
        self.table.upsert(_merge_sessions(partial_sessions_df), batch_id)

    def read(self) -> DataFrame:
        """Return one row per session as of the last completed batch, including open sessions."""
        return self.table.read().filter(col("total_bookings") > 0)

    def _stored_near(self, partial_sessions_df: DataFrame) -> DataFrame:
        """Read stored sessions the batch may merge with. Other users are dropped during the scan, before any shuffle."""
        user_bounds_df = prepare_lookup(
            partial_sessions_df.groupBy("user_name").agg(
                (F.min(unix_micros("session_start")) - to_micros(SESSION_GAP)).alias(
                    "earliest"
                ),
                (F.max(unix_micros("session_end")) + to_micros(SESSION_GAP)).alias(
                    "latest"
                ),
            )
        )
        stored_df = self.table.read_some(
            lambda df: df.join(user_bounds_df, "user_name")
        )
        overlaps_bounds = (unix_micros("session_end") >= col("earliest")) & (
            unix_micros("session_start") <= col("latest")
        )
        return stored_df.filter(overlaps_bounds & (col("total_bookings") > 0)).drop(
            "earliest", "latest"
        )


def _session_aggregations() -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("total_bookings").alias("total_bookings"),
        sum_or_null_on_overflow("total_amount").alias("total_amount"),
    ]


def _merge_sessions(partial_sessions_df: DataFrame) -> DataFrame:
    """Merge new partial sessions (non-null `slot`) with stored ones, emitting tombstones for superseded start times."""
    user_window = Window.partitionBy("user_name").orderBy("session_start", "slot")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("session_start") - unix_micros(max_previous_end)
    stored_starts = collect_list(when(col("slot").isNull(), col("session_start")))
    sessions_df = (
        partial_sessions_df.withColumn(
            "starts_session", gap_micros > to_micros(SESSION_GAP)
        )
        .withColumn("session", count_if("starts_session").over(user_window))
        .groupBy("user_name", "session")
        .agg(
            *_session_aggregations(),
            stored_starts.alias("stored_starts"),
            count("slot").alias("new_pieces"),
        )
        .filter(col("new_pieces") > 0)
        .withColumn(
            "start", explode(array_union(array("session_start"), "stored_starts"))
        )
    )
    total_bookings = when(
        col("start") == col("session_start"), col("total_bookings")
    ).otherwise(0)
    session_start = col("start").alias("session_start")
    return sessions_df.select(
        "user_name",
        session_start,
        "session_end",
        total_bookings.alias("total_bookings"),
        "total_amount",
    )


def stream_user_sessions(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Stream bookings into per-user sessions, split by inactivity gaps of more than 30 minutes."""
    return UserSessions(spark, keep_in).backfill(Tables(spark, data_dir))
