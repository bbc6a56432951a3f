"""Approximate distinct user counts from mergeable sketches.

Spark's sketches ignore empty strings, so user names are hashed before they are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from ticketlake.functions.times import utc_date
from ticketlake.plans.feeds import BOOKINGS
from ticketlake.sketches.merging import coalesce_for_merge
from ticketlake.sources.scratch import resolve_output_folder
from ticketlake.sources.staged import SnapshotTable
from ticketlake.streaming.job import UpsertJob
from ticketlake.tables import Tables

# 2^13 hashes per movie: exact up to 8,192 users, a standard error of 1.1% beyond, at most 64 KB.
_THETA_BITS = 13
# 2^14 registers per day: a standard error of 0.8% in 16 KB.
_HLL_BITS = 14


class MovieAudience(UpsertJob):
    """Streaming job that maintains the booking count and approximate distinct user count per movie.

    A theta sketch keeps the smallest hashes seen, so input order and duplicates do not affect the estimate.
    """

    feeds = (BOOKINGS,)
    keys = ("movie",)

    def changes(self, bookings: DataFrame) -> DataFrame:
        """Compute the exact booking count and approximate distinct user count per movie."""
        approx_users = theta_sketch_estimate(
            theta_sketch_agg(xxhash64("user_name"), _THETA_BITS)
        )
        by_movie = coalesce_for_merge(bookings).groupBy("movie")
        return by_movie.agg(
            count("*").alias("total_bookings"), approx_users.alias("approx_users")
        )


class DailyUserSketches:
    """Persisted HyperLogLog sketches of booking users, one per UTC date of the Kafka timestamp."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = SnapshotTable(spark, path)

    def add(self, bookings: DataFrame) -> None:
        """Merge bookings into the stored sketches. Adding the same user again is idempotent."""
        sketches = (
            coalesce_for_merge(bookings)
            .groupBy(utc_date("kafka_timestamp").alias("sent_date"))
            .agg(hll_sketch_agg(xxhash64("user_name"), _HLL_BITS).alias("users"))
        )
        if self.table.exists():
            sketches = (
                sketches.unionByName(self.table.read())
                .groupBy("sent_date")
                .agg(hll_union_agg("users").alias("users"))
            )
        self.table.replace(sketches)

    def active_users(self, window_days: Sequence[int] = (1, 7, 28)) -> DataFrame:
        """Estimate distinct users over trailing windows that end on each stored date."""
        age = col("age")
        exploded = self.table.read().withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        estimates = (
            hll_sketch_estimate(
                hll_union_agg(when(age < num_days, col("users")))
            ).alias(f"users_{num_days}d")
            for num_days in window_days
        )
        by_window_end = exploded.groupBy(date_add("sent_date", age).alias("sent_date"))
        return (
            by_window_end.agg(F.min(age).alias("age"), *estimates)
            .filter(age == 0)
            .drop("age")
        )


def approx_users_per_movie(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Stream bookings and estimate distinct users per movie without keeping individual users in state."""
    return MovieAudience(spark, keep_in).backfill(Tables(spark, data_dir))


def approx_rolling_users(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Persist daily user sketches and use them to estimate 1-day, 7-day and 28-day active users."""
    sketches = DailyUserSketches(
        spark, resolve_output_folder(spark, keep_in, "daily-users")
    )
    sketches.add(Tables(spark, data_dir).sales(BOOKINGS))
    return sketches.active_users()
