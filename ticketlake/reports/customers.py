"""User spend rankings and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, desc

from ticketlake.functions.times import utc_period
from ticketlake.operators.joins import prepare_lookup
from ticketlake.operators.running import group_sum, sum_before, with_running_aggregates
from ticketlake.plans.feeds import BOOKINGS
from ticketlake.sources.scratch import materialize
from ticketlake.tables import Tables


def rank_users_by_spend(bookings: DataFrame) -> DataFrame:
    """Return each user's booking metrics, spend rank and cumulative revenue share.

    The share includes all users with equal or higher spend. Ranks are computed on distinct
    spend amounts and joined back to avoid sorting all users in a single task.
    """
    users = materialize(
        bookings.groupBy("user_name").agg(
            count("*").alias("total_bookings"),
            count_distinct("movie").alias("distinct_movies"),
            F.sum("total_amount").alias("total_spend"),
            F.max("booking_timestamp").alias("last_booking"),
        )
    )
    ranks = users.groupBy("total_spend").agg(
        count("*").alias("users"), F.sum("total_spend").alias("spend")
    )
    ranks = with_running_aggregates(
        ranks,
        [],
        [desc("total_spend")],
        users_above=sum_before("users"),
        spend_above=sum_before("spend"),
        all_spend=group_sum("spend"),
    ).select(
        "total_spend",
        (col("users_above") + 1).alias("spend_rank"),
        ((col("spend_above") + col("spend")) / col("all_spend")).alias(
            "cumulative_share"
        ),
    )
    return users.join(prepare_lookup(ranks), "total_spend").select(
        *users.columns, "spend_rank", "cumulative_share"
    )


def compute_cohort_retention(bookings: DataFrame) -> DataFrame:
    """Compute weekly active users and retention for cohorts defined by first booking week.

    Both windows have one row per calendar week in each partition, regardless of how often a user books.
    """
    active_weeks = (
        bookings.filter(col("booking_timestamp").isNotNull())
        .select("user_name", utc_period("booking_timestamp", "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_name")))
    )
    week_offset = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        active_weeks.groupBy("cohort_week", week_offset.alias("weeks_later"))
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def user_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by spend and report their cumulative share of revenue."""
    return rank_users_by_spend(Tables(spark, data_dir).sales(BOOKINGS))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for each weekly cohort of new users."""
    return compute_cohort_retention(Tables(spark, data_dir).sales(BOOKINGS))
