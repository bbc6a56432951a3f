"""Cinema demand before and after matches in the same city."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, explode, lit, unix_micros, when

from ticketlake.functions.times import HOUR, to_micros
from ticketlake.operators.running import sum_before, with_running_aggregates
from ticketlake.plans.feeds import BOOKINGS, MATCHES
from ticketlake.tables import Tables


def count_seats_around_matches(
    matches: DataFrame, bookings: DataFrame, span: timedelta = 3 * HOUR
) -> DataFrame:
    """Count seats booked in each distinct match's city within `span` before and after the match time.

    To avoid a range join that pairs each match with every nearby booking, look up the city's running
    seat total at the window start, match time and window end, then take the differences.
    """
    seats = (
        bookings.filter((col("city") != "") & col("booking_timestamp").isNotNull())
        .groupBy(
            col("city").alias("stadium"),
            unix_micros("booking_timestamp").alias("moment"),
        )
        .agg(F.sum("seats").alias("seats"))
    )
    match_keys = ["match_id", "stadium", "match_timestamp"]
    boundaries = (
        matches.filter(col("match_timestamp").isNotNull())
        .select(match_keys)
        .distinct()
        .withColumn("step", explode(lit([-1, 0, 1])))
        .withColumn(
            "moment",
            unix_micros("match_timestamp")
            + col("step").cast("bigint") * to_micros(span),
        )
    )
    running_totals = with_running_aggregates(
        boundaries.unionByName(seats, allowMissingColumns=True),
        ["stadium"],
        # Bookings have a null match_id, so those exactly on a boundary sort after the boundary row.
        ["moment", asc_nulls_last("match_id")],
        sold=sum_before("seats"),
    )

    def total_at(step: int) -> Column:
        return F.max(when(col("step") == step, col("sold")))

    return (
        running_totals.filter(col("match_id").isNotNull())
        .groupBy(match_keys)
        .agg(
            (total_at(0) - total_at(-1)).alias("seats_before"),
            (total_at(1) - total_at(0)).alias("seats_after"),
        )
    )


def bookings_around_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cinema seats booked in each match's city in the three hours before and after the match."""
    tables = Tables(spark, data_dir)
    return count_seats_around_matches(tables.sales(MATCHES), tables.sales(BOOKINGS))
