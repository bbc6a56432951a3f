"""Deduplicate bookings so that resends and replays do not inflate revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from ticketlake.plans.feeds import BOOKINGS
from ticketlake.streaming.job import AppendJob
from ticketlake.tables import Tables

_ARRIVAL_ORDER_COLUMNS = ("ingested_at", "msg_partition", "msg_offset")
_VALUE_COLUMNS = (
    "user_name",
    "movie",
    "city",
    "seats",
    "price",
    "total_amount",
    "booking_timestamp",
)


class FirstBookings(AppendJob):
    """Appends the first valid row for each booking id and drops all duplicates, however late they arrive.

    `dropDuplicates` would keep an arbitrary row within a batch and shuffle all duplicates of an id to one task.
    Instead, the state is a running count per id: an id is new if its count in this batch equals that count.
    Both the count and the first-row selection use partial aggregation to combine duplicates before the shuffle.
    """

    feeds = (BOOKINGS,)
    reads_in_order = ("booking_id", *_ARRIVAL_ORDER_COLUMNS, *_VALUE_COLUMNS)

    def changes(self, bookings_df: DataFrame) -> DataFrame:
        """Union the incoming records (`row`) with one running count per booking id (`rows_so_far`)."""
        incoming_df = bookings_df.select(
            "booking_id", struct(*_ARRIVAL_ORDER_COLUMNS, *_VALUE_COLUMNS).alias("row")
        )
        counts_df = bookings_df.groupBy("booking_id").agg(
            count("*").alias("rows_so_far")
        )
        return incoming_df.unionByName(counts_df, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the first row for each new booking id."""
        is_new = count("row") == F.max("rows_so_far")
        ids_df = batch_df.groupBy("booking_id").agg(
            F.min("row").alias("first"), is_new.alias("is_new")
        )
        new_df = ids_df.filter("is_new").select(
            "booking_id", *(f"first.{c}" for c in (*_VALUE_COLUMNS, "ingested_at"))
        )
        self.table.append(new_df, batch_id)


def stream_booking_dedup(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Stream bookings in arrival order and keep the first valid row for each booking id."""
    return FirstBookings(spark, keep_in).backfill(Tables(spark, data_dir))
