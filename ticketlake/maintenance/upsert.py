"""Upsert resent and corrected bookings to maintain one current row per booking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from ticketlake.operators.layers import clean_names, to_bronze, filter_valid_sales
from ticketlake.plans.feeds import BOOKINGS
from ticketlake.sources.scratch import (
    resolve_output_folder,
    create_scratch_folder,
    store,
)
from ticketlake.sources.staged import KeyedTable
from ticketlake.tables import Tables

# Deduplication keeps the row per id that sorts last by these columns; "landed" sorts after "bronze".
_PRECEDENCE = (
    "kafka_timestamp",
    "msg_partition",
    "msg_offset",
    "origin",
    "ingested_at",
)
_VALUE_COLUMNS = (
    "user_name",
    "movie",
    "city",
    "seats",
    "price",
    "total_amount",
    "booking_timestamp",
)


class CurrentBookings:
    """The latest valid row for each booking id. Merges are idempotent and independent of batching and order.

    A merge writes only new or more recent rows, and is atomic for readers.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = KeyedTable(spark, path, ["booking_id"])

    def merge_bronze(self, bronze: DataFrame) -> None:
        """Merge parsed rows, such as the initial historical load."""
        self._merge(_get_latest_per_id(bronze, "bronze"))

    def merge_landed(self, landed: DataFrame) -> None:
        """Merge messages that have not reached bronze yet."""
        parsed_df = to_bronze(landed, BOOKINGS).withColumn(
            "ingested_at", lit(None).cast("timestamp")
        )
        self._merge(_get_latest_per_id(parsed_df, "landed"))

    def read(self) -> DataFrame:
        """Return the current row for each booking, including its `origin`."""
        return self.table.read().select(
            "booking_id", *_VALUE_COLUMNS, "kafka_timestamp", "origin"
        )

    def _merge(self, incoming_df: DataFrame) -> None:
        if not self.table.exists():
            self.table.upsert(incoming_df)
            return
        with create_scratch_folder(self.spark, "incoming") as path:
            # Stage the rows so Spark knows their size and can broadcast a small set of ids instead of shuffling the table.
            incoming_df = store(incoming_df, path)
            existing_df = self.table.read().join(incoming_df, "booking_id", "left_semi")
            existing_df = existing_df.select(
                "booking_id", struct(*_PRECEDENCE).alias("stored")
            )
            is_newer = col("stored").isNull() | (struct(*_PRECEDENCE) > col("stored"))
            self.table.upsert(
                incoming_df.join(existing_df, "booking_id", "left")
                .filter(is_newer)
                .drop("stored")
            )


def _get_latest_per_id(bronze: DataFrame, origin: str) -> DataFrame:
    sales = filter_valid_sales(bronze, BOOKINGS).withColumn("origin", lit(origin))
    latest_df = sales.groupBy("booking_id").agg(
        F.max(struct(*_PRECEDENCE, *_VALUE_COLUMNS)).alias("latest")
    )
    return clean_names(latest_df.select("booking_id", "latest.*"), BOOKINGS)


def booking_upsert(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Load the current bookings from bronze, upsert the newly landed messages and return the table."""
    tables = Tables(spark, data_dir)
    current_bookings = CurrentBookings(
        spark, resolve_output_folder(spark, keep_in, "current-bookings")
    )
    current_bookings.merge_bronze(tables.bronze(BOOKINGS))
    current_bookings.merge_landed(tables.landed(BOOKINGS))
    return current_bookings.read()
