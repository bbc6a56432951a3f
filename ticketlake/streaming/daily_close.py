"""Finalize daily revenue per city and route late-arriving bookings to a separate table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date, unix_micros, when

from ticketlake.errors import UsageError
from ticketlake.functions.numbers import sum_or_null_on_overflow
from ticketlake.functions.times import DAY, HOUR, to_micros, utc_date
from ticketlake.plans.feeds import BOOKINGS
from ticketlake.sources.scratch import materialize_with_metrics
from ticketlake.sources.staged import BatchTable, SnapshotTable
from ticketlake.streaming.job import StreamJob
from ticketlake.tables import Tables

# How long after a day ends its bookings are still accepted.
GRACE_PERIOD = 6 * HOUR

_KEYS = ("booking_date", "city")
# Sentinel batch id used to close any days still open when the input ends.
_END_OF_INPUT = 2**63 - 1


class DailyClose(StreamJob):
    """Aggregates revenue per day and city. Totals are immutable once the day is closed.

    Days close based on the latest `ingested_at` seen rather than an event-time watermark, which a single
    future-dated booking could advance past every open day. The job maintains three tables: totals for
    open days (`table`), totals for closed days (`closed`) and the late-arriving bookings (`late`).
    """

    feeds = (BOOKINGS,)
    reads_in_order = (*BOOKINGS.payload_types, "total_amount", "ingested_at")

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.table = SnapshotTable(spark, self.target.table)
        self.closed = BatchTable(spark, f"{self.folder}/closed")
        self.late = BatchTable(spark, f"{self.folder}/late")

    def changes(self, bookings_df: DataFrame) -> DataFrame:
        """Drop bookings with a null timestamp and add `booking_date`."""
        return bookings_df.filter(col("booking_timestamp").isNotNull()).select(
            utc_date("booking_timestamp").alias("booking_date"), *self.reads_in_order
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append late rows to `late`, add the rest to the open totals and close days past their grace period."""
        if self.closed.has(_END_OF_INPUT):
            raise UsageError(
                f"all days in {self.folder} were closed for good; use a new folder for more input"
            )
        is_late = unix_micros("ingested_at") >= _day_close_time_micros()
        self.late.append(batch_df.filter(is_late), batch_id)

        partial_totals_df = batch_df.select(
            *_KEYS,
            when(~is_late, lit(1).cast("bigint")).alias("closed_bookings"),
            when(~is_late, col("total_amount")).otherwise(0).alias("closed_revenue"),
            col("ingested_at").alias("last_arrival"),
        )
        if self.table.exists():
            partial_totals_df = partial_totals_df.unionByName(self.table.read())
        totals_df = partial_totals_df.groupBy(*_KEYS).agg(
            F.sum("closed_bookings").alias("closed_bookings"),
            sum_or_null_on_overflow("closed_revenue").alias("closed_revenue"),
            F.max("last_arrival").alias("last_arrival"),
        )
        totals_df, metrics = materialize_with_metrics(
            totals_df, clock=F.max(unix_micros("last_arrival"))
        )
        totals_df = totals_df.filter(col("closed_bookings").isNotNull())
        should_close = _day_close_time_micros() <= lit(metrics["clock"])
        self.closed.append(totals_df.filter(should_close), batch_id)
        self.table.replace(totals_df.filter(~should_close), batch_id)

    def close_all(self) -> None:
        """Close all remaining open days once the input has ended."""
        self.closed.append(self.table.read(), _END_OF_INPUT)

    def read(self) -> DataFrame:
        """Return the closed totals and late-booking totals per day and city."""
        measures = (
            "closed_bookings",
            "closed_revenue",
            "late_bookings",
            "late_revenue",
        )
        zero = lit(0)
        closed_df = self.closed.read().select(
            *_KEYS, "closed_bookings", "closed_revenue", zero, zero
        )
        late_df = self.late.read().select(*_KEYS, zero, zero, lit(1), "total_amount")
        combined_df = closed_df.union(late_df).toDF(*_KEYS, *measures)
        return combined_df.groupBy(*_KEYS).agg(
            *(sum_or_null_on_overflow(name).alias(name) for name in measures)
        )


def _day_close_time_micros() -> Column:
    return unix_date("booking_date") * to_micros(DAY) + to_micros(DAY + GRACE_PERIOD)


def stream_daily_close(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Stream bookings in arrival order, closing each day six hours after it ends."""
    finalizer = DailyClose(spark, keep_in)
    finalizer.backfill(Tables(spark, data_dir))
    finalizer.close_all()
    return finalizer.read()
