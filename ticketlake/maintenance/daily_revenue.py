"""Daily revenue per movie, refreshed incrementally with new and late-arriving bookings."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count_if, lit, unix_date, when

from ticketlake.functions.numbers import sum_or_null_on_overflow
from ticketlake.functions.times import utc_date
from ticketlake.operators.layers import clean_sales
from ticketlake.plans.feeds import BOOKINGS
from ticketlake.plans.layers import BRONZE
from ticketlake.sources.lake import StreamTarget
from ticketlake.sources.pace import IMMEDIATE
from ticketlake.sources.parquet import ParquetSource
from ticketlake.sources.scratch import resolve_output_folder, materialize_with_metrics
from ticketlake.sources.staged import DayTable
from ticketlake.streaming.guards import require_matching_checkpoint, require_same_input
from ticketlake.tables import Tables

FIRST_LOAD_UNTIL = datetime(2026, 3, 23, tzinfo=timezone.utc)

_KEYS = ("booking_date", "movie")
_COLUMNS = {
    "booking_date": "date",
    "movie": "string",
    "total_bookings": "bigint",
    "total_revenue": "bigint",
    "refreshed": "boolean",
}


class DailyRevenue:
    """Bookings and revenue per movie, partitioned by day. Bookings with a null timestamp get their own partition.

    A checkpoint tracks processed bronze files, so a refresh is idempotent and reads only new files,
    regardless of their event times. A rebuilt bronze table is rejected. The initial load is
    version 0 of the table, and the increment from batch n is version n + 1.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.target = StreamTarget.under(folder)
        self.table = DayTable(spark, self.target.table, "booking_date", _COLUMNS)

    def refresh(
        self, bronze: ParquetSource, initial_load_cutoff: datetime | None = None
    ) -> None:
        """Add unprocessed bookings to the totals, rewriting only the affected partitions.

        A new table is first loaded with the rows ingested into bronze before `initial_load_cutoff` (all
        rows by default). Every row in a partition rewritten after that has `refreshed` set.
        """
        bookings = clean_sales(bronze.stream(IMMEDIATE), BOOKINGS).select(
            utc_date("booking_timestamp").alias("booking_date"),
            "movie",
            lit(1).alias("total_bookings"),
            col("total_amount").alias("total_revenue"),
            (
                col("ingested_at") < initial_load_cutoff
                if initial_load_cutoff
                else lit(True)
            ).alias("early"),
        )
        latest_version = self.table.latest()
        require_matching_checkpoint(
            bronze.spark, self.target, latest_version and latest_version - 1
        )
        require_same_input(self.target, bronze)
        writer = bookings.writeStream.foreachBatch(self._add).trigger(availableNow=True)
        writer.start(checkpointLocation=self.target.checkpoint).awaitTermination()

    def read(self) -> DataFrame:
        """Return the totals per day and movie."""
        return self.table.read()

    def _add(self, bookings: DataFrame, batch_id: int) -> None:
        day = unix_date("booking_date")
        is_incremental = ~col("early") | lit(batch_id > 0)
        totals, metrics = materialize_with_metrics(
            _sum_by_keys(bookings, "early"),
            days=collect_set(when(is_incremental, day)),
            undated=count_if(is_incremental & day.isNull()) > 0,
        )
        if batch_id == 0:
            self._store(totals.filter(~is_incremental), version=0)
        if metrics["days"] or metrics["undated"]:
            existing_totals = self.read().filter(
                day.isin(list(metrics["days"]))
                | (day.isNull() & lit(metrics["undated"]))
            )
            self._store(
                totals.filter(is_incremental).unionByName(
                    existing_totals, allowMissingColumns=True
                ),
                batch_id + 1,
            )

    def _store(self, totals: DataFrame, version: int) -> None:
        """Sum partial totals and write one file per day. The input has at most three rows per day and movie."""
        partitioned_df = totals.repartition(
            totals.sparkSession.sparkContext.defaultParallelism, "booking_date"
        )
        self.table.replace_days(
            _sum_by_keys(partitioned_df).withColumn("refreshed", lit(version > 0)),
            version,
        )


def _sum_by_keys(df: DataFrame, *extra_keys: str) -> DataFrame:
    sums = (
        sum_or_null_on_overflow(name).alias(name)
        for name in ("total_bookings", "total_revenue")
    )
    return df.groupBy(*_KEYS, *extra_keys).agg(*sums)


def daily_gold_late_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = FIRST_LOAD_UNTIL,
    keep_in: str | None = None,
) -> DataFrame:
    """Load daily revenue as of the cutoff, refresh it with all later arrivals and return the table."""
    daily_revenue = DailyRevenue(
        spark, resolve_output_folder(spark, keep_in, "daily-revenue")
    )
    daily_revenue.refresh(Tables(spark, data_dir).source(BRONZE, BOOKINGS), cutoff)
    return daily_revenue.read()
