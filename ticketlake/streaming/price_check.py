"""Alerts on incoming bookings whose price is far from the movie's median price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ticketlake.operators.joins import prepare_lookup
from ticketlake.operators.quantiles import exact_percentiles
from ticketlake.plans.feeds import BOOKINGS
from ticketlake.plans.layers import LANDING
from ticketlake.sources.broker import Broker
from ticketlake.sources.lake import Lake
from ticketlake.sources.pace import LIVE, Pace
from ticketlake.sources.staged import SnapshotTable
from ticketlake.streaming.job import AppendJob
from ticketlake.streaming.runner import StreamGroup
from ticketlake.tables import Tables

# A price above or below the median by more than this factor raises an alert.
ALERT_FACTOR = 2


class PriceAlerts(AppendJob):
    """Checks landed bookings against baseline median prices, which are computed once and never updated."""

    feeds = (BOOKINGS,)
    layer = LANDING

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.usual_prices = SnapshotTable(spark, f"{self.folder}/usual_prices")

    def learn(self, history_df: DataFrame) -> None:
        """Compute and store each movie's median price, unless the baseline already exists."""
        if not self.usual_prices.exists():
            medians = exact_percentiles(history_df, ["movie"], "price", usual_price=50)
            self.usual_prices.replace(medians.select("movie", "usual_price"))

    def changes(self, bookings: DataFrame) -> DataFrame:
        """Return the bookings that raise an alert. Movies with no price history are skipped."""
        price = col("price").cast("bigint")
        median = col("usual_price").cast("bigint")
        alert = when(price > median * ALERT_FACTOR, "high").when(
            price * ALERT_FACTOR < median, "low"
        )
        return (
            bookings.join(prepare_lookup(self.usual_prices.read()), "movie")
            .select(
                "msg_partition",
                "msg_offset",
                "booking_id",
                "movie",
                "price",
                "usual_price",
                alert.alias("alert"),
            )
            .filter(col("alert").isNotNull())
        )

    def follow(
        self, lake: Lake, broker: Broker | None = None, pace: Pace = LIVE
    ) -> StreamGroup:
        """Compute the baseline from the lake's bronze table on the first start, then stream its landing table."""
        self.learn(Tables(self.spark, lake.root).sales(BOOKINGS))
        return super().follow(lake, broker, pace)

    def backfill(self, tables: Tables) -> DataFrame:
        """Compute the baseline from the stored bronze table, then check the stored landing table."""
        self.learn(tables.sales(BOOKINGS))
        return super().backfill(tables)


def stream_price_check(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Stream landed bookings and return those priced at over twice or under half their movie's median price."""
    return PriceAlerts(spark, keep_in).backfill(Tables(spark, data_dir))
