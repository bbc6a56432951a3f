"""Per-movie price outlier detection for bookings that pass validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ticketlake.operators.joins import prepare_lookup
from ticketlake.operators.quantiles import exact_percentiles
from ticketlake.plans.feeds import BOOKINGS
from ticketlake.tables import Tables


def find_price_outliers(bookings: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return bookings priced more than `iqr_multiplier` * IQR outside their movie's exact quartiles."""
    quartiles = exact_percentiles(
        bookings, ["movie"], "price", q1_price=25, q3_price=75
    )
    q1, q3 = col("q1_price"), col("q3_price")
    margin = (q3 - q1).cast("bigint") * iqr_multiplier
    return (
        bookings.join(prepare_lookup(quartiles), "movie")
        .filter(~col("price").between(q1 - margin, q3 + margin))
        .select("booking_id", "movie", "price", q1, q3)
    )


def booking_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the valid bookings whose price is an extreme outlier for their movie."""
    return find_price_outliers(Tables(spark, data_dir).sales(BOOKINGS))
