"""Approximate median and tail percentiles of sale amounts, which the gold layer's averages do not capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from ticketlake.plans.feeds import Feed
from ticketlake.sketches.merging import coalesce_for_merge
from ticketlake.tables import Tables, union_across_feeds

_PERCENTS = (50, 90, 99)
# The rank error of an estimate over n values is at most n / _ACCURACY.
_ACCURACY = 4000


def hourly_quantiles(sales: DataFrame, feed: Feed) -> DataFrame:
    """Compute the exact sale count and approximate amount percentiles for each hour of the day."""
    quantiles = percentile_approx(
        feed.amount, [percent / 100 for percent in _PERCENTS], _ACCURACY
    )
    return (
        coalesce_for_merge(sales)
        .groupBy(col(feed.time_part("hour")).alias("sale_hour"))
        .agg(
            count("*").alias("row_count"),
            *(
                quantiles[index].alias(f"p{percent}_amount")
                for index, percent in enumerate(_PERCENTS)
            ),
        )
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentile of sale amounts per feed and hour of the day."""
    return union_across_feeds(Tables(spark, data_dir).sales, hourly_quantiles)
