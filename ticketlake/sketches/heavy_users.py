"""Single-pass detection of heavy hitters (resellers and box-office accounts) without counting every user."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

from ticketlake.plans.feeds import BOOKINGS
from ticketlake.tables import Tables

# Per-task sketches are first merged into this many groups to bound the fan-in of the final merge.
_MERGE_GROUPS = 256


def find_heavy_users(bookings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every user with at least `min_share` of all bookings, and none with less than half of that.

    A frequent-items sketch tracking m users over n bookings has a count error of at most 3.5 * n / m. It is
    sized to keep the error below 0.25 * min_share * n, and the reporting threshold is 0.75 * min_share * n.
    """
    max_items_tracked = lit(math.ceil(16 / min_share))
    sketch = call_function(
        "approx_top_k_accumulate", col("user_name"), max_items_tracked
    )
    partial_sketches = (
        bookings.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("n"))
    )
    # Group by a dummy key: Spark fails when combining zero sketches, as a global aggregation would in an empty task.
    merged = partial_sketches.groupBy(col("n") > 0).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("n").alias("all_bookings"),
    )
    top_users = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / min_share))
    )
    counts = merged.select(
        inline(top_users).alias("user_name", "approx_bookings"), "all_bookings"
    )
    return counts.filter(
        col("approx_bookings") >= col("all_bookings") * (0.75 * min_share)
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users who account for at least 0.2% of all bookings, using approximate counts."""
    return find_heavy_users(Tables(spark, data_dir).sales(BOOKINGS))
