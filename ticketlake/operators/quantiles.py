"""Exact percentiles per group, without sorting a group or collecting it into one partition.

A percentile is a position among the values in a range, which initially covers the whole group. Each
pass builds a histogram of the range with a bounded number of buckets and narrows the range to the
bucket containing that position, until a single value remains. Only bucket counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    log1p,
    signum,
    when,
)

from ticketlake.functions.numbers import floor_div
from ticketlake.operators.joins import broadcast_if_small, estimate_total_bytes
from ticketlake.sources.scratch import materialize_with_metrics

# The first pass uses logarithmic buckets. Values up to roughly this limit each get their own bucket.
_RESOLUTION = 1 << 12
# Each later pass splits the remaining range into this many buckets.
_BUCKETS = 1 << 16


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, **percentiles: int
) -> DataFrame:
    """Return one row per group with `row_count` and each requested percentile of a non-null integer column.

    Percentile p is the value at position ceil(p / 100 * n) of the n values in ascending order. The input
    is scanned once for percentile values below 4,000, twice below 250 million, and at most five times.
    """
    values = rows.select(*keys, col(value).cast("bigint").alias("_value"))
    is_unresolved = col("_low") < col("_high")
    ranges = _compute_initial_ranges(values, keys, sorted(set(percentiles.values())))
    while True:
        ranges, metrics = materialize_with_metrics(
            ranges, open=count_if(is_unresolved), size=estimate_total_bytes(ranges)
        )
        if not metrics["open"]:
            break
        unresolved_ranges = broadcast_if_small(
            ranges.filter(is_unresolved), metrics["size"]
        )
        ranges = ranges.filter(~is_unresolved).unionByName(
            _narrow_ranges(values, keys, unresolved_ranges)
        )

    def percentile_value(percent: int) -> Column:
        return F.max(when(col("_percent") == percent, col("_low"))).cast(
            rows.schema[value].dataType
        )

    return ranges.groupBy(*keys, "row_count").agg(
        *(percentile_value(p).alias(name) for name, p in percentiles.items())
    )


def _compute_initial_ranges(
    values: DataFrame, keys: Sequence[str], percentiles: list[int]
) -> DataFrame:
    value = col("_value").cast("double")
    buckets = (
        _build_histogram(
            values, keys, signum(value) * floor(log1p(F.abs(value)) * _RESOLUTION)
        )
        .withColumn("row_count", F.sum("_rows").over(Window.partitionBy(*keys)))
        .withColumn("_percent", explode(lit(percentiles)))
        .withColumn(
            "_position", floor_div(col("row_count") * col("_percent") + 99, 100)
        )
    )
    return _find_target_buckets(buckets, keys)


def _narrow_ranges(
    values: DataFrame, keys: Sequence[str], ranges: DataFrame
) -> DataFrame:
    value = col("_value")
    low = col("_low")
    high = col("_high")
    key_aliases = {key: f"_range_{key}" for key in keys}
    key_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    in_range = values.join(
        ranges.withColumnsRenamed(key_aliases),
        [*key_conditions, value.between(low, high)],
    )
    bucket = floor_div(value - low, floor_div(high - low, _BUCKETS) + 1)
    return _find_target_buckets(
        _build_histogram(
            in_range, [*keys, "row_count", "_percent", "_position"], bucket
        ),
        keys,
    )


def _build_histogram(
    values: DataFrame, group_columns: Sequence[str], bucket: Column
) -> DataFrame:
    """Compute count (`_rows`), min (`_low`), max (`_high`) and preceding count (`_below`) per group and bucket."""
    buckets = values.groupBy(*group_columns, bucket.alias("_bucket")).agg(
        count("*").alias("_rows"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    cumulative_window = Window.partitionBy(*group_columns).orderBy("_low")
    return buckets.withColumn(
        "_below", F.sum("_rows").over(cumulative_window) - col("_rows")
    )


def _find_target_buckets(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find each `_position`'s bucket and its position within it. A first or last position resolves the value."""
    position = col("_position") - col("_below")
    bucket_size = col("_rows")
    low = col("_low")
    high = col("_high")
    return buckets.filter(position.between(1, bucket_size)).select(
        *keys,
        "row_count",
        "_percent",
        position.alias("_position"),
        when(position == bucket_size, high).otherwise(low).alias("_low"),
        when(position == 1, low).otherwise(high).alias("_high"),
    )
