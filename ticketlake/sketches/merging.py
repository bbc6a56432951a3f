"""Limit the fan-in of sketch merges."""

from __future__ import annotations

from pyspark.sql import DataFrame

_MAX_SKETCHES_PER_GROUP = 1 << 14


def coalesce_for_merge(df: DataFrame) -> DataFrame:
    """Cap the number of input partitions without a shuffle.

    Every task sends a full sketch per group to the single task that merges that group. With one task per
    input split, a very large table would produce hundreds of thousands of sketches per group.
    """
    return df.coalesce(_MAX_SKETCHES_PER_GROUP)
