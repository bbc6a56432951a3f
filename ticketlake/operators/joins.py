"""Helpers for joining a large DataFrame to a lookup table whose size is not known in advance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length
from pyspark.sql.types import BinaryType, StringType

from ticketlake.functions.numbers import sum_or_zero
from ticketlake.sources.scratch import materialize_with_metrics

# Session config key and default for the broadcast threshold, in measured bytes of the lookup table.
BROADCAST_LIMIT_SETTING = "spark.ticketlake.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20

_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 16


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize a flat lookup table and add a broadcast hint if its measured size allows.

    Broadcasting a small lookup avoids shuffling the other side. With a large lookup both sides get a
    new shuffle, which lets adaptive query execution (AQE) split a skewed key across tasks. AQE cannot
    apply this skew join optimization when one side comes directly from an aggregation.
    """
    materialized, metrics = materialize_with_metrics(df, size=estimate_total_bytes(df))
    return broadcast_if_small(materialized, metrics["size"])


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates a flat DataFrame's memory use in a broadcast join."""
    variable_width_columns = (
        field.name
        for field in df.schema
        if isinstance(field.dataType, (StringType, BinaryType))
    )
    fixed_bytes = lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)).cast(
        "bigint"
    )
    return sum_or_zero(
        sum(
            (coalesce(octet_length(name), lit(0)) for name in variable_width_columns),
            fixed_bytes,
        )
    )


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint to `df` if `size_bytes` is within the session's threshold."""
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    return broadcast(df) if size_bytes <= threshold else df
