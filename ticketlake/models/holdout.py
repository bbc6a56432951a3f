"""Time-based train/test split for model evaluation."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, unix_micros

from ticketlake.functions.times import DAY, to_micros

DEFAULT_CUTOFF = datetime(2026, 3, 16, tzinfo=timezone.utc)
HORIZON = 14 * DAY


def sent_before(cutoff: datetime) -> Column:
    """Return whether a sale reached the broker before `cutoff`. Producer timestamps could leak future data."""
    return col("kafka_timestamp") < lit(cutoff)


def age_in_days(as_of: datetime) -> Column:
    """Return the fractional days from a sale's broker timestamp to `as_of`."""
    return (unix_micros(lit(as_of)) - unix_micros("kafka_timestamp")) / to_micros(DAY)
