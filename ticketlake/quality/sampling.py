"""Stratified sampling of messages by movie, avoiding the bias of inspecting only the first rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, lit, xxhash64

from ticketlake.operators.frames import top_rows_per_group
from ticketlake.plans.feeds import BOOKINGS
from ticketlake.tables import Tables

_SAMPLING_KEYS = ("movie", "msg_partition", "msg_offset")


def sample_per_movie(
    bookings: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` distinct messages per movie, weighting each by how many it represents.

    Selecting the lowest hashes makes the sample uniform, independent of row order,
    and deterministic across task retries.
    """
    messages = bookings.select(*_SAMPLING_KEYS).distinct()
    hash_order = [xxhash64(lit(seed), *_SAMPLING_KEYS), *map(col, _SAMPLING_KEYS)]
    sampled = top_rows_per_group(messages, ["movie"], hash_order, sample_size)
    stratum_sizes = messages.groupBy("movie").agg(count("*").alias("movie_units"))
    weight = col("movie_units") / least("movie_units", lit(sample_size))
    return sampled.join(stratum_sizes, "movie").select(
        *_SAMPLING_KEYS, "movie_units", weight.alias("weight")
    )


def stratified_booking_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 20 messages per movie."""
    return sample_per_movie(Tables(spark, data_dir).sales(BOOKINGS))
