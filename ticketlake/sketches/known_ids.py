"""Check new booking IDs against a Bloom filter of historical IDs, so that few need an exact lookup."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from ticketlake.operators.layers import to_bronze
from ticketlake.plans.feeds import BOOKINGS
from ticketlake.sources.scratch import resolve_output_folder
from ticketlake.sources.staged import SnapshotTable
from ticketlake.tables import Tables

# A block is eight 64-bit words and an ID sets one bit in each. 16 bits per ID gives about 0.1% false positives.
_WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))
_IDS_PER_BLOCK = 32


class IdBloomFilter:
    """A split-block Bloom filter stored as a table with one row per block.

    The filter is built with an aggregation and probed with a join, so it never has to fit in the
    memory of one process. The IDs themselves are not stored.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = SnapshotTable(spark, path)

    def build(self, df: DataFrame, column: str) -> None:
        """Build and persist the filter from a column's non-null values. Empty blocks are omitted."""
        ids = df.filter(col(column).isNotNull())
        num_blocks = max(1, math.ceil(ids.count() / _IDS_PER_BLOCK))
        word_aggs = (
            bit_or(mask).alias(word) for word, mask in _bit_masks(column).items()
        )
        blocks = ids.groupBy(_block_index(column, num_blocks).alias("block")).agg(
            *word_aggs
        )
        self.table.replace(blocks.withColumn("block_count", lit(num_blocks)))

    def screen(self, df: DataFrame, column: str) -> DataFrame:
        """Probe the filter and add a `maybe_known` column, with rare false positives and no false negatives."""
        blocks = self.table.read()
        (num_blocks,) = blocks.select("block_count").first() or (1,)
        all_bits_set = reduce(
            operator.and_,
            (
                col(word).bitwiseAND(mask) != 0
                for word, mask in _bit_masks(column).items()
            ),
        )
        joined = df.withColumn("block", _block_index(column, num_blocks)).join(
            blocks, "block", "left"
        )
        return joined.select(
            *df.columns, coalesce(all_bits_set, lit(False)).alias("maybe_known")
        )


def _block_index(column: str, num_blocks: int) -> Column:
    return pmod(xxhash64(column), lit(num_blocks))


def _bit_masks(column: str) -> dict[str, Column]:
    """Return a value's single-bit mask for each word, selected by six bits of a second hash."""
    bit_hash = xxhash64(lit("bits"), column)
    one = lit(1).cast("bigint")
    return {
        word: call_function(
            "shiftleft", one, shiftright(bit_hash, 6 * index).bitwiseAND(63).cast("int")
        )
        for index, word in enumerate(_WORD_COLUMNS)
    }


def approx_known_bookings(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Persist a Bloom filter of bronze booking IDs and flag newly landed IDs that may already exist."""
    tables = Tables(spark, data_dir)
    bloom_filter = IdBloomFilter(
        spark, resolve_output_folder(spark, keep_in, "known-ids")
    )
    bloom_filter.build(tables.bronze(BOOKINGS), "booking_id")
    landed = to_bronze(tables.landed(BOOKINGS), BOOKINGS).filter(
        col("booking_id").isNotNull()
    )
    return bloom_filter.screen(
        landed.groupBy("booking_id").agg(count("*").alias("messages")), "booking_id"
    )
