"""Detect offsets missing from every layer. Landing continues after broker data loss, so only this reveals it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_or,
    bitwise_not,
    call_function,
    col,
    getbit,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    transform,
    when,
)

from ticketlake.operators.frames import union_all
from ticketlake.operators.running import max_before, with_running_aggregates
from ticketlake.plans.feeds import FEEDS
from ticketlake.tables import Tables

_PARTITION_KEYS = ["topic", "msg_partition"]
_ALL_PRESENT = -1


def find_missing_ranges(offsets: DataFrame) -> DataFrame:
    """Return one row per range of missing offsets between two existing offsets in a partition.

    Offsets are packed into 64-bit bitmaps before the first shuffle, which also deduplicates them.
    """
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), col("msg_offset").bitwiseAND(63).cast("int")
    )
    bitmaps = offsets.groupBy(
        *_PARTITION_KEYS, col("msg_offset").bitwiseAND(-64).alias("base")
    ).agg(bit_or(bit_mask).alias("bits"))
    runs = bitmaps.select(
        *_PARTITION_KEYS, inline(_set_bit_ranges(col("base"), col("bits")))
    )
    gaps = with_running_aggregates(
        runs, _PARTITION_KEYS, ["run_start"], previous_end=max_before("run_end")
    ).select(
        *_PARTITION_KEYS,
        (col("previous_end") + 1).alias("gap_start"),
        (col("run_start") - 1).alias("gap_end"),
        (col("run_start") - col("previous_end") - 1).alias("missing_offsets"),
    )
    return gaps.filter(col("missing_offsets") > 0)


def _set_bit_ranges(base_offset: Column, bitmap: Column) -> Column:
    """Return the first and last offset of every run of set bits."""

    def to_offsets(edge_mask: Column, position_if_full: int) -> Column:
        positions = F.filter(
            sequence(lit(0), lit(63)), lambda position: getbit(edge_mask, position) == 1
        )
        positions = when(
            bitmap == _ALL_PRESENT, array(lit(position_if_full))
        ).otherwise(positions)
        return transform(positions, lambda position: base_offset + position)

    start_mask = bitmap.bitwiseAND(bitwise_not(shiftleft(bitmap, 1)))
    end_mask = bitmap.bitwiseAND(bitwise_not(shiftrightunsigned(bitmap, 1)))
    return arrays_zip(
        to_offsets(start_mask, 0).alias("run_start"),
        to_offsets(end_mask, 63).alias("run_end"),
    )


def lost_offsets(records: DataFrame, tables: Tables) -> DataFrame:
    """Return the offset ranges that appear in none of the given broker records, landing or bronze."""
    layers = [records, *map(tables.landed, FEEDS), *map(tables.bronze, FEEDS)]
    return find_missing_ranges(
        union_all(layer.select(*_PARTITION_KEYS, "msg_offset") for layer in layers)
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges that are neither on the broker nor in landing or bronze."""
    tables = Tables(spark, data_dir)
    return lost_offsets(tables.records(), tables)
