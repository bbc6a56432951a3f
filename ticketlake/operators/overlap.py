"""Item co-occurrence counts (shared members per item pair), computed by block matrix multiplication."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ticketlake.operators.joins import prepare_lookup
from ticketlake.operators.sparse import make_sparse_multiplier


def count_shared_members(
    memberships: DataFrame,
    item_count: int,
    row_count: int,
    items_per_tile: int = 1024,
    rows_per_block: int = 250_000,
) -> DataFrame:
    """Count the `shared` members of each pair `item_a` < `item_b`, omitting pairs that have none.

    `memberships` holds `row_count` distinct (`member`, `item`) rows for `item_count` items. A self-join
    would emit a row for every item pair of every member. Instead, members are hashed into shards, and
    each task multiplies a shard's sparse binary matrix by its transpose and emits pre-aggregated
    counts. Each row is shuffled once, regardless of catalogue size. The exception is a member with more
    than `items_per_tile` items: those are hashed into tiles and replicated once per tile, so each task
    processes a bounded block of two tiles even when members or items are skewed.
    """
    shard_count = max(1, math.ceil(row_count / rows_per_block))
    multiply = make_sparse_multiplier()

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(batches)
        encoded = {
            name: block[name].dictionary_encode().combine_chunks()
            for name in ("member", "item")
        }
        members, items = (column.indices.to_numpy() for column in encoded.values())
        item_dictionary = encoded["item"].dictionary
        tile, low_tile, high_tile = (
            block[name].to_numpy() for name in ("tile", "low_tile", "high_tile")
        )
        is_low = tile == low_tile
        is_high = tile == high_tile
        chunks = multiply(
            (items[is_low], members[is_low]),
            (members[is_high], items[is_high], np.ones(is_high.sum())),
        )
        for first, second, counts in chunks:
            mask = (first < second) | (low_tile[0] != high_tile[0])
            pairs = [
                item_dictionary.take(first[mask]),
                item_dictionary.take(second[mask]),
                counts[mask].astype(np.int64),
            ]
            yield pa.record_batch(pairs, ["first", "second", "shared"])

    blocks = (
        _with_tile_counts(memberships, item_count, items_per_tile)
        .select(
            "*",
            pmod(xxhash64("member"), lit(shard_count)).alias("shard"),
            pmod(xxhash64("item"), "tiles").alias("tile"),
            explode(sequence(lit(0), col("tiles") - 1)).alias("other_tile"),
        )
        .withColumns(
            {
                "low_tile": least("tile", "other_tile"),
                "high_tile": greatest("tile", "other_tile"),
            }
        )
    )
    item_type = memberships.schema["item"].dataType.simpleString()
    return (
        blocks.drop("other_tile")
        .groupBy("shard", "tiles", "low_tile", "high_tile")
        .applyInArrow(
            count_pairs, f"first {item_type}, second {item_type}, shared bigint"
        )
        .groupBy(
            least("first", "second").alias("item_a"),
            greatest("first", "second").alias("item_b"),
        )
        .agg(F.sum("shared").alias("shared"))
    )


def _with_tile_counts(
    memberships: DataFrame, item_count: int, items_per_tile: int
) -> DataFrame:
    """Return `member`, `item` and the number of `tiles` needed for that member's items."""
    if item_count <= items_per_tile:
        return memberships.select("member", "item", lit(1).alias("tiles"))
    tile_counts = memberships.groupBy("member").agg(
        ceil(count("*") / items_per_tile).alias("tiles")
    )
    skewed_members = prepare_lookup(tile_counts.filter(col("tiles") > 1))
    return (
        memberships.select("member", "item")
        .join(skewed_members, "member", "left")
        .fillna({"tiles": 1})
    )
