"""Top-k unseen items per member, computed by block matrix multiplication."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from ticketlake.functions.numbers import sum_or_zero
from ticketlake.operators.frames import top_rows_per_group
from ticketlake.operators.sparse import make_sparse_multiplier
from ticketlake.sources.scratch import materialize_with_metrics


def rank_unseen_items(
    memberships: DataFrame,
    items: DataFrame,
    boosts: DataFrame,
    top_k: int,
    rows_per_shard: int = 250_000,
    boosts_per_tile: int = 2_000_000,
) -> DataFrame:
    """Return `member`, `row_rank`, `item` and `score` for each member's exact `top_k` unseen items.

    `memberships` holds distinct (`member`, `item`) rows. `items` holds (`item`, `appeal`), numbered from 0
    by descending appeal; score ties go to the lower item number. A score is the item's appeal (its base
    score) plus its positive (`source`, `item`, `boost`) entries in `boosts` whose source the member has.

    Joining memberships to boosts would shuffle a row for every boost of every membership. Instead,
    members are hashed into shards and items are assigned round-robin to tiles. Each task sums the boosts
    of one tile for one shard and emits only each member's top items.
    """
    item_counts = memberships.groupBy("member").count()
    row_count, max_seen_items = item_counts.agg(
        sum_or_zero("count"), zeroifnull(F.max("count"))
    ).first()
    boosts_by_item = boosts.groupBy("item").agg(
        collect_list(struct("source", "boost")).alias("received")
    )
    # Prune unboosted items that rank too low by appeal to reach any member's top k.
    candidates, metrics = materialize_with_metrics(
        items.join(boosts_by_item, "item", "left")
        .filter(col("received").isNotNull() | (col("item") < max_seen_items + top_k))
        .select(
            "item",
            "appeal",
            col("received.source").alias("sources"),
            col("received.boost").alias("boosts"),
        ),
        size=sum_or_zero(zeroifnull(array_size("sources")) + 1),
    )
    shard_count = max(1, math.ceil(row_count / rows_per_shard))
    tile_count = max(1, math.ceil(metrics["size"] / boosts_per_tile))

    def explode_range(stop: int) -> Column:
        return explode(sequence(lit(0), lit(stop - 1)))

    def group_by_block(df: DataFrame, shard: Column, tile: Column) -> GroupedData:
        block = (col("shard") * tile_count + col("tile")).cast("bigint").alias("block")
        return (
            df.withColumn("shard", shard)
            .withColumn("tile", tile)
            .select(block, *df.columns)
            .groupBy("block")
        )

    membership_blocks = group_by_block(
        memberships,
        pmod(xxhash64("member"), lit(shard_count)),
        explode_range(tile_count),
    )
    candidate_blocks = group_by_block(
        candidates, explode_range(shard_count), col("item") % tile_count
    )
    member_type = memberships.schema["member"].dataType.simpleString()
    scored = (
        membership_blocks.cogroup(candidate_blocks)
        .applyInArrow(
            _make_block_ranker(top_k),
            f"member {member_type}, best array<struct<item: bigint, score: double>>",
        )
        .select("member", inline("best"))
    )
    top_items = top_rows_per_group(
        scored, ["member"], [desc("score"), asc("item")], top_k
    )
    return top_items.select("member", "row_rank", "item", "score")


def _make_block_ranker(top_k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Return a function that selects a tile's `top_k` unseen items for every member of a shard."""
    multiply = make_sparse_multiplier()

    def rank_block(memberships: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("item")
        items = candidates["item"].to_numpy().astype(np.int64)
        base_scores = candidates["appeal"].to_numpy()
        sources, boosts = (
            candidates[name].combine_chunks() for name in ("sources", "boosts")
        )
        encoded = memberships["member"].dictionary_encode().combine_chunks()
        members = encoded.indices.to_numpy()
        item_indices = np.arange(len(items))

        # The top (seen + k) items by appeal include enough unseen ones, so anything scoring below them all is pruned.
        shortlist_sizes = np.minimum(np.bincount(members) + top_k, len(items))
        shortlist_members = np.repeat(np.arange(len(shortlist_sizes)), shortlist_sizes)
        shortlist_indices = np.arange(len(shortlist_members)) - np.searchsorted(
            shortlist_members, shortlist_members
        )
        # Negative source ids add the shortlisted items with a zero boost; a self-boost of -inf excludes seen items.
        left = (
            np.r_[members, shortlist_members],
            np.r_[memberships["item"].to_numpy(), ~shortlist_indices],
        )
        right = (
            np.r_[sources.flatten().to_numpy(), ~item_indices, items],
            np.r_[
                sources.value_parent_indices().to_numpy(), item_indices, item_indices
            ],
            np.r_[
                boosts.flatten().to_numpy(),
                np.zeros(len(items)),
                np.full(len(items), -np.inf),
            ],
        )
        top_k_chunks = []
        for member, item_index, boost in multiply(left, right):
            score = base_scores[item_index] + boost
            order = np.flatnonzero(score >= base_scores[shortlist_sizes[member] - 1])
            order = order[np.lexsort((-score[order], member[order]))]
            order = order[
                np.arange(len(order)) - np.searchsorted(member[order], member[order])
                < top_k
            ]
            top_k_chunks.append((member[order], items[item_index[order]], score[order]))
        member, item, score = map(np.concatenate, zip(*top_k_chunks))
        offsets = np.searchsorted(member, np.arange(len(shortlist_sizes) + 1))
        top_items = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays([item, score], ["item", "score"])
        )
        return pa.table({"member": encoded.dictionary, "best": top_items})

    return rank_block
