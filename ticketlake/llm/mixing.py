"""Mix sources to target weights by capped water-filling, using only DataFrame functions.

Each source is allocated a share of the word budget proportional to its weight, capped at a maximum
number of epochs. The shortfall from capped sources is redistributed among the others. Each source then
contributes all its documents once per full epoch, plus a seeded sample for the remaining partial epoch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_min,
    array_repeat,
    array_sort,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sign,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ticketlake.errors import UsageError
from ticketlake.operators.joins import prepare_lookup
from ticketlake.operators.running import sum_before, with_running_aggregates
from ticketlake.sources.scratch import materialize, materialize_with_metrics

# Weights keyed by source name, or a sequence assigned round-robin to the sources in name order.
Weights = Mapping[str | None, float] | Sequence[float]

_WORD = r"[^\x20\x09-\x0D]+"
_DRAWS_PER_BUCKET = 256
# A sample within this relative error of its source's target is accepted without further refinement.
_TARGET_TOLERANCE = 0.002


class SourceMix:
    """A sampling plan that sets each document's repeat count so that every source meets its target.

    A document's size is its word count. The word budget is `budget` times the total size of all documents.
    With a sequence of weights, sources are ordered by code point, nulls last. With a mapping, unlisted
    sources have weight 0 and contribute nothing. If every source reaches `max_epochs`, the remaining
    budget is unused. Documents are never split, and sampling depends only on the seed and the rows,
    not on their order or partitioning.

    Null or empty text has size 0, and a source without words has target 0. Null is treated as a separate
    source. Rows with a duplicate id within a source are counted separately and get the same repeat count;
    rows with a null id are sampled by a hash of their text. Other columns are ignored. Empty input
    yields empty output.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: Weights,
        budget: float = 1.0,
        max_epochs: int = 2,
        seed: int = 0,
    ) -> None:
        values = list(weights.values() if isinstance(weights, Mapping) else weights)
        if not values or min(values) < 0 or budget < 0 or max_epochs < 1:
            raise UsageError(
                "a mix needs weights and a budget that are not negative, and at least one epoch"
            )
        self._documents = documents
        self._draw = xxhash64(
            lit(seed), "doc_id", when(col("doc_id").isNull(), col("text"))
        )
        size = zeroifnull(regexp_count("text", lit(_WORD))).cast("bigint")
        self._sized = materialize(
            documents.select(
                "doc_id", "source", size.alias("size"), self._draw.alias("draw")
            )
        )
        sources = self._sized.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            ceil(count("*") / _DRAWS_PER_BUCKET).alias("lots"),
        )
        targets = _with_targets(_with_weights(sources, weights), budget, max_epochs)
        self._plan = prepare_lookup(_with_samples(prepare_lookup(targets), self._sized))

    def allotments(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` (words), `source` and `repeats` per document."""
        joined = self._sized.alias("row").join(
            self._plan.alias("plan"), _source_join_condition("row", "plan")
        )
        repeats = _repeat_count(col("draw"))
        taken = (repeats * col("size")).alias("taken")
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            taken,
            "row.source",
            repeats.alias("repeats"),
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset, with each input row emitted unchanged according to its repeat count."""
        packed = self._documents.select(
            struct("*").alias("document"), "source", self._draw.alias("draw")
        )
        joined = packed.alias("row").join(
            self._plan.alias("plan"), _source_join_condition("row", "plan")
        )
        copies = explode(array_repeat(lit(True), _repeat_count(col("draw"))))
        return joined.select("document", copies).select("document.*")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    indexed = with_running_aggregates(
        sources, [], [asc_nulls_last("source")], place=sum_before(lit(1))
    )
    weight_array = lit([float(weight) for weight in weights])
    return indexed.withColumn(
        "weight", weight_array[(col("place") % len(weights)).cast("int")]
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add targets by raising words per unit weight until no more sources hit their cap, with one scan per iteration."""
    sources, totals = materialize_with_metrics(
        sources, size=F.sum("source_size"), weight=F.sum("weight")
    )
    word_budget = budget * (totals["size"] or 0)
    cap = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    capped_count = 0
    capped_words = 0.0
    uncapped_weight = totals["weight"]
    while uncapped_weight:
        words_per_weight = max(
            words_per_weight, (word_budget - capped_words) / uncapped_weight
        )
        over_cap = col("weight") * words_per_weight > cap
        new_capped_count, capped_words, uncapped_weight = sources.agg(
            count_if(over_cap),
            zeroifnull(F.sum(when(over_cap, cap))),
            F.sum(when(~over_cap, col("weight"))),
        ).first()
        if new_capped_count == capped_count:
            break
        capped_count = new_capped_count
    target = least(cap, col("weight") * words_per_weight)
    epochs = zeroifnull(floor(try_divide(target, "source_size"))).cast("int")
    remainder = target - epochs * col("source_size")
    return sources.select(
        "source",
        "source_size",
        "lots",
        target.alias("target"),
        epochs.alias("epochs"),
        remainder.alias("wanted"),
    )


def _with_samples(targets: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Add each source's sample of `wanted` words: all buckets before `last_lot`, plus that bucket's `picks`.

    Draws (seeded document hashes) are split into small buckets to avoid skew, so that even a source
    holding most of the corpus is never processed in a single task.
    """
    draws = (
        doc_sizes.alias("row")
        .join(targets.alias("plan"), _source_join_condition("row", "plan"))
        .filter("wanted > 0")
    )
    draws = draws.select(
        "row.source",
        "target",
        "wanted",
        _draw_bucket(col("draw")).alias("lot"),
        "draw",
        "size",
    )
    buckets = draws.groupBy("source", "target", "wanted", "lot").agg(
        F.sum("size").alias("size")
    )
    shortfall = col("wanted") - col("before")
    cutoff_buckets = prepare_lookup(
        with_running_aggregates(buckets, ["source"], ["lot"], before=sum_before("size"))
        .filter((shortfall > 0) & (shortfall <= col("size")))
        .select(
            "source", "target", col("lot").alias("last_lot"), shortfall.alias("gap")
        )
    )
    samples = (
        draws.alias("row")
        .join(
            cutoff_buckets.alias("last"),
            _source_join_condition("row", "last") & (col("lot") == col("last_lot")),
        )
        .groupBy("last.source", "last.target", "last_lot", "gap", "draw")
        .agg(F.sum("size").alias("size"))
        .groupBy("source", "target", "last_lot", "gap")
        .agg(array_sort(collect_list(struct("draw", "size"))).alias("draws"))
        .select(
            "source",
            "last_lot",
            _select_draws(col("draws"), col("gap"), col("target")).alias("picks"),
        )
    )
    joined = targets.alias("plan").join(
        samples.alias("sample"), _source_join_condition("plan", "sample"), "left"
    )
    return joined.select("plan.*", "last_lot", "picks")


def _select_draws(draws: Column, shortfall: Column, target: Column) -> Column:
    """Greedily cover the shortfall in seeded order, or largest first if long documents make that miss the target."""

    def greedy_fill(priority: int, ordered: Column, slack_factor: int) -> Column:
        def add_if_fits(acc: Column, item: Column) -> Column:
            updated = (acc.gap - item["size"]).alias("gap"), array_append(
                acc.picks, item.draw
            ).alias("picks")
            return when(
                item["size"] <= slack_factor * acc.gap, struct(*updated)
            ).otherwise(acc)

        result = aggregate(
            ordered,
            struct(
                shortfall.alias("gap"), array().cast("array<bigint>").alias("picks")
            ),
            add_if_fits,
        )
        error = greatest(F.abs(result.gap), target * _TARGET_TOLERANCE)
        return struct(
            error.alias("miss"),
            lit(priority).alias("preference"),
            result.picks.alias("picks"),
        )

    largest_first = array_sort(
        draws, lambda left, right: sign(right["size"] - left["size"]).cast("int")
    )
    # A slack factor of 2 lets a document overshoot the target as long as the absolute error does not increase.
    return array_min(
        array(
            greedy_fill(0, draws, 1),
            greedy_fill(1, largest_first, 1),
            greedy_fill(2, largest_first, 2),
        )
    ).picks


def _repeat_count(draw: Column) -> Column:
    sampled = (_draw_bucket(draw) < col("last_lot")) | (
        _draw_bucket(draw) == col("last_lot")
    ) & array_contains("picks", draw)
    return col("epochs") + zeroifnull(sampled.cast("int"))


def _draw_bucket(draw: Column) -> Column:
    return pmod(draw, col("lots"))


def _source_join_condition(left: str, right: str) -> Column:
    return col(f"{left}.source").eqNullSafe(col(f"{right}.source"))
