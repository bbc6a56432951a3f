"""Benchmark contamination detection with SimHash, using only DataFrame functions.

For each benchmark item size, a sliding window starts at every word of a document and is truncated only
at the end of the text. Its fingerprint is looked up in a multi-index of item fingerprints, which
returns every item of that size within the Hamming radius. Candidates are then verified by exact
weighted shingle similarity.

Fingerprinting dozens of windows per corpus word would be mostly wasted work, so windows are prefiltered.
A window can match only if at least the threshold fraction of its weight comes from shingles that occur
in items of its size. Skipping the other windows does not affect the results.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_remove,
    bit_or,
    call_function,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    from_json,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    min_by,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    unhex,
    xxhash64,
    zeroifnull,
)

from ticketlake.errors import UsageError
from ticketlake.llm import simhash
from ticketlake.llm.expressions import indices, let, scan, total
from ticketlake.operators.joins import broadcast_if_small, prepare_lookup
from ticketlake.sources.scratch import materialize, materialize_with_metrics

_WORD_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"
# Documents are processed in segments (keyed by `stretch`), each covering this many window start positions.
_WINDOW_STARTS_PER_SEGMENT = 64
# Ensures that a weight equal to a bound passes despite floating-point rounding.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Decontaminator:
    """Matches sliding windows of documents (`doc_id`, `text`) against benchmark items (`item_id`, `text`).

    A window matches if its fingerprint is within `radius` bits of the item's and their weighted Jaccard
    similarity is at least `threshold`. Text is tokenized into lowercase alphanumeric words, so whitespace
    and punctuation are ignored. Verbatim copies are always detected. The defaults also detect nearly all
    items with one word in fifteen changed; longer shingles would be too sensitive to each edit. `blocks`
    trades index size against false-positive lookups and does not affect results.

    Null or empty texts, and texts or items with fewer than `shingle_words` words, never match. Long
    texts are not truncated. Each row is evaluated on its own text, even if its ID is null or duplicated.
    Similarity ties resolve to the earliest window. Other columns are ignored. If the benchmark is empty,
    all documents are clean.
    """

    threshold: float = 0.6
    shingle_words: int = 3
    radius: int = 17
    blocks: int = 6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and self.shingle_words > 0
            and self.radius >= 0
            and 2 <= self.blocks <= 64
        ):
            raise UsageError(
                "a search needs a threshold in (0, 1], a shingle of words, a radius and 2 to 64 blocks"
            )

    def passages(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the best window per matching document and item: `doc_id`, `item_id`, `first_word`, `similarity`."""
        return self._passages(documents, benchmark).drop("text_hash")

    def report(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `contaminated`, `n_items`, top `similarity` (0 if clean) and its `item_id`."""
        match_stats = (
            self._passages(documents, benchmark)
            .groupBy("doc_id", "text_hash")
            .agg(
                count("*").alias("n_items"),
                F.max("similarity").alias("similarity"),
                min_by("item_id", struct(-col("similarity"), "item_id")).alias(
                    "item_id"
                ),
            )
        )
        doc_keys = documents.select("doc_id", xxhash64("text").alias("text_hash"))
        return (
            doc_keys.alias("row")
            .join(
                prepare_lookup(match_stats).alias("found"),
                _row_join_condition(),
                "left",
            )
            .select(
                "row.doc_id",
                col("n_items").isNotNull().alias("contaminated"),
                zeroifnull("n_items").alias("n_items"),
                zeroifnull("similarity").alias("similarity"),
                "item_id",
            )
        )

    def clean(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop documents that match any benchmark item and return the rest unchanged."""
        contaminated_keys = prepare_lookup(
            self._passages(documents, benchmark)
            .select("doc_id", "text_hash")
            .distinct()
        )
        keyed_docs = documents.select(
            struct("*").alias("document"), "doc_id", xxhash64("text").alias("text_hash")
        )
        return (
            keyed_docs.alias("row")
            .join(contaminated_keys.alias("found"), _row_join_condition(), "anti")
            .select("document.*")
        )

    def _passages(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        items = self._items(benchmark)
        # Safe to collect: a benchmark of n words has fewer than sqrt(2 n) distinct item sizes.
        min_weight_by_size = dict(
            items.groupBy("size").agg(F.min("weight")).collect()
        ) or {1: 1}
        occurrences = materialize(
            self._stretches(
                documents.select("doc_id", "text"), items, min_weight_by_size
            )
        )
        # Deduplicate segments so that a passage shared by many documents is processed once.
        distinct_segments = occurrences.dropDuplicates(["stretch"])
        segments = materialize(
            distinct_segments.select(
                "stretch", "known", self._shingles().alias("shingles")
            )
        )

        windows = segments.select("stretch", inline(self._windows(min_weight_by_size)))
        candidates = self._near_items(windows, items).join(segments, "stretch")
        candidate_pairs = candidates.select(
            "stretch",
            "start",
            "item",
            F.slice("shingles", col("start") + 1, col("size")).alias("window"),
        ).join(items, "item")
        similarity = let(
            col("window"), lambda window: simhash.similarity(window, col("shingles"))
        )
        best_windows = candidate_pairs.groupBy("stretch", "item_id").agg(
            F.max(
                struct(similarity.alias("similarity"), (-col("start")).alias("lead"))
            ).alias("best")
        )
        matches = prepare_lookup(
            best_windows.select("stretch", "item_id", "best.*").filter(
                col("similarity") >= self.threshold
            )
        )
        first_word = col("first") - col("lead")
        return (
            occurrences.join(matches, "stretch")
            .groupBy("doc_id", "text_hash", "item_id")
            .agg(
                min_by(first_word, struct(-col("similarity"), first_word)).alias(
                    "first_word"
                ),
                F.max("similarity").alias("similarity"),
            )
        )

    def _items(self, benchmark: DataFrame) -> DataFrame:
        items = benchmark.select("item_id", _words().alias("words")).distinct()
        shingles = col("shingles")
        return materialize(
            items.filter(F.size("words") >= self.shingle_words)
            .select(
                "*",
                sha2(array_join("words", " "), 256).alias("item"),
                self._shingles().alias("shingles"),
            )
            .withColumns(
                {
                    "size": F.size(shingles),
                    "weight": simhash.weight(shingles),
                    "print": simhash.compute_fingerprint(shingles),
                }
            )
        )

    def _stretches(
        self, documents: DataFrame, items: DataFrame, min_weight_by_size: dict[int, int]
    ) -> DataFrame:
        """Return segments with enough benchmark shingle weight, with their `words` and shingle hits (`known`)."""
        size_mask = bit_or(_size_bit(col("size"))).alias("sizes")
        vocabulary = (
            self._each_shingle(items)
            .groupBy("hash")
            .agg(F.max("shingle_weight").alias("weight"), size_mask)
        )
        shingles = self._each_shingle(
            documents.select("doc_id", _words().alias("words"))
        )
        hits = shingles.select("doc_id", "at", "hash").join(
            prepare_lookup(vocabulary), "hash"
        )

        def get_segment_start(pos: Column) -> Column:
            return pos - pos % _WINDOW_STARTS_PER_SEGMENT

        max_item_size = max(min_weight_by_size)
        earliest_start = get_segment_start(
            greatest(col("at") - max_item_size + 1, lit(0))
        )
        segment_starts = explode(
            sequence(
                earliest_start,
                get_segment_start(col("at")),
                lit(_WINDOW_STARTS_PER_SEGMENT),
            )
        )
        segment_hit = struct((col("at") - col("first")).alias("at"), "weight", "sizes")
        segments_by_doc, metrics = materialize_with_metrics(
            hits.select("*", segment_starts.alias("first"))
            .groupBy("doc_id", "first")
            .agg(
                F.sum("weight").alias("weight"), collect_set(segment_hit).alias("known")
            )
            .filter(
                col("weight") + _ROUNDING_TOLERANCE
                >= self.threshold * min(min_weight_by_size.values())
            )
            .groupBy(col("doc_id").alias("marked_id"))
            .agg(
                collect_list(struct("first", sort_array("known").alias("known"))).alias(
                    "marks"
                ),
                F.sum(F.size("known") * 40 + 128).alias("bytes"),
            ),
            size=zeroifnull(F.sum("bytes")),
        )
        candidate_docs = documents.join(
            broadcast_if_small(segments_by_doc, metrics["size"]),
            expr("doc_id <=> marked_id"),
        )
        segment_words = F.slice(
            "words",
            col("first") + 1,
            _WINDOW_STARTS_PER_SEGMENT + max_item_size + self.shingle_words - 2,
        )
        return (
            candidate_docs.select(
                "doc_id",
                xxhash64("text").alias("text_hash"),
                _words().alias("words"),
                "marks",
            )
            .select("doc_id", "text_hash", "words", inline("marks"))
            .withColumn("words", segment_words)
            .withColumn("stretch", unhex(sha2(to_json(struct("words", "known")), 256)))
        )

    def _windows(self, min_weight_by_size: dict[int, int]) -> Column:
        """Return the `start`, `size` and fingerprint of each window in a segment that could match an item."""
        size_specs = from_json(
            lit(
                json.dumps(
                    [
                        {"count": size, "weight": weight}
                        for size, weight in min_weight_by_size.items()
                    ]
                )
            ),
            "array<struct<count int, weight long>>",
        )

        def cumulative_sum(weights: Column) -> Column:
            return scan(weights, lit(0), lambda acc, weight: acc + weight)

        def has_enough_overlap(spec: Column) -> Column:
            size_hits = F.filter(
                "known", lambda hit: hit.sizes.bitwiseAND(_size_bit(spec["count"])) != 0
            )
            return (
                total(size_hits.weight) + _ROUNDING_TOLERANCE
                >= self.threshold * spec.weight
            )

        def mask_weights(positions: Column) -> Column:
            return transform(
                "shingles",
                lambda shingle, pos: array_contains(positions, pos).cast("int")
                * length(shingle),
            )

        prefix_sums = struct(
            cumulative_sum(
                transform("shingles", lambda shingle: length(shingle))
            ).alias("weight"),
            cumulative_sum(let(col("known.at"), mask_weights)).alias("known"),
            F.filter(size_specs, has_enough_overlap).alias("sizes"),
            simhash.cumulative_votes(col("shingles")).alias("votes"),
        )

        def build_windows_at(start: Column, sums: Column) -> Column:
            def get_end(spec: Column) -> Column:
                return least(start + spec["count"], F.size("shingles"))

            def is_candidate(spec: Column) -> Column:
                required_weight = self.threshold * greatest(
                    sums.weight[get_end(spec)] - sums.weight[start], spec.weight
                )
                return (
                    sums.known[get_end(spec)] - sums.known[start] + _ROUNDING_TOLERANCE
                    >= required_weight
                )

            def build_window(spec: Column) -> Column:
                fingerprint = simhash.fingerprint_between(
                    sums.votes[start], sums.votes[get_end(spec)]
                )
                return struct(
                    start.alias("start"),
                    spec["count"].alias("size"),
                    fingerprint.alias("window_print"),
                )

            return transform(F.filter(sums.sizes, is_candidate), build_window)

        starts = indices(least(F.size("shingles"), lit(_WINDOW_STARTS_PER_SEGMENT)))
        return let(
            prefix_sums,
            lambda sums: flatten(
                transform(starts, lambda start: build_windows_at(start, sums))
            ),
        )

    def _near_items(self, windows: DataFrame, items: DataFrame) -> DataFrame:
        """Join each window to all items of the same size whose fingerprint is within the Hamming radius."""
        index_keys = simhash.block_keys(
            col("print"), self.blocks, flips=self.radius // self.blocks
        )
        index = (
            items.select("item", "size", "print")
            .distinct()
            .withColumn("key", explode(index_keys))
        )
        probes = windows.withColumn(
            "key", explode(simhash.block_keys(col("window_print"), self.blocks))
        )
        return (
            probes.join(prepare_lookup(index), ["size", "key"])
            .filter(simhash.distance(col("print"), col("window_print")) <= self.radius)
            .select("stretch", "start", "size", "item")
            .distinct()
        )

    def _shingles(self) -> Column:
        starts = indices(F.size("words") - self.shingle_words + 1)
        return transform(
            starts,
            lambda start: array_join(
                F.slice("words", start + 1, self.shingle_words), " "
            ),
        )

    def _each_shingle(self, df: DataFrame) -> DataFrame:
        """Explode `words` into one row per shingle, with its position in `at`. Avoids lambdas so codegen applies."""
        words = [
            col("words")[col("at") + offset] for offset in range(self.shingle_words)
        ]
        return df.withColumn(
            "at", explode(indices(F.size("words") - self.shingle_words + 1))
        ).withColumns(
            {"hash": xxhash64(*words), "shingle_weight": length(concat_ws(" ", *words))}
        )


def _words() -> Column:
    return array_remove(split(lower("text"), _WORD_SEPARATOR), "")


def _size_bit(size: Column) -> Column:
    """Map an item size to one bit of a 64-bit mask. Collisions between sizes are resolved downstream."""
    return call_function("shiftleft", lit(1).cast("bigint"), size % 64)


def _row_join_condition() -> Column:
    return expr("row.doc_id <=> found.doc_id AND row.text_hash = found.text_hash")
