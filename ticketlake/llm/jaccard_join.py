"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Links are found by dual-tree traversal of signature trees (:mod:`ticketlake.llm.signature_tree`). Bitmaps
over unrelated texts saturate and prune nothing, so no corpus-wide tree is built. Instead:

1. Prefix filtering on each document's rarest shingles (:mod:`ticketlake.llm.shingles`) finds candidates.
   Documents with identical shingle sets are collapsed into one equivalence class.
2. The leader of a prefix shingle is the smallest id that has it. Linked classes share a leader, and each
   class is assigned to the cluster (`family`) of its smallest leader, which groups near-duplicates.
3. Each cluster is compared with itself and with every cluster that shares a leader. Both sides are split
   into blocks of bounded size, and each task traverses the trees of two blocks.
4. In a multi-block cluster, the classes within half the maximum distance of its consensus set are all
   linked to each other. They form a core that needs no self-comparison, so a very large group of
   near-duplicates is processed in linear time.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    bool_or,
    ceil,
    col,
    collect_set,
    concat,
    explode,
    first,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ticketlake.errors import UsageError
from ticketlake.llm.links import TALLY_COLUMNS, tally_links, with_links
from ticketlake.llm.shingles import build_shingle_profiles, shingle_set
from ticketlake.llm.signature_tree import find_similar_sets
from ticketlake.operators.frames import union_all, top_rows_per_group
from ticketlake.operators.joins import prepare_lookup
from ticketlake.sources.scratch import (
    materialize,
    create_scratch_folder,
    store,
    store_and_count,
)

# Fixed overhead added to each set's weight, in shingles. Limits the number of small sets per block.
_SHINGLES_PER_SET = 512
# Members sampled per cluster to build its consensus set by majority vote. Any set would give the same links.
_VOTERS = 9


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of `shingle_words`-word shingles have a similarity of at least `threshold`.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than `shingle_words` forms a
    single shingle. Shingles are compared by 64-bit hash. The threshold is checked with integer arithmetic,
    so a similarity exactly equal to it is a link. `block_shingles` limits per-task memory and does not
    affect results.

    A null text or one without words has an empty set and no links; long texts are not truncated.
    A row with a null id has no links and gets a null component. Duplicate rows count as copies of each
    other, and linked rows with the same id share a component. Other columns are ignored. Empty input
    gives empty output.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise UsageError(
                "a shingle has at least one word, and the threshold lies above 0 and at most at 1"
            )

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` (smallest id in the component) and `n_links` per row."""
        texts = documents.select(
            col("doc_id").cast("bigint").alias("id"),
            col("text").cast("string").cast("binary").alias("text"),
        )
        with create_scratch_folder(documents.sparkSession, "jaccard") as folder:
            profiles = store(
                build_shingle_profiles(texts, self.shingle_words, self._ratio),
                f"{folder}/profiles",
            )
            classes = store(_group_identical_sets(profiles), f"{folder}/classes")
            members, core_tallies = self._with_cores(
                _find_candidate_members(classes, folder), classes, folder
            )
            tasks = self._tasks(_assign_comparison_groups(members, folder), folder)
            blocks = classes.select("id", "digest", "copies", "text").join(
                tasks, "digest"
            )
            tallies = store(
                union_all([self._traverse(blocks), *core_tallies]), f"{folder}/tallies"
            )
            linked = with_links(
                profiles.select("id", "size", "digest"), classes, tallies
            )
            return materialize(
                linked.select(
                    col("id").alias("doc_id"),
                    col("size").alias("n_shingles"),
                    "component_id",
                    "n_links",
                )
            )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Return the documents with the smallest id in their component, unchanged. Duplicate rows are kept once."""
        by_id = self.groups(documents).filter("n_links > 0").groupBy("doc_id")
        is_representative = bool_or(col("doc_id") == col("component_id"))
        linked = by_id.agg(is_representative.alias("leads"), F.count("*").alias("rows"))
        duplicate_ids = prepare_lookup(linked.filter("rows > 1 OR NOT leads"))
        deduplicated = documents.join(
            duplicate_ids.filter("leads"), "doc_id", "semi"
        ).dropDuplicates(["doc_id", "text"])
        return (
            documents.join(duplicate_ids, "doc_id", "anti")
            .unionByName(deduplicated)
            .to(documents.schema)
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _with_cores(
        self, members: DataFrame, classes: DataFrame, folder: str
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Return the members with a `core` flag, and the tallies of links within cores, if any."""
        large_clusters = members.groupBy("family").agg(F.sum("weight").alias("weight"))
        large_clusters, count = store_and_count(
            large_clusters.filter(col("weight") > self.block_shingles),
            f"{folder}/crowded",
        )
        if not count:
            return members.withColumn("core", lit(False)), []
        candidates = classes.join(
            members.join(large_clusters, "family", "semi").select("digest", "family"),
            "digest",
        )
        sampled = top_rows_per_group(
            candidates.select("family", "digest", "text"),
            ["family"],
            ["digest"],
            _VOTERS,
        )
        consensus_sets = sampled.groupBy("family").applyInArrow(
            lambda sample: self._typical(sample), "family long, typical binary"
        )
        is_close = arrow_udf(
            lambda texts, sets: self._are_close(texts, sets), "boolean"
        )
        core_members = candidates.join(
            store(consensus_sets, f"{folder}/typical"), "family"
        ).filter(is_close("text", "typical"))
        cores = store(
            core_members.select("family", "id", "digest", "copies"), f"{folder}/cores"
        )

        totals = prepare_lookup(
            cores.groupBy("family").agg(
                F.sum("copies").alias("total"), F.min("id").alias("root")
            )
        )
        link_count = (col("total") - col("copies")).alias("gained")
        flagged = members.join(
            cores.select("digest", lit(True).alias("core")), "digest", "left"
        )
        return flagged.fillna(False, "core"), [
            cores.join(totals, "family").select("id", "digest", link_count, "root")
        ]

    def _typical(self, sample: pa.Table) -> pa.Table:
        """Return the consensus set: the shingles present in a majority of the sampled members."""
        shingles, counts = np.unique(
            np.concatenate(self._sets(sample["text"])), return_counts=True
        )
        return pa.table(
            {
                "family": sample["family"][:1],
                "typical": [shingles[2 * counts > len(sample)].tobytes()],
            }
        )

    def _are_close(self, texts: pa.Array, consensus_sets: pa.Array) -> pa.Array:
        """Flag texts within half the maximum distance of their consensus set; the triangle inequality links them."""
        min_similarity = (1 + self._ratio) / 2
        is_close = []
        for shingles, serialized in zip(self._sets(texts), consensus_sets):
            consensus = np.frombuffer(serialized.as_py(), np.uint64)
            overlap = len(np.intersect1d(shingles, consensus, assume_unique=True))
            is_close.append(
                overlap >= min_similarity * (len(shingles) + len(consensus) - overlap)
            )
        return pa.array(is_close, pa.bool_())

    def _tasks(self, assignments: DataFrame, folder: str) -> DataFrame:
        """Split both sides of each comparison group into blocks, replicating each member per opposite block.

        A `task` has a `left` and a right block, unless `within` marks it as a single-block self-comparison.
        """
        is_first, is_self_join, own_block, other_block = map(
            col, ("first", "alone", "own", "opposite")
        )

        def count_blocks(side_filter: Column) -> Column:
            weight = when(side_filter, col("weight"))
            return least(ceil(F.sum(weight) / self.block_shingles), F.count(weight))

        block_counts = count_blocks(is_first).alias("first_blocks"), count_blocks(
            ~is_first | is_self_join
        ).alias("second_blocks")
        own_count = when(is_first, col("first_blocks")).otherwise(col("second_blocks"))
        other_count = when(is_first, col("second_blocks")).otherwise(
            col("first_blocks")
        )
        replicated = assignments.join(
            store(assignments.groupBy("meeting").agg(*block_counts), f"{folder}/sides"),
            "meeting",
        ).select(
            "*",
            pmod(xxhash64("digest"), own_count).alias("own"),
            explode(sequence(lit(0), other_count - 1)).alias("opposite"),
        )
        is_left = when(is_self_join, own_block <= other_block).otherwise(is_first)
        block_pair = when(is_left, array(own_block, other_block)).otherwise(
            array(other_block, own_block)
        )
        task_key = concat("meeting", block_pair.cast("string")).alias("task")
        return replicated.select(
            "digest",
            task_key,
            is_left.alias("left"),
            (is_self_join & (own_block == other_block)).alias("within"),
        )

    def _traverse(self, blocks: DataFrame) -> DataFrame:
        def compare_blocks(task: pa.Table) -> pa.Table:
            left = task.filter(task["left"])
            right = (
                left
                if task["within"][0].as_py()
                else task.filter(pc.invert(task["left"]))
            )
            left_sets = self._sets(left["text"])
            right_sets = left_sets if left is right else self._sets(right["text"])
            return tally_links(
                left,
                right,
                (
                    find_similar_sets(left_sets, right_sets, self._ratio)
                    if left_sets and right_sets
                    else []
                ),
            )

        return blocks.groupBy("task").applyInArrow(compare_blocks, TALLY_COLUMNS)

    def _sets(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        return [shingle_set(text.as_py(), self.shingle_words) for text in texts]


def _group_identical_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set that could have a match, with an arbitrary representative text."""
    return (
        profiles.filter(col("prefix").isNotNull())
        .groupBy("digest", "size")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            *(first(c).alias(c) for c in ("prefix", "text")),
        )
    )


def _find_candidate_members(classes: DataFrame, folder: str) -> DataFrame:
    """Return the classes that share a prefix shingle with another, with their `weight`, `leaders` and `family`."""
    weight = (col("size") + _SHINGLES_PER_SET).alias("weight")
    postings = classes.select(
        "id", "digest", weight, explode("prefix").alias("shingle")
    )
    shared = (
        postings.groupBy("shingle")
        .agg(F.min("id").alias("leader"), F.count("*").alias("count"))
        .filter("count > 1")
    )
    by_class = postings.join(
        store(shared.drop("count"), f"{folder}/shared"), "shingle"
    ).groupBy("digest", "weight")
    members = by_class.agg(
        collect_set("leader").alias("leaders"), F.min("leader").alias("family")
    )
    return store(members, f"{folder}/members")


def _assign_comparison_groups(members: DataFrame, folder: str) -> DataFrame:
    """Return one row per member and comparison group (`meeting`) that it joins through a shared leader.

    Each side of a group is a subcluster: either a cluster's core or its remaining members. `first` marks
    members on the first side, and `alone` marks a subcluster that is compared with itself.
    """
    subcluster = col("part")
    other_subcluster = col("other")
    member_leaders = members.withColumn("part", struct("family", "core")).withColumn(
        "leader", explode("leaders")
    )
    leader_subclusters = store(
        member_leaders.select("leader", subcluster.alias("other")).distinct(),
        f"{folder}/met",
    )
    assignments = (
        member_leaders.join(leader_subclusters, "leader")
        .filter((subcluster != other_subcluster) | ~col("core"))
        .select(
            "digest",
            "weight",
            array_sort(array(subcluster, other_subcluster))
            .cast("string")
            .alias("meeting"),
            (subcluster <= other_subcluster).alias("first"),
            (subcluster == other_subcluster).alias("alone"),
        )
    )
    return store(assignments.distinct(), f"{folder}/visits")
