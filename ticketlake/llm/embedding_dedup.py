"""Exact near-duplicate detection for embeddings, using dual-tree traversal of a cover tree.

The upper levels of each label's tree are Spark tables. An oversized node is split around a sample of
its vectors, and the covering radius of each child is computed. Node pairs are expanded level by level:
pairs that are too far apart are pruned, and pairs entirely within the threshold are linked without
comparing their vectors. For each remaining leaf pair, a task continues the traversal in in-memory
trees whose radii halve at each level (:mod:`ticketlake.llm.cover_tree`).

Pruning effectiveness depends on the data. Uniformly distributed high-dimensional vectors are roughly
equidistant, in which case the cost per label is quadratic in its size.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    forall,
    lit,
    lpad,
    reverse,
    size,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from ticketlake.errors import UsageError
from ticketlake.llm.cover_tree import MARGIN, CoverTree, build_tree_layout, reach
from ticketlake.llm.expressions import let
from ticketlake.llm.links import TALLY_COLUMNS, tally_links, with_links
from ticketlake.llm.runtime import prepare_workers
from ticketlake.operators.frames import union_all, top_rows_per_group
from ticketlake.operators.joins import broadcast_if_small, prepare_lookup
from ticketlake.sources.scratch import materialize, materialize_with_metrics

_FANOUT = 16
_DIAMETER = 2.0


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links (`vec_id`, `embedding`) rows with the same `label` and a cosine similarity of at least `threshold`.

    Similarity is computed in double precision and the threshold is inclusive. `leaf_size` limits the
    number of vectors on each side of a task and does not affect results.

    A row is never linked if its label is null, or if its vector is null, empty, zero or contains a null
    or non-finite value. Vectors of different dimensions are never linked. A row with a null id has no
    links, gets a null component and is kept. Duplicate rows count as copies of each other, and linked
    rows with the same id share a component. Other columns are ignored. Empty input gives empty output.
    """

    threshold: float = 0.98
    leaf_size: int = 2048

    def __post_init__(self) -> None:
        if not -1 <= self.threshold <= 1 or self.leaf_size < 1:
            raise UsageError(
                "a cosine lies between -1 and 1, and a leaf holds at least one vector"
            )

    def groups(self, embeddings: DataFrame) -> DataFrame:
        """Return `vec_id`, `n_links`, `component_id` (smallest id in the connected component) and `kept` per row."""
        normalized = _normalize_embeddings(embeddings)
        points, leaf_pairs, fully_linked = self._upper_levels(
            _group_identical_vectors(normalized), link_whole=True
        )
        tallies = _build_leaf_pairs(points, leaf_pairs).mapInArrow(
            lambda batches: self._tallies(batches), TALLY_COLUMNS
        )
        tallies = materialize(
            union_all(
                [
                    tallies,
                    *(
                        _tally_fully_linked_nodes(points, pairs)
                        for pairs in fully_linked
                    ),
                ]
            )
        )
        linked = with_links(normalized.select("id", "digest"), points, tallies)
        is_kept = col("id").eqNullSafe(col("component_id"))
        return linked.select(
            col("id").alias("vec_id"), "n_links", "component_id", is_kept.alias("kept")
        )

    def pairs(self, embeddings: DataFrame) -> DataFrame:
        """Return the linked pairs as `left_id`, `right_id` (the larger id) and `cosine`.

        Among vectors with exactly the same direction, the one with the smallest id is the representative.
        Only the representative is paired with other directions; the rest are paired with it alone.
        """
        normalized = _normalize_embeddings(embeddings)
        points, leaf_pairs, _ = self._upper_levels(
            _group_identical_vectors(normalized), link_whole=False
        )
        similar_pairs = _build_leaf_pairs(points, leaf_pairs).mapInArrow(
            lambda batches: self._pairs(batches),
            "left_id long, right_id long, cosine double",
        )
        representatives = points.select("digest", col("id").alias("left_id"))
        exact_pairs = (
            normalized.join(representatives, "digest")
            .filter("left_id < id")
            .select("left_id", "id", lit(1.0))
        )
        return similar_pairs.union(exact_pairs)

    def _upper_levels(
        self, points: DataFrame, link_whole: bool
    ) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
        """Return the points with their leaf and path, the candidate leaf pairs, and fully linked pairs per level."""
        prepare_workers(points.sparkSession)
        points = materialize(
            points.withColumns({"distance": lit(_DIAMETER), "path": array("node")})
        )
        nodes = materialize(
            _measured(points).withColumn("centre", lit(None).cast("array<double>"))
        )
        candidate_pairs = nodes.select(
            col("node").alias("left"), col("node").alias("right")
        )
        fully_linked = []
        while True:
            candidate_nodes = candidate_pairs.select(
                explode(array("left", "right")).alias("node")
            ).distinct()
            oversized_nodes = nodes.filter(col("size") > self.leaf_size).select(
                "node", "size"
            )
            nodes_to_split = oversized_nodes.join(candidate_nodes, "node", "semi")
            if nodes_to_split.isEmpty():
                return points, candidate_pairs, fully_linked
            points, nodes = self._split(points, nodes, prepare_lookup(nodes_to_split))
            pairs, metrics = materialize_with_metrics(
                self._child_pairs(candidate_pairs, nodes, link_whole),
                whole=count_if("whole"),
            )
            candidate_pairs = pairs.filter(~col("whole")).select("left", "right")
            if metrics["whole"]:
                fully_linked.append(pairs.filter("whole"))

    def _split(
        self, points: DataFrame, nodes: DataFrame, nodes_to_split: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split nodes by assigning their points to the nearest sampled centre. An unsplit node is its own child."""
        sampled = top_rows_per_group(
            points.join(nodes_to_split, "node"),
            ["node"],
            [xxhash64("node", "digest")],
            _FANOUT,
        )
        centres, metrics = materialize_with_metrics(
            sampled.filter(
                col("row_rank") <= ceil(2 * col("size") / self.leaf_size)
            ).select(
                col("node").alias("parent"),
                xxhash64("digest", "node").alias("node"),
                col("unit").alias("centre"),
            ),
            size=F.sum(size("centre") * 8 + 64),
        )
        centres_by_parent = centres.groupBy("parent").agg(
            collect_list(struct("node", "centre")).alias("choices")
        )
        # Break ties by hash so that points equidistant from all centres are spread across the children.
        centre_distances = transform(
            "choices",
            lambda child: struct(
                _euclidean_distance(col("unit"), child.centre).alias("distance"),
                xxhash64("digest", child.node).alias("tie"),
                child.node.alias("node"),
            ),
        )
        with_centres = points.join(
            broadcast_if_small(materialize(centres_by_parent), metrics["size"]),
            expr("node = parent"),
            "left",
        )
        points = materialize(
            with_centres.withColumn("nearest", array_min(centre_distances))
            .withColumns(
                {
                    name: coalesce(f"nearest.{name}", name)
                    for name in ("node", "distance")
                }
            )
            .withColumn("path", array_union("path", array("node")))
            .select(points.columns)
        )
        unsplit = nodes.join(nodes_to_split, "node", "anti").select(
            col("node").alias("parent"), "node", "centre"
        )
        return points, materialize(
            _measured(points).join(centres.unionByName(unsplit), "node")
        )

    def _child_pairs(
        self, candidate_pairs: DataFrame, nodes: DataFrame, link_whole: bool
    ) -> DataFrame:
        """Return the child pairs not pruned by their covering radii, flagging fully linked pairs as `whole`."""
        pairs = (
            candidate_pairs.join(nodes.alias("a"), col("left") == col("a.parent"))
            .join(nodes.alias("b"), col("right") == col("b.parent"))
            .filter((col("left") != col("right")) | (col("a.node") <= col("b.node")))
        )
        distance = when(col("a.node") == col("b.node"), 0.0).otherwise(
            _euclidean_distance(col("a.centre"), col("b.centre"))
        )
        slack = col("a.radius") + col("b.radius") + MARGIN
        endpoints = (
            struct(f"{side}.node", f"{side}.first", f"{side}.rows") for side in "ab"
        )
        return pairs.filter(distance - slack <= reach(self.threshold)).select(
            col("a.node").alias("left"),
            col("b.node").alias("right"),
            ((distance + slack <= reach(self.threshold)) & link_whole).alias("whole"),
            array(*endpoints).alias("ends"),
        )

    def _tallies(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (left, left_tree), (right, right_tree) in _iter_tree_pairs(batches):
            yield from tally_links(
                left, right, left_tree.matches(right_tree, self.threshold)
            ).to_batches()

    def _pairs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (left, left_tree), (right, right_tree) in _iter_tree_pairs(batches):
            left_ids = left["id"].to_numpy()
            right_ids = right["id"].to_numpy()
            for left_idx, right_idx in left_tree.matches(right_tree, self.threshold):
                unique_mask = np.less.outer(left_idx, right_idx) | (left is not right)
                yield pa.record_batch(
                    {
                        "left_id": np.minimum.outer(
                            left_ids[left_idx], right_ids[right_idx]
                        )[unique_mask],
                        "right_id": np.maximum.outer(
                            left_ids[left_idx], right_ids[right_idx]
                        )[unique_mask],
                        "cosine": (
                            left_tree.points[left_idx] @ right_tree.points[right_idx].T
                        )[unique_mask],
                    }
                )


def _normalize_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return `id`, root `node`, `unit` vector and a 128-bit `digest` of the last two (null for unlinkable rows)."""

    def divide(vector: Column, scalar: Column) -> Column:
        return let(scalar, lambda divisor: transform(vector, lambda x: x / divisor))

    def l2_norm(vector: Column) -> Column:
        return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))

    vectors = embeddings.select(
        col("vec_id").cast("bigint").alias("id"),
        "label",
        col("embedding").cast("array<double>").alias("vector"),
    )
    max_abs = array_max(transform("vector", lambda x: F.abs(x)))
    is_valid = forall("vector", lambda x: F.abs(x) < float("inf")) & (max_abs > 0)
    # Scale by the largest absolute value first so that the squares do not overflow.
    unit_vector = let(
        divide(col("vector"), max_abs), lambda scaled: divide(scaled, l2_norm(scaled))
    )
    vectors = vectors.select(
        "id",
        xxhash64("label", size("vector")).alias("node"),
        when(
            is_valid & col("label").isNotNull() & col("id").isNotNull(), unit_vector
        ).alias("unit"),
    )
    digest_parts = (
        lpad(F.hex(xxhash64(lit(salt), "node", "unit")), 16, "0") for salt in (0, 1)
    )
    return vectors.withColumn(
        "digest", when(col("unit").isNotNull(), unhex(concat(*digest_parts)))
    )


def _group_identical_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.filter(col("unit").isNotNull())
    return valid_vectors.groupBy("digest", "node", "unit").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )


def _measured(points: DataFrame) -> DataFrame:
    return points.groupBy("node").agg(
        count("*").alias("size"),
        F.sum("copies").alias("rows"),
        F.min("id").alias("first"),
        F.max("distance").alias("radius"),
    )


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = zip_with(left, right, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _tally_fully_linked_nodes(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count each point's links to all rows of paired nodes, connecting them through each node's smallest id."""
    directed_pairs = pairs.select(
        explode(array_distinct(array("ends", reverse("ends")))).alias("ends")
    )
    source = col("ends")[0]
    target = col("ends")[1]
    node_counts = directed_pairs.groupBy(
        source.node.alias("node"), source["first"].alias("root")
    ).agg(
        F.sum(target.rows).alias("partners"),
        count_if(source.node == target.node).alias("itself"),
    )
    members = points.select(
        "id", "digest", "copies", explode("path").alias("node")
    ).join(prepare_lookup(node_counts), "node")
    link_count = col("partners") - col("itself") * col("copies")
    node_edges = pairs.select(source["first"], lit(None), lit(0), target["first"])
    return members.select("id", "digest", link_count.alias("gained"), "root").union(
        node_edges
    )


def _build_leaf_pairs(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each leaf pair to its serialized trees, building each tree only once."""
    columns = ("node", "id", "digest", "copies", "unit")
    leaves = materialize(
        points.select(*columns)
        .groupBy("node")
        .applyInArrow(_serialize_tree, "node long, leaf binary")
    )
    for side in ("left", "right"):
        pairs = pairs.join(leaves.toDF(side, f"{side}_leaf"), side)
    return pairs


def _serialize_tree(leaf: pa.Table) -> pa.Table:
    """Serialize a leaf's points in tree order as a single Arrow IPC stream."""
    order, depths = build_tree_layout(_to_matrix(leaf))
    members = (
        leaf.drop_columns("node").take(order).append_column("depth", pa.array(depths))
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, members.schema) as writer:
        writer.write_table(members)
    return pa.table({"node": leaf["node"][:1], "leaf": [sink.getvalue().to_pybytes()]})


def _iter_tree_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[pa.Table, CoverTree], ...]]:
    def deserialize_tree(leaf: pa.BinaryScalar) -> tuple[pa.Table, CoverTree]:
        members = pa.ipc.open_stream(leaf.as_py()).read_all()
        return members, CoverTree(_to_matrix(members), members["depth"].to_numpy())

    for pair in itertools.chain.from_iterable(
        batch.to_struct_array() for batch in batches
    ):
        left = deserialize_tree(pair["left_leaf"])
        yield left, (
            left
            if pair["left"] == pair["right"]
            else deserialize_tree(pair["right_leaf"])
        )


def _to_matrix(members: pa.Table) -> np.ndarray:
    return (
        members["unit"].combine_chunks().flatten().to_numpy().reshape(len(members), -1)
    )
