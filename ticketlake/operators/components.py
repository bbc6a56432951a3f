"""Connected components by iterative graph contraction."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from ticketlake.sources.scratch import (
    materialize,
    create_scratch_folder,
    store,
    store_and_count,
)


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` column holding the smallest node in each `node`'s connected component.

    Edges are undirected, with `source` and `target` columns. Each iteration points every node at its
    smallest neighbour and contracts each resulting tree to its root. Two iterations at least halve the
    nodes that still have edges, so the iteration count is logarithmic regardless of path length. Edges of a
    high-degree node are only aggregated or joined to a materialized table, so Spark can split them across tasks.
    """
    with create_scratch_folder(nodes.sparkSession, "components") as folder:
        paths = (f"{folder}/{index}" for index in itertools.count())
        labelled = nodes.withColumn("component", col("node"))
        while True:
            edges = edges.select("source", "target").filter(
                col("source") != col("target")
            )
            edges, edge_count = store_and_count(edges, next(paths))
            if not edge_count:
                return materialize(labelled)
            roots = _find_roots(edges, paths)
            labelled = _replace_with_root(labelled, "component", roots)
            edges = _replace_with_root(
                _replace_with_root(edges, "source", roots), "target", roots
            ).distinct()


def _find_roots(edges: DataFrame, paths: Iterator[str]) -> DataFrame:
    """Map every `child` with a smaller neighbour to its `root` by pointer jumping along smallest neighbours."""
    parents = edges.groupBy(greatest("source", "target").alias("child")).agg(
        F.min(least("source", "target")).alias("root")
    )
    roots = store(parents, next(paths))
    while True:
        next_roots = _replace_with_root(
            roots.withColumn("before", col("root")), "root", roots
        )
        roots, changed_count = store_and_count(
            next_roots, next(paths), col("root") != col("before")
        )
        if not changed_count:
            return roots


def _replace_with_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    root_lookup = roots.select(col("child").alias(column), col("root").alias("_moved"))
    return (
        df.join(root_lookup, column, "left")
        .withColumn(column, coalesce("_moved", column))
        .select(df.columns)
    )
