"""PageRank on a weighted, directed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, zeroifnull

from ticketlake.functions.numbers import sum_or_zero
from ticketlake.operators.joins import broadcast_if_small, estimate_total_bytes
from ticketlake.sources.scratch import materialize, materialize_with_metrics


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the `score` of every `node` after a fixed number of iterations from a uniform distribution.

    `edges` has `source`, `target` and `weight` columns and is read twice. Every node must appear as both
    a source and a target, using a zero-weight self-loop if necessary. A dangling node (no outgoing
    weight) distributes its score uniformly over all nodes, so scores always sum to 1.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    out_weights, node_metrics = materialize_with_metrics(
        out_weights, count=count("*"), size=estimate_total_bytes(out_weights)
    )
    uniform_prob = 1 / max(node_metrics["count"], 1)
    edge_prob = zeroifnull(try_divide("weight", "outflow")).alias("share")
    transitions = materialize(
        edges.join(
            broadcast_if_small(out_weights, node_metrics["size"]), "source"
        ).select("source", "target", edge_prob)
    )

    scores = out_weights.select("source", lit(uniform_prob).alias("score"))
    for _ in range(iterations):
        contributions = (
            transitions.join(broadcast_if_small(scores, node_metrics["size"]), "source")
            .groupBy("target")
            .agg(F.sum(col("score") * col("share") * damping).alias("received"))
        )
        contributions, totals = materialize_with_metrics(
            contributions, received=sum_or_zero("received")
        )
        teleport_score = (1 - totals["received"]) * uniform_prob
        scores = contributions.select(
            col("target").alias("source"),
            (col("received") + teleport_score).alias("score"),
        )
    return scores.withColumnRenamed("source", "node")
