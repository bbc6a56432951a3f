"""Test helpers for measuring the shuffle volume of an executed plan."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and count the rows written by all shuffles since the last materialized results."""
    df.collect()
    return _count_plan_shuffled_rows(df._jdf.queryExecution().executedPlan())


def _count_plan_shuffled_rows(node: JavaObject) -> int:
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return _count_plan_shuffled_rows(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return _count_plan_shuffled_rows(node.plan())
    rows_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node_type == "ShuffleExchangeExec"
        else 0
    )
    return rows_written + sum(
        _count_plan_shuffled_rows(node.children().apply(i))
        for i in range(node.children().size())
    )
