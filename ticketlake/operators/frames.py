"""Union and top-N helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def top_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows with a 1-based `row_rank`. Each task emits only its local top `n`."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("row_rank"), "*")


def top_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows per group with a 1-based `row_rank`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark applies the group limit
    before the shuffle, so even a skewed group shuffles only `n` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("row_rank", rank).filter(col("row_rank") <= n)
