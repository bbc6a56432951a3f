"""Salting for skewed ids that have too many rows for a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from ticketlake.operators.joins import broadcast_if_small, estimate_total_bytes
from ticketlake.sources.scratch import materialize, materialize_with_metrics

_MAX_ROWS_PER_SALT = 64


def with_salt(df: DataFrame, id_column: str) -> DataFrame:
    """Add a `salt` column so that only a few rows share each (id, salt) pair. Null is treated as an id.

    Exact duplicates differ only by position, so rows with skewed ids are numbered and materialized to
    keep their salts stable across readers and task retries. All other rows get salt 0.
    """
    skewed_counts = (
        df.groupBy(col(id_column).alias("frequent_id"))
        .count()
        .filter(col("count") > _MAX_ROWS_PER_SALT)
    )
    skewed_ids, metrics = materialize_with_metrics(
        skewed_counts, ids=count("*"), size=estimate_total_bytes(skewed_counts)
    )
    unsalted_df = df.withColumn("salt", lit(0).cast("bigint"))
    if not metrics["ids"]:
        return unsalted_df
    skewed_ids = broadcast_if_small(skewed_ids, metrics["size"])
    join_condition = col(id_column).eqNullSafe(col("frequent_id"))
    salted_df = materialize(
        df.join(skewed_ids, join_condition, "semi").withColumn(
            "salt", monotonically_increasing_id()
        )
    )
    return unsalted_df.join(skewed_ids, join_condition, "anti").unionByName(salted_df)
