"""Profiling of bronze payload columns: null counts, distinct counts and value ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    unix_micros,
)

from ticketlake.functions.numbers import sum_where
from ticketlake.plans.feeds import Feed
from ticketlake.tables import Tables, union_across_feeds


def payload_cells(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Unpivot payload columns to one row per value, stored as `text` or `number`.

    Timestamps are converted to epoch microseconds. An all-null placeholder row with `weight` 0
    ensures that an empty table's columns still appear in the output.
    """

    def build_cell(column: str, dtype: str) -> Column:
        number = {"int": col(column), "timestamp": unix_micros(column)}.get(
            dtype, lit(None)
        )
        text = col(column) if dtype == "string" else lit(None)
        return struct(
            lit(column).alias("column_name"),
            text.cast("string").alias("text"),
            number.cast("bigint").alias("number"),
        )

    placeholder = bronze.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("weight")
    )
    df = bronze.withColumn("weight", lit(1)).unionByName(
        placeholder, allowMissingColumns=True
    )
    return df.select(
        "weight",
        inline(array(*(build_cell(*field) for field in feed.payload_types.items()))),
    )


def compute_column_statistics(cells: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts and the min/max value or string length per feed and column."""
    value_counts = cells.groupBy("feed", "column_name", "text", "number").agg(
        F.sum("weight").alias("occurrences")
    )
    measure = coalesce("number", length("text"))
    return value_counts.groupBy("feed", "column_name").agg(
        F.sum("occurrences").alias("row_count"),
        sum_where(measure.isNull(), "occurrences").alias("null_count"),
        count(measure).alias("distinct_count"),
        F.min(measure).alias("min_measure"),
        F.max(measure).alias("max_measure"),
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the seven payload columns of every bronze table in one scan each."""
    return compute_column_statistics(
        union_across_feeds(Tables(spark, data_dir).bronze, payload_cells)
    )
