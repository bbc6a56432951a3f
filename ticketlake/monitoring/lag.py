"""Offset lag between landing and bronze, and between the broker and its consumer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    greatest,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    size,
    struct,
    when,
)

from ticketlake.functions.numbers import sum_or_zero
from ticketlake.functions.times import MINUTE, period_start, utc_date
from ticketlake.operators.frames import union_all
from ticketlake.operators.joins import broadcast_if_small, prepare_lookup
from ticketlake.operators.running import max_before, with_running_aggregates
from ticketlake.plans.feeds import FEEDS
from ticketlake.sources.scratch import materialize, materialize_with_metrics
from ticketlake.tables import Tables

_PARTITION_KEYS = ["topic", "msg_partition"]

# Unread records are counted in blocks of 2**_BLOCK_BITS offsets.
_BLOCK_BITS = 16


def compute_layer_lag(landed: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return each landed partition's max offset in landing and in bronze (-1 if absent), and the lag between them."""
    landed_offsets = landed.groupBy(_PARTITION_KEYS).agg(
        F.max("msg_offset").alias("landed_offset")
    )
    bronze_offsets = bronze.groupBy(_PARTITION_KEYS).agg(
        F.max("msg_offset").alias("bronze_offset")
    )
    joined = landed_offsets.join(bronze_offsets, _PARTITION_KEYS, "left").fillna(
        {"bronze_offset": -1}
    )
    return joined.withColumn("offset_lag", col("landed_offset") - col("bronze_offset"))


def compute_consumer_group_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Return the latest commit, log end offset, lag and unread record count per consumer group and partition.

    Lag is measured in offsets, so it exceeds `unread_records` when there are offset gaps.
    """
    latest = F.max(struct("committed_at", "committed_offset"))
    positions = materialize(
        commits.groupBy("consumer_group", *_PARTITION_KEYS).agg(
            latest["committed_offset"].alias("current_offset"),
            latest["committed_at"].alias("last_commit_at"),
        )
    )
    return positions.join(
        _count_unread_records(positions, records), [*_PARTITION_KEYS, "current_offset"]
    ).select(
        *positions.columns,
        "log_end_offset",
        (col("log_end_offset") - col("current_offset")).alias("offset_lag"),
        "unread_records",
    )


def _count_unread_records(positions: DataFrame, records: DataFrame) -> DataFrame:
    """Return the log end offset and the number of records at or after each committed offset.

    Records are counted per offset block, and per offset only in blocks that contain a committed offset.
    One scan therefore serves any number of consumer groups, and only those counts are shuffled.
    """
    commit_blocks = positions.select(
        *_PARTITION_KEYS, shiftright("current_offset", _BLOCK_BITS).alias("block")
    ).distinct()
    flagged_records = records.withColumn(
        "block", shiftright("msg_offset", _BLOCK_BITS)
    ).join(
        prepare_lookup(commit_blocks.withColumn("entered", lit(True))),
        [*_PARTITION_KEYS, "block"],
        "left",
    )
    bucket_offset = when(col("entered"), col("msg_offset")).otherwise(
        shiftleft("block", _BLOCK_BITS)
    )
    bucket_counts = (
        flagged_records.select(
            *_PARTITION_KEYS, bucket_offset.alias("current_offset"), "msg_offset"
        )
        .unionByName(
            positions.select(*_PARTITION_KEYS, "current_offset"),
            allowMissingColumns=True,
        )
        .groupBy(*_PARTITION_KEYS, "current_offset")
        .agg(count("msg_offset").alias("records"), F.max("msg_offset").alias("highest"))
    )
    partition_window = Window.partitionBy(_PARTITION_KEYS)
    return bucket_counts.select(
        *_PARTITION_KEYS,
        "current_offset",
        (F.max("highest").over(partition_window) + 1).alias("log_end_offset"),
        F.sum("records")
        .over(partition_window.orderBy(desc("current_offset")))
        .alias("unread_records"),
    )


def compute_daily_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Return the commit count and the max and mean lag at commit time, per consumer group, topic and day.

    Each record is bucketed to the next commit in the same minute, or else to the end of the minute, so
    each bucket is aggregated to one row during the scan. Those rows are unioned with the commits into one
    timeline per partition, where the log end offset is a running maximum.
    """
    sent_at = col("kafka_timestamp")
    commit_times, metrics = materialize_with_metrics(
        commits.groupBy(
            *_PARTITION_KEYS, period_start("committed_at", MINUTE).alias("minute")
        ).agg(collect_set("committed_at").alias("times")),
        size=sum_or_zero(size("times") * 8 + octet_length("topic") + 96),
    )
    next_commit = array_min(
        F.filter("times", lambda committed_at: committed_at >= sent_at)
    )
    arrivals = (
        records.withColumn("minute", period_start(sent_at, MINUTE))
        .join(
            broadcast_if_small(commit_times, metrics["size"]),
            [*_PARTITION_KEYS, "minute"],
            "left",
        )
        .groupBy(
            *_PARTITION_KEYS,
            coalesce(next_commit, col("minute") + expr("INTERVAL 1 MINUTE")).alias(
                "moment"
            ),
        )
        .agg(
            (F.max("msg_offset") + 1).alias("next_offset"),
            lit(False).alias("is_commit"),
        )
    )
    commit_events = (
        commits.distinct()
        .withColumnRenamed("committed_at", "moment")
        .withColumn("is_commit", lit(True))
    )
    timeline = with_running_aggregates(
        arrivals.unionByName(commit_events, allowMissingColumns=True),
        _PARTITION_KEYS,
        ["moment", "is_commit", "consumer_group", "committed_offset"],
        log_end=max_before("next_offset"),
    )
    lag = greatest(col("log_end") - col("committed_offset"), lit(0))
    return (
        timeline.filter("is_commit")
        .groupBy("consumer_group", "topic", utc_date("moment").alias("commit_date"))
        .agg(
            count("*").alias("commits"),
            F.max(lag).alias("max_lag"),
            avg(lag).alias("avg_lag"),
        )
    )


def offset_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far bronze lags behind landing in every partition of the three feeds."""
    tables = Tables(spark, data_dir)
    bronze = union_all(
        tables.bronze(feed).select(*_PARTITION_KEYS, "msg_offset") for feed in FEEDS
    )
    return compute_layer_lag(union_all(map(tables.landed, FEEDS)), bronze)


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every consumer group's committed offset and lag for each partition that it consumes."""
    tables = Tables(spark, data_dir)
    return compute_consumer_group_lag(tables.commits(), tables.records())


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every consumer group's daily lag, to show when it fell behind."""
    tables = Tables(spark, data_dir)
    return compute_daily_lag(tables.commits(), tables.records())
