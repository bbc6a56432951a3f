"""Topic statistics, partition skew and routing key validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, length, when

from ticketlake.functions.numbers import sum_or_zero, sum_where
from ticketlake.functions.text import name_with_highest, routing_key, utf8_text
from ticketlake.functions.times import MINUTE, period_number
from ticketlake.plans.feeds import FEEDS, Feed
from ticketlake.tables import Tables, union_across_feeds


def compute_topic_stats(records: DataFrame) -> DataFrame:
    """Return each topic's feed (null if no feed reads it), size, time range and peak records per clock minute."""
    per_minute = records.groupBy("topic", period_number("kafka_timestamp", MINUTE)).agg(
        count("*").alias("records"),
        F.sum(length("msg_value")).alias("bytes"),
        F.min("kafka_timestamp").alias("first"),
        F.max("kafka_timestamp").alias("last"),
    )
    volumes = per_minute.groupBy("topic").agg(
        F.sum("records").alias("record_count"),
        sum_or_zero("bytes").alias("value_bytes"),
        F.min("first").alias("first_record_at"),
        F.max("last").alias("last_record_at"),
        F.max("records").alias("peak_minute_records"),
    )
    feed_name = coalesce(
        *(when(col("topic") == feed.topic, feed.name) for feed in FEEDS)
    )
    topics = records.groupBy("topic").agg(
        feed_name.alias("feed"), count_distinct("msg_partition").alias("partitions")
    )
    return topics.join(volumes, "topic")


def compute_partition_stats(records: DataFrame) -> DataFrame:
    """Return each partition's record, byte and key counts, its share of the topic and its most frequent key."""
    key = col("msg_key")
    key_records = col("key_records")
    per_key = records.groupBy("topic", "msg_partition", key).agg(
        count("*").alias("key_records"), F.sum(length("msg_value")).alias("key_bytes")
    )
    partition_records = F.sum(key_records)
    return per_key.groupBy("topic", "msg_partition").agg(
        partition_records.alias("record_count"),
        sum_or_zero("key_bytes").alias("value_bytes"),
        (
            partition_records
            / F.sum(partition_records).over(Window.partitionBy("topic"))
        ).alias("topic_share"),
        sum_where(key.isNull(), "key_records").alias("null_keys"),
        count(key).alias("distinct_keys"),
        utf8_text(name_with_highest(key_records, key)).alias("hot_key"),
        F.max(when(key.isNotNull(), key_records).otherwise(0)).alias("hot_key_records"),
    )


def key_verdicts(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Count rows per partition by key status: "ok", "mismatch", "missing", or "unknown" (null expected key)."""
    expected = routing_key(feed)
    actual = col("msg_key")
    key_status = (
        when(expected.isNull(), "unknown")
        .when(actual.isNull(), "missing")
        .when(actual == expected, "ok")
        .otherwise("mismatch")
    )
    return bronze.groupBy("msg_partition", key_status.alias("verdict")).agg(
        count("*").alias("row_count"), F.min("msg_offset").alias("first_offset")
    )


def topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the broker's topics with their size and peak throughput, to size batches and spot unconsumed topics."""
    return compute_topic_stats(Tables(spark, data_dir).records())


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record and byte skew across each topic's partitions and identify hot keys."""
    return compute_partition_stats(Tables(spark, data_dir).records())


def routing_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each message key matches the routing key derived from its payload."""
    return union_across_feeds(Tables(spark, data_dir).bronze, key_verdicts)
