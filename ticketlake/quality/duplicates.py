"""Audits of duplicate IDs and the excess revenue they add to gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when, xxhash64

from ticketlake.functions.numbers import sum_or_zero
from ticketlake.functions.text import clean_name
from ticketlake.operators.joins import prepare_lookup
from ticketlake.operators.layers import filter_valid_sales
from ticketlake.plans.feeds import BOOKINGS, Feed
from ticketlake.tables import Tables, union_across_feeds

_MESSAGE_KEYS = ("msg_partition", "msg_offset")
# Sort order used to select the latest row per ID when deduplicating.
_MESSAGE_ORDER = ("kafka_timestamp", *_MESSAGE_KEYS, "ingested_at")


def sale_versions(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Project valid rows to a schema shared by all feeds, with raw payload values in a `version` struct."""
    value_cols = [column for column in feed.payload_types if column != feed.id_column]
    return filter_valid_sales(bronze, feed).select(
        col(feed.id_column).alias("record_id"),
        struct(
            *(
                col(column).alias(f"value_{index}")
                for index, column in enumerate(value_cols)
            )
        ).alias("version"),
        col(feed.amount).alias("amount"),
        "kafka_timestamp",
        *_MESSAGE_KEYS,
        "ingested_at",
    )


def find_duplicate_ids(sales: DataFrame) -> DataFrame:
    """Return one row per feed and duplicate ID: "corrected", "resent" (as a new message) or "replayed".

    `excess_revenue` is the total amount of all rows except the latest. Most IDs are unique, so a first
    pass over 8-byte hashes finds candidate duplicates, and only those rows are compared in full.
    """
    hashed = sales.withColumn("id_hash", xxhash64("feed", "record_id"))
    candidate_hashes = (
        hashed.groupBy("id_hash").count().filter(col("count") > 1).select("id_hash")
    )
    latest = F.max(struct(*_MESSAGE_ORDER, "amount"))
    n_messages = count_distinct(*_MESSAGE_KEYS)
    n_versions = count_distinct("version")
    return (
        hashed.join(prepare_lookup(candidate_hashes), "id_hash", "left_semi")
        .groupBy("feed", "record_id")
        .agg(
            count("*").alias("row_count"),
            n_messages.alias("messages"),
            n_versions.alias("versions"),
            when(n_versions > 1, "corrected")
            .when(n_messages > 1, "resent")
            .otherwise("replayed")
            .alias("kind"),
            (F.sum("amount") - latest["amount"]).alias("excess_revenue"),
        )
        .filter(col("row_count") > 1)
    )


def compare_gross_and_net(bronze: DataFrame) -> DataFrame:
    """Compare gross (as counted in gold) and net (latest row per ID) bookings and revenue per movie."""
    sales = filter_valid_sales(bronze, BOOKINGS)
    latest = sales.groupBy("booking_id").agg(
        F.max(struct(*_MESSAGE_ORDER, "movie", "total_amount")).alias("last")
    )

    def aggregate_by_raw_title(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("movie").agg(
            count("*").alias(f"{prefix}_bookings"),
            F.sum("total_amount").alias(f"{prefix}_revenue"),
        )

    gross = aggregate_by_raw_title(sales, "gross")
    net = aggregate_by_raw_title(latest.select("last.*"), "net")
    combined = gross.unionByName(net, allowMissingColumns=True)
    measures = (
        sum_or_zero(name).alias(name) for name in combined.drop("movie").columns
    )
    return combined.groupBy(clean_name("movie").alias("movie")).agg(*measures)


def net_revenue_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per movie before and after deduplicating resent, replayed and corrected bookings."""
    return compare_gross_and_net(Tables(spark, data_dir).bronze(BOOKINGS))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List IDs counted more than once in gold, classified as replays, resends or corrections."""
    return find_duplicate_ids(
        union_across_feeds(Tables(spark, data_dir).bronze, sale_versions)
    )
