"""Erase inactive users' names from bronze and silver while retaining all sales records."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from ticketlake.functions.numbers import sum_or_null_on_overflow
from ticketlake.functions.text import clean_name
from ticketlake.functions.times import utc_date
from ticketlake.maintenance.compaction import compact_by_day
from ticketlake.operators.frames import union_all
from ticketlake.operators.joins import prepare_lookup
from ticketlake.operators.layers import sale_amount, to_bronze, to_silver
from ticketlake.plans.feeds import BOOKINGS
from ticketlake.plans.layers import BRONZE, SILVER
from ticketlake.session import run_concurrently
from ticketlake.sources.compacted import SENT_DATE, CompactedSource
from ticketlake.sources.files import FileSystems, ManagedFolder
from ticketlake.sources.lake import Lake
from ticketlake.tables import Tables

ERASED_NAME = "[erased]"
ACTIVE_SINCE = datetime(2026, 3, 1, tzinfo=timezone.utc)
LAYERS_WITH_USER_NAMES = (BRONZE, SILVER)


def erase_inactive_users(lake: Lake, landed: DataFrame, cutoff: datetime) -> None:
    """Set `user_name` to ERASED_NAME for all users with no bronze or landed message sent since the cutoff.

    Each layer's batch readers switch over atomically after its row count and revenue are verified, so an
    interrupted run is safe to retry. Streams do not reprocess any rows. The names remain in the replaced
    files until their owner deletes them; :meth:`CompactedSource.replaced_paths` lists those files.
    """
    bronze = lake.source(BRONZE, BOOKINGS).read()
    parsed_df = to_bronze(landed, BOOKINGS)
    recent_users = union_all(
        df.filter(col("kafka_timestamp") >= cutoff).select("user_name")
        for df in (bronze, parsed_df)
    )
    active_users = prepare_lookup(
        recent_users.select(_user(BRONZE).alias("active_user")).dropna().distinct()
    )
    run_concurrently(
        lake.spark,
        lambda layer: _erase_user_names(
            lake.source(layer, BOOKINGS), _user(layer), active_users
        ),
        LAYERS_WITH_USER_NAMES,
    )


def _erase_user_names(
    source: CompactedSource, user_key: Column, active_users: DataFrame
) -> None:
    is_inactive = col("_user").isNotNull() & col("active_user").isNull()

    def join_active_users(df: DataFrame) -> DataFrame:
        return df.withColumn("_user", user_key).join(
            active_users, col("_user") == col("active_user"), "left"
        )

    def redact_names(df: DataFrame) -> DataFrame:
        name = when(is_inactive, ERASED_NAME).otherwise(col("user_name"))
        return join_active_users(df).withColumn("user_name", name).select(df.columns)

    # Uncompacted rows are rewritten anyway, so only scan the compacted partitions for inactive users.
    affected_days = []
    if source.days.exists():
        (affected_days,) = (
            join_active_users(source.days.read())
            .filter(is_inactive)
            .agg(collect_set(SENT_DATE))
            .first()
        )
    compact_by_day(
        source,
        also_days=affected_days,
        change=redact_names,
        kept_sums=_control_totals(),
    )


def _user(layer: str) -> Column:
    """Return the cleaned user name, or null if it is missing, empty or already erased."""
    name = clean_name("user_name") if layer == BRONZE else col("user_name")
    return when(~name.isin("", ERASED_NAME), name)


def _control_totals() -> dict[str, Column]:
    """Return the expressions whose sums an erasure must preserve, in addition to the row count."""
    return {"revenue": sale_amount(BOOKINGS).cast("decimal(28,0)")}


def _daily_counts(lake: Lake, layer: str) -> DataFrame:
    revenue = (
        sum_or_null_on_overflow(BOOKINGS.amount)
        if layer == SILVER
        else lit(None).cast("bigint")
    )
    bookings = lake.source(layer, BOOKINGS).read()
    return bookings.groupBy(
        lit(layer).alias("layer"), utc_date("kafka_timestamp").alias(SENT_DATE)
    ).agg(
        count("*").alias("row_count"),
        count_if(col("user_name") == ERASED_NAME).alias("erased_rows"),
        count_distinct(_user(layer)).alias("remaining_users"),
        revenue.alias("total_revenue"),
    )


def inactive_user_erasure(
    spark: SparkSession, data_dir: str, cutoff: datetime = ACTIVE_SINCE
) -> DataFrame:
    """Write bronze and silver bookings, erase inactive users' names from all files, and return daily counts."""
    lake = Lake.for_job(spark, "erasure")
    tables = Tables(spark, data_dir)
    bronze = tables.bronze(BOOKINGS)

    def write_unredacted_layer(layer: str) -> ManagedFolder:
        folder = ManagedFolder(
            FileSystems(spark), lake.layer_folder(layer, BOOKINGS), "_draft"
        )
        (bronze if layer == BRONZE else to_silver(bronze, BOOKINGS)).write.parquet(
            folder.path
        )
        folder.publish_as(lake.target(layer, BOOKINGS).table)
        return folder

    unredacted_folders = run_concurrently(
        spark, write_unredacted_layer, LAYERS_WITH_USER_NAMES
    )
    erase_inactive_users(lake, tables.landed(BOOKINGS), cutoff)
    for folder in unredacted_folders:
        folder.remove()
    return union_all(_daily_counts(lake, layer) for layer in LAYERS_WITH_USER_NAMES)
