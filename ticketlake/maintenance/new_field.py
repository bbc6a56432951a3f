"""Schema evolution: add a payload field to a running feed and backfill existing rows from landing."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    struct,
    when,
)

from ticketlake.functions.numbers import sum_or_zero
from ticketlake.functions.times import utc_date
from ticketlake.maintenance.compaction import amend_days
from ticketlake.operators.frames import union_all
from ticketlake.operators.layers import to_silver, with_payload
from ticketlake.plans.feeds import BOOKINGS, Feed
from ticketlake.plans.layers import BRONZE, LANDING, SILVER
from ticketlake.sources.lake import Lake
from ticketlake.sources.pace import DRAIN
from ticketlake.sources.scratch import materialize, create_scratch_folder, store
from ticketlake.sources.staged import BatchTable
from ticketlake.streaming.flow import start_layers
from ticketlake.tables import Tables

FIELD_ADDED_AT = datetime(2026, 4, 9, tzinfo=timezone.utc)

_MESSAGE_KEYS = ["msg_partition", "msg_offset"]


def backfill_field(lake: Lake, feed: Feed, field_name: str) -> None:
    """Backfill an added field where it is null in bronze and silver, rewriting only the affected daily partitions."""
    feed = lake.with_added_fields(feed)
    with create_scratch_folder(lake.spark, "backfill") as folder:
        _backfill_bronze(lake, feed, field_name, f"{folder}/bronze")
        _backfill_silver(lake, feed, field_name, f"{folder}/silver")


def _backfill_bronze(
    lake: Lake, feed: Feed, field_name: str, scratch_path: str
) -> None:
    bronze = lake.source(BRONZE, feed)
    landed_values = (
        with_payload(lake.source(LANDING, feed).read(), feed)
        .select(*_MESSAGE_KEYS, col(field_name).alias("_value"))
        .dropna()
    )
    null_rows = (
        bronze.read()
        .filter(col(field_name).isNull())
        .select(*_MESSAGE_KEYS, utc_date("kafka_timestamp").alias("_day"))
    )
    updates = store(
        landed_values.distinct().join(null_rows.distinct(), _MESSAGE_KEYS), scratch_path
    )

    def apply_backfill(df: DataFrame) -> DataFrame:
        joined_df = df.withColumn("_day", utc_date("kafka_timestamp")).join(
            updates, [*_MESSAGE_KEYS, "_day"], "left"
        )
        return joined_df.withColumn(field_name, coalesce(field_name, "_value"))

    amend_days(bronze, updates.agg(collect_set("_day")).first()[0], apply_backfill)


def _backfill_silver(
    lake: Lake, feed: Feed, field_name: str, scratch_path: str
) -> None:
    """Backfill silver by matching on column values, as it has no offsets. Bronze values are distributed across duplicates."""
    silver = lake.source(SILVER, feed)
    existing_df = silver.read()
    expected_df = to_silver(
        lake.source(BRONZE, feed).read().dropna(subset=field_name), feed
    )
    sale_key = struct(
        *existing_df.drop(field_name, "silver_ingested_at").columns
    ).alias("_sale")
    value = col(field_name).alias("_value")
    # Per sale, count the rows that still need each value. The null group counts the rows with no value yet.
    count_deltas = expected_df.select(sale_key, value, lit(1).alias("_rows")).union(
        existing_df.select(
            sale_key, value, when(col(field_name).isNull(), 1).otherwise(-1)
        )
    )
    missing_counts = (
        count_deltas.groupBy("_sale", "_value")
        .agg(F.sum("_rows").alias("_rows"))
        .filter("_rows > 0")
    )
    sale_window = Window.partitionBy("_sale")
    has_value = col("_value").isNotNull()
    allocation_columns = {
        "_last": F.sum(when(has_value, col("_rows"))).over(
            sale_window.orderBy("_value")
        ),
        "_open": F.max(when(~has_value, col("_rows"))).over(sale_window),
    }
    updates = store(
        missing_counts.withColumns(allocation_columns).dropna(), scratch_path
    )

    def apply_backfill(df: DataFrame) -> DataFrame:
        null_rows = df.filter(col(field_name).isNull()).select("*", sale_key)
        uniform_sales = updates.filter("_last = _rows AND _last >= _open")
        mixed_sales = updates.filter("_last = _rows AND _last < _open")
        row_number = F.row_number().over(sale_window.orderBy("silver_ingested_at"))
        numbered_df = (
            null_rows.join(mixed_sales, "_sale", "semi")
            .withColumn("_turn", row_number)
            .withColumnRenamed("_sale", "_own")
        )
        range_condition = expr(
            "_own = _sale AND _turn > _last - _rows AND _turn <= _last"
        )
        uniform_df = null_rows.join(mixed_sales, "_sale", "anti").join(
            uniform_sales, "_sale", "left"
        )
        backfilled_dfs = (
            part.withColumn(field_name, col("_value"))
            for part in (uniform_df, numbered_df.join(updates, range_condition, "left"))
        )
        return union_all(
            [
                df.dropna(subset=field_name),
                *(part.select(df.columns) for part in backfilled_dfs),
            ]
        )

    amend_days(
        silver,
        updates.agg(collect_set(utc_date("_sale.kafka_timestamp"))).first()[0],
        apply_backfill,
    )


def add_payload_field(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = FIELD_ADDED_AT,
    name: str = "channel",
    kind: str = "string",
) -> DataFrame:
    """Add a field to the running bookings feed at the cutoff, and return silver counts before and after backfilling it."""
    lake = Lake.for_job(spark, "new-field")
    landed = Tables(spark, data_dir).landed(BOOKINGS)

    def ingest_batch(messages: DataFrame, batch_id: int) -> None:
        BatchTable(spark, lake.target(LANDING, BOOKINGS).table).append(
            messages, batch_id
        )
        with start_layers(lake, None, [BOOKINGS], [BRONZE, SILVER], DRAIN) as streams:
            streams.await_end()

    ingest_batch(landed.filter(col("kafka_timestamp") < cutoff), 0)
    lake.add_field(BOOKINGS, name, kind)
    ingest_batch(landed.filter(col("kafka_timestamp") >= cutoff), 1)

    silver = lake.source(SILVER, BOOKINGS)
    counts_before = materialize(
        silver.read().groupBy("movie", name).agg(count("*").alias("bookings_before"))
    )
    backfill_field(lake, BOOKINGS, name)
    return (
        counts_before.unionByName(silver.read(), allowMissingColumns=True)
        .groupBy("movie", name)
        .agg(
            sum_or_zero("bookings_before").alias("bookings_before"),
            count("total_amount").alias("total_bookings"),
            sum_or_zero("total_amount").alias("total_revenue"),
        )
    )
