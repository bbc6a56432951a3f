"""Existence checks, previews and reconciliation totals for stored layers."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit, when

from ticketlake.display import format_table
from ticketlake.functions.numbers import sum_or_null_on_overflow, sum_or_zero
from ticketlake.operators.frames import union_all
from ticketlake.operators.gold import compute_totals
from ticketlake.operators.layers import to_silver
from ticketlake.plans.feeds import BOOKINGS, Feed
from ticketlake.plans.gold import GOLD_TABLES, REVENUE, ROWS
from ticketlake.plans.layers import BRONZE, GOLD, LANDING, LAYERS, SILVER
from ticketlake.reports.gold import publish_totals
from ticketlake.session import run_concurrently
from ticketlake.sources.lake import Lake
from ticketlake.tables import Tables

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20


@dataclass(frozen=True)
class StoredTable:
    """A table's data, read with its on-disk schema."""

    name: str
    layer: str
    rows: DataFrame


def load_stored_tables(
    lake: Lake, feed: Feed, layers: Sequence[str] = LAYERS
) -> list[StoredTable]:
    """Load a feed's tables for the given layers. A missing or empty folder raises an error naming the table."""
    tables = []
    for layer in layers:
        if layer == GOLD:
            tables += [
                StoredTable(table.name, GOLD, lake.gold_table(table).read())
                for table in GOLD_TABLES[feed]
            ]
        else:
            tables.append(
                StoredTable(layer, layer, lake.source(layer, feed).read_as_stored())
            )
    return tables


def summarise(
    tables: Sequence[StoredTable], preview_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Log each table's schema and first rows, and return its row and column counts."""

    def format_preview(table: StoredTable) -> str:
        return format_table(
            f"{table.name} {table.rows.schema.simpleString()}",
            table.rows.take(preview_rows),
        )

    for preview in run_concurrently(
        tables[0].rows.sparkSession, format_preview, tables
    ):
        log.info(preview)
    return union_all(
        table.rows.agg(
            lit(table.name).alias("table_name"),
            lit(table.layer).alias("layer"),
            count("*").alias("row_count"),
            lit(len(table.rows.columns)).alias("column_count"),
        )
        for table in tables
    )


def compute_layer_totals(lake: Lake, feeds: Sequence[Feed]) -> DataFrame:
    """Compute row counts and revenue per feed and layer.

    Once the pipeline has caught up, bronze matches landing and cumulative gold matches silver.
    """

    def aggregate_layer(feed: Feed, layer: str) -> DataFrame:
        if layer == GOLD:
            hourly_table = next(
                table
                for table in GOLD_TABLES[feed]
                if table.key == feed.time_part("hour")
            )
            df = lake.gold_table(hourly_table).read()
            row_count = sum_or_zero(hourly_table.column_of(ROWS))
            revenue = _revenue(hourly_table.column_of(REVENUE))
        else:
            df = lake.source(layer, feed).read()
            row_count = count("*")
            revenue = _revenue(feed.amount) if layer == SILVER else lit(None)
        return df.agg(
            lit(feed.name).alias("feed"),
            lit(layer).alias("layer"),
            row_count.alias("row_count"),
            revenue.cast("bigint").alias("total_revenue"),
        )

    return union_all(aggregate_layer(feed, layer) for feed in feeds for layer in LAYERS)


def _revenue(column: str) -> Column:
    return when(count("*") > 0, sum_or_null_on_overflow(column)).otherwise(0)


def layer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and gold for the bookings feed, then report row and column counts for its seven tables."""
    inputs = Tables(spark, data_dir)
    lake = Lake.for_job(spark, "layer-summary")
    sources = [
        StoredTable(layer, layer, inputs.source(layer, BOOKINGS).read_as_stored())
        for layer in (LANDING, BRONZE)
    ]
    silver = lake.source(SILVER, BOOKINGS)
    gold_tables = GOLD_TABLES[BOOKINGS]
    to_silver(inputs.bronze(BOOKINGS), BOOKINGS).write.parquet(silver.path)
    publish_totals(compute_totals(silver.read(), gold_tables), gold_tables, lake)
    return summarise(sources + load_stored_tables(lake, BOOKINGS, (SILVER, GOLD)))
