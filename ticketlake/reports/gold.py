"""Full refreshes of gold tables and reports built from the stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ticketlake.operators.frames import union_all
from ticketlake.operators.gold import (
    get_report_rows,
    presentation_order,
    with_updated_at,
    build_gold_table,
    compute_totals_from_bronze,
)
from ticketlake.plans import gold
from ticketlake.plans.feeds import BOOKINGS, EVENTS, MATCHES, Feed
from ticketlake.plans.gold import GOLD_TABLES, ROWS, UPDATED_AT, GoldTable
from ticketlake.session import run_concurrently
from ticketlake.sources.lake import Lake
from ticketlake.sources.scratch import materialize
from ticketlake.tables import Tables


def rebuild_gold(
    bronze: DataFrame, tables: Sequence[GoldTable], lake: Lake
) -> list[DataFrame]:
    """Rebuild the given gold tables from one full scan of their feed's bronze table, and read them back."""
    return publish_totals(compute_totals_from_bronze(bronze, tables), tables, lake)


def publish_totals(
    totals: DataFrame, tables: Sequence[GoldTable], lake: Lake
) -> list[DataFrame]:
    """Overwrite the gold tables from `totals`, which is evaluated only once, and read them back."""
    totals = (
        materialize(with_updated_at(totals))
        if len(tables) > 1
        else with_updated_at(totals)
    )

    def publish(table: GoldTable) -> DataFrame:
        target = lake.gold_table(table)
        target.replace(build_gold_table(totals, table, UPDATED_AT))
        return target.read()

    return run_concurrently(lake.spark, publish, tables)


def build_gold_report(lake: Lake, feed: Feed) -> DataFrame:
    """Return the top rows of a feed's stored gold tables with their ranking `measure`.

    Hourly tables are ordered by hour and use the row count as their measure.
    """
    return union_all(
        get_report_rows(lake.gold_table(table).read(), table).select(
            lit(table.name).alias("gold_table"),
            "row_rank",
            col(table.key).cast("string").alias("group_key"),
            col(table.column_of(table.ranked_by or ROWS)).alias("measure"),
            table.column_of(ROWS),
        )
        for table in GOLD_TABLES[feed]
    )


def _rebuild_table(
    spark: SparkSession, data_dir: str, table: GoldTable, keep_in: str | None
) -> DataFrame:
    lake = Lake.for_job(spark, table.name, keep_in)
    (gold_df,) = rebuild_gold(Tables(spark, data_dir).bronze(table.feed), [table], lake)
    return gold_df.drop(UPDATED_AT).orderBy(presentation_order(table))


def _rebuild_and_report(
    spark: SparkSession, data_dir: str, feed: Feed, keep_in: str | None
) -> DataFrame:
    lake = Lake.for_job(spark, f"gold-report-{feed.name}", keep_in)
    rebuild_gold(Tables(spark, data_dir).bronze(feed), GOLD_TABLES[feed], lake)
    return build_gold_report(lake, feed)


def _compute_top_rows(
    spark: SparkSession, data_dir: str, table: GoldTable
) -> DataFrame:
    totals = compute_totals_from_bronze(
        Tables(spark, data_dir).bronze(table.feed), [table]
    )
    return get_report_rows(build_gold_table(totals, table), table)


def gold_bookings_report(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Rebuild the four bookings gold tables and list their top rows."""
    return _rebuild_and_report(spark, data_dir, BOOKINGS, keep_in)


def gold_events_report(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Rebuild the four events gold tables and list their top rows."""
    return _rebuild_and_report(spark, data_dir, EVENTS, keep_in)


def gold_matches_report(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Rebuild the four matches gold tables and list their top rows."""
    return _rebuild_and_report(spark, data_dir, MATCHES, keep_in)


def gold_revenue_per_movie(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Rebuild the table of revenue, bookings, mean price and seats per movie."""
    return _rebuild_table(spark, data_dir, gold.REVENUE_PER_MOVIE, keep_in)


def gold_revenue_per_city(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Rebuild the table of revenue, bookings and mean booking value per city."""
    return _rebuild_table(spark, data_dir, gold.REVENUE_PER_CITY, keep_in)


def gold_seats_per_movie(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Rebuild the table of seats sold and mean seats per booking for each movie."""
    return _rebuild_table(spark, data_dir, gold.SEATS_PER_MOVIE, keep_in)


def gold_bookings_by_hour(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Rebuild the table of bookings and revenue per hour of the day."""
    return _rebuild_table(spark, data_dir, gold.BOOKINGS_BY_HOUR, keep_in)


def gold_revenue_per_artist(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Rebuild the table of revenue, events, mean price and tickets per artist."""
    return _rebuild_table(spark, data_dir, gold.REVENUE_PER_ARTIST, keep_in)


def gold_revenue_per_event_type(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Rebuild the table of revenue, events and tickets per event type."""
    return _rebuild_table(spark, data_dir, gold.REVENUE_PER_EVENT_TYPE, keep_in)


def gold_tickets_per_location(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Rebuild the table of tickets, events and revenue per location."""
    return _rebuild_table(spark, data_dir, gold.TICKETS_PER_LOCATION, keep_in)


def gold_events_by_hour(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Rebuild the table of events and revenue per hour of the day."""
    return _rebuild_table(spark, data_dir, gold.EVENTS_BY_HOUR, keep_in)


def gold_revenue_per_team(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Rebuild the table of revenue, matches, mean price and tickets per first-listed team."""
    return _rebuild_table(spark, data_dir, gold.REVENUE_PER_TEAM, keep_in)


def gold_revenue_per_stadium(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Rebuild the table of revenue, matches and tickets per stadium."""
    return _rebuild_table(spark, data_dir, gold.REVENUE_PER_STADIUM, keep_in)


def gold_tickets_per_team(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Rebuild the table of tickets sold and mean tickets per match for each first-listed team."""
    return _rebuild_table(spark, data_dir, gold.TICKETS_PER_TEAM, keep_in)


def gold_matches_by_hour(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Rebuild the table of matches and revenue per hour of the day."""
    return _rebuild_table(spark, data_dir, gold.MATCHES_BY_HOUR, keep_in)


def top_artists_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 artists with the highest revenue."""
    return _compute_top_rows(spark, data_dir, gold.REVENUE_PER_ARTIST)


def top_locations_by_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 10 locations that sold the most event tickets."""
    return _compute_top_rows(spark, data_dir, gold.TICKETS_PER_LOCATION)


def top_cities_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 10 cities with the highest cinema revenue."""
    return _compute_top_rows(spark, data_dir, gold.REVENUE_PER_CITY)
