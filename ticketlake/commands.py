"""CLI command handlers. Each handler's docstring is used as the command's help text."""

from __future__ import annotations

import inspect
import itertools
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ticketlake.errors import UsageError
from ticketlake.jobs import discover_jobs
from ticketlake.maintenance.broker_export import BrokerSnapshot
from ticketlake.maintenance.compaction import compact_by_day
from ticketlake.maintenance.daily_revenue import DailyRevenue
from ticketlake.maintenance.erasure import LAYERS_WITH_USER_NAMES, erase_inactive_users
from ticketlake.maintenance.new_field import backfill_field
from ticketlake.maintenance.publishing import publish_rows
from ticketlake.maintenance.reconciliation import reconcile
from ticketlake.monitoring.gaps import lost_offsets
from ticketlake.monitoring.lag import compute_consumer_group_lag
from ticketlake.monitoring.partitions import (
    compute_partition_stats,
    compute_topic_stats,
)
from ticketlake.plans.feeds import BOOKINGS
from ticketlake.plans.gold import GOLD_TABLES
from ticketlake.plans.layers import BRONZE, LANDING, SILVER
from ticketlake.reports.gold import build_gold_report, rebuild_gold
from ticketlake.reports.inspection import (
    compute_layer_totals,
    load_stored_tables,
    summarise,
)
from ticketlake.sketches.audience import MovieAudience
from ticketlake.sources.broker import Broker, FolderBroker, KafkaBroker
from ticketlake.sources.lake import Lake
from ticketlake.sources.pace import Pace
from ticketlake.streaming.backlog import BacklogCatchUp
from ticketlake.streaming.daily_close import DailyClose
from ticketlake.streaming.dedup import FirstBookings
from ticketlake.streaming.flow import start_layers
from ticketlake.streaming.job import StreamJob
from ticketlake.streaming.live_display import LiveDisplay
from ticketlake.streaming.message_log import MessageLog
from ticketlake.streaming.price_check import PriceAlerts
from ticketlake.streaming.runner import StreamGroup
from ticketlake.streaming.sessions import UserSessions
from ticketlake.streaming.stadium_records import StadiumRecords
from ticketlake.streaming.totals import (
    ArtistLocationTotals,
    CrowdedPlaces,
    HourlyRevenue,
    SlidingEventTickets,
)
from ticketlake.tables import Tables

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "artist-totals": ArtistLocationTotals,
    "crowded-places": CrowdedPlaces,
    "daily-close": DailyClose,
    "first-bookings": FirstBookings,
    "hourly-revenue": HourlyRevenue,
    "movie-audience": MovieAudience,
    "price-alerts": PriceAlerts,
    "sliding-tickets": SlidingEventTickets,
    "stadium-records": StadiumRecords,
    "user-sessions": UserSessions,
}

# Reports on broker records. Layer tables and consumer offset commits are read from the data folder.
BROKER_REPORTS: dict[str, Callable[[DataFrame, Tables], DataFrame]] = {
    "topic_summary": lambda records_df, _: compute_topic_stats(records_df),
    "partition_balance": lambda records_df, _: compute_partition_stats(records_df),
    "offset_gaps": lost_offsets,
    "consumer_group_lag": lambda records_df, tables: compute_consumer_group_lag(
        tables.commits(), records_df
    ),
}


def run_layers(spark: SparkSession, options: Namespace) -> None:
    """Run layers of feeds until interrupted."""
    lake = Lake(spark, options.lake)
    broker = _create_broker(spark, options)
    start_layers(
        lake,
        broker,
        options.feeds,
        options.layers,
        _create_trigger_config(options),
        options.gold_mode,
    ).run_until_interrupted()


def watch_feed(spark: SparkSession, options: Namespace) -> None:
    """Show gold summaries of the rows that reach a feed's silver table, every 20 seconds."""
    lake = Lake(spark, options.lake)
    display = LiveDisplay(
        spark, options.feed, lake.job_folder(f"watch-{options.feed.name}")
    )
    StreamGroup(
        [
            display.start(
                lake.source(SILVER, options.feed), _create_trigger_config(options)
            )
        ]
    ).run_until_interrupted()


def route_records(spark: SparkSession, options: Namespace) -> None:
    """Log the records of all topics, decoded beside their routes, until interrupted."""
    consumer = MessageLog(spark, Lake(spark, options.lake).job_folder("message-log"))
    trigger_config = _create_trigger_config(options)
    StreamGroup(
        [
            consumer.start(
                _create_broker(spark, options).subscribe(
                    options.topics, trigger_config
                ),
                trigger_config,
            )
        ]
    ).run_until_interrupted()


def export_broker(spark: SparkSession, options: Namespace) -> DataFrame:
    """Copy the broker's new records into a data folder, for the jobs about the broker."""
    snapshot = BrokerSnapshot(spark, options.data)
    snapshot.export(_create_broker(spark, options))
    return snapshot.summary()


def report_broker(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report on topics, partitions, lost offsets or consumer lag, straight from the broker or from a copy."""
    return BROKER_REPORTS[options.name](
        _create_broker(spark, options).read(), Tables(spark, options.data)
    )


def follow_lake(spark: SparkSession, options: Namespace) -> None:
    """Run a stateful streaming job on a lake until interrupted."""
    streams = _create_stream_job(spark, options).follow(
        Lake(spark, options.lake),
        _create_broker(spark, options),
        _create_trigger_config(options),
    )
    streams.run_until_interrupted()


def read_followed(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the current result of a streaming job that follows a lake."""
    return _create_stream_job(spark, options).read()


def inspect_layers(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the schema, size and first rows of a feed's stored tables."""
    return summarise(
        load_stored_tables(Lake(spark, options.lake), options.feed, options.layers)
    )


def report_gold(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the leading rows of a feed's four gold tables."""
    return build_gold_report(Lake(spark, options.lake), options.feed)


def count_layers(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the rows and revenue in every layer, to check that they add up."""
    return compute_layer_totals(Lake(spark, options.lake), options.feeds)


def reset_layers(spark: SparkSession, options: Namespace) -> None:
    """Clear the table and checkpoint of stopped layers, so that their next start rebuilds them."""
    for layer in options.layers:
        unused_folder = Lake(spark, options.lake).reset(layer, options.feed)
        print(
            f"{layer} {options.feed.name} is reset; {unused_folder} is no longer used"
        )


def list_unused(spark: SparkSession, options: Namespace) -> None:
    """List the folders that resets and replaced tables have left behind, to archive or delete."""
    lake = Lake(spark, options.lake)
    for feed, layer in itertools.product(options.feeds, options.layers):
        for folder in lake.unused_folders(layer, feed):
            print(folder)


def rebuild_tables(spark: SparkSession, options: Namespace) -> None:
    """Replace a feed's gold tables by summaries of all of bronze, in one batch job."""
    lake = Lake(spark, options.lake)
    rebuild_gold(
        lake.source(BRONZE, options.feed).read(), GOLD_TABLES[options.feed], lake
    )


def catch_up(spark: SparkSession, options: Namespace) -> DataFrame:
    """Take a stored bronze backlog into a lake's silver table, one period per batch."""
    backlog = Tables(spark, options.data).source(BRONZE, options.feed)
    batch_log_df = BacklogCatchUp(
        Lake(spark, options.lake), options.feed, backlog, options.period
    ).run()
    return batch_log_df.orderBy("batch_number")


def compact_layer(spark: SparkSession, options: Namespace) -> None:
    """Rewrite a layer's new small files into large ones, one folder per day, for its batch readers."""
    compact_by_day(
        Lake(spark, options.lake).source(options.layer, options.feed),
        options.file_megabytes << 20,
    )


def refresh_daily(spark: SparkSession, options: Namespace) -> DataFrame:
    """Add new and late bookings to the lake's table of revenue per day and movie."""
    lake = Lake(spark, options.lake)
    # Store the aggregate next to its bronze source table so that resetting bronze also resets it.
    daily_revenue = DailyRevenue(
        spark, f"{lake.layer_folder(BRONZE, BOOKINGS)}/daily-revenue"
    )
    daily_revenue.refresh(lake.source(BRONZE, BOOKINGS))
    return daily_revenue.read()


def reconcile_layers(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the landed messages that are pending, lost, altered or miscounted in bronze."""
    lake = Lake(spark, options.lake)
    return reconcile(
        lake, options.feed, lake.source(LANDING, options.feed).read(), options.mend
    )


def add_field(spark: SparkSession, options: Namespace) -> None:
    """Have a feed's bronze and silver keep one more payload field, and fill it in for the stored rows."""
    lake = Lake(spark, options.lake)
    lake.add_field(options.feed, options.name, options.type)
    backfill_field(lake, options.feed, options.name)


def erase_users(spark: SparkSession, options: Namespace) -> None:
    """Erase inactive users from bronze and silver bookings, and list the replaced files, to delete."""
    lake = Lake(spark, options.lake)
    erase_inactive_users(lake, lake.source(LANDING, BOOKINGS).read(), options.cutoff)
    for layer in LAYERS_WITH_USER_NAMES:
        for path in lake.source(layer, BOOKINGS).replaced_paths():
            print(path)


def publish_bronze(spark: SparkSession, options: Namespace) -> None:
    """Publish bronze rows to their topics as keyed JSON messages."""
    tables = Tables(spark, options.data)
    publish_rows(
        {feed: tables.bronze(feed) for feed in options.feeds},
        _create_broker(spark, options),
    )


def run_job(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run one job of the catalogue on a lake or on exported tables."""
    job = discover_jobs()[options.name]
    job_kwargs = {
        name: value
        for name in ("cutoff", "keep_in")
        if (value := getattr(options, name))
    }
    if (
        unsupported_options := job_kwargs.keys()
        - inspect.signature(job).parameters.keys()
    ):
        raise UsageError(
            f"{options.name} takes no --{min(unsupported_options).replace('_', '-')}"
        )
    return job(spark, options.data, **job_kwargs)


def describe_jobs() -> str:
    """Return the name and docstring summary of each available job, one per line."""
    return "\n".join(
        f"  {name:30}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in discover_jobs().items()
    )


def _create_stream_job(spark: SparkSession, options: Namespace) -> StreamJob:
    return STREAM_JOBS[options.name](
        spark, Lake(spark, options.lake).job_folder(options.name)
    )


def _create_broker(spark: SparkSession, options: Namespace) -> Broker | None:
    if options.kafka:
        return KafkaBroker(spark, options.kafka, dict(options.kafka_option))
    return FolderBroker(spark, options.records) if options.records else None


def _create_trigger_config(options: Namespace) -> Pace:
    return Pace(options.every, options.drain, options.max_files, options.max_records)
