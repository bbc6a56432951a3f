"""Run any combination of feeds and layers as a pipeline, with each layer streaming from its upstream table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticketlake.errors import UsageError
from ticketlake.plans.feeds import BOOKINGS, EVENTS, FEEDS, MATCHES, Feed
from ticketlake.plans.layers import BRONZE, GOLD, LANDING, LAYERS, get_upstream_layer
from ticketlake.sources.broker import Broker
from ticketlake.sources.lake import Lake
from ticketlake.sources.pace import IMMEDIATE, LIVE, Pace
from ticketlake.streaming.gold import (
    CUMULATIVE,
    BatchReport,
    log_report,
    read_combined_gold,
    start_gold,
)
from ticketlake.streaming.guards import require_same_input
from ticketlake.streaming.layers import start_bronze, start_landing, start_silver
from ticketlake.streaming.replay import run_replays_to_completion, replay_in_any_order
from ticketlake.streaming.runner import StreamGroup, starting_together
from ticketlake.tables import Tables


def start_layers(
    lake: Lake,
    broker: Broker | None,
    feeds: Sequence[Feed] = FEEDS,
    layers: Sequence[str] = LAYERS,
    pace: Pace = LIVE,
    gold_mode: str = CUMULATIVE,
    report: Callable[[BatchReport], None] = log_report,
) -> StreamGroup:
    """Start one query per feed and layer, each resuming from its own checkpoint.

    A layer waits for input if its upstream layer is started by the same call; otherwise it fails if its
    input has no data. With `pace.drain`, each layer starts after the previous one finishes. If a query
    fails to start, the queries already started are stopped.
    """
    if unknown_layers := set(layers) - set(LAYERS):
        raise UsageError(f"unknown layers: {sorted(unknown_layers)}")
    if LANDING in layers and broker is None:
        raise UsageError("the landing layer needs a broker to read from")

    def start_query(layer: str, feed: Feed) -> StreamingQuery:
        if layer == LANDING:
            return start_landing(broker, feed, lake.target(layer, feed), pace)
        upstream = get_upstream_layer(layer)
        source = lake.source(upstream, feed, may_be_empty=upstream in layers)
        if layer == GOLD:
            return start_gold(source, feed, lake, pace, gold_mode, report)
        return (start_bronze if layer == BRONZE else start_silver)(
            source, feed, lake.target(layer, feed), pace
        )

    with starting_together() as streams:
        for layer in sorted(set(layers), key=LAYERS.index):
            if pace.drain:
                streams.await_end()
            for feed in feeds:
                streams.queries.append(start_query(layer, lake.with_added_fields(feed)))
    return streams


def _run_broker_to_gold(
    spark: SparkSession, data_dir: str, feed: Feed, keep_in: str | None
) -> DataFrame:
    lake = Lake.for_job(spark, f"broker-to-gold-{feed.name}", keep_in)
    replay = replay_in_any_order(
        Tables(spark, data_dir).broker.records,
        f"{lake.layer_folder(LANDING, feed)}/replay",
    )
    require_same_input(lake.target(LANDING, feed), replay.source)
    run_replays_to_completion(
        [replay],
        start_layers(lake, replay.as_broker(), [feed], pace=IMMEDIATE),
        overlap=True,
    )
    return read_combined_gold(lake, feed)


def broker_to_gold_bookings(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Process all bookings from the broker through the four layers and return the combined gold tables."""
    return _run_broker_to_gold(spark, data_dir, BOOKINGS, keep_in)


def broker_to_gold_events(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Process all events from the broker through the four layers and return the combined gold tables."""
    return _run_broker_to_gold(spark, data_dir, EVENTS, keep_in)


def broker_to_gold_matches(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Process all matches from the broker through the four layers and return the combined gold tables."""
    return _run_broker_to_gold(spark, data_dir, MATCHES, keep_in)
