"""Read the gold tables as plain Parquet after every batch, as an external reader such as a dashboard would."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    desc,
    lit,
    struct,
    try_sum,
)

from ticketlake.operators.frames import union_all, top_rows_per_group
from ticketlake.operators.gold import union_gold_tables
from ticketlake.operators.layers import to_silver
from ticketlake.plans.feeds import FEEDS, Feed
from ticketlake.plans.gold import GOLD_TABLES
from ticketlake.plans.layers import BRONZE, GOLD
from ticketlake.session import run_concurrently
from ticketlake.sources.lake import Lake
from ticketlake.sources.staged import BatchTable
from ticketlake.streaming.gold import BatchReport, log_report, start_gold
from ticketlake.streaming.replay import (
    StagedReplay,
    run_replays_to_completion,
    replay_by_period,
)
from ticketlake.streaming.runner import starting_together
from ticketlake.tables import Tables


def summarise_gold_from_paths(lake: Lake, feed: Feed) -> DataFrame:
    """Read a feed's gold tables directly by path and return each one's group count, row total, revenue and top key."""
    tables = {
        table: lake.spark.read.parquet(lake.gold_table(table).path)
        for table in GOLD_TABLES[feed]
    }
    return (
        union_gold_tables(tables)
        .groupBy(lit(feed.name).alias("feed"), "gold_table")
        .agg(
            count("*").alias("group_count"),
            F.sum("total_rows").alias("total_rows"),
            try_sum("total_revenue").alias("total_revenue"),
            F.min(struct(-col("total_rows"), "group_key"))["group_key"].alias(
                "top_key"
            ),
        )
    )


def gold_for_outside_readers(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Stream all feeds into cumulative gold month by month, and return an external reader's monthly snapshots."""
    tables = Tables(spark, data_dir)
    lake = Lake.for_job(spark, "outside-readers", keep_in)
    snapshots = {
        feed: BatchTable(spark, f"{lake.layer_folder(GOLD, feed)}/seen")
        for feed in FEEDS
    }

    def create_monthly_replay(feed: Feed) -> StagedReplay:
        folder = f"{lake.layer_folder(GOLD, feed)}/replay"
        transform = functools.partial(to_silver, feed=feed)
        return replay_by_period(
            tables.source(BRONZE, feed),
            "bronze_ingested_at",
            "month",
            folder,
            transform,
        )

    def record_snapshot(replay: StagedReplay, report: BatchReport) -> None:
        log_report(report)
        batch_cols = {
            "batch_month": date_from_unix_date(lit(replay.last_released())),
            "id": lit(report.batch_id),
        }
        snapshots[report.feed].append(
            summarise_gold_from_paths(lake, report.feed).withColumns(batch_cols),
            report.batch_id,
        )

    replays = run_concurrently(spark, create_monthly_replay, FEEDS)
    with starting_together() as streams:
        for feed, replay in zip(FEEDS, replays):
            on_report = functools.partial(record_snapshot, replay)
            streams.queries.append(
                start_gold(replay.source, feed, lake, replay.pace, report=on_report)
            )
    run_replays_to_completion(replays, streams)
    history_df = union_all(table.read() for table in snapshots.values())
    # Late-arriving rows produce another snapshot for an already processed month, so keep only the latest.
    history_df = top_rows_per_group(
        history_df, ["gold_table", "batch_month"], [desc("id")], 1
    )
    return history_df.select(
        "feed",
        "gold_table",
        "batch_month",
        "group_count",
        "total_rows",
        "total_revenue",
        "top_key",
    )
