"""Streaming gold layer: a single stream of silver rows maintains a feed's four summary tables."""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, collect_set, count_if, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ticketlake.display import format_table
from ticketlake.errors import UsageError
from ticketlake.functions.numbers import sum_where
from ticketlake.operators.gold import (
    merge_totals,
    presentation_order,
    union_gold_tables,
    with_updated_at,
    build_gold_table,
    compute_totals,
)
from ticketlake.operators.layers import to_silver
from ticketlake.plans.feeds import BOOKINGS, EVENTS, MATCHES, Feed
from ticketlake.plans.gold import GOLD_TABLES, ROWS, UPDATED_AT, GoldTable
from ticketlake.plans.layers import BRONZE, GOLD, TRIGGER_SECONDS
from ticketlake.session import run_concurrently
from ticketlake.sources.lake import Lake
from ticketlake.sources.pace import LIVE, Pace
from ticketlake.sources.parquet import ParquetSource
from ticketlake.sources.plain import PART
from ticketlake.sources.scratch import materialize_with_metrics
from ticketlake.sources.totals import Bucket, bucket_name
from ticketlake.streaming.guards import require_same_input
from ticketlake.streaming.replay import run_replays_to_completion, replay_by_period
from ticketlake.streaming.runner import StreamGroup, start_foreach_batch_stream
from ticketlake.tables import Tables

log = logging.getLogger(__name__)

# Gold tables aggregate either all rows so far or only the latest non-empty batch.
CUMULATIVE, LATEST_BATCH = GOLD_MODES = ("cumulative", "latest-batch")


@dataclass(frozen=True)
class BatchReport:
    """A batch's row count and the top rows of each gold table after it. An empty batch reports no top rows."""

    feed: Feed
    batch_id: int
    row_count: int
    leading: dict[str, list[Row]]


def log_report(report: BatchReport) -> None:
    """Log a batch report."""
    heading = f"{report.feed.name} batch {report.batch_id}: {report.row_count} rows"
    log.info(
        "\n".join(
            [
                heading,
                *(format_table(name, rows) for name, rows in report.leading.items()),
            ]
        )
    )


class GoldWriter:
    """Applies each batch of silver rows to a feed's gold tables exactly once.

    Totals are committed first under the batch id, and the four tables are derived from the stored
    totals. A batch retried after a restart reuses its stored totals, so the write is idempotent.
    Large cumulative tables are bucketed, and a batch reads and writes only the affected buckets.
    """

    def __init__(
        self,
        lake: Lake,
        feed: Feed,
        mode: str,
        report: Callable[[BatchReport], None] = log_report,
    ) -> None:
        if mode not in GOLD_MODES:
            raise UsageError(f"gold mode must be one of {GOLD_MODES}, not {mode!r}")
        self.totals = lake.gold_totals(feed)
        self._feed = feed
        self._mode = mode
        self._report = report
        self._stored = {table: lake.gold_table(table) for table in GOLD_TABLES[feed]}
        self._keys = list(dict.fromkeys(table.key for table in self._stored))
        self._leading_buckets: dict[GoldTable, set[Bucket]] = {}

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the gold tables with a batch and report it. An empty batch leaves all rows unchanged."""
        totals = compute_totals(batch_df, GOLD_TABLES[self._feed])
        is_new = not self.totals.has(batch_id)
        if is_new and self._mode == CUMULATIVE:
            totals, row_count, group_counts = self._measured(totals)
        else:
            row_count, group_counts = batch_df.count(), {}
        if is_new and (row_count or not self.totals.exists()):
            bucket_counts = dict.fromkeys(self._keys, 1)
            new_totals = totals
            if self._mode == CUMULATIVE:
                bucket_counts, new_totals = self._accumulated(totals, group_counts)
            self.totals.replace_buckets(
                with_updated_at(new_totals), bucket_counts, batch_id
            )
        stale_tables = [
            table
            for table, sink in self._stored.items()
            if row_count or not sink.exists()
        ]
        publish = functools.partial(
            self._publish,
            with_updated_at(totals).schema,
            self.totals.written_by(batch_id),
        )
        top_rows = (
            run_concurrently(batch_df.sparkSession, publish, stale_tables)
            if stale_tables
            else []
        )
        self._report(BatchReport(self._feed, batch_id, row_count, dict(top_rows)))

    def _measured(self, totals: DataFrame) -> tuple[DataFrame, int, dict[str, int]]:
        """Return a batch's materialized totals, row count and group count per key, using a single scan."""
        group_count_exprs = {
            key: count_if(col("grouped_by") == key) for key in self._keys
        }
        # Nulls form their own group, so the groups of any single key count every row exactly once.
        row_count_expr = sum_where(col("grouped_by") == self._keys[0], ROWS.total)
        materialized_df, metrics = materialize_with_metrics(
            totals, rows=row_count_expr, **group_count_exprs
        )
        return (
            materialized_df,
            metrics["rows"],
            {key: metrics[key] for key in self._keys},
        )

    def _accumulated(
        self, totals: DataFrame, group_counts: dict[str, int]
    ) -> tuple[dict[str, int], DataFrame]:
        """Return the bucket count per key and the merged totals of the buckets that need to be written."""
        bucket_counts = {
            key: self.totals.buckets_needed(key, group_counts[key])
            for key in self._keys
        }
        buckets = {bucket for key in self._keys for bucket in self.totals.buckets(key)}
        if max(bucket_counts.values()) > 1:
            affected = set(
                map(
                    Bucket.named,
                    totals.agg(collect_set(bucket_name(bucket_counts))).first()[0],
                )
            )
            buckets = {
                bucket
                for bucket in buckets
                if bucket in affected or bucket.of != bucket_counts[bucket.key]
            }
        return bucket_counts, (
            merge_totals(totals, self.totals.read(buckets, totals.schema))
            if buckets
            else totals
        )

    def _publish(
        self, schema: StructType, changed_buckets: set[Bucket], table: GoldTable
    ) -> tuple[str, list[Row]]:
        sink = self._stored[table]
        buckets = self.totals.buckets(table.key)
        num_buckets = max((bucket.of for bucket in buckets), default=1)
        if num_buckets == 1:
            sink.replace(
                build_gold_table(self.totals.read(buckets, schema), table, UPDATED_AT)
            )
            return table.name, sink.read().orderBy(presentation_order(table)).take(
                table.leading
            )

        def build_gold_rows(selected_buckets: set[Bucket]) -> DataFrame:
            totals = self.totals.read(selected_buckets, schema).withColumn(
                PART, bucket_name({table.key: num_buckets})
            )
            return build_gold_table(totals, table, UPDATED_AT, PART)

        unchanged_parts = set(map(str, buckets - changed_buckets)) & sink.parts()
        stale_buckets = {
            bucket for bucket in buckets if str(bucket) not in unchanged_parts
        }
        sink.replace_parts(build_gold_rows(stale_buckets), unchanged_parts)
        # Totals only increase, so each top row was either already a top row or changed in this batch.
        candidates_df = build_gold_rows(
            stale_buckets | (buckets & self._leading_buckets.get(table, buckets))
        )
        row_struct = struct(*candidates_df.drop(PART).columns)
        top_rows = (
            candidates_df.orderBy(presentation_order(table))
            .select(PART, row_struct)
            .take(table.leading)
        )
        self._leading_buckets[table] = {Bucket.named(part) for part, _ in top_rows}
        return table.name, [row for _, row in top_rows]


def start_gold(
    silver: ParquetSource,
    feed: Feed,
    lake: Lake,
    pace: Pace = LIVE,
    mode: str = CUMULATIVE,
    report: Callable[[BatchReport], None] = log_report,
) -> StreamingQuery:
    """Start aggregating silver rows into the lake's gold tables for the feed."""
    target = lake.target(GOLD, feed)
    writer = GoldWriter(lake, feed, mode, report)
    sales = silver.stream(pace)
    require_same_input(target, silver, mode=mode)
    return start_foreach_batch_stream(
        sales, writer.apply, writer.totals, target, pace, TRIGGER_SECONDS[GOLD]
    )


def read_combined_gold(lake: Lake, feed: Feed) -> DataFrame:
    """Read a feed's four gold tables into a single DataFrame."""
    return union_gold_tables(
        {table: lake.gold_table(table).read() for table in GOLD_TABLES[feed]}
    )


def _run_monthly_gold_stream(
    spark: SparkSession, data_dir: str, feed: Feed, keep_in: str | None
) -> DataFrame:
    lake = Lake.for_job(spark, f"gold-{feed.name}", keep_in)
    bronze = Tables(spark, data_dir).source(BRONZE, feed)
    folder = f"{lake.layer_folder(GOLD, feed)}/replay"
    replay = replay_by_period(
        bronze, "kafka_timestamp", "month", folder, lambda df: to_silver(df, feed)
    )
    run_replays_to_completion(
        [replay],
        StreamGroup([start_gold(replay.source, feed, lake, replay.pace, LATEST_BATCH)]),
    )
    return read_combined_gold(lake, feed)


def gold_bookings_stream(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Stream silver bookings month by month into gold tables in latest-batch mode."""
    return _run_monthly_gold_stream(spark, data_dir, BOOKINGS, keep_in)


def gold_events_stream(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Stream silver events month by month into gold tables in latest-batch mode."""
    return _run_monthly_gold_stream(spark, data_dir, EVENTS, keep_in)


def gold_matches_stream(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Stream silver matches month by month into gold tables in latest-batch mode."""
    return _run_monthly_gold_stream(spark, data_dir, MATCHES, keep_in)
