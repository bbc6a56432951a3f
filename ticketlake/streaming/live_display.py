"""Live feed monitoring: gold summaries of only the rows added to silver since the last refresh."""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from ticketlake.display import format_table
from ticketlake.operators.gold import get_all_report_rows, compute_totals
from ticketlake.plans.feeds import BOOKINGS, Feed
from ticketlake.plans.gold import GOLD_TABLES
from ticketlake.plans.layers import BRONZE, GOLD, LANDING, SILVER, TRIGGER_SECONDS
from ticketlake.sources.lake import Lake, StreamTarget
from ticketlake.sources.pace import IMMEDIATE, LIVE, Pace
from ticketlake.sources.parquet import ParquetSource
from ticketlake.sources.scratch import create_scratch_folder
from ticketlake.sources.staged import BatchTable
from ticketlake.streaming.flow import start_layers
from ticketlake.streaming.guards import get_last_logged_batch_id, require_same_input
from ticketlake.streaming.replay import replay_in_spans
from ticketlake.streaming.runner import StreamGroup, start_foreach_batch_stream
from ticketlake.tables import Tables

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.1


class LiveDisplay:
    """Logs the top rows of a feed's four summaries on every refresh and appends them to the `looks` table.

    It has its own checkpoint and does not modify the gold tables, so it can run alongside cumulative gold.
    """

    def __init__(self, spark: SparkSession, feed: Feed, folder: str) -> None:
        self._feed = feed
        self._target = StreamTarget.under(folder)
        self.looks = BatchTable(spark, self._target.table)

    def start(self, silver: ParquetSource, pace: Pace = LIVE) -> StreamingQuery:
        """Start the display, refreshing every 20 seconds unless `pace` overrides the trigger."""
        sales = silver.stream(pace)
        require_same_input(self._target, silver)
        return start_foreach_batch_stream(
            sales, self._look, self.looks, self._target, pace, TRIGGER_SECONDS[GOLD]
        )

    def finished_looks(self) -> int:
        """Return the number of completed refreshes."""
        last_batch_id = get_last_logged_batch_id(
            self.looks.spark, f"{self._target.checkpoint}/commits"
        )
        return 0 if last_batch_id is None else last_batch_id + 1

    def _look(self, batch_df: DataFrame, batch_id: int) -> None:
        tables = GOLD_TABLES[self._feed]
        report_df = get_all_report_rows(compute_totals(batch_df, tables), tables)
        self.looks.append(
            report_df.select(lit(batch_id + 1).alias("look_number"), "*"), batch_id
        )
        display_df = self.looks.read_batch(batch_id).drop("look_number")
        rows = display_df.orderBy("gold_table", "row_rank").take(
            sum(table.leading for table in tables)
        )
        log.info(format_table(f"{self._feed.name}, look {batch_id + 1}", rows))


def gold_live_display(
    spark: SparkSession, data_dir: str, refreshes: int = 2, pace: Pace = LIVE
) -> DataFrame:
    """Monitor the bookings feed while replaying the broker's records, and return the rows from each refresh.

    The time range is split into `refreshes` equal intervals, each released after the previous refresh completes.
    """
    lake = Lake.for_job(spark, "live-display")
    display = LiveDisplay(spark, BOOKINGS, lake.job_folder("watch-bookings"))
    with create_scratch_folder(spark, "replay") as folder:
        replay = replay_in_spans(
            Tables(spark, data_dir).broker.records, "kafka_timestamp", folder, refreshes
        )
        replay.release()
        with start_layers(
            lake, replay.as_broker(), [BOOKINGS], [LANDING, BRONZE, SILVER], IMMEDIATE
        ) as layers:
            layers.catch_up()
            query = display.start(lake.source(SILVER, BOOKINGS), pace)
            with StreamGroup([query]):
                for refresh_number in itertools.count(1):
                    while (
                        display.finished_looks() < refresh_number
                        and not query.awaitTermination(_POLL_SECONDS)
                    ):
                        continue
                    if not replay.release():
                        break
                    layers.catch_up()
    return display.looks.read()
