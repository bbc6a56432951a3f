"""Process a bronze backlog one calendar period at a time, logging each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from ticketlake.functions.numbers import sum_or_zero
from ticketlake.functions.times import utc_period
from ticketlake.operators.joins import broadcast_if_small, estimate_total_bytes
from ticketlake.operators.layers import to_silver
from ticketlake.plans.feeds import MATCHES, Feed
from ticketlake.plans.layers import BRONZE, SILVER, TRIGGER_SECONDS
from ticketlake.sources.lake import Lake
from ticketlake.sources.parquet import ParquetSource
from ticketlake.sources.staged import BatchTable
from ticketlake.streaming.guards import require_same_input
from ticketlake.streaming.replay import (
    BATCH_COLUMN,
    StagedReplay,
    run_replays_to_completion,
    replay_by,
)
from ticketlake.streaming.runner import StreamGroup, start_foreach_batch_stream
from ticketlake.tables import Tables


class BacklogCatchUp:
    """Loads a backlog into a lake's silver table, one "day", "week" or "month" of `ingested_at` per batch.

    Only a manifest mapping periods to files is queued and streamed. Each batch then reads its period
    directly from bronze. A rerun resumes any interrupted work and picks up newly added files;
    late-arriving rows for an earlier period get their own batch.
    """

    def __init__(
        self, lake: Lake, feed: Feed, bronze_source: ParquetSource, period: str = "week"
    ) -> None:
        self._feed = feed
        self._bronze = bronze_source
        self._period = period
        self._folder = f"{lake.layer_folder(SILVER, feed)}/backlog"
        self._target = lake.target(SILVER, feed)
        self._silver = BatchTable(lake.spark, self._target.table)
        self.batch_log = BatchTable(lake.spark, f"{self._folder}/log")

    def run(self) -> DataFrame:
        """Process the backlog, stop the stream and return the batch log."""
        replay = self.queue()
        run_replays_to_completion([replay], self.start(replay))
        return self.batch_log.read()

    def queue(self) -> StagedReplay:
        """Queue batches for files not queued by an earlier run. Only `ingested_at` is read."""
        require_same_input(self._target, self._bronze, mode=f"by {self._period}")
        period = unix_date(utc_period("ingested_at", self._period))
        ingest_micros = unix_micros("ingested_at")

        def build_manifest(df: DataFrame) -> DataFrame:
            aggs = (
                count("*").alias("rows"),
                F.min(ingest_micros).alias("first"),
                F.max(ingest_micros).alias("last"),
            )
            return df.groupBy(period.alias(BATCH_COLUMN), "file").agg(*aggs)

        def select_ingestion_metadata(df: DataFrame) -> DataFrame:
            return df.select("ingested_at", col("_metadata.file_path").alias("file"))

        return replay_by(
            self._bronze,
            f"{self._folder}/queue",
            build_manifest,
            select_ingestion_metadata,
        )

    def start(self, replay: StagedReplay) -> StreamGroup:
        """Start the stream that processes the queued batches."""
        interval = TRIGGER_SECONDS[SILVER]
        query = start_foreach_batch_stream(
            replay.stream(),
            self._take,
            self._silver,
            self._target,
            replay.pace,
            interval,
        )
        return StreamGroup([query])

    def _take(self, files_df: DataFrame, batch_id: int) -> None:
        start, end, input_count, size = files_df.agg(
            F.min("first"),
            F.max("last"),
            sum_or_zero("rows"),
            estimate_total_bytes(files_df),
        ).first()
        start, end = (
            timestamp_micros(lit(micros).cast("bigint")) for micros in (start, end)
        )
        df = self._bronze.rows_in(broadcast_if_small(files_df, size)).filter(
            col("ingested_at").between(start, end)
        )
        self._silver.append(to_silver(df, self._feed), batch_id)

        metrics_df = self._silver.read_batch(batch_id).select(
            self._feed.amount, lit(1).alias("silver_rows")
        )
        if batch_id:
            previous_count_df = self.batch_log.read_batch(batch_id - 1).select(
                "silver_rows"
            )
            metrics_df = metrics_df.unionByName(
                previous_count_df, allowMissingColumns=True
            )
        log_entry_df = metrics_df.agg(
            utc_period(start, self._period).alias(f"{self._period}_start"),
            lit(batch_id + 1).alias("batch_number"),
            lit(input_count).cast("bigint").alias("input_rows"),
            count(self._feed.amount).alias("kept_rows"),
            sum_or_zero(self._feed.amount).alias("batch_revenue"),
            sum_or_zero("silver_rows").alias("silver_rows"),
        )
        self.batch_log.append(log_entry_df.filter(col("input_rows") > 0), batch_id)


def backlog_catch_up(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Load all bronze matches into silver in weekly batches and return the batch log."""
    bronze_source = Tables(spark, data_dir).source(BRONZE, MATCHES)
    return BacklogCatchUp(
        Lake.for_job(spark, "backlog", keep_in), MATCHES, bronze_source
    ).run()
