"""Base classes for streaming jobs that consume sales from one or more feeds."""

from __future__ import annotations

import functools
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, greatest, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from ticketlake.errors import UsageError
from ticketlake.functions.numbers import floor_div
from ticketlake.operators.joins import prepare_lookup
from ticketlake.operators.layers import clean_sales, to_bronze, to_landing
from ticketlake.plans.feeds import Feed
from ticketlake.plans.layers import BROKER, BRONZE, GOLD, TRIGGER_SECONDS
from ticketlake.session import sized_state
from ticketlake.sources.broker import Broker
from ticketlake.sources.lake import Lake, StreamTarget
from ticketlake.sources.pace import IMMEDIATE, LIVE, Pace
from ticketlake.sources.parquet import ParquetSource
from ticketlake.sources.scratch import resolve_output_folder
from ticketlake.sources.staged import BatchTable, KeyedTable, StagedTable
from ticketlake.streaming.guards import require_same_input
from ticketlake.streaming.replay import (
    BATCH_COLUMN,
    StagedReplay,
    Replay,
    run_replays,
    run_replays_to_completion,
    replay_in_any_order,
    replay_in_order,
)
from ticketlake.streaming.runner import (
    StreamGroup,
    start_foreach_batch_stream,
    starting_together,
)
from ticketlake.tables import Tables


class StreamJob(ABC):
    """A streaming query with its checkpoint and result table in one folder, a scratch folder by default.

    A subclass declares its inputs, transforms the streams of valid, cleaned sales in `changes`, and writes
    each output batch to its `table`. Every batch is applied exactly once, even if it is retried.
    """

    feeds: ClassVar[tuple[Feed, ...]]
    layer: ClassVar[str] = BRONZE
    # Columns to read. Set only by jobs that need a single feed's bronze rows in arrival order.
    reads_in_order: ClassVar[tuple[str, ...]] = ()
    table: StagedTable

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder, type(self).__name__)
        self.target = StreamTarget.under(self.folder)

    @abstractmethod
    def changes(self, *sales: DataFrame) -> DataFrame:
        """Build the output stream from one sales stream per feed."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store one batch of changes. The last step must write to `table` under the batch id."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def start(self, *inputs: DataFrame, pace: Pace = LIVE) -> StreamingQuery:
        """Start or resume the job on one stream per feed, each with the schema of `layer`."""
        return self._start(
            [
                self._as_sales(feed, df)
                for feed, df in zip(self.feeds, inputs, strict=True)
            ],
            pace,
        )

    def follow(
        self, lake: Lake, broker: Broker | None = None, pace: Pace = LIVE
    ) -> StreamGroup:
        """Start or resume the job on a live lake, or on the broker if that is its source."""
        if self.layer == BROKER:
            if broker is None:
                raise UsageError(f"{type(self).__name__} needs a broker to read from")
            return StreamGroup(
                [
                    self.start(
                        *(broker.subscribe([feed.topic], pace) for feed in self.feeds),
                        pace=pace,
                    )
                ]
            )
        sources = [lake.source(self.layer, feed) for feed in self.feeds]
        if self.reads_in_order:
            return self._follow_in_order(*sources, pace)
        inputs = [source.stream(pace) for source in sources]
        require_same_input(self.target, *sources)
        with sized_state(self.spark, sum(source.size() for source in sources)):
            return StreamGroup([self.start(*inputs, pace=pace)])

    def backfill(self, tables: Tables) -> DataFrame:
        """Replay entire stored tables through the job, batched according to their size, and return the result.

        If the folder holds an earlier backfill, resume from its state and process only new files.
        """
        sources = [tables.source(self.layer, feed) for feed in self.feeds]
        replays = list(map(self._replay, self.feeds, sources))
        run_replays_to_completion(replays, self._start_on(replays, sources))
        return self.read()

    def _replay(self, feed: Feed, source: ParquetSource) -> Replay:
        folder = f"{self.folder}/replay/{feed.name}"
        to_sales = functools.partial(self._as_sales, feed)
        if self.reads_in_order:
            return replay_in_order(
                source,
                "ingested_at",
                folder,
                lambda df: to_sales(df)[self.reads_in_order],
            )
        return replay_in_any_order(source, folder, to_sales)

    def _follow_in_order(self, bronze: ParquetSource, pace: Pace) -> StreamGroup:
        """Stream through a staged replay to keep bronze batches intact, since Spark's file limit could split them."""
        (feed,) = self.feeds
        bronze_df = bronze.stream(IMMEDIATE).withColumn(
            "file", col("_metadata.file_path")
        )
        sales = self._as_sales(feed, bronze_df).select(*self.reads_in_order, "file")
        replay = StagedReplay(
            self.spark, f"{self.folder}/replay/{feed.name}", sales.drop("file").schema
        )
        job_streams = self._start_on([replay], [bronze])

        def stage_and_replay(batch_df: DataFrame, load_id: int) -> None:
            replay.clean_up()
            replay.add(_assign_replay_batches(batch_df, pace.max_files), load_id)
            run_replays([replay], job_streams)

        with starting_together() as streams:
            streams.queries += job_streams.queries
            run_replays([replay], job_streams)
            streams.queries.insert(
                0, replay.start_intake(bronze, sales, stage_and_replay, pace)
            )
            if pace.drain:
                streams.queries[0].awaitTermination()
                run_replays_to_completion([replay], job_streams)
        return streams

    def _start_on(
        self, replays: Sequence[Replay], sources: Sequence[ParquetSource]
    ) -> StreamGroup:
        require_same_input(self.target, *(replay.source for replay in replays))
        with sized_state(self.spark, sum(source.size() for source in sources)):
            return StreamGroup(
                [self._start([replay.stream() for replay in replays], IMMEDIATE)]
            )

    def _start(self, sales: Sequence[DataFrame], pace: Pace) -> StreamingQuery:
        changes = self.changes(*sales)
        return start_foreach_batch_stream(
            changes,
            self._store_once,
            self.table,
            self.target,
            pace,
            TRIGGER_SECONDS[GOLD],
        )

    def _as_sales(self, feed: Feed, df: DataFrame) -> DataFrame:
        if self.layer == BROKER:
            df = to_landing(df.filter(col("topic") == feed.topic))
        return clean_sales(df if self.layer == BRONZE else to_bronze(df, feed), feed)

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # The batch is already stored, but Spark only commits its state when the rows are computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, batch_id)


def _assign_replay_batches(df: DataFrame, max_files: int | None) -> DataFrame:
    """Replace `file` with a batch number in BATCH_COLUMN. Only a single bronze batch can exceed `max_files`."""
    if not max_files:
        return df.drop("file").withColumn(BATCH_COLUMN, lit(0))
    file_counts = df.groupBy("ingested_at").agg(count_distinct("file").alias("files"))
    # There is one row per bronze batch, so these unpartitioned windows are small.
    batches_per_trigger = greatest(
        floor_div(lit(max_files), F.max("files").over(Window.partitionBy())), lit(1)
    )
    batch_number = floor_div(
        row_number().over(Window.orderBy("ingested_at")) - 1, batches_per_trigger
    )
    return df.drop("file").join(
        prepare_lookup(
            file_counts.select("ingested_at", batch_number.alias(BATCH_COLUMN))
        ),
        "ingested_at",
    )


class AppendJob(StreamJob):
    """A streaming job with append-only output."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.table = BatchTable(spark, self.target.table)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the new rows."""
        self.table.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self.table.read()


class UpsertJob(StreamJob):
    """A streaming job that aggregates by `keys` and upserts the groups updated in each batch.

    Spark partially aggregates within each task, so a hot key reaches the state store as one row per task.
    """

    keys: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, self.target.table, self.keys)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the changed groups."""
        self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return the current row for each group."""
        return self.table.read()
