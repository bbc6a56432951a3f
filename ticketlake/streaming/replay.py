"""Replay a stored table as a stream of micro-batches, for backfills and for testing jobs on historical data.

A replay checkpoints the files it has ingested. When rerun in the same folder, it resumes any interrupted
work and then ingests only the files added since the last run.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    percentile_approx,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ticketlake.functions.numbers import floor_div
from ticketlake.functions.times import utc_period
from ticketlake.plans.layers import GOLD, TRIGGER_SECONDS
from ticketlake.session import tune_session
from ticketlake.sources.broker import FolderBroker
from ticketlake.sources.files import FileSystems, ManagedFolder
from ticketlake.sources.lake import StreamTarget
from ticketlake.sources.pace import IMMEDIATE, DRAIN, Pace
from ticketlake.sources.parquet import ParquetSource
from ticketlake.streaming.guards import require_same_input
from ticketlake.streaming.runner import StreamGroup

# Session config key for the target size of a replay batch, in bytes on disk.
BATCH_BYTES_SETTING = "spark.ticketlake.batchBytes"
# Partition column holding the number of the batch in which a staged row is released.
BATCH_COLUMN = "replay_batch"

_MIN_BATCHES = 3
_BATCH_BYTES_PER_CORE = 256 << 20
_LOAD_PREFIX = "load-"

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class Replay:
    """A replay that reads a table in place, with batch sizes controlled by the trigger config."""

    def __init__(
        self, source: ParquetSource, pace: Pace, preprocess: Transform = _identity
    ) -> None:
        self.source = source
        self.pace = pace
        self._prepare = preprocess

    def stream(self) -> DataFrame:
        """Return the replayed rows as a streaming DataFrame."""
        return self._prepare(self.source.stream(self.pace))

    def as_broker(self) -> FolderBroker:
        """Return a broker that serves the replayed records."""
        return FolderBroker(
            self.source.spark, self.source.path, self.pace, self.source.may_be_empty
        )

    def release(self) -> bool:
        """Release the next batch to the stream. Return False if none is pending."""
        return False

    def clean_up(self) -> None:
        """Delete the data staged by this run once it has been replayed."""


class StagedReplay(Replay):
    """A replay batched by column value. File streams split only by file, so each batch is staged in its own folder."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        released_source = ParquetSource(
            spark,
            "replayed input",
            f"{folder}/{_LOAD_PREFIX}*/released/*",
            schema,
            may_be_empty=True,
        )
        super().__init__(released_source, IMMEDIATE)
        self._files = FileSystems(tune_session(spark))
        self._folder = folder
        self._own_loads: list[ManagedFolder] = []

    def start_intake(
        self,
        source: ParquetSource,
        rows: DataFrame,
        stage_batch: Callable[[DataFrame, int], None],
        pace: Pace,
    ) -> StreamingQuery:
        """Start streaming rows from the source's new files to `stage_batch`, which should call :meth:`add`."""
        target = StreamTarget(self._folder, f"{self._folder}/intake")
        require_same_input(target, source)
        writer = pace.schedule(
            rows.writeStream.foreachBatch(stage_batch), TRIGGER_SECONDS[GOLD]
        )
        return writer.start(
            queryName=target.checkpoint, checkpointLocation=target.checkpoint
        )

    def add(self, rows: DataFrame, load_id: int) -> None:
        """Stage rows partitioned by `BATCH_COLUMN`, without a shuffle. Skip the load if it is already staged."""
        if self._files.exists(f"{self._folder}/{_LOAD_PREFIX}{load_id}"):
            return
        staging_folder = ManagedFolder(self._files, self._folder, "draft")
        pending_path = f"{staging_folder.path}/waiting"
        rows.write.parquet(pending_path, partitionBy=BATCH_COLUMN)
        if load_id == 0 and not self._files.names(pending_path):
            # Stage an empty batch, because streams only create their tables on the first batch.
            rows.drop(BATCH_COLUMN).limit(0).write.parquet(
                f"{pending_path}/{BATCH_COLUMN}=0"
            )
        staging_folder.publish_as(f"{self._folder}/{_LOAD_PREFIX}{load_id}")
        self._own_loads.append(staging_folder)

    def release(self) -> bool:
        """Move the oldest load's lowest-numbered pending batch into the source. Progress survives a restart."""
        for load_id in self._files.numbered(self._folder, _LOAD_PREFIX):
            load_path = f"{self._folder}/{_LOAD_PREFIX}{load_id}"
            if pending_batches := self._files.numbered(
                f"{load_path}/waiting", f"{BATCH_COLUMN}="
            ):
                self._files.create_folder(f"{load_path}/released")
                self._files.rename(
                    f"{load_path}/waiting/{BATCH_COLUMN}={pending_batches[0]}",
                    f"{load_path}/released/batch{pending_batches[0]}",
                )
                return True
        return False

    def last_released(self) -> int | None:
        """Return the number of the most recently released batch, or None if there is none."""
        for load_id in reversed(self._files.numbered(self._folder, _LOAD_PREFIX)):
            if released_batches := self._files.numbered(
                f"{self._folder}/{_LOAD_PREFIX}{load_id}/released", "batch"
            ):
                return released_batches[-1]
        return None

    def clean_up(self) -> None:
        """Delete the loads staged by this run."""
        while self._own_loads:
            self._own_loads.pop().remove()


def estimate_batch_count(source: ParquetSource) -> int:
    """Return the number of replay batches: table size divided by target batch size, at least `_MIN_BATCHES`."""
    spark = source.spark
    default_batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return max(
        math.ceil(
            source.size()
            / int(spark.conf.get(BATCH_BYTES_SETTING, str(default_batch_bytes)))
        ),
        _MIN_BATCHES,
    )


def replay_by(
    source: ParquetSource,
    folder: str,
    assign_batch: Transform,
    preprocess: Transform = _identity,
) -> StagedReplay:
    """Preprocess rows from the source's new files and stage them by the `BATCH_COLUMN` that `assign_batch` adds."""
    stream_df = preprocess(source.stream(IMMEDIATE))
    replay = StagedReplay(
        source.spark, folder, assign_batch(stream_df).drop(BATCH_COLUMN).schema
    )
    replay.start_intake(
        source,
        stream_df,
        lambda load_df, load_id: replay.add(assign_batch(load_df), load_id),
        DRAIN,
    ).awaitTermination()
    return replay


def replay_by_period(
    source: ParquetSource,
    time_col: str,
    unit: str,
    folder: str,
    preprocess: Transform = _identity,
) -> StagedReplay:
    """Replay rows in one batch per UTC "day", "week" or "month" of `time_col`, which must be non-null."""
    return replay_by(
        source,
        folder,
        lambda rows: rows.withColumn(
            BATCH_COLUMN, unix_date(utc_period(time_col, unit))
        ),
        preprocess,
    )


def replay_in_spans(
    source: ParquetSource, time_col: str, folder: str, spans: int
) -> StagedReplay:
    """Replay rows in equal-width intervals of `time_col`, which must be non-null. Equal timestamps share a batch."""
    time_micros = unix_micros(time_col)
    min_micros, max_micros = (
        source.read()
        .agg(zeroifnull(F.min(time_micros)), zeroifnull(F.max(time_micros)))
        .first()
    )
    batch_number = floor_div(
        time_micros - min_micros, (max_micros - min_micros) // spans + 1
    )
    return replay_by(
        source, folder, lambda rows: rows.withColumn(BATCH_COLUMN, batch_number)
    )


def replay_in_order(
    source: ParquetSource, time_col: str, folder: str, preprocess: Transform = _identity
) -> StagedReplay:
    """Replay similarly sized batches ordered by `time_col`, which must be non-null. Equal timestamps share a batch."""
    time_micros = unix_micros(time_col)
    batch_count = estimate_batch_count(source)
    (boundaries,) = (
        source.read()
        .agg(
            percentile_approx(
                time_micros, [i / batch_count for i in range(1, batch_count)]
            )
        )
        .first()
    )

    def build_batch_expr(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        middle = (low + high) // 2
        return when(
            time_micros <= boundaries[middle], build_batch_expr(low, middle)
        ).otherwise(build_batch_expr(middle + 1, high))

    return replay_by(
        source,
        folder,
        lambda rows: rows.withColumn(
            BATCH_COLUMN, build_batch_expr(0, len(boundaries or []))
        ),
        preprocess,
    )


def replay_in_any_order(
    source: ParquetSource, folder: str, preprocess: Transform = _identity
) -> Replay:
    """Replay a table for a job whose result is independent of batch boundaries. Only single-file sources are staged."""
    if FileSystems(source.spark).is_file(source.path):
        return replay_in_order(source, "kafka_timestamp", folder, preprocess)
    return Replay(
        source,
        Pace(
            seconds=0, max_bytes=math.ceil(source.size() / estimate_batch_count(source))
        ),
        preprocess,
    )


def run_replays(
    replays: Sequence[Replay], streams: StreamGroup, overlap: bool = False
) -> None:
    """Release each replay's batches one at a time, waiting for the streams to finish the previous batch.

    With `overlap`, the first stream starts the next batch while downstream streams are still processing.
    """
    awaited_streams = StreamGroup(streams.queries[:1]) if overlap else streams
    awaited_streams.catch_up()
    while sum(replay.release() for replay in replays):
        awaited_streams.catch_up()
    streams.catch_up()


def run_replays_to_completion(
    replays: Sequence[Replay], streams: StreamGroup, overlap: bool = False
) -> None:
    """Call :func:`run_replays`, then stop the streams and delete the data staged by this run."""
    with streams:
        run_replays(replays, streams, overlap)
    for replay in replays:
        replay.clean_up()
