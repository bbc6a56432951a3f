"""Helpers to start, await and stop streaming queries."""

from __future__ import annotations

import logging
import signal
import threading
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ticketlake.session import tune_session
from ticketlake.sources.lake import StreamTarget
from ticketlake.sources.pace import Pace
from ticketlake.sources.staged import StagedTable
from ticketlake.streaming.guards import (
    get_last_logged_batch_id,
    require_matching_checkpoint,
)

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.2


def start_append_stream(
    stream_df: DataFrame, target: StreamTarget, trigger: Pace, default_seconds: float
) -> StreamingQuery:
    """Start appending a stream to a Parquet folder with exactly-once semantics."""
    spark = tune_session(stream_df.sparkSession)
    require_matching_checkpoint(
        spark,
        target,
        get_last_logged_batch_id(spark, f"{target.table}/_spark_metadata"),
    )
    writer = trigger.schedule(stream_df.writeStream, default_seconds)
    return writer.start(
        target.table,
        format="parquet",
        queryName=target.table,
        checkpointLocation=target.checkpoint,
    )


def start_foreach_batch_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    sink_table: StagedTable,
    target: StreamTarget,
    trigger: Pace,
    default_seconds: float,
) -> StreamingQuery:
    """Pass each batch's new or updated rows to `process_batch`, which writes to `sink_table` under the batch ID."""
    spark = tune_session(stream_df.sparkSession)
    require_matching_checkpoint(spark, target, sink_table.latest())
    writer = trigger.schedule(
        stream_df.writeStream.foreachBatch(process_batch), default_seconds
    )
    return writer.start(
        outputMode="update",
        queryName=target.table,
        checkpointLocation=target.checkpoint,
    )


class StreamGroup:
    """Streaming queries that run and stop together, ordered upstream first. Exiting a `with` block stops them."""

    def __init__(self, queries: Iterable[StreamingQuery] = ()) -> None:
        self.queries = list(queries)

    def catch_up(self) -> None:
        """Block until every query has processed all available data."""
        for query in self.queries:
            query.processAllAvailable()

    def await_end(self) -> None:
        """Block until every query terminates on its own, as queries using the `DRAIN` trigger do."""
        for query in self.queries:
            query.awaitTermination()

    def run_until_interrupted(self, grace_seconds: float = 60) -> None:
        """Run until SIGINT or SIGTERM arrives, all queries terminate or one fails. Re-raise a failed query's error."""
        with _capture_stop_signals() as stop_requested:
            while not stop_requested.wait(_POLL_SECONDS):
                if self._failure() or not any(query.isActive for query in self.queries):
                    break
            failure = self._failure()
        self.stop(grace_seconds)
        if failure:
            raise failure

    def stop(self, grace_seconds: float = 0) -> None:
        """Stop every query, waiting up to `grace_seconds` in total for in-flight batches to finish."""
        deadline = time.monotonic() + grace_seconds
        for query in self.queries:
            while time.monotonic() < deadline and _is_processing_batch(query):
                time.sleep(_POLL_SECONDS)
            query.stop()

    def _failure(self) -> Exception | None:
        return next(filter(None, (query.exception() for query in self.queries)), None)

    def __enter__(self) -> StreamGroup:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()


@contextmanager
def starting_together() -> Iterator[StreamGroup]:
    """Yield a group to add queries to. If one fails to start, stop those already running."""
    streams = StreamGroup()
    try:
        yield streams
    except BaseException:
        streams.stop()
        raise


def _is_processing_batch(query: StreamingQuery) -> bool:
    status = query.status
    return query.isActive and status["isTriggerActive"] and status["isDataAvailable"]


@contextmanager
def _capture_stop_signals() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM. PySpark's own handler would cancel in-flight batches."""
    stop_requested = threading.Event()

    def request_stop(signum: int, _frame: object) -> None:
        log.info(
            "%s received, stopping after the running batches",
            signal.Signals(signum).name,
        )
        stop_requested.set()

    previous_handlers = {
        signum: signal.signal(signum, request_stop)
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_requested
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
