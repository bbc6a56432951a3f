"""Streaming query progress logging, with one line per completed batch."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

log = logging.getLogger(__name__)


class ProgressLogger(StreamingQueryListener):
    """Logs query start, progress and termination events. Each query is named after its target table."""

    def __init__(self) -> None:
        self._names = {}

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Log the start and save the query name, which the termination event does not include."""
        self._names[event.runId] = event.name
        log.info("%s: started", event.name)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        """Log a batch's input row count and duration. Rows scanned twice are counted twice."""
        batch = event.progress
        seconds = batch.batchDuration / 1000
        log.info(
            "%s: batch %d scanned %d rows in %.1f s",
            batch.name,
            batch.batchId,
            batch.numInputRows,
            seconds,
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        """Log whether the query failed or stopped."""
        log.info(
            "%s: %s",
            self._names.pop(event.runId, event.id),
            "failed" if event.exception else "stopped",
        )


@contextmanager
def progress_logged(spark: SparkSession) -> Iterator[None]:
    """Log the progress of the session's streaming queries for the duration of the `with` block."""
    listener = ProgressLogger()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        spark.streams.removeListener(listener)
