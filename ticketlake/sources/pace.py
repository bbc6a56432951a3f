"""Trigger intervals and per-batch rate limits for streaming queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter


@dataclass(frozen=True)
class Pace:
    """The trigger and rate limits of a streaming query.

    Attributes:
        seconds: Trigger interval; None uses the job's default.
        drain: Process all data available at startup, within the rate limits, and then stop (`availableNow`).
        max_files: Maximum files per micro-batch from a file source; None means no limit.
        max_records: Maximum records per micro-batch from Kafka; None means no limit.
        max_bytes: Maximum on-disk bytes per micro-batch from a file source; overrides `max_files`.
    """

    seconds: float | None = None
    drain: bool = False
    max_files: int | None = 10_000
    max_records: int | None = 100_000_000
    max_bytes: int | None = None

    def schedule(
        self, writer: DataStreamWriter, default_seconds: float
    ) -> DataStreamWriter:
        """Apply the configured trigger to the writer."""
        if self.drain:
            return writer.trigger(availableNow=True)
        seconds = default_seconds if self.seconds is None else self.seconds
        return writer.trigger(processingTime=f"{int(seconds * 1000)} milliseconds")


LIVE = Pace()
DRAIN = Pace(drain=True)
IMMEDIATE = Pace(seconds=0, max_files=None)
