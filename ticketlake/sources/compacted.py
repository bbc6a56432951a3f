"""Source for a layer whose history is compacted into large files while its stream keeps appending small ones."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from ticketlake.errors import MissingTableError
from ticketlake.operators.joins import broadcast_if_small, estimate_total_bytes
from ticketlake.sources.parquet import ParquetSource
from ticketlake.sources.scratch import materialize_with_metrics
from ticketlake.sources.staged import DayTable

SENT_DATE = "sent_date"


@dataclass(frozen=True)
class CompactedSource(ParquetSource):
    """Batch reads union the compacted `days` table with uncompacted files. Streams read only the appended files.

    Each write to `days` stores a manifest of its source files as its note, so both are committed atomically.
    """

    days: DayTable = field(kw_only=True)

    def read(self) -> DataFrame:
        """Read all current rows, both compacted and uncompacted."""
        version = self.days.latest()
        if version is None:
            return super().read()
        compacted = self.days.read(version).drop(SENT_DATE)
        uncompacted = self.rows_beyond(self.remaining_files(), version)
        return compacted if uncompacted is None else compacted.unionByName(uncompacted)

    def remaining_files(self) -> DataFrame:
        """Return :meth:`files`, excluding any that were deleted after compaction."""
        if not self.days.exists():
            return self.files()
        try:
            return self.files(skip_deleted=True)
        except MissingTableError:
            return self.spark.sql(
                "SELECT string(NULL) file, timestamp(NULL) modified, bigint(NULL) bytes LIMIT 0"
            )

    def replaced_paths(self) -> Iterator[str]:
        """Yield the paths of superseded `days` versions and of appended files that have been compacted.

        Batch readers need none of them. Streams still need any files they have not processed, so once the
        files are deleted this layer can no longer be streamed from the beginning.
        """
        version = self.days.latest()
        if version is not None:
            yield from self.days.unused_folders()
            superseded_files = self.remaining_files().join(
                self.days.read_note(version), "file", "semi"
            )
            yield from (row.file for row in superseded_files.toLocalIterator())

    def rows_beyond(self, files: DataFrame, version: int | None) -> DataFrame | None:
        """Read the listed files that are not in the given version's manifest. Return None if there are none."""
        if version is not None:
            files = files.join(self.days.read_note(version), "file", "anti")
        files, metrics = materialize_with_metrics(
            files,
            oldest=F.min(unix_micros("modified")),
            size=estimate_total_bytes(files),
        )
        if metrics["oldest"] is None:
            return None
        return self.rows_in(
            broadcast_if_small(files, metrics["size"]), modified_since=metrics["oldest"]
        )
