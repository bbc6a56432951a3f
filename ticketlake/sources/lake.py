"""Storage layout of a lake: one table and one checkpoint per feed and layer.

    <root>/<layer>/<feed>/generation-<n>/table
    <root>/<layer>/<feed>/generation-<n>/checkpoint
    <root>/gold/<feed>/<gold table>

Only the latest generation is active. A reset starts a new one, which atomically clears both the table
and its checkpoint without deleting any data. The gold layer's `table` folder holds its running
totals; the gold tables themselves are plain Parquet at stable paths.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from ticketlake.errors import UsageError
from ticketlake.plans.feeds import Feed
from ticketlake.plans.gold import GOLD_TABLES, GoldTable
from ticketlake.plans.layers import GOLD, LAYERS, to_ddl, layer_columns
from ticketlake.session import tune_session
from ticketlake.sources.compacted import SENT_DATE, CompactedSource
from ticketlake.sources.files import FileSystems
from ticketlake.sources.plain import PlainTable
from ticketlake.sources.scratch import resolve_output_folder
from ticketlake.sources.staged import DayTable
from ticketlake.sources.totals import StoredTotals

_GENERATION_PREFIX = "generation-"


@dataclass(frozen=True)
class StreamTarget:
    """The output path and checkpoint location of a stream."""

    table: str
    checkpoint: str

    @classmethod
    def under(cls, folder: str) -> StreamTarget:
        """Return a target whose table and checkpoint are both under `folder`."""
        return cls(f"{folder}/table", f"{folder}/checkpoint")


class Lake:
    """The stored layers of all feeds under one root path."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = tune_session(spark)
        self.root = root.rstrip("/")
        self._files = FileSystems(spark)

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, keep_in: str | None = None
    ) -> Lake:
        """Return the lake at `keep_in` if given, otherwise a new, empty lake in the shared scratch folder."""
        return cls(spark, resolve_output_folder(spark, keep_in, job_name))

    def has(self, layer: str, feed: Feed) -> bool:
        """Return whether the layer has ever been started for the feed."""
        return self._files.exists(self._home(layer, feed))

    def layer_folder(self, layer: str, feed: Feed) -> str:
        """Return the folder of the layer's current generation. A reset retires everything in it."""
        return self._folder(layer, feed, self._generation(layer, feed))

    def target(self, layer: str, feed: Feed) -> StreamTarget:
        """Return the layer's current table and checkpoint paths."""
        return StreamTarget.under(self.layer_folder(layer, feed))

    def source(
        self, layer: str, feed: Feed, may_be_empty: bool = False
    ) -> CompactedSource:
        """Return a source for reading the feed's landing, bronze or silver table."""
        folder = self.layer_folder(layer, feed)
        columns = layer_columns(layer, self.with_added_fields(feed))
        compacted = DayTable(
            self.spark, f"{folder}/compacted", SENT_DATE, {**columns, SENT_DATE: "date"}
        )
        path = StreamTarget.under(folder).table
        return CompactedSource(
            self.spark,
            f"{layer} {feed.name}",
            path,
            to_ddl(columns),
            may_be_empty,
            days=compacted,
        )

    def add_field(self, feed: Feed, name: str, data_type: str) -> None:
        """Add a "string" or "int" payload field to the bronze and silver schemas, effective on their next start."""
        feed = self.with_added_fields(feed)
        if feed.added_fields.get(name) == data_type:
            return
        columns = [
            column
            for layer in LAYERS
            if layer != GOLD
            for column in layer_columns(layer, feed)
        ]
        used_names = {
            alias.lower()
            for column in columns
            for alias in (column, feed.json_name(column))
        }
        if (
            data_type not in ("string", "int")
            or name.lower() in used_names
            or not re.fullmatch(r"[A-Za-z]\w*", name)
        ):
            raise UsageError(
                f"{name!r} must be a plain name that {feed.name} do not have yet, of type string or int"
            )
        self._files.create_text(f"{self.root}/fields/{feed.name}/{name}", data_type)

    def with_added_fields(self, feed: Feed) -> Feed:
        """Return a copy of the feed that includes the fields added to it in this lake."""
        folder = f"{self.root}/fields/{feed.name}"
        field_types = {
            name: self._files.read_text(f"{folder}/{name}")
            for name in self._files.names(folder)
        }
        return replace(feed, added_fields=field_types)

    def gold_table(self, table: GoldTable) -> PlainTable:
        """Return the stored table for a gold table definition."""
        return PlainTable(self.spark, f"{self._home(GOLD, table.feed)}/{table.name}")

    def gold_totals(self, feed: Feed) -> StoredTotals:
        """Return the running totals from which the gold stream derives a feed's tables, versioned by batch ID."""
        return StoredTotals(self.spark, self.target(GOLD, feed).table)

    def job_folder(self, job_name: str) -> str:
        """Return the folder for a job that stores its own tables outside the layers."""
        return f"{self.root}/jobs/{job_name}"

    def reset(self, layer: str, feed: Feed) -> str:
        """Reset a stopped layer to an empty table and checkpoint, and return the retired generation's folder.

        The layer is rebuilt from the earliest input on its next start. Other layers are unaffected.
        """
        generation = self._generation(layer, feed)
        retired_path = self._folder(layer, feed, generation)
        marker_path = f"{self._folder(layer, feed, generation + 1)}/reset_at"
        self._files.create_text(marker_path, datetime.now(timezone.utc).isoformat())
        if layer == GOLD:
            self._files.create_folder(retired_path)
            for table in filter(
                PlainTable.exists, map(self.gold_table, GOLD_TABLES[feed])
            ):
                self._files.rename(table.path, f"{retired_path}/{table.name}")
        return retired_path

    def unused_folders(self, layer: str, feed: Feed) -> list[str]:
        """List a layer's retired generations and superseded table versions, for the owner to archive or delete."""
        if layer == GOLD:
            tables = [self.gold_totals(feed), *map(self.gold_table, GOLD_TABLES[feed])]
        else:
            tables = [self.source(layer, feed).days]
        retired_generations = self._files.numbered(
            self._home(layer, feed), _GENERATION_PREFIX
        )[:-1]
        superseded_folders = [
            folder for table in tables for folder in table.unused_folders()
        ]
        return [
            self._folder(layer, feed, generation) for generation in retired_generations
        ] + superseded_folders

    def _home(self, layer: str, feed: Feed) -> str:
        return f"{self.root}/{layer}/{feed.name}"

    def _folder(self, layer: str, feed: Feed, generation: int) -> str:
        return f"{self._home(layer, feed)}/{_GENERATION_PREFIX}{generation}"

    def _generation(self, layer: str, feed: Feed) -> int:
        return max(
            self._files.numbered(self._home(layer, feed), _GENERATION_PREFIX), default=1
        )
