"""Parquet tables with atomic commits, so readers never see a partial write.

Overwriting a folder in place makes the data unavailable while the job runs and loses it if the job
fails. Instead, each write goes to a hidden staging folder and is committed by renaming it to a numbered
version. Streams use the batch id as the version, which makes retried batches idempotent. Each table
supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Container, Sequence
from datetime import date, timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ticketlake.errors import MissingTableError
from ticketlake.plans.layers import to_ddl
from ticketlake.sources.files import FileSystems, ManagedFolder

# How long to retain a superseded folder so that in-flight queries can finish reading it.
REPLACED_RETENTION = timedelta(minutes=30)
# Partition column that Spark discovers in tables written with one folder per batch.
BATCH_FOLDER = "batch"


class StagedTable:
    """Base class for tables stored as numbered version folders. Subclasses define how the versions are combined."""

    prefix: ClassVar[str]

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keep_replaced: timedelta = REPLACED_RETENTION,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._files = FileSystems(spark)
        self._keep_seconds = keep_replaced.total_seconds()
        self._written: dict[int, ManagedFolder] = {}
        self._replaced_at: dict[int, float] = {}
        self._schema: StructType | None = None

    def numbers(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return self._files.numbered(self.path, self.prefix)

    def latest(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return max(self.numbers(), default=None)

    def has(self, version: int) -> bool:
        """Return whether the given version has been committed."""
        return self._files.exists(self.folder(version))

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._written or self.numbers())

    def folder(self, version: int) -> str:
        """Return the folder containing a version's Parquet files."""
        return f"{self.path}/{self.prefix}{version}"

    def _number_or_next(self, version: int | None) -> int:
        return max(self.numbers(), default=-1) + 1 if version is None else version

    def _write(
        self,
        df: DataFrame,
        version: int,
        *partition_by: str,
        finish: Callable[[str], None] | None = None,
    ) -> None:
        """Commit `df` as `version` unless it already exists. `finish` is a pre-commit hook given the staging path."""
        if self.has(version):
            return
        staging_folder = ManagedFolder(self._files, self.path, "_draft")
        try:
            df.write.parquet(staging_folder.path, partitionBy=partition_by or None)
            if finish:
                finish(staging_folder.path)
        except Exception:
            staging_folder.remove()
            raise
        staging_folder.publish_as(self.folder(version))
        self._written[version], self._schema = staging_folder, df.schema

    def _read(self, *folders: str) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*folders)

    def _required_numbers(self) -> list[int]:
        if versions := self.numbers():
            return versions
        raise MissingTableError(
            f"{self.name} is missing: nothing was stored in {self.path}"
        )

    def _drop_replaced(self, below: int, in_use: Container[int] = ()) -> None:
        """Delete unused versions older than `below` that this instance wrote, once their retention has expired."""
        now = time.monotonic()
        for version in [
            version
            for version in self._written
            if version < below and version not in in_use
        ]:
            if now - self._replaced_at.setdefault(version, now) > self._keep_seconds:
                self._written.pop(version).remove()
                del self._replaced_at[version]


class BatchTable(StagedTable):
    """An append-only table that other tools can read as standard Parquet partitioned by `batch`."""

    prefix = f"{BATCH_FOLDER}="

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch to the table."""
        self._write(df, batch_id)

    def read(self, batch_id_column: str | None = None) -> DataFrame:
        """Read all batches, including each row's batch id as `batch_id_column` if given."""
        self._files.require_data(self.path, self.name)
        df = self._read(self.path)
        return (
            df.withColumnRenamed(BATCH_FOLDER, batch_id_column)
            if batch_id_column
            else df.drop(BATCH_FOLDER)
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self._read(self.folder(batch_id))


class SnapshotTable(StagedTable):
    """A table where each write is a full snapshot. The highest version is the current one."""

    prefix = "version-"

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the entire table with `df`."""
        version = self._number_or_next(version)
        self._write(df, version)
        self._drop_replaced(below=version)

    def read(self) -> DataFrame:
        """Read the latest snapshot, raising an error with the table name if it has no data files."""
        folder = self.folder(self._required_numbers()[-1])
        self._files.require_data(folder, self.name)
        return self._read(folder)

    def unused_folders(self) -> list[str]:
        """Return the folders of superseded versions."""
        return [self.folder(version) for version in self.numbers()[:-1]]


class DayTable(StagedTable):
    """A table partitioned by day, with dynamic partition overwrite semantics."""

    prefix = "version="

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day_column: str,
        column_types: dict[str, str],
    ) -> None:
        super().__init__(spark, path)
        self._day_column = day_column
        self._columns = column_types

    def replace_days(
        self,
        df: DataFrame,
        version: int | None = None,
        verify: Callable[[DataFrame], None] | None = None,
        note: DataFrame | None = None,
        emptied: Sequence[date] = (),
    ) -> None:
        """Atomically overwrite the day partitions present in `df`, leaving the others unchanged.

        `verify` receives the staged rows before the commit and can raise to abort it. `note` is stored
        as metadata with the version. Days in `emptied` are overwritten even if they have no rows.
        """

        def prepare_commit(staging_path: str) -> None:
            if verify:
                verify(self._read_days(staging_path, [staging_path]))
            for day in emptied:
                self._files.create_folder(
                    f"{staging_path}/{self._day_column}={day.isoformat()}"
                )
            if note is not None:
                note.write.parquet(f"{staging_path}/_note/rows")

        self._write(
            df, self._number_or_next(version), self._day_column, finish=prepare_commit
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read all day partitions as of `version`, which defaults to the latest."""
        latest_versions = self._newest_per_day(
            [v for v in self._required_numbers() if version is None or v <= version]
        )
        return self._read_days(
            self.path, [f"{self.folder(v)}/{day}" for day, v in latest_versions.items()]
        )

    def read_note(self, version: int) -> DataFrame:
        """Read the metadata stored as a version's `note`."""
        return self.spark.read.parquet(f"{self.folder(version)}/_note/rows")

    def unused_folders(self) -> list[str]:
        """Return the day partition folders superseded by a later version."""
        versions = self.numbers()
        latest_versions = self._newest_per_day(versions)
        return [
            f"{self.folder(v)}/{day}"
            for v, day in self._days(versions)
            if latest_versions[day] != v
        ]

    def _days(self, versions: Sequence[int]) -> list[tuple[int, str]]:
        return [
            (version, day)
            for version in versions
            for day in self._files.names(self.folder(version))
        ]

    def _newest_per_day(self, versions: Sequence[int]) -> dict[str, int]:
        return {day: version for version, day in self._days(versions)}

    def _read_days(self, base_path: str, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self._columns)).option(
            "basePath", base_path
        )
        return reader.parquet(*folders).select(*self._columns)


class KeyedTable(StagedTable):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Upserts supersede older rows at read time. Every `merge_every` upserts, they are compacted into a
    new base snapshot if they are large enough relative to the base or too numerous to list quickly.
    Large tables are therefore rarely rewritten.
    """

    prefix = "upsert-"

    _NUMBER = "upsert_number"
    _SHARE_WORTH_MERGING = 0.25
    _MOST_UNMERGED = 2000

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_columns: Sequence[str],
        merge_every: int = 24,
    ) -> None:
        super().__init__(spark, path)
        self.base = SnapshotTable(spark, f"{self.path}/base")
        self._keys = list(key_columns)
        self._merge_every = merge_every

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Insert or replace rows by key. `df` must contain at most one row per key."""
        version = self._number_or_next(batch_id)
        self._write(df.withColumn(self._NUMBER, lit(version).cast("bigint")), version)
        if version and version % self._merge_every == 0:
            self._merge_if_worthwhile(version)

    def read(self) -> DataFrame:
        """Read the latest row for each key. Key comparison is null-safe."""
        return self._current_rows().drop(self._NUMBER)

    def read_some(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read the latest row for each key kept by `key_filter`, which runs first to avoid shuffling other rows."""
        return self._newest(key_filter(self._read(*self._folders_in_use()))).drop(
            self._NUMBER
        )

    def read_last_upsert(self) -> DataFrame:
        """Read the rows inserted or updated by the latest upsert."""
        return self._read(self.folder(self._required_numbers()[-1])).drop(self._NUMBER)

    def _folders_in_use(self) -> list[str]:
        """Return the folders of the base snapshot (or the first upsert if there is none) and all later upserts."""
        base_version = self.base.latest()
        upsert_folders = [
            self.folder(v)
            for v in self._required_numbers()
            if base_version is None or v > base_version
        ]
        return (
            upsert_folders
            if base_version is None
            else [self.base.folder(base_version), *upsert_folders]
        )

    def _current_rows(self) -> DataFrame:
        base_folder, *upsert_folders = self._folders_in_use()
        base_df = self._read(base_folder)
        if not upsert_folders:
            return base_df
        upserts_df = self._read(*upsert_folders)
        unchanged_df = base_df.join(
            upserts_df,
            [base_df[k].eqNullSafe(upserts_df[k]) for k in self._keys],
            "left_anti",
        )
        return unchanged_df.unionByName(self._newest(upserts_df))

    def _newest(self, df: DataFrame) -> DataFrame:
        max_version = F.max(self._NUMBER).over(Window.partitionBy(*self._keys))
        return (
            df.withColumn("_is_newest", col(self._NUMBER) == max_version)
            .filter("_is_newest")
            .drop("_is_newest")
        )

    def _merge_if_worthwhile(self, version: int) -> None:
        base_size, *upsert_sizes = map(self._files.size, self._folders_in_use())
        if (
            sum(upsert_sizes) >= base_size * self._SHARE_WORTH_MERGING
            or len(upsert_sizes) > self._MOST_UNMERGED
        ):
            self.base.replace(self._current_rows(), version)
        self._drop_replaced(below=self.base.latest() or 0)
