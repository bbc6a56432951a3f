"""A plain Parquet table at a stable path, compatible with any Parquet reader."""

from __future__ import annotations

import uuid
from collections.abc import Container

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketlake.sources.files import FileSystems, ManagedFolder

# Column that assigns each row to a partition. Its values become file name prefixes and must not contain a dot.
PART = "part"
_WHOLE_TABLE_PART = "all"


class PlainTable:
    """A flat folder containing only the current data files. Supports one writer at a time.

    New files are staged next to the table, so a failed write leaves the table unchanged. They are then
    swapped in with a series of renames, which plain Parquet cannot make atomic: a read that overlaps
    the swap must be retried, as must a write that crashes during it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        parent, _, self.name = path.rpartition("/")
        self._drafts, self._replaced = (
            f"{parent}/_drafts",
            f"{parent}/_replaced/{self.name}",
        )
        self._files = FileSystems(spark)
        self._own_files: dict[str, ManagedFolder] = {}
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._own_files or self.parts())

    def parts(self) -> set[str]:
        """Return the names of the partitions that have data files."""
        return set(map(_parse_part_name, self._files.names(self.path)))

    def read(self) -> DataFrame:
        """Read the table, raising an error with its name if it has no data files."""
        self._files.require_data(self.path, self.name)
        return (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        ).parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        staging_folder = ManagedFolder(self._files, self._drafts, self.name)
        with staging_folder:
            df.write.parquet(f"{staging_folder.path}/{PART}={_WHOLE_TABLE_PART}")
            self._exchange(staging_folder, kept=())
        self._schema = df.schema

    def replace_parts(self, df: DataFrame, kept: Container[str]) -> None:
        """Write `df` partitioned by PART, replacing all partitions not in `kept`. PART is not stored as a column."""
        staging_folder = ManagedFolder(self._files, self._drafts, self.name)
        with staging_folder:
            df.write.parquet(staging_folder.path, partitionBy=PART)
            self._exchange(staging_folder, kept)
        self._schema = df.schema

    def unused_folders(self) -> list[str]:
        """Return the folder of superseded files written by earlier runs, if it exists."""
        return [self._replaced] if self._files.exists(self._replaced) else []

    def _exchange(self, staging_folder: ManagedFolder, kept: Container[str]) -> None:
        stale_files = [
            name
            for name in self._files.names(self.path)
            if _parse_part_name(name) not in kept
        ]
        self._files.create_folder(self.path)
        for folder in self._files.names(staging_folder.path):
            for file in self._files.names(f"{staging_folder.path}/{folder}"):
                name = f"{folder.removeprefix(f'{PART}=')}.{uuid.uuid4().hex}.parquet"
                self._own_files[name] = staging_folder.publish_file(
                    f"{folder}/{file}", f"{self.path}/{name}"
                )
        for name in stale_files:
            if name in self._own_files:
                self._own_files.pop(name).remove()
            else:
                self._files.create_folder(self._replaced)
                self._files.rename(f"{self.path}/{name}", f"{self._replaced}/{name}")


def _parse_part_name(file_name: str) -> str:
    return file_name.partition(".")[0]
