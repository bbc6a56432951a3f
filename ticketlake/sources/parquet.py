"""Batch and streaming reads of Parquet tables with an explicit schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import StructType

from ticketlake.sources.files import FileSystems
from ticketlake.sources.pace import LIVE, Pace
from ticketlake.sources.staged import BATCH_FOLDER

# By default Spark silently skips new files that are over a week older than the latest one, such as restored files.
_MAX_FILE_AGE = "100000d"


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet source backed by a folder, a glob or a single file.

    If there are no data files, reads raise an error that includes `name`. With `may_be_empty`, a
    stream waits for its first files instead.
    """

    spark: SparkSession
    name: str
    path: str
    schema: StructType | str
    may_be_empty: bool = False

    def read(self) -> DataFrame:
        """Read the source as a batch DataFrame."""
        return self._scan().drop(BATCH_FOLDER)

    def size(self) -> int:
        """Return the storage size in bytes."""
        return FileSystems(self.spark).size(self.path)

    def files(self, skip_deleted: bool = False) -> DataFrame:
        """List the data files without opening them, as columns `file`, `modified` and `bytes`.

        A file that is in a stream's log but no longer exists raises an error unless `skip_deleted` is set.
        """
        FileSystems(self.spark).require_data(self.path, self.name)
        files_df = (
            self.spark.read.format("binaryFile")
            .option("ignoreMissingFiles", skip_deleted)
            .load(self.path)
        )
        return files_df.select(
            "_metadata.file_path", "modificationTime", "length"
        ).toDF("file", "modified", "bytes")

    def rows_in(
        self, files_df: DataFrame, modified_since: int | None = None
    ) -> DataFrame:
        """Read rows from the given files. Pass `modified_since` (epoch microseconds) to prune older files."""
        df = self._scan()
        if modified_since is not None:
            df = df.filter(
                unix_micros("_metadata.file_modification_time") >= modified_since
            )
        matched_df = df.withColumn("file", col("_metadata.file_path")).join(
            files_df, "file", "semi"
        )
        return matched_df.drop("file", BATCH_FOLDER)

    def read_as_stored(self) -> DataFrame:
        """Read the source with the schema inferred from its files instead of the declared schema."""
        FileSystems(self.spark).require_data(self.path, self.name)
        return self.spark.read.parquet(self.path)

    def stream(self, trigger_config: Pace = LIVE) -> DataFrame:
        """Read existing and newly added files as a stream, oldest first."""
        fs = FileSystems(self.spark)
        if not self.may_be_empty:
            fs.require_data(self.path, self.name)
        elif "*" not in self.path:
            fs.create_folder(self.path)
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if trigger_config.max_bytes:
            reader = reader.option("maxBytesPerTrigger", trigger_config.max_bytes)
        elif trigger_config.max_files:
            reader = reader.option("maxFilesPerTrigger", trigger_config.max_files)
        # File streams only accept folders and globs, so convert a single file's path to a glob matching only that file.
        path = (
            f"{self.path[:-1]}[{self.path[-1]}]" if fs.is_file(self.path) else self.path
        )
        return reader.parquet(path).drop(BATCH_FOLDER)

    def _scan(self) -> DataFrame:
        FileSystems(self.spark).require_data(self.path, self.name)
        return self.spark.read.schema(self.schema).parquet(self.path)
