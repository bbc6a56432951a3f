"""Running totals behind a feed's gold tables, hash-bucketed so that a small batch rewrites only a few buckets."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, pmod, when
from pyspark.sql.types import StructType

from ticketlake.sources.staged import StagedTable

_BUCKET = "bucket"
_BYTES_PER_GROUP = 24
# Totals below this size use a single bucket. Above it, both bucket count and bucket size grow with the data.
_MIN_SPLIT_BYTES = 1 << 20
_MIN_SPLIT_BUCKETS = 16


class Bucket(NamedTuple):
    """A hash bucket for a grouping key, where `of` is the bucket count and `number` is the bucket index."""

    key: str
    of: int
    number: int

    def __str__(self) -> str:
        return f"{self.key}-{self.of}-{self.number}"

    @classmethod
    def named(cls, name: str) -> Bucket:
        """Parse a bucket from its name."""
        key, bucket_count, index = name.split("-")
        return cls(key, int(bucket_count), int(index))


def bucket_name(bucket_counts: Mapping[str, int]) -> Column:
    """Build an expression for each totals row's bucket name, given the bucket count per grouping key."""
    name_exprs = (
        when(
            col("grouped_by") == key,
            concat(lit(f"{key}-{count}-"), pmod(F.hash(key), lit(count))),
        )
        for key, count in bucket_counts.items()
    )
    return coalesce(*name_exprs)


class StoredTotals(StagedTable):
    """Totals where a write replaces only its own buckets. Raising a key's bucket count replaces all its buckets."""

    prefix = "version-"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, keep_replaced=timedelta(0))

    def buckets(self, key: str) -> set[Bucket]:
        """Return the current buckets for a grouping key."""
        return {bucket for bucket in self._current if bucket.key == key}

    def written_by(self, version: int) -> set[Bucket]:
        """Return the current buckets written by the given version."""
        return {
            bucket
            for bucket, (bucket_version, _) in self._current.items()
            if bucket_version == version
        }

    def buckets_needed(self, key: str, new_group_count: int) -> int:
        """Return the bucket count a key needs after adding `new_group_count` groups. The count never decreases."""
        buckets = self.buckets(key)
        estimated_bytes = (
            sum(self._current[bucket][1] for bucket in buckets)
            + new_group_count * _BYTES_PER_GROUP
        )
        if estimated_bytes < _MIN_SPLIT_BYTES:
            bucket_count = 1
        else:
            bucket_count = _MIN_SPLIT_BUCKETS << int(
                math.log(estimated_bytes / _MIN_SPLIT_BYTES, 4)
            )
        return max([bucket_count, *(bucket.of for bucket in buckets)])

    def read(self, buckets: Iterable[Bucket], schema: StructType) -> DataFrame:
        """Read the given buckets, which must be current."""
        folders = (
            f"{self.folder(self._current[bucket][0])}/{_BUCKET}={bucket}"
            for bucket in buckets
        )
        return self.spark.read.schema(schema).parquet(*folders)

    def replace_buckets(
        self, totals_df: DataFrame, bucket_counts: Mapping[str, int], version: int
    ) -> None:
        """Atomically overwrite the buckets that the rows of `totals_df` hash to."""
        df = totals_df.withColumn(_BUCKET, bucket_name(bucket_counts))
        self._write(
            df.hint("rebalance", _BUCKET) if max(bucket_counts.values()) > 1 else df,
            version,
            _BUCKET,
        )
        self._current = self._after(self._current, version)
        self._drop_replaced(
            below=version,
            in_use={bucket_version for bucket_version, _ in self._current.values()},
        )

    def unused_folders(self) -> list[str]:
        """Return the folders of versions whose buckets have all been superseded."""
        active_versions = {version for version, _ in self._current.values()}
        return [
            self.folder(version)
            for version in self.numbers()[:-1]
            if version not in active_versions
        ]

    @functools.cached_property
    def _current(self) -> dict[Bucket, tuple[int, int]]:
        """The manifest mapping each current bucket to its version and size in bytes."""
        return functools.reduce(self._after, self.numbers(), {})

    def _after(
        self, manifest: dict[Bucket, tuple[int, int]], version: int
    ) -> dict[Bucket, tuple[int, int]]:
        folder = self.folder(version)
        new_entries = {
            Bucket.named(name.removeprefix(f"{_BUCKET}=")): (
                version,
                self._files.size(f"{folder}/{name}"),
            )
            for name in self._files.names(folder)
        }
        bucket_counts = {bucket.key: bucket.of for bucket in new_entries}
        retained_entries = {
            b: entry
            for b, entry in manifest.items()
            if bucket_counts.get(b.key, b.of) == b.of
        }
        return retained_entries | new_entries
