"""Locate and read the jobs' input tables under a single data folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ticketlake.operators.frames import union_all
from ticketlake.operators.layers import clean_sales
from ticketlake.plans.feeds import FEEDS, Feed
from ticketlake.plans.layers import (
    BROKER,
    BRONZE,
    COMMIT_COLUMNS,
    LANDING,
    to_ddl,
    layer_columns,
)
from ticketlake.session import tune_shuffle_partitions
from ticketlake.sources.broker import FolderBroker
from ticketlake.sources.lake import Lake
from ticketlake.sources.parquet import ParquetSource

_EXPORT_PREFIXES = {LANDING: "landed", BRONZE: "bronze"}


class Tables:
    """The input tables in a data folder, which is either a lake root or a folder of exported tables.

    Exported tables are `landed_<feed>.parquet` and `bronze_<feed>.parquet`, each a file or a folder.
    Broker jobs read `broker_records.parquet` and `consumer_commits.parquet` in either layout.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._lake = Lake(spark, str(data_dir))

    @property
    def broker(self) -> FolderBroker:
        """A broker backed by the exported broker records."""
        broker = FolderBroker(self.spark, self._export_path("broker_records"))
        tune_shuffle_partitions(self.spark, broker.records.size)
        return broker

    def source(self, layer: str, feed: Feed) -> ParquetSource:
        """Return a feed's landing or bronze source, or all broker records, and tune shuffle partitions to its size."""
        if layer == BROKER:
            return self.broker.records
        if self._lake.has(layer, feed):
            source = self._lake.source(layer, feed)
        else:
            path = self._export_path(f"{_EXPORT_PREFIXES[layer]}_{feed.name}")
            source = ParquetSource(
                self.spark,
                f"{layer} {feed.name}",
                path,
                to_ddl(layer_columns(layer, feed)),
            )
        tune_shuffle_partitions(self.spark, source.size)
        return source

    def records(self) -> DataFrame:
        """Read the broker records for all topics."""
        return self.broker.records.read()

    def commits(self) -> DataFrame:
        """Read the offsets committed by consumer groups."""
        path = self._export_path("consumer_commits")
        return ParquetSource(
            self.spark, "consumer commits", path, to_ddl(COMMIT_COLUMNS)
        ).read()

    def landed(self, feed: Feed) -> DataFrame:
        """Read a feed's raw text messages from the landing layer."""
        return self.source(LANDING, feed).read()

    def bronze(self, feed: Feed) -> DataFrame:
        """Read a feed's parsed but uncleaned messages from the bronze layer."""
        return self.source(BRONZE, feed).read()

    def sales(self, feed: Feed) -> DataFrame:
        """Return a feed's valid, cleaned sales."""
        return clean_sales(self.bronze(feed), feed)

    def _export_path(self, table_name: str) -> str:
        return f"{self._lake.root}/{table_name}.parquet"


def union_across_feeds(
    read_feed: Callable[[Feed], DataFrame],
    transform: Callable[[DataFrame, Feed], DataFrame],
) -> DataFrame:
    """Apply `transform` to each feed's table and union the results with a leading `feed` column."""
    return union_all(
        transform(read_feed(feed), feed).select(lit(feed.name).alias("feed"), "*")
        for feed in FEEDS
    )
