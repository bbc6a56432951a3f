"""Message brokers backed by Kafka or by a folder of recorded messages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from ticketlake.plans.layers import RECORD_COLUMNS, to_ddl
from ticketlake.sources.pace import LIVE, Pace
from ticketlake.sources.parquet import ParquetSource

# Maps the Kafka connector's column names to this project's record columns.
_KAFKA_COLUMN_MAPPING = {
    "key": "msg_key",
    "value": "msg_value",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "kafka_timestamp",
}

# A Kafka partition with more records than this in a batch is split across multiple tasks.
_RECORDS_PER_TASK = 1_000_000


class Broker(Protocol):
    """Interface for consuming and publishing records with the `RECORD_COLUMNS` schema."""

    def subscribe(
        self, topics: Sequence[str] | None, trigger: Pace = LIVE
    ) -> DataFrame:
        """Stream the given topics from the earliest offset. None subscribes to all topics."""

    def read(self) -> DataFrame:
        """Read the current records of all topics as a batch."""

    def publish(self, records: DataFrame) -> None:
        """Publish each record to its topic."""


@dataclass(frozen=True)
class KafkaBroker:
    """A broker backed by Spark's Kafka connector. `options` are passed through to the connector."""

    spark: SparkSession
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def subscribe(
        self, topics: Sequence[str] | None, trigger: Pace = LIVE
    ) -> DataFrame:
        """Stream the given topics. Offsets that are no longer retained are skipped; `offset_gaps` detects them."""
        rate_limit = (
            {"maxOffsetsPerTrigger": trigger.max_records} if trigger.max_records else {}
        )
        return self._load(self.spark.readStream.options(**rate_limit), topics)

    def read(self) -> DataFrame:
        """Read every topic from its earliest offset to the latest at the time of each scan."""
        return self._load(self.spark.read.option("endingOffsets", "latest"), None)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, topics: Sequence[str] | None
    ) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": _RECORDS_PER_TASK,
            **(
                {"subscribePattern": ".*"}
                if topics is None
                else {"subscribe": ",".join(topics)}
            ),
            **self.options,
        }
        records = reader.format(self.connector).options(**options).load()
        return records.withColumnsRenamed(_KAFKA_COLUMN_MAPPING).select(*RECORD_COLUMNS)

    def publish(self, records: DataFrame) -> None:
        """Publish keys and values with at-least-once delivery. Kafka assigns partitions, offsets and timestamps."""
        options = {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}
        messages = records.select(
            "topic", col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        messages.write.format(self.connector).options(**options).mode("append").save()


@dataclass(frozen=True)
class FolderBroker:
    """A broker backed by Parquet files, for replays, backfills and running without Kafka.

    If `intake` is set, its rate limits override the subscriber's. If `may_be_empty` is set,
    subscribers wait for the first files to arrive.
    """

    spark: SparkSession
    path: str
    intake: Pace | None = None
    may_be_empty: bool = False

    @property
    def records(self) -> ParquetSource:
        """The Parquet source containing the records of all topics."""
        return ParquetSource(
            self.spark,
            "broker records",
            self.path,
            to_ddl(RECORD_COLUMNS),
            self.may_be_empty,
        )

    def subscribe(
        self, topics: Sequence[str] | None, trigger: Pace = LIVE
    ) -> DataFrame:
        """Stream the records whose topic exactly matches one of `topics`, or all records if it is None."""
        records = self.records.stream(self.intake or trigger)
        return records if topics is None else records.filter(col("topic").isin(*topics))

    def read(self) -> DataFrame:
        """Read all stored records."""
        return self.records.read()

    def publish(self, records: DataFrame) -> None:
        """Append records to the folder, preserving their partitions, offsets and timestamps."""
        records.select(*RECORD_COLUMNS).write.mode("append").parquet(self.path)
