"""Incrementally export the broker's records to a snapshot."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    when,
)

from ticketlake.functions.numbers import sum_or_zero
from ticketlake.operators.joins import prepare_lookup
from ticketlake.plans.layers import RECORD_COLUMNS
from ticketlake.sources.broker import Broker
from ticketlake.sources.scratch import resolve_output_folder, materialize_with_metrics
from ticketlake.sources.staged import BatchTable
from ticketlake.tables import Tables

FIRST_EXPORT_UNTIL = datetime(2026, 4, 27, tzinfo=timezone.utc)

_PARTITION_KEYS = ["topic", "msg_partition"]


class BrokerSnapshot:
    """A byte-for-byte copy of all topics' `records`, in a folder that broker jobs can use as their data directory.

    Each export writes its offset `ranges` first, then the records in those ranges. An interrupted
    export leaves earlier exports intact and is completed by the next run.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.records = BatchTable(spark, f"{folder}/broker_records.parquet")
        self.ranges = BatchTable(spark, f"{folder}/exported_ranges")

    def export(self, broker: Broker, until: datetime | None = None) -> None:
        """Append records from each partition's stored end offset, stopping before the first sent at or after `until`."""
        export_number = (self.records.latest() or 0) + 1
        records = broker.read()
        if self.ranges.has(export_number):
            self._copy(records, export_number)
            export_number += 1
        ranges, metrics = materialize_with_metrics(
            self._new_ranges(records, until), count=count("*")
        )
        if metrics["count"] or export_number == 1:
            self.ranges.append(ranges, export_number)
            self._copy(records, export_number)

    def summary(self) -> DataFrame:
        """Return offset ranges, record counts and byte totals per export and topic partition."""
        return (
            self.records.read("export_number")
            .groupBy("export_number", *_PARTITION_KEYS)
            .agg(
                F.min("msg_offset").alias("first_offset"),
                (F.max("msg_offset") + 1).alias("end_offset"),
                count("*").alias("record_count"),
                sum_or_zero(octet_length("msg_key")).alias("key_bytes"),
                sum_or_zero(octet_length("msg_value")).alias("value_bytes"),
                count_if(col("msg_value").isNull()).alias("null_values"),
            )
        )

    def _new_ranges(self, records: DataFrame, until: datetime | None) -> DataFrame:
        offset = col("msg_offset")
        if self.ranges.exists():
            stored_ends = prepare_lookup(
                self.ranges.read()
                .groupBy(_PARTITION_KEYS)
                .agg(F.max("end_offset").alias("stored_end"))
            )
            records = records.join(stored_ends, _PARTITION_KEYS, "left").filter(
                offset >= coalesce("stored_end", offset)
            )
        cutoff_offset = F.min(when(col("kafka_timestamp") >= lit(until), offset))
        end_offset = coalesce(cutoff_offset, F.max(offset) + 1)
        ranges = records.groupBy(_PARTITION_KEYS).agg(
            F.min(offset).alias("first_offset"), end_offset.alias("end_offset")
        )
        return ranges.filter("first_offset < end_offset")

    def _copy(self, records: DataFrame, export_number: int) -> None:
        with_ranges = records.join(
            prepare_lookup(self.ranges.read_batch(export_number)), _PARTITION_KEYS
        )
        records_in_range = with_ranges.filter(
            "first_offset <= msg_offset AND msg_offset < end_offset"
        )
        self.records.append(records_in_range.select(*RECORD_COLUMNS), export_number)


def broker_snapshot_export(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = FIRST_EXPORT_UNTIL,
    keep_in: str | None = None,
) -> DataFrame:
    """Export all topics up to the cutoff, export the rest incrementally, and return a summary of each export."""
    snapshot = BrokerSnapshot(
        spark, resolve_output_folder(spark, keep_in, "broker-copy")
    )
    broker = Tables(spark, data_dir).broker
    snapshot.export(broker, until=cutoff)
    snapshot.export(broker)
    return snapshot.summary()
