"""Reconcile bronze against landing at the message level, and repair bronze from landing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, explode, lit, struct, when

from ticketlake.errors import VerificationError
from ticketlake.functions.times import utc_date
from ticketlake.maintenance.compaction import amend_days
from ticketlake.operators.joins import prepare_lookup
from ticketlake.operators.layers import to_bronze
from ticketlake.plans.feeds import Feed
from ticketlake.plans.layers import BRONZE
from ticketlake.sources.lake import Lake
from ticketlake.sources.staged import SnapshotTable

PENDING = "pending"

_MESSAGE_KEYS = ["msg_partition", "msg_offset"]


def get_offset_bounds(landed: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return a per-partition lookup of the min landed offset (`oldest`) and max bronze offset (`reached`), null if absent."""
    landed_offsets = landed.select("msg_partition", col("msg_offset").alias("landed"))
    bronze_offsets = bronze.select("msg_partition", col("msg_offset").alias("stored"))
    by_partition = landed_offsets.unionByName(
        bronze_offsets, allowMissingColumns=True
    ).groupBy("msg_partition")
    return prepare_lookup(
        by_partition.agg(
            F.min("landed").alias("oldest"), F.max("stored").alias("reached")
        )
    )


def reconcile_layers(
    landed: DataFrame, bronze: DataFrame, feed: Feed, bounds: DataFrame | None = None
) -> DataFrame:
    """Return landed messages that have a `finding`, with their row counts per layer and the `days` they were sent.

    A message is "pending" if bronze has not reached its offset. Otherwise it is "lost" if missing from
    bronze, "altered" if a payload column differs, or "miscounted" if the row counts differ. Duplicates are
    combined by partial aggregation before the shuffle. Pass precomputed `bounds` from
    :func:`get_offset_bounds` to avoid an extra scan of each layer.
    """

    def select_comparison_columns(df: DataFrame, is_landed: bool) -> DataFrame:
        payload = struct(*feed.payload_types).alias("payload")
        day = utc_date("kafka_timestamp").alias("day")
        return df.select(
            *_MESSAGE_KEYS, payload, day, lit(is_landed).alias("is_landed")
        )

    if bounds is None:
        bounds = get_offset_bounds(landed, bronze)
    bronze_in_range = bronze.join(bounds, "msg_partition").filter(
        "msg_offset >= oldest"
    )
    messages = (
        select_comparison_columns(to_bronze(landed, feed), True)
        .union(select_comparison_columns(bronze_in_range, False))
        .groupBy(*_MESSAGE_KEYS)
        .agg(
            count_if("is_landed").alias("landed_rows"),
            count_if(~col("is_landed")).alias("bronze_rows"),
            (F.min("payload") != F.max("payload")).alias("differs"),
            collect_set("day").alias("days"),
        )
    )
    finding = (
        when(col("reached").isNull() | (col("reached") < col("msg_offset")), PENDING)
        .when(col("bronze_rows") == 0, "lost")
        .when(col("differs"), "altered")
        .when(col("landed_rows") != col("bronze_rows"), "miscounted")
    )
    classified_df = (
        messages.filter("landed_rows > 0")
        .join(bounds, "msg_partition", "left")
        .withColumn("finding", finding)
    )
    return classified_df.filter("finding IS NOT NULL").select(
        *_MESSAGE_KEYS, "finding", "landed_rows", "bronze_rows", "days"
    )


def reconcile(
    lake: Lake, feed: Feed, landed: DataFrame, mend: bool = False
) -> DataFrame:
    """Write and return the reconciliation findings for a bronze table, repairing it if `mend` is set.

    The repair replaces the rows of every message with a non-pending finding, then verifies that only
    pending findings remain. Only batch readers see the change; see :func:`amend_days`.
    """
    bronze = lake.source(BRONZE, feed)
    findings = SnapshotTable(lake.spark, lake.job_folder(f"reconciliation-{feed.name}"))
    bronze_df = bronze.read()
    # The bounds stay valid after a repair, which adds no pending messages and reinserts every message it deletes.
    bounds = get_offset_bounds(landed, bronze_df)
    findings.replace(reconcile_layers(landed, bronze_df, feed, bounds))
    mismatches = findings.read().filter(col("finding") != PENDING)
    (affected_days,) = (
        mismatches.select(explode("days").alias("day")).agg(collect_set("day")).first()
    )
    if mend and affected_days:
        reparsed_df = to_bronze(landed.join(mismatches, _MESSAGE_KEYS, "semi"), feed)
        amend_days(
            bronze,
            affected_days,
            lambda df: df.join(mismatches, _MESSAGE_KEYS, "anti").unionByName(
                reparsed_df
            ),
        )
        if (
            unresolved_count := reconcile_layers(landed, bronze.read(), feed, bounds)
            .filter(col("finding") != PENDING)
            .count()
        ):
            raise VerificationError(
                f"{unresolved_count} messages of {bronze.name} still differ from landing"
            )
    return findings.read().drop("days")
