"""Compact the small files written by a stream into larger files, partitioned by day."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from ticketlake.errors import VerificationError
from ticketlake.functions.numbers import sum_or_zero
from ticketlake.functions.times import utc_date
from ticketlake.operators.frames import union_all
from ticketlake.operators.joins import broadcast_if_small, estimate_total_bytes
from ticketlake.operators.layers import to_silver
from ticketlake.plans.feeds import EVENTS
from ticketlake.plans.layers import SILVER
from ticketlake.sources.compacted import SENT_DATE, CompactedSource
from ticketlake.sources.lake import Lake
from ticketlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
    store,
)
from ticketlake.tables import Tables

TARGET_FILE_BYTES = 256 << 20

# Silver is written as roughly this many files, or more if a file would exceed a typical batch's row count.
_MIN_SMALL_FILES = 64
_ROWS_PER_BATCH = 200_000


def compact_by_day(
    source: CompactedSource,
    target_file_bytes: int = TARGET_FILE_BYTES,
    also_days: Sequence[date] = (),
    change: Callable[[DataFrame], DataFrame] = lambda df: df,
    kept_sums: dict[str, Column] | None = None,
) -> int | None:
    """Compact an append-only layer into files of about the target size, partitioned by `sent_date`.

    `sent_date` is the UTC date of `kafka_timestamp`. Compaction is incremental: it picks up only files
    appended since the last run and rewrites only the affected partitions. The output is verified against
    the input before batch readers switch over. The small files are never modified, so the streams that
    write and consume them can keep running.

    Partitions in `also_days` are rewritten even without new rows. The `change` transform is applied before
    writing and must keep every row in its partition. It must also preserve the row count and the sum of
    each expression in `kept_sums`.

    Returns the planned number of rows per file, or None if there was nothing to write.
    """
    files = materialize(source.remaining_files())
    version = source.days.latest()
    new_df = source.rows_beyond(files, version)
    input_dfs = (
        []
        if new_df is None
        else [new_df.withColumn(SENT_DATE, utc_date("kafka_timestamp"))]
    )
    if version is not None:
        affected_days = (
            input_dfs[0].agg(collect_set(SENT_DATE)).first()[0] if input_dfs else []
        )
        if days := [*affected_days, *also_days]:
            input_dfs.append(source.days.read().filter(col(SENT_DATE).isin(days)))
    if not input_dfs:
        return None
    return _overwrite_days(
        source,
        union_all(input_dfs),
        files,
        target_file_bytes,
        change=change,
        kept_sums=kept_sums,
    )


def amend_days(
    source: CompactedSource,
    days: Sequence[date],
    change: Callable[[DataFrame], DataFrame],
) -> None:
    """Compact a layer, then rewrite the given daily partitions with the `change` transform applied.

    Batch readers see the change. Streams keep reading the original appended files, so no row is
    reprocessed. To rebuild a downstream layer with the change, reset this layer too.
    """
    if not days:
        return
    rows_per_file = compact_by_day(source)
    existing_df = source.days.read().filter(col(SENT_DATE).isin(days)).drop(SENT_DATE)
    transformed_df = (
        change(existing_df)
        .select(existing_df.columns)
        .withColumn(SENT_DATE, utc_date("kafka_timestamp"))
    )
    covered_files = source.days.read_note(source.days.latest())
    with create_scratch_folder(source.spark, "amended") as folder:
        _overwrite_days(
            source,
            store(transformed_df, folder),
            covered_files,
            emptied=days,
            rows_per_file=rows_per_file,
        )


def _overwrite_days(
    source: CompactedSource,
    df: DataFrame,
    covered_files: DataFrame,
    target_file_bytes: int = TARGET_FILE_BYTES,
    emptied: Sequence[date] = (),
    change: Callable[[DataFrame], DataFrame] = lambda df: df,
    kept_sums: dict[str, Column] | None = None,
    rows_per_file: int | None = None,
) -> int:
    """Overwrite the daily partitions in `df`, verifying before commit. Large partitions are split across tasks.

    Returns `rows_per_file`. If it is not given, estimating it requires a scan of the existing partitions.
    """
    sum_columns = {"rows": lit(1), **(kept_sums or {})}
    totals = [sum_or_zero(value).alias(name) for name, value in sum_columns.items()]
    days, expected_totals = materialize_with_metrics(
        df.groupBy(SENT_DATE).agg(*totals),
        **{name: sum_or_zero(name) for name in sum_columns},
    )
    rows_per_file = rows_per_file or _estimate_rows_per_file(
        source, expected_totals["rows"], target_file_bytes
    )
    days = days.select(SENT_DATE, ceil(col("rows") / rows_per_file).alias("files"))
    # The unpartitioned window is safe because there is only one row per calendar day.
    days = days.withColumn(
        "first_file", F.sum("files").over(Window.orderBy(SENT_DATE)) - col("files")
    )
    days, plan_metrics = materialize_with_metrics(
        days, files=sum_or_zero("files"), size=estimate_total_bytes(days)
    )

    transformed_df = change(df)
    checksum = _checksum(df)
    observation = Observation()
    # Salt by scan position: it spreads even exact duplicates across files and is stable across task retries.
    salted_df = transformed_df.observe(observation, checksum).withColumn(
        "place", xxhash64(monotonically_increasing_id())
    )
    file_number = (col("first_file") + pmod("place", "files")).cast("int")
    output_df = salted_df.join(
        broadcast_if_small(days, plan_metrics["size"]), SENT_DATE
    )
    output_df = output_df.repartitionById(
        max(plan_metrics["files"], 1), file_number
    ).select(df.columns)

    def verify(written_df: DataFrame) -> None:
        actual_totals = written_df.agg(*totals, checksum).first().asDict()
        actual_checksum = actual_totals.pop("checksum")
        if actual_totals != expected_totals:
            raise VerificationError(
                f"rewriting would change {source.name} from {expected_totals} to {actual_totals}"
            )
        if (
            not expected_totals["rows"]
            or actual_checksum == observation.get["checksum"]
        ):
            return
        # Tasks rerun after executor loss are observed twice, so rescan the source to confirm a mismatch.
        (expected_checksum,) = transformed_df.agg(checksum).first()
        if actual_checksum != expected_checksum:
            raise VerificationError(
                f"compacted {source.name} differs from its source: {actual_checksum} against {expected_checksum}"
            )

    sorted_df = output_df.sortWithinPartitions(SENT_DATE, "kafka_timestamp")
    source.days.replace_days(
        sorted_df,
        verify=verify,
        note=covered_files.select("file").hint("rebalance"),
        emptied=emptied,
    )
    return rows_per_file


def _estimate_rows_per_file(
    source: CompactedSource, new_row_count: int, target_file_bytes: int
) -> int:
    """Estimate rows per file from the compacted partitions, or from the appended files if there are none yet."""
    if source.days.exists():
        file_stats = (
            source.days.read()
            .groupBy("_metadata.file_path", "_metadata.file_size")
            .count()
        )
        total_bytes, row_count = file_stats.agg(
            F.sum("file_size"), F.sum("count")
        ).first()
    else:
        total_bytes = source.size()
        row_count = new_row_count
    return (
        max(1, math.floor(target_file_bytes * row_count / total_bytes))
        if row_count
        else _ROWS_PER_BATCH
    )


def _checksum(df: DataFrame) -> Column:
    """Return a `checksum` aggregate that is independent of row order but sensitive to duplicates."""
    row_hash = xxhash64(
        *(expr for name in df.columns for expr in (col(name), isnull(name)))
    )
    return F.sum(row_hash.cast("decimal(28,0)")).alias("checksum")


def silver_compaction(
    spark: SparkSession, data_dir: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write silver events as many small files, compact them by day and return per-partition statistics."""
    lake = Lake.for_job(spark, "compaction")
    bronze = Tables(spark, data_dir).bronze(EVENTS)
    rows_per_file = min(math.ceil(bronze.count() / _MIN_SMALL_FILES), _ROWS_PER_BATCH)
    writer = to_silver(bronze, EVENTS).write.option("maxRecordsPerFile", rows_per_file)
    writer.parquet(lake.target(SILVER, EVENTS).table)

    compact_by_day(lake.source(SILVER, EVENTS), target_file_bytes)
    return (
        lake.source(SILVER, EVENTS)
        .read()
        .groupBy(utc_date("kafka_timestamp").alias(SENT_DATE))
        .agg(
            count("*").alias("row_count"),
            count_distinct("event_id").alias("distinct_ids"),
            F.sum("total_revenue").alias("total_revenue"),
            count_distinct("_metadata.file_name").alias("file_count"),
        )
    )
