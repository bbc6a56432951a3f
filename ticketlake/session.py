"""Helpers for creating and tuning Spark sessions and running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_NEW_SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Unlike legacy INT96, this encoding has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let Spark clean up checkpointed intermediate results; a stream would otherwise leak one per micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Twelve streams in one session generate more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_TUNING_CONF = {
    # JVM case mappings normalize ASCII names four times as fast as ICU, with identical results.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Keep the last value of a duplicate JSON key, consistent with the bronze layer.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # No job drops late data, so state is unbounded. RocksDB keeps it off-heap and checkpoints incrementally.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Share one memory budget across an executor's partitions; otherwise each has its own, with no overall cap.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Tracking the state row count costs an extra lookup per write and is only used for a metric.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A task that writes to a few output partitions keeps a writer open for each instead of sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # An idle stream waiting for a replay would otherwise list its input up to 100 times per second.
    "spark.sql.streaming.pollingDelay": "200ms",
}

_LOCAL_TUNING_CONF = {
    # Without Hadoop's native library, the default manager spawns several processes per checkpoint file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # Listing local files on the driver is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.streaming.pollingDelay": "30ms",
}
_MIN_LOCAL_PARTITIONS = 8

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
# Records the last initialPartitionNum set by this module, so that user overrides can be detected.
_SIZED_PARTITIONS_SETTING = "spark.ticketlake.sizedPartitions"
# Rows are several times larger in a shuffle than in Parquet.
_STORED_BYTES_PER_PARTITION = 32 << 20
_STORED_BYTES_PER_STATE_PARTITION = 256 << 20
_MAX_PARTITIONS = 1 << 16


def open_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the `spark-submit` master, or in local mode if `local_cores` is given."""
    builder = SparkSession.builder.appName("ticketlake").config(map=_NEW_SESSION_CONF)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]")
    return tune_session(builder.config(map=dict(settings or {})).getOrCreate())


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply the tuning defaults to a session without overriding values that are already set."""
    settings = _TUNING_CONF
    if is_local(spark):
        # Stateful streams never coalesce shuffle partitions, and the default of 200 would overload one machine.
        num_partitions = max(
            spark.sparkContext.defaultParallelism, _MIN_LOCAL_PARTITIONS
        )
        settings = {
            **_TUNING_CONF,
            **_LOCAL_TUNING_CONF,
            _SHUFFLE_PARTITIONS_SETTING: str(num_partitions),
        }
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def tune_shuffle_partitions(
    spark: SparkSession, stored_bytes: Callable[[], int]
) -> None:
    """Scale the initial shuffle partition count to the largest input so far, unless the user has set it.

    Adaptive query execution coalesces small partitions, but never splits those of an aggregation.
    """
    current_partitions = spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
    if current_partitions == spark.conf.get(_SIZED_PARTITIONS_SETTING, None):
        required_partitions = min(
            stored_bytes() // _STORED_BYTES_PER_PARTITION, _MAX_PARTITIONS
        )
        if required_partitions > int(
            current_partitions or spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
        ):
            spark.conf.set(_INITIAL_PARTITIONS_SETTING, required_partitions)
            spark.conf.set(_SIZED_PARTITIONS_SETTING, required_partitions)


@contextmanager
def sized_state(spark: SparkSession, stored_bytes: int) -> Iterator[None]:
    """Scale state partitions to the input size for streams started in this block. The count is fixed at first start."""
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
    required_partitions = min(
        stored_bytes // _STORED_BYTES_PER_STATE_PARTITION, _MAX_PARTITIONS
    )
    spark.conf.set(
        _SHUFFLE_PARTITIONS_SETTING, max(required_partitions, int(original_partitions))
    )
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run a Spark action on a few items concurrently, one thread per item, in the caller's job group."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
