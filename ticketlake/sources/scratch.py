"""Scratch space in the shared folder configured by `spark.checkpoint.dir`.

Intermediate results are written there rather than to executor-local disk, so losing an executor only
retries a few tasks instead of failing the job.
"""

from __future__ import annotations

import atexit
import logging
import shutil
import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from ticketlake.errors import StorageError
from ticketlake.session import is_local
from ticketlake.sources.files import FileSystems, ManagedFolder

log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Local mode falls back to a temporary folder deleted on exit."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise StorageError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="ticketlake-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Create a scratch folder for a single job run."""
    return ManagedFolder(
        FileSystems(spark), f"{get_shared_folder(spark)}/ticketlake", purpose
    )


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, purpose: str
) -> str:
    """Return the folder for a job's tables or model: `output_folder` if given, otherwise a new scratch folder."""
    folder = output_folder or create_scratch_folder(spark, purpose).path
    log.info("%s: storing in %s", purpose, folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """:func:`materialize` a DataFrame and compute aggregates over all its rows in the same pass."""
    observed_df, observation = _attach_observation(rows, aggregates)
    return materialize(observed_df), observation.get


def store(rows: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a new Parquet table and read it back. Unlike :func:`materialize`, this gives Spark size statistics."""
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_and_count(
    rows: DataFrame,
    path: str,
    condition: Column | None = None,
    partition_by: str | None = None,
) -> tuple[DataFrame, int]:
    """:func:`store` all rows and, in the same pass, count those matching `condition` (all rows by default)."""
    df, observation = _attach_observation(
        rows, {"count": count("*") if condition is None else count_if(condition)}
    )
    return store(df, path, partition_by), observation.get["count"]


def _attach_observation(
    rows: DataFrame, aggregates: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        observation,
    )
