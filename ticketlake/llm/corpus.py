"""Readers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from ticketlake.session import tune_shuffle_partitions, tune_session
from ticketlake.sources.files import FileSystems


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<table_name>.parquet` (a file or directory) and tune the session for its size."""
    path = f"{data_dir}/{table_name}.parquet"
    tune_shuffle_partitions(tune_session(spark), lambda: FileSystems(spark).size(path))
    return spark.read.parquet(path)


def held_out() -> Column:
    """Check whether `doc_id` is in the holdout set, the third of documents whose labels are used for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~held_out())
