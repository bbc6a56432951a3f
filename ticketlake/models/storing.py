"""Versioned model persistence, so that scoring always uses exactly the saved model."""

from __future__ import annotations

from typing import TypeVar

from pyspark.ml import Model
from pyspark.sql import SparkSession

from ticketlake.sources.files import FileSystems
from ticketlake.sources.scratch import resolve_output_folder

Fitted = TypeVar("Fitted", bound=Model)


def next_version_path(
    spark: SparkSession, output_dir: str | None, model_name: str
) -> str:
    """Return the next `version-<n>` path in the output folder, alongside earlier versions of the model."""
    return FileSystems(spark).next_numbered(
        resolve_output_folder(spark, output_dir, model_name), "version-"
    )


def stored(spark: SparkSession, model: Fitted, output_dir: str | None) -> Fitted:
    """Save a model as a new version, by default in scratch space, and return the reloaded model.

    Reloading also drops the training summary, which references the SparkSession and can prevent Spark
    from serialising the model for its tasks.
    """
    model_path = next_version_path(spark, output_dir, type(model).__name__)
    model.save(model_path)
    return type(model).load(model_path)
