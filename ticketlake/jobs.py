"""Job discovery. A job is a public function that takes `(spark, data_dir)` and returns a DataFrame.

Most jobs that write output also accept `keep_in`, the directory for their tables, checkpoints or model.
It defaults to a new scratch directory.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = (
    "streaming",
    "reports",
    "monitoring",
    "quality",
    "maintenance",
    "sketches",
    "models",
)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"ticketlake.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs.update(
                inspect.getmembers(importlib.import_module(module_info.name), _is_job)
            )
    return jobs


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
