"""Utilities for running Python functions in Spark tasks with bounded Arrow batch sizes."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import ticketlake
from ticketlake.sources.files import FileSystems
from ticketlake.sources.scratch import create_scratch_folder

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_ARCHIVE = "ticketlake-sources.zip"
_archive_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to the executors and set a default Arrow batch size limit for long texts."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    package_dir = Path(ticketlake.__file__).parent
    with _archive_lock:
        # If the package is not a directory, it was loaded from an archive that Spark has already distributed.
        if package_dir.is_dir() and not any(
            name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            fs = FileSystems(spark)
            path = f"{create_scratch_folder(spark, 'sources').path}/{_ARCHIVE}"
            fs.create(path, _zip_package(package_dir))
            spark.sparkContext.addPyFile(fs.qualified(path))


def with_text_results(
    df: DataFrame, text_column: str, text_fn: Callable[[str], tuple], schema_ddl: str
) -> DataFrame:
    """Apply `text_fn` to each text and add its results as the columns in `schema_ddl`. Does not shuffle.

    Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD. Existing columns
    with the same name as a result field are overwritten.
    """
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text_fn((text.as_py() or b"").decode(errors="replace")) for text in texts],
            arrow_type,
        )

    result = process_batch(col(text_column).cast("string").cast("binary"))
    return df.withColumns({name: result[name] for name in schema.names})


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    return buffer.getvalue()
