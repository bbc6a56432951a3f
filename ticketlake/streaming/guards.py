"""Checkpoint validation that runs before a stream starts, to prevent silent data loss or duplicate rows."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ticketlake.errors import CheckpointMismatchError
from ticketlake.sources.files import FileSystems
from ticketlake.sources.lake import StreamTarget
from ticketlake.sources.parquet import ParquetSource


def get_last_logged_batch_id(spark: SparkSession, log_folder: str) -> int | None:
    """Return the highest batch id in a Spark streaming metadata log, whose files are named like `7` or `9.compact`."""
    stems = (name.partition(".")[0] for name in FileSystems(spark).names(log_folder))
    return max((int(stem) for stem in stems if stem.isdigit()), default=None)


def require_matching_checkpoint(
    spark: SparkSession, target: StreamTarget, stored_batch_id: int | None
) -> None:
    """Raise if the table is ahead of its checkpoint, or is missing although the checkpoint has commits.

    A sink skips batch ids that it has already stored. A new checkpoint restarts the ids at 0, so
    the first batches of new input would be silently dropped.
    """
    if stored_batch_id is None:
        if get_last_logged_batch_id(spark, f"{target.checkpoint}/commits") is not None:
            raise CheckpointMismatchError(
                f"the checkpoint {target.checkpoint} has finished batches but {target.table} holds none; "
                "reset both to rebuild the table"
            )
        return
    planned_batch_id = get_last_logged_batch_id(spark, f"{target.checkpoint}/offsets")
    if planned_batch_id is None or planned_batch_id < stored_batch_id:
        raise CheckpointMismatchError(
            f"{target.table} holds batch {stored_batch_id}, which its checkpoint {target.checkpoint} does not know; "
            "reset both to rebuild the table"
        )


def require_same_input(
    target: StreamTarget, *sources: ParquetSource, mode: str = ""
) -> None:
    """Record the input paths and mode in the checkpoint on the first start, and raise if they later change.

    After the upstream layer is rebuilt, all its files appear new and would be double-counted.
    """
    fs = FileSystems(sources[0].spark)
    signature_path = f"{target.checkpoint}/input"
    signature = " ".join(
        [*(fs.qualified(source.path) for source in sources), mode]
    ).strip()
    if not fs.exists(signature_path):
        fs.create_text(signature_path, signature)
    elif (recorded := fs.read_text(signature_path)) != signature:
        raise CheckpointMismatchError(
            f"{target.table} was built from '{recorded}', not '{signature}'; reset it first"
        )
