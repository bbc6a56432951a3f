"""Helpers for simulating crashes by modifying streaming checkpoints."""

from __future__ import annotations

from pathlib import Path

from ticketlake.sources.lake import StreamTarget


def get_committed_batch_ids(target: StreamTarget) -> list[int]:
    """Return the sorted batch ids from the checkpoint's commit log."""
    return sorted(
        int(file.name) for file in Path(target.checkpoint, "commits").glob("[0-9]*")
    )


def remove_last_commit(target: StreamTarget) -> None:
    """Delete the latest commit log entry to simulate a crash between writing a batch and committing it."""
    last_batch_id = get_committed_batch_ids(target)[-1]
    for file_name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        Path(target.checkpoint, "commits", file_name).unlink(missing_ok=True)
