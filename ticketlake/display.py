"""Plain-text table formatting for logged reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Row

# Longer values overflow within their own row instead of widening the whole column.
_MAX_COLUMN_WIDTH = 40


def format_table(title: str, rows: Sequence[Row]) -> str:
    """Format a small set of rows as a titled, column-aligned table without truncating values."""
    if not rows:
        return f"{title}: no rows"
    lines = [
        list(rows[0].asDict()),
        *([_format_cell(value) for value in row] for row in rows),
    ]
    widths = [min(max(map(len, column)), _MAX_COLUMN_WIDTH) for column in zip(*lines)]
    aligned = (
        "  ".join(cell.ljust(width) for cell, width in zip(line, widths)).rstrip()
        for line in lines
    )
    return "\n".join([title, *(f"  {line}" for line in aligned)])


def _format_cell(value: object) -> str:
    return (
        "NULL"
        if value is None
        else str(value).replace("\n", r"\n").replace("\t", r"\t")
    )
