"""Helpers for building test documents. All texts are synthetic."""

from __future__ import annotations

import itertools
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from random import Random
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Intermediate and output column names used by the operators, which could collide with input columns.
CLASHING_COLUMNS = (
    "id size digest chunk words score predicted spans notices weight draw first rows leads document label target"
).split()


def random_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds have no long word sequences in common."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def replace_words(text: str, seed: int, changes: int = 1) -> str:
    """Return the text with `changes` randomly chosen words replaced."""
    words = text.split()
    for i in Random(seed).sample(range(len(words)), changes):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) tuples, adding `CLASHING_COLUMNS`."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table).coalesce(2))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in `CLASHING_COLUMNS` that is not already present."""
    return df.withColumns(
        {name: lit("own") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def brute_force_components(
    rows: Sequence[tuple], are_linked: Callable[[Any, Any], bool]
) -> list[tuple]:
    """Find connected components by comparing all pairs, and return (id, degree, component id) for each row.

    The first field of each input row must be its id.
    """
    adjacency = defaultdict(set)
    for (i, left), (j, right) in itertools.combinations(enumerate(rows), 2):
        if left[0] is not None and right[0] is not None and are_linked(left, right):
            adjacency[i].add(j)
            adjacency[j].add(i)
    components = {}
    for root in sorted(adjacency, key=lambda i: rows[i][0]):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = rows[root][0]
                stack.extend(adjacency[node])
    return sort_rows(
        [
            (row[0], len(adjacency[i]), components.get(i, row[0]))
            for i, row in enumerate(rows)
        ]
    )
