"""Aggregation of row links into link counts and connected components, without materializing the pairs.

Rows with the same `digest` are duplicates and form an equivalence class, represented by the smallest
`id`. Similarity searches compare blocks of classes. Each comparison emits at most one tally row per
class, however many links it finds: the number of linked rows (`gained`) and a `root` it is connected to.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, zeroifnull

from ticketlake.operators.components import with_component

TALLY_COLUMNS = "id long, digest binary, gained long, root long"

# Row indices into a left and a right block, where every listed left row is linked to every listed right row.
LinkedPairs = tuple[np.ndarray, np.ndarray]


def tally_links(
    left: pa.Table, right: pa.Table, matches: Iterable[LinkedPairs]
) -> pa.Table:
    """Return the tally rows for two blocks with columns `id`, `digest` and `copies`.

    For a self-join, pass the same block twice; `matches` must then contain each link in both directions.
    """
    is_self_join = left is right
    classes = left if is_self_join else pa.concat_tables([left, right])
    copies = classes["copies"].to_numpy()
    link_counts = np.zeros(len(classes), np.int64)
    roots = np.arange(len(classes))
    for left_idx, right_idx in matches:
        if is_self_join:
            shared_idx = np.intersect1d(left_idx, right_idx, assume_unique=True)
            link_counts[shared_idx] -= copies[shared_idx]
        else:
            right_idx = right_idx + len(left)
            link_counts[right_idx] += copies[left_idx].sum()
        link_counts[left_idx] += copies[right_idx].sum()
        roots_to_merge = roots[np.concatenate([left_idx, right_idx])]
        if roots_to_merge.min() != roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    columns = {
        "id": classes["id"],
        "digest": classes["digest"],
        "gained": link_counts,
        "root": classes["id"].take(roots),
    }
    return pa.table(columns).filter(link_counts > 0)


def with_links(df: DataFrame, classes: DataFrame, tallies: DataFrame) -> DataFrame:
    """Add `n_links` and `component_id` to rows with `id` and `digest`. A row with no class is its own component."""
    duplicate_links = classes.filter("copies > 1").select(
        "id", "digest", (col("copies") - 1).alias("gained")
    )
    link_counts = (
        duplicate_links.unionByName(tallies.filter("gained > 0").drop("root"))
        .groupBy("digest", col("id").alias("node"))
        .agg(F.sum("gained").alias("n_links"))
    )
    components = with_component(
        link_counts,
        tallies.select(col("id").alias("source"), col("root").alias("target")),
    )
    return df.join(components, "digest", "left").select(
        *df.columns,
        zeroifnull("n_links").alias("n_links"),
        coalesce("component", "id").alias("component_id"),
    )
