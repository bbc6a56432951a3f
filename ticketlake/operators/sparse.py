"""Sparse matrix multiplication within a task, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

Cells = tuple[np.ndarray, np.ndarray]
Matrix = tuple[np.ndarray, np.ndarray, np.ndarray]


def make_sparse_multiplier(
    terms_per_chunk: int = 1 << 16,
) -> Callable[[Cells, Matrix], Iterator[Matrix]]:
    """Return a function that multiplies a binary matrix (rows, columns) by a COO matrix (rows, columns, values).

    It yields every cell with at least one term, sorted by row and column, in chunks of whole rows.
    Summation order is independent of input order. The function is nested so that it is serialized by
    value with the tasks that use it, and executors do not need this library installed.
    """

    def multiply(left: Cells, right: Matrix) -> Iterator[Matrix]:
        left_order = np.lexsort(left[::-1])
        right_order = np.argsort(right[0])
        left_rows, left_cols = (array[left_order].astype(np.int64) for array in left)
        right_rows, right_cols, values = (array[right_order] for array in right)
        starts, ends = (
            np.searchsorted(right_rows, left_cols, side) for side in ("left", "right")
        )
        lengths = ends - starts
        width = int(right_cols.max(initial=0)) + 1
        terms_before_row = (lengths.cumsum() - lengths)[
            np.searchsorted(left_rows, left_rows)
        ]
        split_indices = np.flatnonzero(np.diff(terms_before_row // terms_per_chunk)) + 1
        for row, end, length in zip(
            *(np.split(array, split_indices) for array in (left_rows, ends, lengths))
        ):
            terms = np.repeat(end - length.cumsum(), length) + np.arange(length.sum())
            cells, term_to_cell = np.unique(
                np.repeat(row * width, length) + right_cols[terms], return_inverse=True
            )
            yield *np.divmod(cells, width), np.bincount(term_to_cell, values[terms])

    return multiply
