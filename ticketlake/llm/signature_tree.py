"""Set similarity join between two blocks of sets, using dual-tree traversal of signature trees."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from ticketlake.llm.arrays import ranges
from ticketlake.llm.links import LinkedPairs

_FANOUT = 8


class TreeLevel(NamedTuple):
    """One tree level. Each node stores the bitwise OR of its sets' bitmaps and their minimum and maximum size."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> TreeLevel:
        """Build the parent level."""
        starts = np.arange(0, len(self.bitmaps), _FANOUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum)
        return TreeLevel(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self)
            )
        )

    def children_of(self, parents: np.ndarray) -> np.ndarray:
        """Return the indices of the nodes in this level that are children of `parents`."""
        return ranges(
            parents * _FANOUT, np.minimum((parents + 1) * _FANOUT, len(self.bitmaps))
        )


def find_similar_sets(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray], threshold: Fraction
) -> Iterator[LinkedPairs]:
    """Yield all (left, right) pairs of sets with Jaccard similarity >= `threshold`. Sets must be non-empty.

    Every token that two sets could share gets its own bit, so the number of bits two nodes have in
    common is an upper bound on the overlap of any sets below them, and is exact for two leaves. If
    `left` and `right` are the same list, self-pairs may or may not be included.
    """
    vocabulary = _find_shared_tokens(left, right)
    if not len(vocabulary):
        return
    height = 1
    while _FANOUT ** (height - 1) < max(len(left), len(right)):
        height += 1
    left_order, left_tree = _build_tree(left, vocabulary, height)
    right_order, right_tree = (
        (left_order, left_tree)
        if left is right
        else _build_tree(right, vocabulary, height)
    )

    stack = [(height - 1, 0, np.array([0]))]
    while stack:
        level, left_node, right_nodes = stack.pop()
        right_nodes = right_nodes[
            _can_reach_threshold(
                left_tree[level], left_node, right_tree[level], right_nodes, threshold
            )
        ]
        if len(right_nodes) and level:
            right_children = right_tree[level - 1].children_of(right_nodes)
            stack.extend(
                (level - 1, child, right_children)
                for child in left_tree[level - 1].children_of(np.array([left_node]))
            )
        elif len(right_nodes):
            yield left_order[[left_node]], right_order[right_nodes]


def _can_reach_threshold(
    left: TreeLevel,
    left_node: int,
    right: TreeLevel,
    right_nodes: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Check whether each node pair's Jaccard upper bound (maximum overlap over minimum union) meets the threshold."""
    common_bits = np.bitwise_count(
        right.bitmaps[right_nodes] & left.bitmaps[left_node]
    ).sum(axis=1, dtype=np.int64)
    max_overlap = np.minimum(
        common_bits, np.minimum(left.largest[left_node], right.largest[right_nodes])
    )
    min_union = (
        np.maximum(left.smallest[left_node], max_overlap)
        + np.maximum(right.smallest[right_nodes], max_overlap)
        - max_overlap
    )
    return max_overlap * threshold.denominator >= min_union * threshold.numerator


def _find_shared_tokens(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    if left is not right:
        return np.intersect1d(np.concatenate(left), np.concatenate(right))
    tokens, counts = np.unique(np.concatenate(left), return_counts=True)
    return tokens[counts > 1]


def _build_tree(
    sets: Sequence[np.ndarray], vocabulary: np.ndarray, height: int
) -> tuple[np.ndarray, list[TreeLevel]]:
    """Return the set indices in leaf order (ascending size) and the tree levels from leaves to root."""
    sizes = np.array([len(tokens) for tokens in sets])
    order = np.argsort(sizes, kind="stable")
    levels = [
        TreeLevel(
            np.stack([_build_bitmap(sets[index], vocabulary) for index in order]),
            sizes[order],
            sizes[order],
        )
    ]
    while len(levels) < height:
        levels.append(levels[-1].parents())
    return order, levels


def _build_bitmap(tokens: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    indices = np.minimum(np.searchsorted(vocabulary, tokens), len(vocabulary) - 1)
    bits = np.zeros(-(-len(vocabulary) // 64) * 64, bool)
    bits[indices[vocabulary[indices] == tokens]] = True
    return np.packbits(bits).view(np.uint64)
