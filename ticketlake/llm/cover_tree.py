"""Cover trees over a block of unit vectors, with dual-tree traversal.

At level l, every point is within 2 / 2^l of its node's center. Sibling centers are farther apart
than that, and a center remains a center at all deeper levels. With points in depth-first order,
each node is a contiguous range starting at its center, so the tree is encoded as one integer per
point: the first level at which that point is a center.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ticketlake.llm.arrays import ranges
from ticketlake.llm.links import LinkedPairs

# Safety margin for pruning or accepting on distance bounds, well above their rounding error.
MARGIN = 1e-6

# At this level every point is its own node. Dot products cannot resolve smaller distances.
_MAX_DEPTH = 22
_NODE_BATCH_SIZE = 256


def reach(threshold: float) -> float:
    """Convert a cosine similarity threshold to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * threshold)


def build_tree_layout(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the points' depth-first order and, in that order, the level at which each becomes a center."""
    order = np.arange(len(points))
    depths = np.full(len(points), _MAX_DEPTH, np.int8)
    depths[0] = 0
    stack = [(1, 0, len(points))]
    while stack:
        level, start, end = stack.pop()
        if end - start == 1 or level == _MAX_DEPTH:
            continue
        members = order[start:end].copy()
        for child in _partition_by_radius(points[members], radius=2 / 2**level):
            order[start : start + len(child)] = members[child]
            depths[start] = min(depths[start], level)
            stack.append((level + 1, start, start + len(child)))
            start += len(child)
    return order, depths


def _partition_by_radius(points: np.ndarray, radius: float) -> Iterator[np.ndarray]:
    """Greedily partition points into groups within `radius` of a center, the first point not yet assigned."""
    unassigned = np.ones(len(points), bool)
    for center in range(len(points)):
        if unassigned[center]:
            in_group = unassigned & (points @ points[center] >= 1 - radius**2 / 2)
            in_group[center] = True
            unassigned &= ~in_group
            yield np.flatnonzero(in_group)


class _Level(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    radii: np.ndarray

    def members(self, nodes: np.ndarray) -> np.ndarray:
        return ranges(self.starts[nodes], self.ends[nodes])

    def is_point(self, nodes: np.ndarray) -> np.ndarray:
        return self.ends[nodes] - self.starts[nodes] == 1


class CoverTree:
    """Cover tree over points ordered by :func:`build_tree_layout`, with each node's actual covering radius."""

    def __init__(self, points: np.ndarray, depths: np.ndarray) -> None:
        self.points = points
        self._levels = []
        for level in range(depths.max() + 1):
            starts = np.flatnonzero(depths <= level)
            ends = np.append(starts[1:], len(points))
            distances = np.linalg.norm(
                points - points[np.repeat(starts, ends - starts)], axis=1
            )
            self._levels.append(
                _Level(starts, ends, np.maximum.reduceat(distances, starts))
            )

    def matches(self, other: CoverTree, threshold: float) -> Iterator[LinkedPairs]:
        """Yield all point pairs between this tree and `other` with cosine similarity of at least `threshold`.

        A node pair is pruned if its minimum possible distance is out of range, and accepted in full if its
        maximum possible distance is in range. Single points are compared directly by cosine similarity.
        """
        max_distance = reach(threshold)
        root = np.array([0])
        stack = [(0, root, root)]
        while stack:
            level, left_nodes, right_nodes = stack.pop()
            if len(left_nodes) > _NODE_BATCH_SIZE:
                stack.extend(
                    (level, half, right_nodes) for half in np.array_split(left_nodes, 2)
                )
                continue
            left = self._level(level)
            right = other._level(level)
            cosines = (
                self.points[left.starts[left_nodes]]
                @ other.points[right.starts[right_nodes]].T
            )
            center_distances = np.sqrt(np.maximum(2 - 2 * cosines, 0))
            slack = (
                np.add.outer(left.radii[left_nodes], right.radii[right_nodes]) + MARGIN
            )
            is_point_pair = np.logical_and.outer(
                left.is_point(left_nodes), right.is_point(right_nodes)
            )
            accepted = np.where(
                is_point_pair,
                cosines >= threshold,
                center_distances + slack <= max_distance,
            )
            needs_expansion = (
                ~is_point_pair & ~accepted & (center_distances - slack <= max_distance)
            )
            for row in np.flatnonzero(accepted.any(axis=1)):
                yield left.members(left_nodes[[row]]), right.members(
                    right_nodes[accepted[row]]
                )
            for row in np.flatnonzero(needs_expansion.any(axis=1)):
                right_children = other._children(
                    level, right_nodes[needs_expansion[row]]
                )
                stack.append(
                    (
                        level + 1,
                        self._children(level, left_nodes[[row]]),
                        right_children,
                    )
                )

    def _level(self, level: int) -> _Level:
        return self._levels[min(level, len(self._levels) - 1)]

    def _children(self, level: int, nodes: np.ndarray) -> np.ndarray:
        parents = self._level(level)
        children = self._level(level + 1)
        return ranges(
            children.starts.searchsorted(parents.starts[nodes]),
            children.starts.searchsorted(parents.ends[nodes]),
        )
