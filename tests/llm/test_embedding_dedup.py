"""Tests for cover trees and embedding deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.samples import brute_force_components, with_clashing_columns
from ticketlake.llm.cover_tree import CoverTree, build_tree_layout
from ticketlake.llm.embedding_dedup import EmbeddingDedup

SCHEMA = pa.schema(
    [
        ("vec_id", pa.int64()),
        ("embedding", pa.list_(pa.float64())),
        ("label", pa.int32()),
    ]
)


def make_clustered_vectors(seed, count, dimensions):
    """Generate unit vectors in five clusters of varying spread."""
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(0, 5, count)
    spread = np.array([1e-9, 1e-3, 0.05, 0.2, 1])[cluster_ids, None]
    points = rng.normal(size=(5, dimensions))[cluster_ids] + spread * rng.normal(
        size=(count, dimensions)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


VECTORS = [
    *((vector, 0) for vector in make_clustered_vectors(1, 150, 4).tolist()),
    *[([1.0, 2.0, 3.0, 4.0], 0)] * 40,
    *(([math.cos(step / 6), math.sin(step / 6)], 1) for step in range(12, 0, -1)),
    *(
        (vector, 2)
        for vector in (
            [1e300, 1e300],
            [1e-300, 1e-300],
            [1.0, 1.0],
            [1.0, 1.0, 0.0],
            [-1.0, -1.0],
        )
    ),
    *[
        (vector, 2)
        for vector in (
            None,
            [],
            [0.0, 0.0],
            [1.0, None],
            [1.0, math.nan],
            [1.0, math.inf],
        )
    ]
    * 2,
    *[([1.0, 1.0], None)] * 2,
]
ROWS = [
    *((vec_id, *row) for vec_id, row in enumerate(VECTORS)),
    (None, [1.0, 1.0], 2),
    *[(900, [1.0, 0.0], 3)] * 2,
]


def embeddings(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return with_clashing_columns(spark.createDataFrame(table).coalesce(2))


def cosine(left, right):
    def to_unit_vector(vector):
        is_valid = (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )
        return [x / math.hypot(*vector) for x in vector] if is_valid else []

    left_unit = to_unit_vector(left[1])
    right_unit = to_unit_vector(right[1])
    comparable = (
        left[2] is not None
        and left[2] == right[2]
        and len(left_unit) == len(right_unit)
    )
    return sum(x * y for x, y in zip(left_unit, right_unit)) if comparable else 0


@pytest.mark.parametrize(
    ("session", "leaf_size"), [("spark", 2048), ("split_spark", 24)]
)
def test_links_and_components_match_brute_force(request, session, leaf_size):
    result = (
        EmbeddingDedup(0.98, leaf_size)
        .groups(embeddings(request.getfixturevalue(session), ROWS))
        .toArrow()
    )
    expected = brute_force_components(
        ROWS, lambda left, right: cosine(left, right) >= 0.98
    )
    assert collect_sorted_rows(result) == [
        (vec_id, degree, component, vec_id == component)
        for vec_id, degree, component in expected
    ]


def test_pairs_match_brute_force_and_duplicates_link_to_first_occurrence(spark):
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(make_clustered_vectors(2, 40, 3).tolist())
    ]
    pairs = [
        (left[0], right[0], cosine(left, right))
        for left, right in itertools.combinations(rows, 2)
    ]
    expected = [pytest.approx(pair) for pair in pairs if pair[2] >= 0.9]
    pairs_df = EmbeddingDedup(0.9, leaf_size=30).pairs(
        embeddings(spark, [*rows, (50, [1.0], 0), (51, [3.0], 0)])
    )
    assert collect_sorted_rows(pairs_df) == [*expected, (50, 51, 1)]


def test_empty_input_returns_no_rows(spark):
    assert EmbeddingDedup().groups(embeddings(spark, [])).isEmpty()


@pytest.mark.parametrize("dimensions", [2, 8, 64])
@pytest.mark.parametrize("threshold", [-0.5, 0.9, 0.98, 0.999999])
def test_traversal_finds_each_similar_pair_exactly_once(dimensions, threshold):
    blocks = np.split(make_clustered_vectors(dimensions, 700, dimensions), [400])
    left, right = (
        CoverTree(points[order], depths)
        for points in blocks
        for order, depths in [build_tree_layout(points)]
    )
    match_counts = np.zeros((400, 300), int)
    for left_indices, right_indices in left.matches(right, threshold):
        match_counts[np.ix_(left_indices, right_indices)] += 1
    assert np.array_equal(match_counts, left.points @ right.points.T >= threshold)


def test_cosine_threshold_is_inclusive():
    left, right = (
        CoverTree(np.array([point]), np.array([0]))
        for point in ([1.0, 0.0], [0.6, 0.8])
    )
    assert len(list(left.matches(right, 0.6))) == 1


def test_levels_satisfy_covering_and_separation_invariants():
    points = make_clustered_vectors(3, 300, 3)
    order, depths = build_tree_layout(points)
    for level in range(1, 10):
        nodes = np.cumsum(depths <= level) - 1
        centres = points[order][depths <= level]
        parents = np.cumsum(depths < level)[depths <= level]
        assert (
            np.linalg.norm(points[order] - centres[nodes], axis=1).max()
            <= 2 / 2**level + 1e-9
        )
        sibling_mask = np.equal.outer(parents, parents) & ~np.eye(
            len(centres), dtype=bool
        )
        assert (
            np.linalg.norm(centres[:, None] - centres, axis=2)[sibling_mask]
            > 2 / 2**level
        ).all()
