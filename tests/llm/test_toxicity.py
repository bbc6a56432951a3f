"""Tests for toxicity scoring: exact nearest neighbours and held-out accuracy. The toxic words are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.samples import documents, random_text
from ticketlake.llm.block_max import BlockMaxIndex, SparseVector
from ticketlake.llm.logistic import fit_platt, sigmoid
from ticketlake.llm.toxicity import ToxicityModel

RUDE = ["blorvag", "snarkle", "grumzit", "vexnod"]
ORDINARY = random_text(0, 400).split()


def make_text(seed):
    """Generate random text, appending two toxic words when the seed is a multiple of five."""
    rng = Random(seed)
    return " ".join(rng.choices(ORDINARY, k=80) + rng.sample(RUDE, 2 * (seed % 5 == 0)))


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(split_spark):
    doc_rows = [
        *((seed, make_text(seed)) for seed in range(300)),
        (0, make_text(0)),
        (300, None),
        (None, "no id"),
    ]
    label_rows = [
        *((seed, int(seed % 5 == 0)) for seed in range(300)),
        (0, 1),
        (300, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return ToxicityModel.fit(
        documents(split_spark, doc_rows),
        labels(split_spark, label_rows),
        max_examples=250,
    )


def test_classifies_unseen_texts_with_evidence(spark, model):
    for row in model.score(
        documents(spark, [(seed, make_text(seed)) for seed in range(1000, 1200)])
    ).collect():
        assert row.predicted == (row.doc_id % 5 == 0) == (row.score >= 0.7)
        assert [
            (neighbour.example_id % 5, neighbour.label) for neighbour in row.evidence
        ] == [(0, 1)] * 3 * row.predicted


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    long_text = " ".join(ORDINARY * 200)
    rows = [
        (1, None),
        (2, ""),
        *[(None, long_text)] * 2,
        (3, f"{long_text} BLORVAG, snarkle!"),
        (None, "grumzit vexnods"),
    ]
    clean_df = model.clean(documents(spark, rows))
    assert clean_df.columns == documents(spark, []).columns
    assert collect_sorted_rows(clean_df, "doc_id", "score") == [
        (doc_id, "own") for doc_id in (None, None, 1, 2)
    ]
    assert model.clean(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_score_is_constant_without_both_classes(spark, known, score):
    docs_df = documents(spark, [(1, "one"), (2, None)])
    scores_df = ToxicityModel.fit(docs_df, labels(spark, known)).score(docs_df)
    assert collect_sorted_rows(scores_df, "score") == [(pytest.approx(score),)] * 2


def test_max_examples_is_enforced_with_duplicate_ids(spark):
    docs_df = documents(spark, [(1, make_text(seed)) for seed in range(100)])
    score, _ = ToxicityModel.fit(docs_df, labels(spark, [(1, 0)]), max_examples=8)("")
    # Expect the smoothed toxic label rate for 8 non-toxic examples.
    assert score == pytest.approx(1 / (8 + 2))


@pytest.mark.parametrize("count", [1, 15, 2000])
def test_index_returns_exact_nearest_neighbours_and_breaks_ties_by_position(count):
    rng = np.random.default_rng(0)
    # Weights are multiples of 1/8, so dot products are exact and ties are common.
    dense = rng.integers(1, 9, (1030, 40)) / 8 * (rng.random((1030, 40)) < 0.08)
    vectors = [SparseVector(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(vectors[30:], 40, block_size=8)
    for query, row in zip(vectors[:30], dense):
        dot_products = dense[30:] @ row
        expected = [
            position
            for position in np.argsort(-dot_products, kind="stable")[:count]
            if dot_products[position]
        ]
        positions, similarities = index.nearest(query, count)
        assert (list(positions), list(similarities)) == (
            expected,
            list(dot_products[expected]),
        )


def test_platt_scaling_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    scores = rng.random(20_000)
    assert fit_platt(
        scores, rng.random(20_000) < sigmoid(8 * scores - 5)
    ) == pytest.approx((8, -5), abs=0.3)
