"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import functools
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.llm.samples import (
    documents,
    replace_words,
    brute_force_components,
    sort_rows,
    random_text,
)
from ticketlake.errors import UsageError
from ticketlake.llm.jaccard_join import JaccardJoin
from ticketlake.llm.shingles import build_shingle_profiles
from ticketlake.llm.signature_tree import find_similar_sets

PASSAGE = random_text(1, 60)
POPULAR = random_text(2, 150)
LONG = random_text(3, 30_000)
CHAIN = random_text(4, 400).split()
BOUNDARY_WORDS = random_text(5, 23).split()

TEXTS = [
    *(
        None,
        "",
        " \t\n",
        "",
        "one",
        "ONE\x0b",
        "one two",
        "É",
        "é",
        "no\xa0break",
        "no break",
        "la " * 9,
        "la " * 5,
    ),
    *(LONG, replace_words(LONG, 0, changes=50)),
    # Boundary cases: sharing 17 of 20 shingles is exactly the 0.85 threshold, and 16 of 19 is just below it.
    *(" ".join(BOUNDARY_WORDS[:length]) for length in (23, 20)),
    *(" ".join(BOUNDARY_WORDS[:length][::-1]) for length in (22, 19)),
    *(" ".join(CHAIN[start : start + 100]) for start in range(300, -1, -6)),
    *[POPULAR] * 30,
    *(replace_words(POPULAR, seed, changes=1 + seed % 4) for seed in range(60)),
    *(f"{PASSAGE} {random_text(seed, seed % 12)}" for seed in range(100, 140)),
]
ROWS = [
    *enumerate(TEXTS),
    (None, POPULAR),
    *[(900, random_text(6, 9))] * 2,
    *[(None, None), (901, random_text(7, 9))] * 100,
]


@functools.cache
def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} - {()}


def are_linked(left, right):
    left_shingles = shingles(left[1])
    right_shingles = shingles(right[1])
    overlap = len(left_shingles & right_shingles)
    return overlap and 100 * overlap >= 85 * (
        len(left_shingles) + len(right_shingles) - overlap
    )


@pytest.mark.parametrize(
    ("session", "block_shingles"), [("spark", 1 << 19), ("split_spark", 6000)]
)
def test_links_and_components_match_brute_force(request, session, block_shingles):
    result = (
        JaccardJoin(4, 0.85, block_shingles)
        .groups(documents(request.getfixturevalue(session), ROWS))
        .toArrow()
    )
    assert collect_sorted_rows(
        result, "doc_id", "n_links", "component_id"
    ) == brute_force_components(ROWS, are_linked)
    assert collect_sorted_rows(result, "doc_id", "n_shingles") == sort_rows(
        [(doc_id, len(shingles(text))) for doc_id, text in ROWS]
    )


def test_deduplicate_keeps_one_unmodified_document_per_group(spark):
    rows = [
        (3, POPULAR),
        (1, replace_words(POPULAR, 0)),
        (2, POPULAR),
        *[(4, PASSAGE)] * 3,
        (5, ""),
        (6, ""),
        (None, POPULAR),
    ]
    docs_df = documents(spark, rows).select("source", "leads", "rows", "text", "doc_id")
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    assert collect_sorted_rows(deduplicated_df, "doc_id", "leads") == [
        (doc_id, "own") for doc_id in (None, 1, 4, 5, 6)
    ]


def test_shared_passage_alone_generates_no_candidates(spark):
    docs_df = documents(
        spark,
        [(seed, f"{PASSAGE} {random_text(seed, 20)}") for seed in range(100, 200)],
    )
    texts_df = docs_df.selectExpr("doc_id AS id", "CAST(text AS binary) AS text")
    assert (
        collect_sorted_rows(
            build_shingle_profiles(texts_df, 5, Fraction(4, 5), chunk_bytes=2000),
            "prefix",
        )
        == [(None,)] * 100
    )


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().groups(documents(spark, [])).isEmpty()


def test_rejects_zero_threshold():
    with pytest.raises(UsageError):
        JaccardJoin(threshold=0)


BLOCKS = st.lists(
    st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=80
)


@settings(deadline=None, database=None)
@given(BLOCKS, BLOCKS, st.fractions(Fraction(1, 10), 1, max_denominator=20))
def test_traversal_does_not_prune_similar_pairs(left, right, threshold):
    blocks = (
        [np.array(sorted(tokens), np.uint64) for tokens in block]
        for block in (left, right)
    )
    pairs = [
        (i, j)
        for left_ids, right_ids in find_similar_sets(*blocks, threshold)
        for i in left_ids
        for j in right_ids
    ]
    assert sorted(pairs) == [
        (i, j)
        for i, left_set in enumerate(left)
        for j, right_set in enumerate(right)
        if len(left_set & right_set) >= threshold * len(left_set | right_set)
    ]
