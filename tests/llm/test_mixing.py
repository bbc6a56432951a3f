"""Tests for source mixing, comparing sampled word counts with hand-calculated targets."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.samples import documents
from ticketlake.errors import UsageError
from ticketlake.llm.mixing import SourceMix


def source(name, first_id, word_counts):
    return [
        (first_id + i, "word\t" * num_words, name)
        for i, num_words in enumerate(word_counts)
    ]


# In code point order, the sources get weights 5, 2, 1, 5 and 2. The budget is 1.5 x 40,000 words.
ROWS = [
    *source("Z", 0, [10] * 100),
    *source("a", 1000, [1, 4, 7, 8] * 900),
    *source("b", 5000, [9_000, 3_000, 2_000, 1_000]),
    *((6000, None, "é"), (6001, " ", "é")),
    *source(None, 7000, [20] * 297),
    *[(8000, "word " * 20, None)] * 2,
    (None, "word " * 20, None),
]
# "Z" and "é" exceed the epoch cap immediately; the null source exceeds it once their excess is redistributed.
TARGETS = {"Z": 2_000, "a": 46_000 * 2 / 3, "b": 46_000 / 3, "é": 0, None: 12_000}


@pytest.fixture(scope="module")
def mix(spark):
    return SourceMix(documents(spark, ROWS), (5, 2, 1), budget=1.5, max_epochs=2)


def test_redistributes_excess_budget_and_samples_close_to_targets(mix):
    rows = mix.allotments().collect()
    assert len(rows) == len(ROWS)
    assert {row.source: row.target for row in rows} == pytest.approx(TARGETS)
    assert all(
        row.taken == row.repeats * row.size and 0 <= row.repeats <= 2 for row in rows
    )
    word_counts = {
        name: sum(row.taken for row in rows if row.source == name) for name in TARGETS
    }
    assert word_counts == {
        "Z": 2_000,
        "a": pytest.approx(TARGETS["a"], abs=8),
        "b": 15_000,
        "é": 0,
        None: 12_000,
    }


def test_mix_preserves_columns_and_matches_repeat_counts(spark, mix):
    mixed_df = mix.documents()
    assert mixed_df.columns == documents(spark, []).columns
    expected = Counter(
        doc_id
        for doc_id, repeats in collect_sorted_rows(
            mix.allotments(), "doc_id", "repeats"
        )
        for _ in range(repeats)
    )
    assert (
        Counter(doc_id for (doc_id,) in collect_sorted_rows(mixed_df, "doc_id"))
        == expected
    )


def test_mix_is_independent_of_row_order_and_partitioning(split_spark, mix):
    repartitioned_mix = SourceMix(
        documents(split_spark, ROWS[::-1]).repartition(5),
        (5, 2, 1),
        budget=1.5,
        max_epochs=2,
    )
    assert collect_sorted_rows(repartitioned_mix.allotments()) == collect_sorted_rows(
        mix.allotments()
    )


def test_excludes_unweighted_sources_and_fits_long_documents_to_budget(spark):
    rows = [*source("a", 0, [50, 30, 15, 5]), *source("b", 10, [10])]
    mixed_df = SourceMix(documents(spark, rows), {"a": 1}, budget=0.5).documents()
    assert collect_sorted_rows(mixed_df, "doc_id") == [(0,), (3,)]


def test_empty_input_returns_no_rows(spark):
    assert SourceMix(documents(spark, []), (1,)).allotments().isEmpty()


def test_rejects_negative_weights(spark):
    with pytest.raises(UsageError):
        SourceMix(documents(spark, []), (1, -1))
