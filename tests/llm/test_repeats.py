"""Tests for salting skewed IDs."""

from __future__ import annotations

from collections import Counter

from tests.comparing import collect_sorted_rows
from tests.llm.samples import documents, sort_rows
from ticketlake.llm.repeats import with_salt


def test_salts_skewed_ids_deterministically(split_spark):
    rows = [(None, None), (1, "again")] * 200 + [(2, "twice")] * 2 + [(3, "")]
    salted_df = with_salt(documents(split_spark, rows).repartition(3), "doc_id")
    actual = collect_sorted_rows(salted_df, "doc_id", "text", "salt")
    assert [row[:2] for row in actual] == sort_rows(rows)
    assert Counter(actual).most_common(1) == [((2, "twice", 0), 2)]
    assert (
        collect_sorted_rows(salted_df.coalesce(1), "doc_id", "text", "salt") == actual
    )
