"""Tests for the license scan against an exhaustive edit-distance search. The misspelt notices are synthetic."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.llm.samples import documents, random_text
from ticketlake.llm.license_scan import (
    NOTICES,
    Notice,
    NoticeFinder,
    find_license_notices,
)


def find_notices(text):
    _, notices = NoticeFinder(NOTICES)(text)
    return [
        (text[start:end], word_index, label, edits)
        for start, end, word_index, label, _, edits, _ in notices
    ]


def min_substring_edit_distance(phrase, text):
    """Return the minimum Levenshtein distance between `phrase` and any substring of `text`."""
    row = [0] * (len(text) + 1)
    for phrase_char in phrase:
        previous_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    previous_row[i] + (phrase_char != text_char),
                    previous_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def test_span_offsets_refer_to_original_text():
    text = "😀 é: ALL  rights\nreserved! CC-BY cc by. GNU Genral Public Licence"
    assert find_notices(text) == [
        ("ALL  rights\nreserved", 2, "reserved", 0),
        ("CC-BY", 5, "cc-by", 0),
        ("cc by", 7, "cc-by", 0),
        ("Genral Public Licence", 10, "gpl", 2),
    ]


def test_ignores_partial_words_and_phrases_beyond_max_edit_distance():
    assert (
        find_notices(
            "acc by, cc bye, the general public likes it, submit license, all rights were reserved"
        )
        == []
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.integers(0, 1), st.text("aers ", max_size=1)),
        max_size=5,
    )
)
def test_seeded_search_finds_all_matches_within_max_edit_distance(edits):
    text = "so all rights reserved here"
    for position, num_deleted, inserted_text in edits:
        text = text[:position] + inserted_text + text[position + num_deleted :]
    _, notices = NoticeFinder([Notice("reserved", "all rights reserved", 3)])(text)
    expected = min_substring_edit_distance(
        " all rights reserved ", f" {' '.join(text.split())} "
    )
    assert [notice[5] for notice in notices] == ([expected] if expected <= 3 else [])


def test_scans_full_text_of_every_row(spark):
    rows = [
        (None, None),
        (1, ""),
        *[(2, "cc by")] * 2,
        (3, f"{random_text(0, 50_000)} MIT License"),
    ]
    result_df = find_license_notices(documents(spark, rows)).select(
        "doc_id", "n_words", "notices.word", "notices.score"
    )
    assert collect_sorted_rows(result_df) == [
        (None, 0, [], []),
        (1, 0, [], []),
        *[(2, 2, [0], [1])] * 2,
        (3, 50_002, [50_000], [1]),
    ]
    assert find_license_notices(documents(spark, [])).isEmpty()
