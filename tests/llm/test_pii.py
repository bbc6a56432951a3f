"""Tests for PII detection. All names, addresses and numbers are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.pii_rules import find_rule_spans
from tests.llm.samples import documents
from ticketlake.llm.pii import estimate_accuracies, find_personal_data
from ticketlake.llm.pii_labelers import LABELERS

CARD = "4111 1111 1111 1111"

# Input texts mapped to the expected spans that only labeler voting can detect.
LABELER_CASES = {
    "Dear Maria Lopez, welcome.": [("name", "Maria Lopez")],
    "We flew to New York with Quiet Airways.": [],
    "Please call (415) 555-2671 today.": [("phone", "(415) 555-2671")],
    "Order 415-555-2671 has shipped.": [],
    "Her SSN is 536-90-4399.": [("ssn", "536-90-4399")],
    "Pay to DE89 3704 0044 0532 0130 00 now.": [
        ("iban", "DE89 3704 0044 0532 0130 00")
    ],
    "She was born on 14.03.1984.": [("birthdate", "14.03.1984")],
    "It was published on 14.03.1984.": [],
    "They live at 12 Mill Lane.": [("address", "12 Mill Lane")],
    "Amex 378282246310005": [("card", "378282246310005")],
    # This name is not in any name list. It is learned from documents where it follows a title.
    "Yesterday Zovan Quillet came.": [("name", "Zovan Quillet")],
}
TITLED_NAME_TEXTS = [
    f"{title} Zovan Quillet {verb}."
    for title in ("Dr", "Mr.", "Prof")
    for verb in "a b c d e f g h i j".split()
]
TEXT_FRAGMENTS = [
    *"@@..++--  ()0019aZ_%é😀\n",
    "ab@c.de",
    "1.2.3.4",
    "256.",
    "000255.",
    CARD,
    "+44 20 7946",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "a" * 200_000 + "@",
    "1" * 100_000,
    "a@b" + ".c" * 50_000,
    "1.2.3.4 " * 3000,
]


@pytest.fixture(scope="module")
def found(spark):
    """Map each input text to its detected PII spans."""
    rng = Random(0)
    texts = [
        *LABELER_CASES,
        *TITLED_NAME_TEXTS,
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=25)) for _ in range(500)),
    ]
    rows = find_personal_data(documents(spark, list(enumerate(texts)))).collect()
    assert len(rows) == len(texts)
    return {texts[row.doc_id] or "": row.spans for row in rows}


def test_rule_spans_match_reference_regexes(found):
    assert {
        span.kind for spans in found.values() for span in spans if span.by_rule
    } == {"email", "ip", "card", "phone"}
    for text, spans in found.items():
        assert [
            (span.kind, span.start, span.end) for span in spans if span.by_rule
        ] == find_rule_spans(text), text[:200]


@pytest.mark.parametrize("text", LABELER_CASES)
def test_labeler_voting_detects_only_pii_spans(found, text):
    assert [
        (span.kind, text[span.start : span.end])
        for span in found[text]
        if not span.by_rule
    ] == LABELER_CASES[text]


@pytest.mark.parametrize("rows", [[], [(None, None), (1, "plain"), (1, "plain")]])
def test_preserves_rows_without_pii_candidates(spark, rows):
    assert find_personal_data(documents(spark, rows)).collect() == [
        (doc_id, []) for doc_id, _ in rows
    ]


def test_estimates_labeler_accuracies_from_agreement_alone():
    rng = np.random.default_rng(0)
    accuracies = np.linspace(0.95, 0.6, len(LABELERS))
    shape = (50_000, len(LABELERS))
    votes = rng.choice([-1, 1], (shape[0], 1)) * np.where(
        rng.random(shape) < accuracies, 1, -1
    )
    pattern_counts = Counter(map(tuple, votes * (rng.random(shape) < 0.6)))
    assert estimate_accuracies(list(pattern_counts.items())) == pytest.approx(
        accuracies, abs=0.015
    )
