"""Detect personal data (PII) by weak supervision. Text is processed using only DataFrame functions.

1. High-recall patterns generate candidate spans, and regex, gazetteer and context labelers vote on each
   (:mod:`ticketlake.llm.pii_labelers`).
2. Expectation-maximisation estimates each labeler's accuracy per PII pattern from labeler agreement.
   It needs only the corpus-wide counts of the few thousand possible vote patterns.
3. The resulting probabilistic labels train a logistic span classifier on the words in and around spans.
   Context votes are withheld from it during training, so it learns to recognise, for instance, a name
   that is in no gazetteer but often follows "Dr".
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    concat,
    exp,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from ticketlake.llm.logistic import fit_hashed, sigmoid
from ticketlake.llm.pii_labelers import (
    FEATURE_SLOTS,
    KINDS,
    LABELERS,
    PII_PATTERNS,
    candidates,
)
from ticketlake.operators.frames import top_rows_per_group
from ticketlake.sources.scratch import materialize

_EM_STEPS = 200
# Weight of a labeler's prior accuracy, expressed as a pseudo-count of votes.
_PRIOR_VOTES = 100


def find_personal_data(
    documents: DataFrame, model: SpanModel | None = None, threshold: float = 0.75
) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, with fields `kind`, `start`, `end`, `by_rule` and `probability`.

    Well-formed email addresses, IP addresses, card numbers and international phone numbers are always
    reported, with `by_rule` set. Other candidates are reported if their probability is at least `threshold`.
    Spans are sorted by kind, in KINDS order, and then by start. Offsets are in code points and end-exclusive;
    spans of different kinds may overlap. If no model is given, one is fitted on `documents`.

    Null and empty texts have no spans; long texts are scanned in full. Each row is scored on its own
    text, even if its id is null or duplicated. Other columns are ignored. Empty input yields empty output.
    """
    candidates_df = propose_spans(documents)
    if model is None:
        candidates_df = materialize(candidates_df)
        model = SpanModel.fit(candidates_df)

    def score_candidate(candidate: Column) -> Column:
        kind = lit([pii_pattern.kind for pii_pattern in PII_PATTERNS])[candidate.shape]
        span = struct(
            kind.alias("kind"),
            *(candidate[name].alias(name) for name in ("start", "end", "by_rule")),
            model.probability(candidate).alias("probability"),
        )
        return struct(
            array_position(lit(list(KINDS)), kind).alias("rank"), span.alias("span")
        )

    spans = sort_array(transform("candidates", score_candidate)).span
    pii_spans = F.filter(
        spans, lambda span: span.by_rule | (span.probability >= threshold)
    )
    return candidates_df.select("doc_id", pii_spans.alias("spans"))


def propose_spans(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `candidates`, the candidate spans with their labeler votes."""
    texts = documents.select(
        "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    return texts.select("doc_id", candidates(col("text")).alias("candidates"))


@dataclass(frozen=True, eq=False)
class SpanModel:
    """Labeler accuracies per PII pattern and classifier weights per hashed feature."""

    accuracies: np.ndarray
    feature_weights: np.ndarray

    @classmethod
    def fit(
        cls, candidates_df: DataFrame, examples_per_pattern: int = 200
    ) -> SpanModel:
        """Fit the model on the output of :func:`propose_spans`.

        Accuracies are estimated from all candidates. The classifier is fitted on a hash-based sample of
        at most `examples_per_pattern` candidates per combination of PII pattern and vote pattern.
        """
        spans = candidates_df.select("doc_id", inline("candidates"))
        vote_counts = spans.groupBy("shape", "votes").count().collect()
        accuracies = np.array(
            [
                estimate_accuracies(
                    [
                        (row.votes, row["count"])
                        for row in sorted(vote_counts)
                        if row.shape == index
                    ]
                )
                for index in range(len(PII_PATTERNS))
            ]
        )
        order = [xxhash64("doc_id", "start", "features")]
        sample = top_rows_per_group(
            spans, ["shape", "votes"], order, examples_per_pattern
        )
        examples = sorted(sample.select("shape", "votes", "features").collect())
        if not examples:
            return cls(accuracies, np.zeros(FEATURE_SLOTS))

        pattern_indices, votes, features = map(np.array, zip(*examples))
        weighted_votes = votes * _log_odds(accuracies)[pattern_indices]
        non_context_votes = weighted_votes[
            :, [not labeler.name.startswith("context") for labeler in LABELERS]
        ]
        targets = sigmoid(weighted_votes.sum(axis=1))
        return cls(
            accuracies,
            fit_hashed(features, non_context_votes.sum(axis=1), targets, FEATURE_SLOTS),
        )

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a candidate span is PII."""

        def to_array_literal(values: np.ndarray, schema: str) -> Column:
            return from_json(lit(json.dumps(values.round(4).tolist())), schema)

        vote_weights = to_array_literal(
            _log_odds(self.accuracies), "array<array<double>>"
        )[candidate.shape]
        feature_weights = to_array_literal(self.feature_weights, "array<double>")
        terms = concat(
            zip_with(candidate.votes, vote_weights, lambda vote, weight: vote * weight),
            transform(candidate.features, lambda slot: feature_weights[slot]),
        )
        return 1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, term: acc + term)))


def estimate_accuracies(vote_counts: list[tuple[list[int], int]]) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from the count of each vote pattern.

    Labelers are assumed to make independent errors and to be no worse than chance. Patterns with a
    single vote are excluded, as they say nothing about accuracy and would only slow convergence.
    """
    votes = np.array([votes for votes, _ in vote_counts]).reshape(-1, len(LABELERS))
    counts = np.array([count for _, count in vote_counts]) * (
        np.count_nonzero(votes, axis=1) > 1
    )
    accuracies = priors = np.array([labeler.prior_accuracy for labeler in LABELERS])
    for _ in range(_EM_STEPS):
        pii_probs = sigmoid(votes @ _log_odds(accuracies))[:, None]
        correct = (votes == 1) * pii_probs + (votes == -1) * (1 - pii_probs)
        accuracies = np.maximum(
            (counts @ correct + _PRIOR_VOTES * priors)
            / (counts @ (votes != 0) + _PRIOR_VOTES),
            0.5,
        )
    return accuracies


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
