"""Toxicity scoring with a weighted k-nearest-neighbours (k-NN) classifier.

Texts are compared by the exact cosine similarity of their TF-IDF vectors. Toxic content is only a few
words in a long text, so over the full vocabulary the nearest examples would just share a topic or
language. The vectors are therefore restricted to terms that predict the label (:mod:`ticketlake.llm.terms`).

Neighbours are retrieved from a block-max index, and each vote is weighted by squared cosine similarity.
The fraction of toxic votes is calibrated to a probability with Platt scaling, fitted on the training
examples' leave-one-out votes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from ticketlake.llm.block_max import BlockMaxIndex, SparseVector
from ticketlake.llm.logistic import fit_platt, sigmoid
from ticketlake.llm.runtime import with_text_results
from ticketlake.llm.terms import (
    TERM_FIELDS,
    TermCounter,
    select_significant_terms,
    tf_idf,
)
from ticketlake.sources.scratch import materialize

# Weight of a prior vote for the non-toxic class, so a few distant neighbours cannot dominate the score.
_SCORE_SMOOTHING = 0.5
_MAX_EVIDENCE_EXAMPLES = 3
_FIELDS = (
    "score double, evidence array<struct<example_id long, label int, cosine double>>"
)


class ToxicityModel:
    """Callable k-NN model that maps a text to its toxicity score and nearest labelled examples."""

    def __init__(
        self,
        counter: TermCounter,
        idf: np.ndarray,
        examples: Sequence[tuple[int, int, SparseVector]],
        num_neighbours: int,
    ) -> None:
        self._counter = counter
        self._inverse_frequencies = idf
        self._neighbours = num_neighbours
        # Put examples with the same highest-weighted term in the same blocks to tighten the block-max bounds.
        sorted_examples = sorted(
            examples, key=lambda example: (_get_top_term(example[2]), example[:2])
        )
        self._ids = [example_id for example_id, _, _ in sorted_examples]
        self._labels = np.array([label for _, label, _ in sorted_examples], np.int64)
        vectors = [vector for _, _, vector in sorted_examples]
        self._index = BlockMaxIndex(vectors, len(idf))
        votes = [
            self._vote(*self._nearest(vector, without=index))
            for index, vector in enumerate(vectors)
        ]
        self._slope, self._intercept = fit_platt(np.array(votes), self._labels)

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        max_terms: int = 4096,
        num_neighbours: int = 15,
    ) -> ToxicityModel:
        """Fit the model on documents (`doc_id`, `text`) and labels (`doc_id`, `toxic`: 0 or 1).

        Trains on at most `max_examples` labelled rows, sampled by id hash. Together with `max_terms`,
        this bounds the model size. Document frequencies are computed over all documents.

        Labels with a null id, no matching document, or a value other than 0 or 1 are skipped. Examples are
        deduplicated by text and label, and the limit holds regardless of how many texts share an id.
        Unless both classes are present, every text gets the same score: the smoothed fraction of toxic
        labels, which is 0.5 if there are no examples.
        """
        valid_labels = (
            labels.select("doc_id", col("toxic").cast("int").alias("label"))
            .dropna()
            .filter("label IN (0, 1)")
        )
        sampled_labels = valid_labels.join(
            documents.select("doc_id"), "doc_id", "semi"
        ).distinct()
        sampled_labels = sampled_labels.orderBy(xxhash64("doc_id"), "label").limit(
            max_examples
        )
        text = (
            coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")
        )
        examples = materialize(
            documents.select("doc_id", text)
            .join(broadcast(sampled_labels), "doc_id")
            .groupBy("text", "label")
            .agg(F.min("doc_id").cast("bigint").alias("doc_id"))
        )
        counter = TermCounter(select_significant_terms(examples, max_terms))
        idf = counter.inverse_frequencies(documents)
        term_counts = with_text_results(
            examples, "text", counter, TERM_FIELDS
        ).withColumn("draw", xxhash64("text"))
        sampled_rows = (
            term_counts.drop("text").orderBy("draw", "label").take(max_examples)
        )
        labelled_vectors = [
            (row.doc_id, row.label, tf_idf(row.terms, row.counts, idf))
            for row in sampled_rows
        ]
        return cls(counter, idf, labelled_vectors, num_neighbours)

    def score(self, documents: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add `score` (0 to 1), `evidence` (the nearest examples) and `predicted` columns. Does not shuffle.

        The score depends only on the row's full text, so duplicate rows get the same score. Null and
        empty texts have no neighbours and score the same as any text with no vocabulary terms. Ties
        between neighbours are broken deterministically, and a score equal to the threshold predicts 1.
        Other columns pass through, but any with the same name as a result column are overwritten.
        """
        scored_df = with_text_results(documents, "text", self, _FIELDS)
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def clean(self, documents: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return the documents that score below the threshold, with their columns unchanged."""
        nested_df = documents.select(struct("*").alias("document"), "text")
        return (
            self.score(nested_df, threshold)
            .filter("predicted = 0")
            .select("document.*")
        )

    def __call__(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        indices, similarities = self._nearest(
            tf_idf(*self._counter(text), self._inverse_frequencies)
        )
        evidence = [
            (self._ids[index], self._labels[index], similarity)
            for index, similarity in zip(indices[:_MAX_EVIDENCE_EXAMPLES], similarities)
        ]
        return (
            sigmoid(self._slope * self._vote(indices, similarities) + self._intercept),
            evidence,
        )

    def _nearest(
        self, vector: SparseVector, without: int = -1
    ) -> tuple[np.ndarray, np.ndarray]:
        if not len(vector.terms):
            return vector
        indices, similarities = self._index.nearest(vector, self._neighbours + 1)
        top_k = np.flatnonzero(indices != without)[: self._neighbours]
        return indices[top_k], similarities[top_k]

    def _vote(self, indices: np.ndarray, similarities: np.ndarray) -> float:
        return (
            similarities**2
            @ self._labels[indices]
            / (similarities @ similarities + _SCORE_SMOOTHING)
        )


def _get_top_term(vector: SparseVector) -> float:
    return vector.terms[vector.weights.argmax()] if len(vector.terms) else np.inf
