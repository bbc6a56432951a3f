"""Supervised term selection and TF-IDF weighting.

A term is a case-folded word padded with a space on each side, or a character 4-gram of such a word.
N-grams shared by several predictive words generalize to unseen inflections and compounds.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, avg, col, desc, explode, log, when

from ticketlake.llm.block_max import SparseVector
from ticketlake.llm.runtime import prepare_workers, with_text_results
from ticketlake.sources.scratch import materialize_with_metrics

TERM_FIELDS = "terms array<int>, counts array<int>"

_NGRAM_SIZE = 4
_NON_WORD_PATTERN = re.compile(r"[^\w ]")
_MIN_EXAMPLES = 3
_MIN_ODDS_RATIO = 4
_FALSE_DISCOVERY_RATE = 0.05


def select_significant_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the terms in the binary `text` column that are associated with `label` 1, most significant first.

    A term must meet the minimum odds ratio and pass a likelihood-ratio test at a 5% false discovery rate
    (Benjamini-Hochberg). An n-gram whose positives all come from one selected word is dropped, since
    long texts would contain it by chance.
    """
    positive_rate = examples.agg(avg("label")).first()[0]
    if positive_rate in (None, 0, 1):
        return []
    prepare_workers(examples.sparkSession)
    term_counts = (
        examples.mapInArrow(
            _count_examples_per_term, "term string, positives long, negatives long"
        )
        .groupBy("term")
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )
    positives = col("positives")
    negatives = col("negatives")
    candidates, metrics = materialize_with_metrics(
        term_counts.filter(positives + negatives >= _MIN_EXAMPLES), tests=F.count("*")
    )

    def log_likelihood_ratio(count: Column, prior: float) -> Column:
        return when(
            count > 0, count * log(count / (positives + negatives) / prior)
        ).otherwise(0.0)

    ranked_rows = (
        candidates.filter(
            positives * (1 - positive_rate)
            >= _MIN_ODDS_RATIO * negatives * positive_rate
        )
        .select(
            "term",
            positives,
            (
                log_likelihood_ratio(positives, positive_rate)
                + log_likelihood_ratio(negatives, 1 - positive_rate)
            ).alias("surprise"),
        )
        .orderBy(desc("surprise"), "term")
        .take(max_terms)
    )
    # `surprise` is the log-likelihood ratio. exp(-surprise) is an upper bound on the p-value under the
    # null hypothesis that the term is independent of the label.
    significant_ranks = (
        rank
        for rank, row in enumerate(ranked_rows, 1)
        if math.exp(-row.surprise) <= _FALSE_DISCOVERY_RATE * rank / metrics["tests"]
    )
    selected_rows = ranked_rows[: max(significant_ranks, default=0)]
    redundant_ngrams = {
        (ngram, row.positives)
        for row in selected_rows
        for ngram in _extract_char_ngrams([row.term]) - {row.term}
    }
    return [
        row.term
        for row in selected_rows
        if (row.term, row.positives) not in redundant_ngrams
    ]


class TermCounter:
    """Counts vocabulary terms in a single pass over each full text, using Aho-Corasick matching."""

    def __init__(self, terms: Sequence[str]) -> None:
        self.terms = list(terms)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term_id, term in enumerate(terms):
            self._automaton.add_word(term, term_id)
        self._automaton.make_automaton()

    def __call__(self, text: str) -> tuple[list[int], list[int]]:
        """Return the ids of the terms found in `text`, in ascending order, and their counts."""
        counts = (
            Counter(
                term_id for _, term_id in self._automaton.iter(_normalize_text(text))
            )
            if self.terms
            else {}
        )
        term_ids = sorted(counts)
        return term_ids, [counts[term_id] for term_id in term_ids]

    def inverse_frequencies(self, documents: DataFrame) -> np.ndarray:
        """Compute each term's smoothed inverse document frequency (IDF) over all documents."""
        term_counts = with_text_results(
            documents.select("text"), "text", self, TERM_FIELDS
        )
        # Append a sentinel term id to every document so the same aggregation gives the total document count.
        document_terms = term_counts.select(
            explode(array_append("terms", len(self.terms))).alias("term")
        )
        document_frequencies = np.zeros(len(self.terms) + 1)
        for term_id, count in document_terms.groupBy("term").count().collect():
            document_frequencies[term_id] = count
        return (
            np.log((1 + document_frequencies[-1]) / (1 + document_frequencies[:-1])) + 1
        )


def tf_idf(
    terms: Sequence[int], counts: Sequence[int], idf: np.ndarray
) -> SparseVector:
    """Return the L2-normalized TF-IDF vector, weighting each term by `(1 + log(count)) * idf`."""
    term_ids = np.asarray(terms, np.int64)
    weights = (1 + np.log(counts)) * idf[term_ids]
    return SparseVector(term_ids, weights / np.linalg.norm(weights))


def _normalize_text(text: str) -> str:
    return f" {_NON_WORD_PATTERN.sub(' ', text.casefold())} "


def _extract_terms(text: str) -> set[str]:
    words = {f" {word} " for word in _normalize_text(text).split()}
    return words | _extract_char_ngrams(words)


def _extract_char_ngrams(words: Iterable[str]) -> set[str]:
    return {
        word[start : start + _NGRAM_SIZE]
        for word in words
        for start in range(len(word) - _NGRAM_SIZE + 1)
    }


def _count_examples_per_term(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        negatives, positives = counts_by_label = Counter(), Counter()
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            counts_by_label[label].update(
                _extract_terms(text.as_py().decode(errors="replace"))
            )
        if terms := list(positives.keys() | negatives.keys()):
            columns = (
                [counts[term] for term in terms] for counts in (positives, negatives)
            )
            yield pa.record_batch(
                [terms, *columns], names=["term", "positives", "negatives"]
            )
