"""Tests for benchmark decontamination against a brute-force sliding-window search."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import arrays_overlap, col

from tests.comparing import collect_sorted_rows
from tests.llm.samples import documents, replace_words, sort_rows, random_text
from ticketlake.llm import simhash
from ticketlake.llm.decontamination import Decontaminator

SHORT = random_text(1, 15)
MEDIUM = random_text(2, 40)
LONG = random_text(3, 90)
REFRAIN = "row the boat " * 6
BENCHMARK_ITEMS = [
    (0, SHORT),
    (1, MEDIUM),
    (1, MEDIUM),
    (2, LONG),
    (3, REFRAIN),
    (4, None),
    (5, "two words"),
    (None, SHORT),
]


def embed_passage(seed, passage, before=70, after=30):
    return f"{random_text(seed, before)} {passage} {random_text(-seed, after)}"


TEXTS = [
    *(
        None,
        "",
        "...",
        "two words",
        random_text(10, 500),
        SHORT,
        MEDIUM.upper().replace(" ", ",\n"),
    ),
    *(embed_passage(20 + before, LONG, before) for before in (0, 63, 64, 65)),
    embed_passage(11, SHORT, before=20_000),
    embed_passage(12, f"{SHORT} and again {SHORT} {MEDIUM}"),
    embed_passage(13, "row the boat " * 30),
    *(
        embed_passage(30 + changes, replace_words(MEDIUM, changes, changes))
        for changes in range(1, 9)
    ),
    *(
        embed_passage(40, " ".join(MEDIUM.split()[:length]), after=after)
        for length in (10, 25, 33)
        for after in (0, 30)
    ),
]
ROWS = [
    *enumerate(TEXTS),
    (None, MEDIUM),
    (None, "clean words only"),
    (900, LONG),
    (900, LONG),
    (900, "also clean"),
]


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def shingles(text):
    words = "".join(
        char if char.isalnum() else " " for char in (text or "").lower()
    ).split()
    return [" ".join(words[i : i + 3]) for i in range(len(words) - 2)]


def fingerprint(window):
    """Compute a window's length-weighted SimHash bits, using seed 42 to match Spark's `xxhash64`."""
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in window], np.uint64
    )
    signs = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).astype(int) * 2 - 1
    return np.array([len(shingle) for shingle in window]) @ signs > 0


def find_best_window(text, item):
    """Return (-similarity, start) for the most similar window within the Hamming radius.

    Ties are broken by the earliest start. Return None if no such window meets the similarity threshold.
    """

    def total_weight(counts):
        return sum(len(shingle) * count for shingle, count in counts.items())

    doc_shingles = shingles(text)
    item_counts = Counter(shingles(item))
    matches = []
    for start in range(len(doc_shingles)):
        window = doc_shingles[start : start + item_counts.total()]
        if not item_counts.keys().isdisjoint(window):
            similarity = total_weight(Counter(window) & item_counts) / total_weight(
                Counter(window) | item_counts
            )
            if (
                similarity >= 0.6
                and (fingerprint(window) != fingerprint(shingles(item))).sum() <= 17
            ):
                matches.append((-similarity, start))
    return min(matches, default=None)


@pytest.mark.parametrize("session", ["spark", "split_spark"])
def test_passages_match_brute_force(request, session):
    spark = request.getfixturevalue(session)
    expected = {
        (doc_id, item_id, best_match[1], -best_match[0])
        for doc_id, text in ROWS
        for item_id, item in BENCHMARK_ITEMS
        if (best_match := find_best_window(text, item))
    }
    assert len({similarity for *_, similarity in expected}) > 5
    assert collect_sorted_rows(
        Decontaminator().passages(
            documents(spark, ROWS), benchmark(spark, BENCHMARK_ITEMS)
        )
    ) == sort_rows(expected)


def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark):
    docs_df = documents(spark, ROWS[-5:] + ROWS[:2])
    benchmark_df = benchmark(spark, BENCHMARK_ITEMS)
    assert collect_sorted_rows(Decontaminator().report(docs_df, benchmark_df)) == [
        (None, False, 0, 0, None),
        (None, True, 1, 1, 1),
        *((doc_id, False, 0, 0, None) for doc_id in (0, 1, 900)),
        *[(900, True, 1, 1, 2)] * 2,
    ]
    clean_df = Decontaminator().clean(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "text") == [
        (None,),
        ("",),
        ("also clean",),
        ("clean words only",),
    ]


@pytest.mark.parametrize(("rows", "items"), [([], BENCHMARK_ITEMS), ([(1, SHORT)], [])])
def test_empty_corpus_or_benchmark_reports_no_contamination(spark, rows, items):
    report_df = Decontaminator().report(documents(spark, rows), benchmark(spark, items))
    assert collect_sorted_rows(report_df, "contaminated") == [(False,)] * len(rows)


@pytest.mark.parametrize(("radius", "blocks"), [(3, 4), (17, 6)])
def test_index_finds_all_fingerprints_within_hamming_radius(spark, radius, blocks):
    rng = Random(0)
    hashes = np.array([rng.getrandbits(64) for _ in range(2000)], np.uint64)
    flip_masks = np.array(
        [sum(1 << bit for bit in rng.sample(range(64), radius)) for _ in hashes],
        np.uint64,
    )
    pairs_df = spark.createDataFrame(
        np.column_stack([hashes, hashes ^ flip_masks]).view(np.int64), ["a", "b"]
    )
    keys = simhash.block_keys(col("a"), blocks, radius // blocks), simhash.block_keys(
        col("b"), blocks
    )
    assert pairs_df.filter(~arrays_overlap(*keys)).isEmpty()
