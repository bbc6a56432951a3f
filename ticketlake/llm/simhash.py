"""SimHash fingerprints of weighted shingles, and blocking keys to find all fingerprints within a Hamming radius.

All functions return column expressions. Shingles are weighted by character length, so sequences of
short, common words contribute least. Every occurrence of a shingle is counted.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_remove,
    array_repeat,
    bit_count,
    concat,
    getbit,
    least,
    length,
    lit,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from ticketlake.llm.expressions import let, scan, total

BITS = 64


def weight(shingles: Column) -> Column:
    """Return the total weight of an array of shingles."""
    return total(transform(shingles, lambda shingle: length(shingle)))


def compute_fingerprint(shingles: Column) -> Column:
    """Compute the SimHash fingerprint, setting each bit by a weighted majority vote of the shingle hashes."""
    return fingerprint_between(
        _zero_votes(), aggregate(shingles, _zero_votes(), _add_shingle_votes)
    )


def cumulative_votes(shingles: Column) -> Column:
    """Return prefix sums of the per-bit votes, starting from zero. Any two entries give a window's fingerprint."""
    return scan(shingles, _zero_votes(), _add_shingle_votes)


def fingerprint_between(votes_before: Column, votes_after: Column) -> Column:
    """Return the fingerprint of the shingles between two entries of :func:`cumulative_votes`."""
    bits = zip_with(
        votes_before, votes_after, lambda before, after: (after > before).cast("bigint")
    )
    return aggregate(
        bits, lit(0).cast("bigint"), lambda acc, bit: shiftleft(acc, 1).bitwiseOR(bit)
    )


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))


def block_keys(fingerprint: Column, num_blocks: int, flips: int = 0) -> Column:
    """Return a blocking key for each block of a fingerprint and each variant with up to `flips` bits flipped.

    Fingerprints within a Hamming radius differ by at most `radius // num_blocks` bits in at least one
    block. Indexing one with that many flips therefore guarantees a match with the other's unflipped keys.
    """

    def build_variant_keys(block_index: int, low: int, high: int) -> Column:
        flip_combinations = (
            itertools.combinations(range(high - low), num_flips)
            for num_flips in range(flips + 1)
        )
        masks = [
            sum(1 << bit for bit in bits)
            for bits in itertools.chain(*flip_combinations)
        ]
        block = shiftrightunsigned(
            shiftleft(fingerprint, BITS - high), BITS - high + low
        )
        if not flips:
            return array(xxhash64(lit(block_index), block))
        return transform(
            lit(masks), lambda mask: xxhash64(lit(block_index), block.bitwiseXOR(mask))
        )

    bounds = itertools.pairwise(
        BITS * block_index // num_blocks for block_index in range(num_blocks + 1)
    )
    return concat(
        *(
            build_variant_keys(block_index, low, high)
            for block_index, (low, high) in enumerate(bounds)
        )
    )


def similarity(left: Column, right: Column) -> Column:
    """Return the exact weighted Jaccard similarity of two shingle arrays. At least one must be non-empty."""

    def count_occurrences(shingles: Column, shingle: Column) -> Column:
        return size(shingles) - size(array_remove(shingles, shingle))

    def compute_shared_weight(shingle: Column) -> Column:
        return length(shingle) * least(
            count_occurrences(left, shingle), count_occurrences(right, shingle)
        )

    intersection_weight = total(
        transform(array_intersect(left, right), compute_shared_weight)
    )
    return let(
        intersection_weight,
        lambda overlap: overlap / (weight(left) + weight(right) - overlap),
    )


def _zero_votes() -> Column:
    return array_repeat(lit(0), BITS)


def _add_shingle_votes(votes: Column, shingle: Column) -> Column:
    def update_votes(feature: Column) -> Column:
        return transform(
            votes,
            lambda acc, bit: acc + (getbit(feature.hash, bit) * 2 - 1) * feature.weight,
        )

    return let(
        struct(xxhash64(shingle).alias("hash"), length(shingle).alias("weight")),
        update_votes,
    )
