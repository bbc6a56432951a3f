"""Fuzzy matching of strings within edit distance 1, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    bit_xor,
    col,
    explode,
    lit,
    posexplode,
    split,
    when,
    xxhash64,
    zeroifnull,
)

# Two independent 64-bit hashes identify a pattern, making the collision risk negligible at any table size.
_SEEDS = (1, 2)


def find_typo_links(texts: DataFrame) -> DataFrame:
    """Return edges (`source`, `target`) that connect all `node`s whose `text` is within edit distance 1.

    An edit inserts, deletes or substitutes a code point. Two strings are within one edit if and only if
    they share a pattern: the string with a wildcard substituted for one character or inserted at one
    position. Each string is linked to the lowest node of each of its patterns, which gives the same
    connected components as linking all matching pairs.

    A pattern is represented by the XOR of the hashes of its (position, character) pairs. Prefix XORs
    give all patterns of a string in time linear in its length.
    """
    characters = array_append(array_remove(split("text", ""), ""), lit(None))
    exploded = texts.select("node", posexplode(characters).alias("position", "letter"))
    substitutions, insertions = zip(*map(_pattern_hashes, _SEEDS))
    patterns = exploded.select(
        "node",
        array(*substitutions).alias("replacing"),
        array(*insertions).alias("inserting"),
    )
    patterns = patterns.select(
        "node", explode(array("replacing", "inserting")).alias("pattern")
    )
    # Strings that share a pattern differ in one character, so the alphabet size bounds each window partition.
    pattern_window = Window.partitionBy(
        *(col("pattern")[index] for index in range(len(_SEEDS)))
    )
    edges = patterns.select(
        col("node").alias("source"), F.min("node").over(pattern_window).alias("target")
    )
    return edges.filter(col("source") != col("target")).distinct()


def _pattern_hashes(seed: int) -> tuple[Column, Column]:
    """Return the pattern hashes for a wildcard substituted for a row's character and inserted before it."""
    text_window = Window.partitionBy("node").orderBy("position")
    prefix_window = text_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def hash_char_at(position: Column) -> Column:
        return when(col("letter").isNull(), 0).otherwise(
            xxhash64(lit(seed), position, "letter")
        )

    char_hash = hash_char_at(col("position"))
    shifted_hash = hash_char_at(col("position") + 1)
    substitution_hash = bit_xor(char_hash).over(full_window).bitwiseXOR(char_hash)
    prefix_correction = zeroifnull(
        bit_xor(char_hash.bitwiseXOR(shifted_hash)).over(prefix_window)
    )
    return substitution_hash, bit_xor(shifted_hash).over(full_window).bitwiseXOR(
        prefix_correction
    )
