"""Distinguish random strings from ordinary identifiers using two character-level Markov models."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    conv,
    explode,
    greatest,
    initcap,
    inline,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    upper,
    xxhash64,
)

from ticketlake.llm.expressions import indices

# Character classes used in keys and identifiers. A space represents both the start state and any other character.
_CHAR_CLASSES = (
    " ",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/=_-",
)
_ALPHABET = "".join(_CHAR_CLASSES)
_CHAR_CLASS_INDEX = np.repeat(
    np.arange(len(_CHAR_CLASSES)), [len(chars) for chars in _CHAR_CLASSES]
)
_CODES = bytes(max(_ALPHABET.find(chr(byte)), 0) for byte in range(256))
# Interpolation weight of the character-class model. Smoothing keeps unseen words from scoring as random.
_CLASS_SMOOTHING_WEIGHT = 0.5
_PLAIN_WORD = r"(?<!\S)[A-Za-z][a-z]*(?=[\s.,])"


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios per character transition: log P(random strings) - log P(ordinary identifiers)."""

    log_ratios: list[list[float]]

    @classmethod
    def fit(cls, samples: DataFrame) -> RandomnessModel:
        """Fit the model on the `sample` and `is_random` columns, skipping rows where either is null.

        Transitions are counted in Spark, giving at most 2 x 68 x 68 rows. If either class has no
        samples, the model scores every string as 0.
        """
        labelled = samples.select(
            col("is_random").cast("boolean").cast("int"),
            concat(lit(" "), regexp_replace("sample", "[^A-Za-z0-9+/=_-]", " "))
            .cast("binary")
            .alias("sample"),
        ).dropna()
        transitions = labelled.select(
            "*", explode(indices(length("sample") - 1)).alias("at")
        )
        bigram = substring("sample", col("at") + 1, lit(2))
        counts = np.zeros((2, len(_ALPHABET), len(_ALPHABET)))
        for is_random, (previous, current), count in (
            transitions.groupBy("is_random", bigram).count().collect()
        ):
            counts[is_random, _CODES[previous], _CODES[current]] = count
        ordinary, random = (
            counts if counts.any(axis=(1, 2)).all() else np.zeros_like(counts)
        )
        return cls(
            np.log(
                _estimate_transition_probabilities(random)
                / _estimate_transition_probabilities(ordinary)
            ).tolist()
        )

    def log_ratio(self, token: str) -> float:
        """Return the token's log-likelihood ratio in nats. Positive means more likely random than ordinary."""
        codes = f" {token}".encode().translate(_CODES)
        return sum(
            self.log_ratios[previous][current]
            for previous, current in zip(codes, codes[1:])
        )


def samples_from_corpus(
    documents: DataFrame, sample_length: int = 100, text_column: str = "text"
) -> DataFrame:
    """Generate labelled samples of both classes from each non-empty text in an unlabelled corpus.

    Ordinary samples take words from up to `sample_length` characters at a hash-derived offset and
    format them as code identifiers. Random samples are the text's digest in common key encodings.
    """
    text = col(text_column)
    start = (
        pmod(xxhash64(text), greatest(length(text) - sample_length, lit(1))).cast("int")
        + 1
    )
    words = regexp_extract_all(
        substring(text, start, lit(sample_length)), lit(_PLAIN_WORD), 0
    )
    sample_inputs = documents.filter(text != "").select(
        array_join(words, " ").alias("words"), unhex(sha2(text, 256)).alias("digest")
    )
    labelled = [
        struct(sample.alias("sample"), lit(is_random).alias("is_random"))
        for is_random, samples in (
            (False, _build_identifiers(col("words"))),
            (True, _keys(col("digest"))),
        )
        for sample in samples
    ]
    return sample_inputs.select(inline(array(*labelled)))


def _build_identifiers(words: Column) -> list[Column]:
    def join_words(cased_words: Column, separator: Column | str) -> Column:
        return replace(cased_words, lit(" "), lit(separator))

    year = (pmod(F.hash(words), lit(40)) + 1990).cast("string")
    separator = lit(["-", "/", "_"])[pmod(F.hash(words), lit(3))]
    return [
        join_words(initcap(words), ""),
        join_words(lower(words), "_"),
        join_words(upper(words), "_"),
        concat(join_words(lower(words), separator), separator, year),
    ]


def _keys(digest: Column) -> list[Column]:
    base64 = F.base64(digest)
    # The leading digit is not uniformly distributed, so only the trailing digits are used.
    base36 = concat(
        *(
            right(conv(F.hex(substring(digest, pos, 7)), 16, 36), lit(9))
            for pos in (1, 8, 15)
        )
    )
    return [
        lower(F.hex(digest)),
        base64,
        translate(reverse(base64), "+/=", "-_"),
        base36,
        lower(base36),
    ]


def _estimate_transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate P(character | previous character), interpolated with character-class transition probabilities."""
    one_hot = np.eye(len(_CHAR_CLASSES))[_CHAR_CLASS_INDEX]
    class_counts = one_hot.T @ counts @ one_hot + 1
    class_probs = (
        one_hot
        @ (class_counts / class_counts.sum(axis=1, keepdims=True) / one_hot.sum(axis=0))
        @ one_hot.T
    )
    char_probs = (counts + class_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    return (
        1 - _CLASS_SMOOTHING_WEIGHT
    ) * char_probs + _CLASS_SMOOTHING_WEIGHT * class_probs
