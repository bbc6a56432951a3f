"""Tests for secret scanning. All keys and passwords are synthetic."""

from __future__ import annotations

import string
from random import Random

import pytest

from tests.llm.samples import documents
from ticketlake.llm.corpus import read_table
from ticketlake.llm.markov import RandomnessModel, samples_from_corpus
from ticketlake.llm.secret_scan import find_secrets

ACCESS = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef01234567"
RANDOM = "q8Zr2LxV0pTk7YwB4nHs9DfM"
WORDS = "account buffer check default handler index manager query request settings stream update value window".split()

# Input texts mapped to their expected spans, as (kind, matched text) pairs.
CASES = {
    None: [],
    "": [],
    f'😀 API_Key" : "{HEX}"': [("assign", f'API_Key" : "{HEX}'), ("hex", HEX)],
    "token=short passwd='hunter2' secret=token=abc": [
        ("assign", "passwd='hunter2"),
        ("assign", "secret=token=abc"),
    ],
    "toKen=abcdefgh": [],
    f"{ACCESS} AKIASHORT {'a' * 23}": [("access", ACCESS)],
    f"Bearer {RANDOM}, then call updateAccountSettingsHandler": [("random", RANDOM)],
    "word " * 200_000 + "f" * 5000: [("hex", "f" * 5000)],
}


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return RandomnessModel.fit(
        samples_from_corpus(read_table(spark, data_dir, "documents"))
    )


def test_rules_and_model_detect_expected_spans(spark, model):
    rows = find_secrets(
        documents(spark, [(None, text) for text in CASES] * 2), model
    ).collect()
    actual = [
        (row.text, [(span.kind, row.text[span.start : span.end]) for span in row.spans])
        for row in rows
    ]
    assert actual == list(CASES.items()) * 2
    assert find_secrets(documents(spark, []), model).isEmpty()


def test_model_distinguishes_unseen_keys_from_unseen_identifiers(model):
    rng = Random(0)
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    )
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(300)
    ]
    naming_styles = (
        lambda words: "".join(map(str.title, words)),
        "_".join,
        lambda words: "_".join(words).upper(),
        "/".join,
    )
    identifiers = [
        style(rng.sample(WORDS, 4)) for style in naming_styles for _ in range(300)
    ]
    assert sum(model.log_ratio(key) >= 10 for key in keys) >= 0.9 * len(keys)
    assert max(map(model.log_ratio, identifiers)) < 10


def test_model_fits_custom_samples_and_is_neutral_without_both_classes(spark):
    rows = [
        ("abab", False),
        ("aabb", True),
        (None, True),
        ("x", None),
        ("", False),
        ("é", True),
    ]
    samples_df = spark.createDataFrame(rows * 20, "sample string, is_random boolean")
    fitted_model = RandomnessModel.fit(samples_df)
    assert fitted_model.log_ratio("ababab") < 0 < fitted_model.log_ratio("aaabbb")
    assert RandomnessModel.fit(samples_df.filter("is_random")).log_ratio(RANDOM) == 0
    assert (
        RandomnessModel.fit(
            samples_from_corpus(documents(spark, [(1, None), (2, "")]))
        ).log_ratio(RANDOM)
        == 0
    )
