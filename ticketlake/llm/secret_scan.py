"""Detection of passwords, keys and tokens using regex rules and a randomness model."""

from __future__ import annotations

import bisect
import functools
import itertools
import re

from pyspark.sql import DataFrame

from ticketlake.llm.markov import RandomnessModel
from ticketlake.llm.runtime import with_text_results

_SECRET_NAMES = "password|passwd|secret|token|api_?key"
# Known secret formats as (pattern, minimum secret length). The last capture group is the secret.
_RULES = {
    "assign": (
        re.compile(
            rf"""(?ai)({_SECRET_NAMES})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
RULE_KINDS = tuple(_RULES)
_MODEL_KIND = "random"

_FIELDS = "spans array<struct<kind string, start long, end long, by_rule boolean, log_ratio double>>"


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_log_ratio: float = 10.0,
    text_column: str = "text",
) -> DataFrame:
    """Add a `spans` column of detected secrets, ordered by start and then kind. Does not shuffle.

    The kinds `assign` (a value assigned to a name such as "password"), `access` (an access key id) and
    `hex` are matched by regex and have `by_rule` set. The model scores every other run of at least
    `min_length` key characters and reports it as `random` if its log-likelihood ratio is at least
    `min_log_ratio`. `start` and `end` are code point offsets (end exclusive), and `log_ratio` is the
    model's score for the secret.

    Null and empty texts have no spans, and long texts are scanned in full. Rows are processed
    independently, so duplicates are preserved. Other columns pass through, but an existing `spans`
    column is overwritten.
    """
    runs = re.compile(rf"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}")
    return with_text_results(
        documents,
        text_column,
        functools.partial(_find_secret_spans, model, runs, min_log_ratio),
        _FIELDS,
    )


def _find_secret_spans(
    model: RandomnessModel, runs: re.Pattern, min_log_ratio: float, text: str
) -> tuple[list[tuple]]:
    spans = [
        (kind, *match.span(), True, model.log_ratio(secret))
        for kind, (pattern, min_length) in _RULES.items()
        for match in pattern.finditer(text)
        if len(secret := match[pattern.groups]) >= min_length
    ]
    rule_spans = sorted(span[1:3] for span in spans)
    running_max_ends = list(
        itertools.accumulate((end for _, end in rule_spans), max, initial=0)
    )
    for candidate in runs.finditer(text):
        is_covered = (
            running_max_ends[bisect.bisect_left(rule_spans, (candidate.start() + 1,))]
            >= candidate.end()
        )
        if (
            not is_covered
            and (log_ratio := model.log_ratio(candidate[0])) >= min_log_ratio
        ):
            spans.append((_MODEL_KIND, *candidate.span(), False, log_ratio))
    return (sorted(spans, key=lambda span: span[1]),)
